"""Jobs over several tables, on rows made up for the tests: companions, forecast, scores, audit and the nightly load."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from vitrina.operators.measures import with_bands
from vitrina.plans import assortment, audit, client, loyalty, nightly, purchase, sales, star
from vitrina.sources.schemas import SCHEMAS
from vitrina.sources.tables import ShopTables
from vitrina.sources.versions import VersionedTable


class Tables(ShopTables):
    """Base tables from rows given as dicts; missing columns are null, missing tables empty."""

    def __init__(self, spark, **rows):
        super().__init__(spark, "made-up")
        self.rows = rows

    def read(self, name):
        fields = SCHEMAS[name].fieldNames()
        return self.spark.createDataFrame([tuple(row.get(f) for f in fields) for row in self.rows.get(name, [])], SCHEMAS[name])


def test_companions_of_ordinary_and_huge_sales(spark):
    pick = random.Random(5)
    sales = {i: pick.sample(range(500), pick.randint(1, 6)) for i in range(200)} | {900: list(range(450)), 901: [7, 7, 8, 8], 902: [3]}
    rows = [(i, p) for i, products in sales.items() for p in products]
    together, alone = Counter(), Counter()
    for products in sales.values():
        alone.update(set(products))
        together.update(pair for a, b in combinations(sorted(set(products)), 2) for pair in ((a, b), (b, a)))
    best: dict[int, list] = {}
    for (a, b), n in sorted(together.items(), key=lambda x: (x[0][0], -x[1], x[0][1])):
        best.setdefault(a, []).append((b, n, n / alone[a]))
    want = {(a, i + 1, *x) for a, others in best.items() for i, x in enumerate(others[:10])}
    found = assortment.companions(spark.createDataFrame(rows, "id_venta long, id_producto long")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("extract", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_mean_of_a_year(spark, data_dir, extract):
    found = {(r["id_producto"], r["mes"]): r for r in assortment.product_forecast(spark, f"{data_dir}/{extract}").collect()}
    latest = duck(f"{data_dir}/{extract}").sql("""
        WITH u AS (SELECT p.id_producto, date_trunc('month', v.fecha_venta) AS m
                   FROM producto p JOIN venta v ON v.id_venta = p.id_venta WHERE v.fecha_venta IS NOT NULL),
        l AS (SELECT date_trunc('month', max(fecha_venta)) AS latest FROM venta)
        SELECT id_producto, strftime(any_value(latest), '%Y-%m'), count(*) FILTER (WHERE m = latest),
               count(*) FILTER (WHERE m < latest AND m >= latest - INTERVAL 12 MONTH) / 12, count(*) FILTER (WHERE m < latest)
        FROM u, l GROUP BY id_producto""").fetchall()
    errors = plain = 0.0
    for product, month, units, mean, before in latest:
        row = found.pop((product, month), None)
        assert (row is not None) == (before > 0)
        if row is not None:
            assert row["unidades"] == units and row["pronostico"] >= 0
            errors, plain = errors + abs(row["pronostico"] - units), plain + abs(mean - units)
    assert errors <= 1.1 * plain
    assert len(found) == len(latest) and all(r["unidades"] is None and r["pronostico"] >= 0 for r in found.values())


def test_forecast_of_a_month_uses_earlier_months_only(spark):
    products = spark.createDataFrame([(1, [3, 0, 5, 9]), (2, [3, 0, 5, 0]), (3, [0, 0, 0, 4])], "id_producto long, unidades array<long>")
    found = {(r["id_producto"], r["mes"]): r["pronostico"] for r in assortment.forecast(products, 2024 * 12 + 11).collect()}
    assert found[1, "2024-12"] == found[2, "2024-12"] and found[1, "2025-01"] > found[2, "2025-01"]
    assert (3, "2024-12") not in found and (3, "2025-01") in found


def test_bands_are_exact_with_ties(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice([1, 1, 1, 2, 7]), pick.randint(-50, 50), None if i == 4 else 5) for i in range(333)]
    df = with_bands(spark.createDataFrame(rows, "id long, a long, b long, c long"), {"a": "x", "b": "y", "c": "z"})
    for r in df.collect():
        assert r["x"] == 1 + 5 * sum(o[1] < r["a"] for o in rows) // 333
        assert r["y"] == 1 + 5 * sum(o[2] < r["b"] for o in rows) // 333
        assert r["z"] == (None if r["c"] is None else 1)


def test_retention_over_many_years(spark):
    days = [(1, dt.datetime(2010, 1, 31)), (1, dt.datetime(2010, 2, 1)), (1, dt.datetime(2021, 5, 5)), (2, dt.datetime(2010, 1, 2)),
            (2, None), (None, dt.datetime(2011, 1, 1)), (3, dt.datetime(2015, 5, 1)), (3, dt.datetime(2015, 5, 30))]
    sales = spark.createDataFrame(days, "id_cliente long, fecha_venta timestamp_ntz")
    assert {tuple(r) for r in loyalty.retention(sales).collect()} == {
        ("2010-01", 0, 2, 1.0), ("2010-01", 1, 1, 0.5), ("2010-01", 136, 1, 0.5), ("2015-05", 0, 1, 1.0)}
    assert loyalty.retention(sales.limit(0)).count() == 0


def test_audit_sets_failing_rows_aside(spark, scratch):
    tables = Tables(
        spark, cliente=[{"id_cliente": 1, "puntos_acumulados": "n/a", "puntos_fidelizacion": " 12.5 "}, {"id_cliente": 2, "puntos_acumulados": ""}],
        venta=[{"id_venta": 1, "id_cliente": 1}, {"id_venta": 2, "id_cliente": 9, "id_pago": 5}, {"id_venta": 2, "id_cliente": 9}],
        sucursal=[{"id_sucursal": 1}], inventario=[{"id": "a", "fecha_ingreso": "2024-02-30"}, {"id": "b"}],
        articulo=[{"id_producto": i, "sucursales": s} for i, s in enumerate([[1], [], None, [None, 1], [1, 99], [99]])])
    found = {r["columna"]: tuple(r)[1:] for r in audit.audit(tables, scratch).collect()}
    assert len(found) == 14
    assert found["venta.id_cliente"] == (3, 0, 2) and found["venta.id_pago"] == (3, 2, 1)
    assert found["articulo.sucursales"] == (6, 1, 2) and found["inventario.fecha_ingreso"] == (2, 1, 1)
    assert found["cliente.puntos_acumulados"] == (2, 0, 2) and found["cliente.puntos_fidelizacion"] == (2, 1, 0)
    aside = spark.read.parquet(f"{scratch}/venta")
    assert aside.columns == ["columna", *SCHEMAS["venta"].fieldNames()]
    assert Counter((r["columna"], r["id_venta"]) for r in aside.collect()) == {("venta.id_cliente", 2): 2, ("venta.id_pago", 2): 1}


def test_audit_of_a_clean_extract(spark, scratch):
    found = audit.audit(Tables(spark), scratch).collect()
    assert len(found) == 14 and all(tuple(r)[1:] == (0, 0, 0) for r in found)


def test_nightly_load_builds_only_the_months_of_new_sales(spark, data_dir, scratch):
    tables = ShopTables(spark, f"{data_dir}/odd")
    store, since = VersionedTable(spark, scratch), dt.datetime(2025, 12, 1)
    old = F.col("registrado_en") < F.lit(since).cast("timestamp_ntz")
    nightly.build_months(tables, store, F.lit(True), old)
    before = store.version()["parts"]
    first_rows = store.read()
    n_first = first_rows.count()
    months = nightly.load_sales(tables, store, since)
    after = store.version()["parts"]
    assert 0 < len(months) < len(after)
    assert {m for m in after if after[m] != before.get(m)} == set(months)
    assert first_rows.count() == n_first  # a reader of the old version still has it

    def sums(rows):
        return rows.agg(F.count("*"), F.sum(F.xxhash64(*star.DETAIL_COLUMNS).cast("decimal(38,0)"))).first()

    whole = star.star_frame(tables)
    assert sums(store.read()) == sums(whole)
    assert nightly.load_sales(tables, store, since) == months and sums(store.read()) == sums(whole)
    latest = nightly.load_sales(tables, store)  # nothing new: only the month of the newest record
    assert len(latest) <= 1 and sums(store.read()) == sums(whole)
    page = star.page(spark, "unused", detail=store.read())
    assert page.result("star_by_month").count() == len(after)


def test_large_months_are_written_without_shuffling_the_wide_rows(spark, data_dir, scratch, monkeypatch):
    tables, store = ShopTables(spark, f"{data_dir}/odd"), VersionedTable(spark, scratch)
    monkeypatch.setattr(nightly, "tasks_for", lambda *tables: 2)
    frame = star.star_frame(tables, by_month=True)
    in_tasks = frame.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("mes_anio").alias("months"))
    assert {r["months"] for r in in_tasks.collect()} == {1}

    def sums(rows):
        return rows.agg(F.count("*"), F.sum(F.xxhash64(*star.DETAIL_COLUMNS).cast("decimal(38,0)"))).first()

    nightly.load_sales(tables, store)
    assert sums(store.read()) == sums(star.star_frame(tables)) == sums(frame)


def test_a_change_that_stops_midway_changes_nothing(spark, scratch, monkeypatch):
    table = VersionedTable(spark, scratch)
    rows = spark.range(6).selectExpr("id % 2 AS part", "id")
    path = table.write_parts(rows, "part", "id")
    table.replace({str(i): f"{path}/_part={i}" for i in range(2)}, until="x")
    assert sorted(r["id"] for r in table.read().collect()) == list(range(6)) and table.version()["until"] == "x"
    table.write_parts(rows.limit(1), "part", "id")  # stopped before the new version
    (open(f"{scratch}/drafts/left-over.json", "w")).close()
    assert VersionedTable(spark, scratch).read().count() == 6
    path = table.write_parts(spark.createDataFrame([(1, 77)], "part long, id long"), "part", "id")
    table.replace({"1": f"{path}/_part=1"})
    assert sorted(r["id"] for r in table.read().collect()) == [0, 2, 4, 77]
    monkeypatch.setattr(VersionedTable, "_newest", lambda self: 1)
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace({"1": "elsewhere"})
    with pytest.raises(ValueError, match="no version"):
        monkeypatch.undo()
        VersionedTable(spark, f"{scratch}/none").read()


def test_reduced_client_page_choices_and_download(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    page = client.reduced_page(spark, folder, cities=["Sin ciudad"], states=[])
    cities = {r["ciudad"] for r in page.rows.select("ciudad").distinct().collect()}
    assert cities == {"Sin ciudad"}
    charts = page.result("client_charts_reduced").collect()
    assert {r["resultado"] for r in charts} == {"ciudad", "nivel", "genero", "mes", "cliente"}
    assert [r["clave"] for r in charts if r["resultado"] == "ciudad"] == ["Sin ciudad"]
    path = client.write_rows(page.rows, scratch, dt.date(2025, 3, 9))
    assert path.endswith("/clientes_20250309.csv")
    assert spark.read.option("header", "true").option("multiLine", "true").csv(path).columns == client.REDUCED_PAGE_COLUMNS


def test_descriptions_name_the_longest_product(spark):
    sold = [(5, "Bota ", "Korvo"), (3, "bota", " korvo"), (3, "bota", "KORVO"), (4, "Bota - Roja", None), (6, "Bota -", "x"), (7, " ", "y")]
    tables = Tables(spark, producto=[{"id_producto": i, "nombre_producto": n, "marca": m, "precio": 1.0} for i, n, m in sold],
                    detalle_factura=[{"descripcion_producto": d, "monto_total": 0.1} for d in (
                        "BOTA", "BOTA", "bota - roja - nota", "bota - azul", "bota - - b", "botas", " ", None, "bota-roja")])
    found = {r["descripcion_producto"]: (r["id_producto"], r["marca"], r["lineas"], r["monto"])
             for r in assortment.described_products(tables.detalle_factura, tables.producto).collect()}
    assert found == {"BOTA": (3, "KORVO", 2, 0.2), "bota - roja - nota": (4, None, 1, 0.1), "bota - azul": (3, "KORVO", 1, 0.1),
                     "bota - - b": (6, "x", 1, 0.1), "botas": (None, None, 1, 0.1), " ": (None, None, 1, 0.1), "bota-roja": (None, None, 1, 0.1)}


def test_members_whose_periods_overlap_end_early_or_stay_open(spark):
    day = dt.date
    clients = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 20)], "id_cliente long, id_cliente_registrado long")
    periods = spark.createDataFrame([
        (10, day(2024, 1, 5), day(2024, 2, 28)), (10, day(2024, 1, 9), day(2024, 1, 31)), (10, day(2024, 4, 1), None),
        (20, day(2024, 2, 2), day(2024, 2, 29)), (20, day(2024, 5, 9), day(2024, 5, 1)), (99, day(2020, 1, 1), None)],
        "id_cliente_registrado long, fecha_inicio date, fecha_expiracion date")
    assert [tuple(r) for r in loyalty.members_by_month(clients, periods).orderBy("mes").collect()] == [
        ("2024-01", 1, 1, 0), ("2024-02", 2, 2, 1), ("2024-03", 0, 0, 2), ("2024-04", 1, 1, 0), ("2024-05", 1, 0, 0)]
    assert loyalty.members_by_month(clients.limit(0), periods).count() == 0


def test_large_frames_are_dealt_over_more_tasks(spark, data_dir, monkeypatch):
    tables = ShopTables(spark, f"{data_dir}/odd")
    for plan, frame in ((client, client.client_frame), (client, client.reduced_frame), (star, star.star_frame),
                        (sales, sales.sales_frame), (purchase, purchase.purchase_frame)):
        monkeypatch.setattr(plan, "tasks_for", lambda *tables, **options: 23)
        assert frame(tables).rdd.getNumPartitions() >= 23, frame


def test_audit_leaves_the_rows_where_they_are(spark, scratch):
    tables = Tables(spark, venta=[{"id_venta": i, "id_cliente": i % 3} for i in range(50)],
                    cliente=[{"id_cliente": 1}, {"id_cliente": 2}])
    failing = audit.failing_rows(tables, "venta", scratch)
    assert "SortMergeJoin" not in failing._jdf.queryExecution().executedPlan().toString()
    assert failing.count() == 17


def test_client_summary_does_not_sort_the_rows(spark, data_dir):
    summary = client.client_summary(client.client_frame(ShopTables(spark, f"{data_dir}/odd")).localCheckpoint())
    first_step = summary._jdf.queryExecution().executedPlan().toString().rpartition("Aggregate")[0]
    assert first_step.endswith("Hash")
