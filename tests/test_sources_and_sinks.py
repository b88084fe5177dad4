"""Schema checks, snapshots and the CSV sink."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tests.conftest import duck
from vitrina.operators.sinks import export_csv, read_csv, same_rows, write_listing
from vitrina.sources.jdbc import JdbcSource, fixed_type, read_jdbc_table
from vitrina.sources.snapshot import SnapshotStore
from vitrina.sources.schemas import SCHEMAS
from vitrina.sources.tables import SchemaMismatch, ShopTables, read_table


def test_reader_rejects_a_changed_schema(spark, scratch):
    bad = f"{scratch}/extract"
    spark.createDataFrame([(1, "x")], "id_pago string, id_qr string").write.parquet(
        f"{bad}/pago.parquet")
    with pytest.raises(SchemaMismatch, match="id_pago is string"):
        read_table(spark, bad, "pago")


def test_reader_accepts_the_fixed_schema(spark, data_dir):
    tables = ShopTables(spark, f"{data_dir}/sf0.001")
    assert tables.venta.columns[0] == "id_venta"
    assert tables["articulo"].schema["sucursales"].dataType.simpleString() == "array<bigint>"


def test_snapshot_is_reused_until_it_expires(spark):
    store = SnapshotStore(ttl_seconds=1.0)
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    first = store.frame(spark, "t", "k", build).inputFiles()
    again = store.frame(spark, "t", "k", build).inputFiles()
    assert calls == [1] and first == again
    time.sleep(1.2)
    later = store.frame(spark, "t", "k", build)
    assert calls == [1, 1] and later.count() == 3 and set(later.inputFiles()) != set(first)
    store.clear(spark)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up text with separators, quotes, line breaks and spaces
    rows = [(1, "coma, dentro", "línea\nnueva", dt.datetime(2024, 5, 1, 10, 0, 0, 123456), 1.5),
            (2, 'comillas "dobles"', "  espacios  ", None, None),
            (3, "", None, dt.datetime(2024, 5, 2), -0.01),
            (3, "", None, dt.datetime(2024, 5, 2), -0.01)]
    df = spark.createDataFrame(rows, "id long, a string, b string, t timestamp_ntz, x double")
    back = export_csv(df, f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    first_part = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part-"))[0]
    with open(f"{scratch}/out/{first_part}", encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,a,b,t,x"


def test_same_rows_sees_a_missing_repeat(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "a long")
    assert same_rows(df, df)
    assert not same_rows(df, df.distinct())


def test_listing_is_named_complete_and_never_overwritten(spark, scratch):
    df = spark.range(50).selectExpr("id", "cast(id * 2 as string) as v").repartition(4)
    path = write_listing(df, f"{scratch}/dl", "listado_20250101.csv")
    assert path.endswith("/listado_20250101.csv")
    again = write_listing(df.limit(1), f"{scratch}/dl", "listado_20250101.csv")
    assert again.endswith("/listado_20250101-2.csv")
    back = read_csv(spark, path, df.schema)
    assert sorted(r["id"] for r in back.collect()) == list(range(50))


class _CopiedTables:
    """Tables handed over as DataFrames (as a database source hands them over)."""

    def __init__(self, spark, folder):
        self.folder = f"copy:{folder}"
        self._inner = ShopTables(spark, folder)

    def __getitem__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self._inner[name].select("*")

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def test_pages_accept_a_tables_object(spark, data_dir):
    from vitrina.plans import star
    folder = f"{data_dir}/sf0.001"
    by_folder = star.kpis(star.page(spark, folder).rows).first()
    by_tables = star.kpis(star.page(spark, _CopiedTables(spark, folder)).rows).first()
    assert by_folder == by_tables


def test_jdbc_reads_use_the_fixed_types():
    from vitrina.sources.jdbc import _custom_schema
    text = _custom_schema("venta")
    assert text.startswith("id_venta bigint, fecha_venta timestamp_ntz, monto_total double")


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_jdbc_statements_read_every_row_once(data_dir, name):
    """The statements run on DuckDB here, as they would on the shop's database."""
    con = duck(f"{data_dir}/odd")
    rows = con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    for relation in (name, f"SELECT * FROM {name}", f"(SELECT * FROM {name})", f"(SELECT s.* FROM {name} s) t"):
        source = JdbcSource("jdbc:none", {name: relation}, partitions=5, text_hash="hash({column})")
        if name == "inventario":
            parts = [con.sql(f"SELECT count(*) FROM {source.relation(name)} WHERE {condition}").fetchall()[0][0]
                     for condition in source.hash_conditions(name)]
            assert sum(parts) == rows and len(parts) == 5 and max(parts) < rows
        else:
            low, high = con.sql(source.bounds_statement(name)).fetchall()[0]
            assert low <= high and source.key(name).dataType.simpleString() == "bigint"


def test_jdbc_lists_are_read_from_text(spark):
    texts = [("1,2,3",), ("[4, 5]",), ("",), (None,), ("{7,x}",)]
    df = spark.createDataFrame(texts, "sucursales string")
    found = df.select(fixed_type(SCHEMAS["articulo"]["sucursales"])).collect()
    assert [r[0] for r in found] == [[1, 2, 3], [4, 5], [], None, [7, None]]
    assert df.select(fixed_type(SCHEMAS["articulo"]["sucursales"])).schema["sucursales"].dataType.simpleString() == "array<bigint>"


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_jdbc_reads_are_split(spark, name):
    """What a read asks of Spark, recorded by a stand-in that returns an empty table."""
    class Reader:
        calls: list[dict] = []

        def __init__(self, options=None):
            self.settings = options or {}

        def format(self, kind):
            return self

        def options(self, **options):
            return Reader({**self.settings, **options})

        def load(self):
            Reader.calls.append(self.settings)
            if "query" in self.settings:
                return spark.createDataFrame([(3, 90)], "lo long, hi long")
            return spark.createDataFrame([], self.settings["customSchema"])

        def jdbc(self, url, table, predicates, properties):
            Reader.calls.append({**properties, "dbtable": table, "predicates": predicates})
            return spark.createDataFrame([], properties["customSchema"])

    class Session:
        read = Reader()

    df = read_jdbc_table(Session, JdbcSource("jdbc:none", {name: name}, {"user": "made-up"}, partitions=7), name)
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in SCHEMAS[name].fields]
    last = Reader.calls[-1]
    assert last["dbtable"] == name and last["user"] == "made-up"
    assert len(last.get("predicates", [])) == 7 or (last["lowerBound"], last["upperBound"], last["numPartitions"]) == ("3", "90", "7")


def test_refresh_builds_a_new_snapshot(spark):
    import math
    store = SnapshotStore(ttl_seconds=600)
    def build():
        return spark.range(2)
    first = store.frame(spark, "t", "k", build, ttl_seconds=math.inf).inputFiles()
    assert store.frame(spark, "t", "k", build, ttl_seconds=math.inf).inputFiles() == first
    fresh = store.frame(spark, "t", "k", build, ttl_seconds=math.inf, refresh=True).inputFiles()
    assert not set(fresh) & set(first)
    store.clear(spark)


def test_lifetime_starts_after_a_long_build(spark):
    store = SnapshotStore(ttl_seconds=5.0)
    calls = []

    def build():
        calls.append(1)
        time.sleep(6)
        return spark.range(3)

    store.frame(spark, "t", "long", build)
    store.frame(spark, "t", "long", build)
    assert calls == [1]
    store.clear(spark)


def test_replaced_snapshots_stay_readable_for_the_retention_time(spark):
    store = SnapshotStore(retention_seconds=2.0)
    first = store.frame(spark, "t", "k", lambda: spark.range(3))
    store.frame(spark, "t", "k", lambda: spark.range(4), refresh=True)
    assert first.count() == 3
    path = first.inputFiles()[0].removeprefix("file://")
    time.sleep(2.1)
    store.frame(spark, "t", "other", lambda: spark.range(1))
    assert not os.path.exists(path)
    store.clear(spark)


def test_csv_parts_have_a_bounded_length(spark, scratch, monkeypatch):
    from vitrina.operators import sinks
    monkeypatch.setattr(sinks, "ROWS_PER_PART", 10)
    rows = spark.range(95).coalesce(1)
    back = sinks.export_csv(rows, f"{scratch}/out")
    assert len(back.inputFiles()) == 10 and back.count() == 95
