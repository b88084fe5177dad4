"""Page-level rules that reference SQL cannot state, on built rows and real extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from vitrina.plans import catalog, client, employee, inventory, sales


def test_directory_has_one_consistent_row_per_client(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = client.page(spark, folder).rows
    listing = client.directory(client.client_summary(rows))
    assert listing.count() == rows.select("id_cliente").distinct().count()
    again = client.directory(client.client_summary(rows))
    assert sorted(map(tuple, listing.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    # estado_membresia and monto_venta come from one real row of the client
    pairs = rows.select("id_cliente", "estado_membresia", "monto_venta").distinct()
    assert listing.join(pairs, ["id_cliente", "estado_membresia", "monto_venta"],
                        "left_anti").count() == 0


def test_directory_file_is_dated(spark, data_dir, scratch):
    clients = client.page(spark, f"{data_dir}/sf0.001").base()
    path = client.write_directory(clients, scratch, dt.date(2025, 3, 9))
    assert path.endswith("/clientes_tienda_deportiva_20250309.csv")


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_approximate_counts_are_within_five_percent(spark, data_dir, extract):
    folder = f"{data_dir}/{extract}"
    exact = catalog.JOBS["client_kpis"](spark, folder).first()
    approx = catalog.JOBS["client_count_approx"](spark, folder).first()
    assert abs(approx["clientes"] - exact["total_clientes"]) <= 0.05 * exact["total_clientes"]
    assert abs(approx["activos"] - exact["membresias_activas"]) <= 0.05 * exact["membresias_activas"]
    rows = client.page(spark, folder).rows
    exact_cities = {r["ciudad"]: r["n"] for r in rows.groupBy("ciudad").agg(
        F.count_distinct("id_cliente").alias("n")).collect()}
    approx_cities = {r["ciudad"]: r["clientes"] for r in client.by_city_approx(rows).collect()}
    assert set(approx_cities) == set(exact_cities)
    for city, n in exact_cities.items():
        assert approx_cities[city] >= 1 and abs(approx_cities[city] - n) <= max(0.05 * n, 1)


def test_formatted_kpis_match_the_figures(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = sales.page(spark, folder).rows
    figures = sales.kpis(rows).first()
    texts = sales.kpis_formatted(rows).first()
    assert texts["ventas_totales_txt"] == f"{figures['ventas_totales']:,.2f} Bs"
    assert texts["total_ventas_txt"] == str(figures["total_ventas"])
    assert texts["producto_top"] == figures["producto_top"]
    mean = duck(folder).sql(sales.SALES_PAGE_CTE + """
        SELECT round(sum(CAST(monto_neto AS DECIMAL(18,2))) / count(monto_neto), 2) FROM page
    """).fetchall()[0][0]
    assert texts["ticket_promedio_txt"] == f"{mean:,.2f} Bs"


def test_formatted_kpis_of_empty_and_null_pages(spark):
    schema = "nombre_producto string, monto_neto double, subtotal double"
    empty = spark.createDataFrame([], schema)
    row = sales.kpis_formatted(empty).first()
    assert (row["ventas_totales_txt"], row["ticket_promedio_txt"], row["producto_top"]) == \
        ("0.00 Bs", "0.00 Bs", "N/A")
    nulls = spark.createDataFrame([("a", None, 1.0)], schema)
    assert sales.kpis_formatted(nulls).first()["ticket_promedio_txt"] == "nan Bs"
    neg = spark.createDataFrame([("a", -1234.5, 1.0), ("b", -0.005, 1.0)], schema)
    assert sales.kpis_formatted(neg).first()["ventas_totales_txt"] == "-1,234.51 Bs"


def test_timeline_sets_aside_bad_dates(spark):
    rows = spark.createDataFrame(
        [("a", "2025-01-03"), ("b", "03/01/2025"), ("c", None), ("d", "2025-02-30"),
         ("e", "2025-01-31")], "id string, fecha_ingreso string")
    monthly, rejects = inventory.timeline_and_rejects(rows)
    assert [(str(r["mes"]), r["productos"]) for r in monthly.collect()] == [("2025-01-01", 2)]
    assert sorted(r["id"] for r in rejects.collect()) == ["b", "c", "d"]


def test_staff_defaults_drop_unknown_labels(spark):
    # invented staff rows for the test
    rows = spark.createDataFrame(
        [(1, "A", "Central", "Mañana", "Activo"), (2, "B", "Central", "Manana", "Activo"),
         (3, "C", None, "Tarde", "Activo"), (4, "D", "Norte", "Noche", "Activo "),
         (5, "E", "Norte", "Noche", "Retirado")],
        "id_empleado long, empleado string, nombre_sucursal string, nombre_turno string, "
        "nombre_estado string")
    assert sorted(r[0] for r in employee.filter_rows(rows).select("id_empleado").collect()) == [1, 5]
    assert employee.filter_rows(rows, branches=[]).count() == 0


def test_timeline_reports_rejected_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    page = inventory.page(spark, folder)
    reported = page.result("inv_timeline_rejects").first()["sin_fecha_valida"]
    counted = duck(folder).sql(
        "SELECT count(*) FROM inventario WHERE fecha_ingreso IS NULL OR NOT "
        "regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR "
        "try_strptime(fecha_ingreso, '%Y-%m-%d') IS NULL").fetchall()[0][0]
    assert reported == counted
    timeline_total = sum(r["productos"] for r in page.result("inv_timeline").collect())
    assert timeline_total + reported == page.rows.count()


@pytest.mark.parametrize("page_name", ["sales", "star", "client", "purchase", "inventory",
                                       "employee"])
def test_every_page_result_runs_on_odd_rows(spark, data_dir, page_name):
    from vitrina.plans import purchase, star
    module = {"sales": sales, "star": star, "client": client, "purchase": purchase,
              "inventory": inventory, "employee": employee}[page_name]
    page = module.page(spark, f"{data_dir}/odd")
    for name, result in page.results().items():
        assert result.count() >= 0, name


def test_star_page_list_choices(spark, data_dir):
    from vitrina.plans import star
    folder = f"{data_dir}/sf0.001"
    rows = star.page(spark, folder, brands=["Sin marca"], payment_types=["QR"]).rows
    counted = duck(folder).sql(star.STAR_PAGE_CTE + """
        SELECT count(*) FROM page WHERE marca = 'Sin marca' AND tipo_pago = 'QR'
    """).fetchall()[0][0]
    assert rows.count() == counted
    with pytest.raises(TypeError):
        star.page(spark, folder, colours=["Rojo"])


def test_client_results_match_a_direct_count_over_the_rows(spark, data_dir):
    """The per-client summary gives the same figures as counting over the fan-out rows."""
    rows = client.page(spark, f"{data_dir}/odd").rows
    summary = client.client_summary(rows)
    exact = rows.agg(F.count_distinct("id_cliente").alias("c"),
                     F.count(F.lit(1)).alias("n")).first()
    kpis = client.kpis(summary).first()
    assert kpis["total_clientes"] == exact["c"]
    assert summary.agg(F.sum("filas")).first()[0] == exact["n"]


def test_client_results_read_the_summary_snapshot(spark, data_dir):
    page = client.page(spark, f"{data_dir}/sf0.001")
    for name in ("client_kpis", "client_by_city", "client_directory"):
        files = page.result(name).inputFiles()
        assert files and all("/client_summary-" in f for f in files), name


def test_shop_app_serves_one_menu_choice(spark, data_dir):
    from vitrina.plans import app
    folder = f"{data_dir}/sf0.001"
    staff = app.shop_app(spark, folder, ["empleados"]).collect()
    assert {r["pagina"] for r in staff} == {"empleados"}
    assert [r["indicador"] for r in staff] == ["total_empleados", "activos", "duracion_promedio",
                                               "sucursales_con_personal"]
    with pytest.raises(ValueError):
        app.serve(spark, folder, "caja")


def test_command_line_lists_the_jobs(capsys):
    from vitrina.__main__ import main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "star_kpis" in listed and "sales_by_payment" in listed
