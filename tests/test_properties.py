"""Properties that tie results of one page together, on real and odd extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrina.operators.measures import money_by
from vitrina.plans import client, employee, inventory, purchase, sales, star
from vitrina.sources.tables import ShopTables

EXTRACTS = ["sf0.001", "odd"]


def total(df, column):
    return round(sum(r[column] for r in df.collect()), 2)


@pytest.mark.parametrize("extract", EXTRACTS)
def test_sales_groupings_add_up_to_the_total(spark, data_dir, extract):
    rows = sales.page(spark, f"{data_dir}/{extract}").rows
    net = sales.kpis(rows).first()["ventas_totales"]
    assert total(sales.by_month(rows), "monto_neto") == pytest.approx(net, abs=0.005)
    assert total(sales.by_payment(rows), "monto_neto") == pytest.approx(net, abs=0.005)


@pytest.mark.parametrize("extract", EXTRACTS)
def test_star_groupings_add_up_to_the_total(spark, data_dir, extract):
    rows = star.page(spark, f"{data_dir}/{extract}").rows
    net = star.kpis(rows).first()["total_ventas"]
    for result in (star.by_month(rows), star.by_brand(rows), star.by_category(rows),
                   star.by_payment(rows), star.payment_month(rows), star.by_weekday(rows),
                   star.by_quarter(rows)):
        assert total(result, "monto_neto") == pytest.approx(net, abs=0.005)


@pytest.mark.parametrize("extract", EXTRACTS)
def test_shares_add_up_to_one(spark, data_dir, extract):
    folder = f"{data_dir}/{extract}"
    results = [sales.by_payment(sales.page(spark, folder).rows),
               star.by_brand(star.page(spark, folder).rows),
               star.by_gender(star.page(spark, folder).rows),
               client.page(spark, folder).result("client_by_level"),
               inventory.status(inventory.page(spark, folder).rows),
               employee.by_state(employee.page(spark, folder).rows)]
    for result in results:
        shares = [r["share"] for r in result.collect()]
        if shares and all(s is not None for s in shares):
            assert sum(shares) == pytest.approx(1.0)


@pytest.mark.parametrize("extract", EXTRACTS)
def test_top_k_is_a_prefix_of_the_full_ranking(spark, data_dir, extract):
    rows = star.page(spark, f"{data_dir}/{extract}").rows
    full = [(r["nombre_producto"], r["monto_neto"]) for r in
            money_by(rows, ["nombre_producto"], "monto_neto")
            .orderBy(F.col("monto_neto").desc(), F.col("nombre_producto")).collect()]
    top = [(r["nombre_producto"], r["monto_neto"]) for r in star.top_products(rows).collect()]
    assert top == full[:10]


@pytest.mark.parametrize("extract", EXTRACTS)
def test_histogram_counts_every_row(spark, data_dir, extract):
    rows = purchase.page(spark, f"{data_dir}/{extract}").rows
    bins = purchase.net_histogram(rows).collect()
    assert sum(r["frecuencia"] for r in bins) == rows.count()
    assert all(1 <= r["bin"] <= 20 and r["lim_inf"] <= r["lim_sup"] for r in bins)


@pytest.mark.parametrize("extract", EXTRACTS)
def test_wide_frame_rows_are_the_product_fan_out(spark, data_dir, extract):
    folder = f"{data_dir}/{extract}"
    tables = ShopTables(spark, folder)
    per_sale = (tables.producto.groupBy("id_venta").agg(F.count(F.lit(1)).alias("n")))
    expected = (tables.venta.filter(F.col("fecha_venta").isNotNull())
                .join(per_sale, "id_venta", "left")
                .agg(F.sum(F.coalesce("n", F.lit(1)))).first()[0])
    assert star.star_detail(spark, folder).count() == expected


@pytest.mark.parametrize("extract", EXTRACTS)
def test_every_client_appears_in_the_client_frame(spark, data_dir, extract):
    folder = f"{data_dir}/{extract}"
    detail = client.client_detail(spark, folder)
    clients = ShopTables(spark, folder).cliente
    assert detail.select("id_cliente").distinct().count() == clients.count()
    kpis = client.page(spark, folder).result("client_kpis").first()
    assert kpis["membresias_activas"] <= kpis["total_clientes"]
