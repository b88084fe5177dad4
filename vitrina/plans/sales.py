"""Sales page: sales joined to their invoice lines and payment.

Grain: one row per sale and invoice line, so sale-level amounts (total,
discount, net) repeat once per line and those repeats count in every total
and in the row count ("total_ventas" counts lines, not sales).  A sale
without invoice or without lines keeps one row with empty line columns.

Net amount keeps SQL null rules here: a null discount gives a null net
amount, which sums and means skip but the row count includes.

Page defaults: the date range runs from 00:00:00 of the first sale day to
00:00:00 of the last sale day (later sales of the last day drop, as the page
compares instants), and the month, product and payment-method choices are
"every value present", which drops rows whose product or method is null.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import cents, from_cents, month_label, round_half_up_ratio
from vitrina.operators.filters import Empty, instant_range, member, member_or_null
from vitrina.operators.measures import money_by, options, top_k, with_share
from vitrina.operators.joins import left_join, tasks_for
from vitrina.plans.common import Page, day_bounds, empty_like, instant_bounds
from vitrina.sources.snapshot import SNAPSHOTS, SnapshotStore
from vitrina.sources.tables import ShopTables, open_tables, preload, source_key

DETAIL_COLUMNS = ["id_venta", "fecha_venta", "mes", "monto_total", "descuento_aplicado",
                  "monto_neto", "nombre_producto", "cantidad", "subtotal", "marca",
                  "material", "metodo_pago", "tipo_tarjeta"]


def payment_method(qr: str = "id_qr", cash: str = "id_efectivo", card: str = "id_tarjeta",
                   card_type: str = "tipo_tarjeta"):
    """Sales-page payment label: QR, then cash, then 'Tarjeta - <type>'.

    Cash wins over card on this page; a card payment with no type gets a null
    label.  No payment at all is 'Sin Registro'.
    """
    return (F.when(F.col(qr).isNotNull(), F.lit("QR"))
            .when(F.col(cash).isNotNull(), F.lit("Efectivo"))
            .when(F.col(card).isNotNull(), F.concat(F.lit("Tarjeta - "), F.col(card_type)))
            .otherwise(F.lit("Sin Registro")))


def sales_frame(tables: ShopTables) -> DataFrame:
    """The lazy sales frame (see the module docstring for the grain).

    The 1:1 payment lookup runs at sale grain first; the 1:N invoice-line
    join comes last so the fanned-out rows are never shuffled again.  Invoice
    lines are the largest table, so that join is a sort-merge join, never a
    broadcast, and its tasks grow in number with them.
    """
    preload(tables, "venta", "pago", "detalle_factura")
    sales = tables.venta.select("id_venta", "fecha_venta", "monto_total",
                                "descuento_aplicado", "id_pago", "id_factura")
    payments = tables.pago.select("id_pago", "id_qr", "id_efectivo", "id_tarjeta",
                                  "tipo_tarjeta")
    lines = tables.detalle_factura.select(
        "id_factura", F.col("descripcion_producto").alias("nombre_producto"),
        "cantidad", F.col("monto_total").alias("subtotal"))
    paid = left_join(sales, payments, "id_pago")
    return left_join(paid, lines, "id_factura", merge=True, tasks=tasks_for(lines)).select(
        "id_venta", "fecha_venta",
        month_label("fecha_venta").alias("mes"),
        "monto_total", "descuento_aplicado",
        (F.col("monto_total") - F.col("descuento_aplicado")).alias("monto_neto"),
        "nombre_producto", "cantidad", "subtotal",
        F.lit(None).cast("string").alias("marca"),
        F.lit(None).cast("string").alias("material"),
        payment_method().alias("metodo_pago"),
        F.when(F.col("id_tarjeta").isNotNull(), F.col("tipo_tarjeta")).alias("tipo_tarjeta"))


def detail_snapshot(spark: SparkSession, folder: str, store: SnapshotStore = SNAPSHOTS,
                    refresh: bool = False) -> DataFrame:
    """The sales frame written once as a table and reused by the page results.

    The sales page keeps its snapshot until it is refreshed.
    """
    return store.frame(spark, "sales_detail", source_key(folder),
                       lambda: sales_frame(open_tables(spark, folder)),
                       cluster_by="fecha_venta", ttl_seconds=math.inf, refresh=refresh)


def filter_rows(detail: DataFrame, first: dt.date | None, last: dt.date | None,
                months: Sequence[str] | None = None, products: Sequence[str] | None = None,
                methods: Sequence[str] | None = None,
                card_types: Sequence[str] | None = None) -> DataFrame:
    """Rows for a user's choice.

    ``None`` for months, products or methods means "every value present" (the
    page default, which still drops nulls); an empty list keeps no row.  A
    non-empty card-type list keeps rows of those types and rows with no type.
    """
    if first is None or last is None:
        return empty_like(detail)
    rows = instant_range(detail, "fecha_venta", first, last)
    rows = member(rows, "mes", months, Empty.NONE)
    rows = member(rows, "nombre_producto", products, Empty.NONE)
    rows = member(rows, "metodo_pago", methods, Empty.NONE)
    return member_or_null(rows, "tipo_tarjeta", card_types)


# ---------------------------------------------------------------- results


def _figures(rows: DataFrame) -> DataFrame:
    """One row: line count, net total in cents, count of net amounts, top product.

    Rows are first reduced per product name (partial aggregation, so a
    dominant product never meets one reducer whole); the figures then come
    from that small per-product table, in one pass over the rows.
    """
    per_product = rows.groupBy("nombre_producto").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("monto_neto")).alias("net_c"),
        F.count("monto_neto").alias("net_n"),
        F.coalesce(F.sum(cents("subtotal")), F.lit(0)).alias("sub_c"))
    name = F.col("nombre_producto")
    return per_product.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("net_c"), F.lit(0)).alias("net_c"),
        F.coalesce(F.sum("net_n"), F.lit(0)).alias("net_n"),
        F.min_by(name, F.when(name.isNotNull(), F.struct(-F.col("sub_c"), name))).alias("top"))


def kpis(rows: DataFrame) -> DataFrame:
    """Net total, line count, mean ticket and best-selling product (by line subtotal).

    The mean ticket is 0 on no rows and null when no row has a net amount.
    """
    return _figures(rows).select(
        from_cents("net_c").alias("ventas_totales"),
        F.col("rows").cast("long").alias("total_ventas"),
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise(F.try_divide(from_cents("net_c"), F.col("net_n"))).cast("double")
        .alias("ticket_promedio"),
        F.coalesce(F.col("top"), F.lit("N/A")).alias("producto_top"))


def _money_text(cents_col) -> F.Column:
    amount = (cents_col.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
    return F.concat(F.format_number(amount, 2), F.lit(" Bs"))


def kpis_formatted(rows: DataFrame) -> DataFrame:
    """The headline figures as the texts the page shows ('1,234.50 Bs').

    Amounts are exact decimal sums rounded half up to two decimals.
    """
    mean_cents = round_half_up_ratio(F.col("net_c"), F.col("net_n"), 0)
    return _figures(rows).select(
        _money_text(F.col("net_c")).alias("ventas_totales_txt"),
        F.col("rows").cast("string").alias("total_ventas_txt"),
        F.when(F.col("rows") == 0, F.lit("0.00 Bs"))
        .when(F.col("net_n") == 0, F.lit("nan Bs"))
        .otherwise(_money_text(mean_cents)).alias("ticket_promedio_txt"),
        F.coalesce(F.col("top"), F.lit("N/A")).alias("producto_top"))


def by_month(rows: DataFrame) -> DataFrame:
    """Net sales per calendar month (line repeats count)."""
    return money_by(rows, ["mes"], "monto_neto")


def top_products(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest line subtotal, ties by name."""
    return top_k(money_by(rows, ["nombre_producto"], "subtotal"), k, "subtotal",
                 "nombre_producto")


def by_payment(rows: DataFrame) -> DataFrame:
    """Net sales and share of total per payment method."""
    return with_share(money_by(rows, ["metodo_pago"], "monto_neto"), "monto_neto", money=True)


def by_card(rows: DataFrame) -> DataFrame:
    """Net sales per card type, types compared exactly."""
    return money_by(rows, ["tipo_tarjeta"], "monto_neto")


def product_month(rows: DataFrame) -> DataFrame:
    """Line subtotal per month and product."""
    return money_by(rows, ["mes", "nombre_producto"], "subtotal")


def choice_options(detail: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Filter choices present within the default date range, as (campo, valor)."""
    rows = (instant_range(detail, "fecha_venta", first, last) if first and last
            else empty_like(detail))
    return options(rows, {"mes": "mes", "producto": "nombre_producto",
                          "metodo_pago": "metodo_pago", "tipo_tarjeta": "tipo_tarjeta"})


def kpis_per_sale(venta: DataFrame) -> DataFrame:
    """Headline figures counting each dated sale once (no line fan-out)."""
    dated = venta.filter(F.col("fecha_venta").isNotNull())
    net = F.when(F.col("descuento_aplicado").isNotNull(),
                 cents(F.col("monto_total") - F.col("descuento_aplicado")))
    figures = dated.agg(
        F.count(F.lit(1)).alias("num_ventas"),
        F.coalesce(F.sum(net), F.lit(0)).alias("net_c"),
        F.count(net).alias("net_n"),
        F.coalesce(F.sum(cents("monto_total")), F.lit(0)).alias("gross_c"),
        F.count_distinct("id_cliente").alias("clientes"))
    return figures.select(
        "num_ventas",
        from_cents("net_c").alias("ventas_netas"),
        from_cents("gross_c").alias("ventas_brutas"),
        F.try_divide(from_cents("net_c"), F.col("net_n")).cast("double").alias("ticket_promedio"),
        "clientes")


RESULTS = {
    "sales_kpis": kpis,
    "sales_by_month": by_month,
    "sales_top_products": top_products,
    "sales_by_payment": by_payment,
    "sales_by_card": by_card,
    "sales_product_month": product_month,
}


def page(spark: SparkSession, folder: str, first: dt.date | None = None,
         last: dt.date | None = None, months: Sequence[str] | None = None,
         products: Sequence[str] | None = None, methods: Sequence[str] | None = None,
         card_types: Sequence[str] | None = None,
         store: SnapshotStore = SNAPSHOTS, refresh: bool = False) -> Page:
    """The sales page job: snapshot (rebuilt on ``refresh``), choices, results."""
    detail = detail_snapshot(spark, folder, store, refresh)
    lo, hi = day_bounds(detail, "fecha_venta")
    rows = filter_rows(detail, first or lo, last or hi, months, products, methods, card_types)
    return Page(rows, dict(RESULTS), {"first": lo, "last": hi, "detail": detail})


# ------------------------------------------------- jobs by name (spark, folder)


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The sales frame: every sale with its invoice lines and payment label."""
    return detail_snapshot(spark, folder).select(*DETAIL_COLUMNS)


def sales_page(spark: SparkSession, folder: str) -> DataFrame:
    """The sales frame rows kept by the page defaults."""
    return page(spark, folder).rows.select(*DETAIL_COLUMNS)


def sales_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """An example user choice: first half of 2024, three methods, credit cards."""
    detail = detail_snapshot(spark, folder)
    return filter_rows(detail, dt.date(2024, 1, 1), dt.date(2024, 6, 30),
                       months=[f"2024-{m:02d}" for m in range(1, 7)],
                       methods=["QR", "Efectivo", "Tarjeta - Credito"],
                       card_types=["Credito"]).select(*DETAIL_COLUMNS)


def sales_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest sale instant (bounds of the date picker)."""
    return instant_bounds(open_tables(spark, folder).venta, "fecha_venta")


def sales_options(spark: SparkSession, folder: str) -> DataFrame:
    """Months, products, methods and card types offered after the default date range."""
    detail = detail_snapshot(spark, folder)
    lo, hi = day_bounds(detail, "fecha_venta")
    return choice_options(detail, lo, hi)


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Net total, line count, mean ticket and best-selling product of the page."""
    return kpis(page(spark, folder).rows)


def sales_kpis_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The page KPIs as display texts."""
    return kpis_formatted(page(spark, folder).rows)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per month on the sales page."""
    return by_month(page(spark, folder).rows)


def sales_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling products on the sales page."""
    return top_products(page(spark, folder).rows)


def sales_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and share per payment method on the sales page."""
    return by_payment(page(spark, folder).rows)


def sales_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per card type on the sales page."""
    return by_card(page(spark, folder).rows)


def sales_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Line subtotal per product and month on the sales page."""
    return product_month(page(spark, folder).rows)


def sales_kpis_per_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures counting each dated sale once."""
    return kpis_per_sale(open_tables(spark, folder).venta)


# ------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of the same results over the base tables, used by the
# tests to check the Spark jobs.  Money sums go through DECIMAL(18,2) so both
# sides add exact two-decimal values.

SALES_PAGE_CTE = """
WITH detail AS (
  SELECT v.id_venta, v.fecha_venta, strftime(v.fecha_venta, '%Y-%m') AS mes,
         v.monto_total, v.descuento_aplicado,
         v.monto_total - v.descuento_aplicado AS monto_neto,
         d.descripcion_producto AS nombre_producto, d.cantidad, d.monto_total AS subtotal,
         CAST(NULL AS VARCHAR) AS marca, CAST(NULL AS VARCHAR) AS material,
         CASE WHEN p.id_qr IS NOT NULL THEN 'QR'
              WHEN p.id_efectivo IS NOT NULL THEN 'Efectivo'
              WHEN p.id_tarjeta IS NOT NULL THEN 'Tarjeta - ' || p.tipo_tarjeta
              ELSE 'Sin Registro' END AS metodo_pago,
         CASE WHEN p.id_tarjeta IS NOT NULL THEN p.tipo_tarjeta END AS tipo_tarjeta
  FROM venta v
  LEFT JOIN pago p ON p.id_pago = v.id_pago
  LEFT JOIN detalle_factura d ON d.id_factura = v.id_factura
),
bounds AS (
  SELECT CAST(CAST(min(fecha_venta) AS DATE) AS TIMESTAMP) AS t0,
         CAST(CAST(max(fecha_venta) AS DATE) AS TIMESTAMP) AS t1
  FROM venta
),
page AS (
  SELECT detail.* FROM detail, bounds
  WHERE fecha_venta >= t0 AND fecha_venta <= t1
    AND nombre_producto IS NOT NULL AND metodo_pago IS NOT NULL
)
"""

SALES_DETAIL_SQL = SALES_PAGE_CTE + "SELECT * FROM detail"

SALES_PAGE_SQL = SALES_PAGE_CTE + "SELECT * FROM page"

SALES_FILTERED_SQL = SALES_PAGE_CTE + """
SELECT * FROM detail
WHERE fecha_venta >= TIMESTAMP '2024-01-01 00:00:00'
  AND fecha_venta <= TIMESTAMP '2024-06-30 00:00:00'
  AND mes IN ('2024-01', '2024-02', '2024-03', '2024-04', '2024-05', '2024-06')
  AND nombre_producto IS NOT NULL
  AND metodo_pago IN ('QR', 'Efectivo', 'Tarjeta - Credito')
  AND (tipo_tarjeta IN ('Credito') OR tipo_tarjeta IS NULL)
"""

SALES_BOUNDS_SQL = """
SELECT min(fecha_venta) AS fecha_min, max(fecha_venta) AS fecha_max FROM venta
"""

SALES_OPTIONS_SQL = SALES_PAGE_CTE + """
, ranged AS (SELECT detail.* FROM detail, bounds WHERE fecha_venta >= t0 AND fecha_venta <= t1)
SELECT DISTINCT campo, valor FROM (
  SELECT 'mes' AS campo, mes AS valor FROM ranged
  UNION ALL SELECT 'producto', nombre_producto FROM ranged
  UNION ALL SELECT 'metodo_pago', metodo_pago FROM ranged
  UNION ALL SELECT 'tipo_tarjeta', tipo_tarjeta FROM ranged
) WHERE valor IS NOT NULL
"""

SALES_KPIS_SQL = SALES_PAGE_CTE + """
, per_product AS (
  SELECT nombre_producto, sum(CAST(subtotal AS DECIMAL(18,2))) AS sub
  FROM page GROUP BY nombre_producto
)
SELECT CAST(coalesce(sum(CAST(monto_neto AS DECIMAL(18,2))), 0) AS DOUBLE) AS ventas_totales,
       count(*) AS total_ventas,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(sum(CAST(monto_neto AS DECIMAL(18,2))) AS DOUBLE) / count(monto_neto)
       END AS ticket_promedio,
       coalesce((SELECT nombre_producto FROM per_product WHERE nombre_producto IS NOT NULL
                 ORDER BY sub DESC, nombre_producto LIMIT 1), 'N/A') AS producto_top
FROM page
"""

SALES_BY_MONTH_SQL = SALES_PAGE_CTE + """
SELECT mes, CAST(coalesce(sum(CAST(monto_neto AS DECIMAL(18,2))), 0) AS DOUBLE) AS monto_neto
FROM page WHERE mes IS NOT NULL GROUP BY mes
"""

SALES_TOP_PRODUCTS_SQL = SALES_PAGE_CTE + """
SELECT nombre_producto, CAST(coalesce(sum(CAST(subtotal AS DECIMAL(18,2))), 0) AS DOUBLE) AS subtotal
FROM page WHERE nombre_producto IS NOT NULL GROUP BY nombre_producto
ORDER BY sum(CAST(subtotal AS DECIMAL(18,2))) DESC NULLS LAST, nombre_producto LIMIT 10
"""

SALES_BY_PAYMENT_SQL = SALES_PAGE_CTE + """
, g AS (
  SELECT metodo_pago, coalesce(sum(CAST(monto_neto AS DECIMAL(18,2))), 0) AS d
  FROM page WHERE metodo_pago IS NOT NULL GROUP BY metodo_pago
)
SELECT metodo_pago, CAST(d AS DOUBLE) AS monto_neto,
       CASE WHEN sum(d) OVER () <> 0
            THEN CAST(d AS DOUBLE) / CAST(sum(d) OVER () AS DOUBLE) END AS share
FROM g
"""

SALES_BY_CARD_SQL = SALES_PAGE_CTE + """
SELECT tipo_tarjeta, CAST(coalesce(sum(CAST(monto_neto AS DECIMAL(18,2))), 0) AS DOUBLE) AS monto_neto
FROM page WHERE tipo_tarjeta IS NOT NULL GROUP BY tipo_tarjeta
"""

SALES_PRODUCT_MONTH_SQL = SALES_PAGE_CTE + """
SELECT mes, nombre_producto,
       CAST(coalesce(sum(CAST(subtotal AS DECIMAL(18,2))), 0) AS DOUBLE) AS subtotal
FROM page WHERE mes IS NOT NULL AND nombre_producto IS NOT NULL GROUP BY mes, nombre_producto
"""

SALES_KPIS_PER_SALE_SQL = """
SELECT count(*) AS num_ventas,
       CAST(coalesce(sum(CAST(monto_total - descuento_aplicado AS DECIMAL(18,2)))
                     FILTER (WHERE descuento_aplicado IS NOT NULL), 0) AS DOUBLE) AS ventas_netas,
       CAST(coalesce(sum(CAST(monto_total AS DECIMAL(18,2))), 0) AS DOUBLE) AS ventas_brutas,
       CAST(sum(CAST(monto_total - descuento_aplicado AS DECIMAL(18,2)))
            FILTER (WHERE descuento_aplicado IS NOT NULL) AS DOUBLE)
         / nullif(count(descuento_aplicado), 0) AS ticket_promedio,
       count(DISTINCT id_cliente) AS clientes
FROM venta WHERE fecha_venta IS NOT NULL
"""
