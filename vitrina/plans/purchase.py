"""Purchases page of the older system: purchases with catalogue, factory,
stocking branches, client and payment type.

Grain: one row per purchase and each branch listed as stocking its article,
so a purchase counts once per stocking branch in every total.  A purchase
whose article is unknown, or lists no branch, keeps one row with empty branch
columns; a listed branch missing from the branch table keeps its row too.
A null discount counts as 0.  The payment type checks QR, card, cash, then
transfer.

Page defaults: whole calendar days from the first to the last purchase day
(which drops exactly the purchases without a date) and no list choice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import full_name, month_label
from vitrina.operators.filters import Empty, day_range, member
from vitrina.operators.joins import salted_join, tasks_for
from vitrina.operators.measures import (approx_percentiles, headline, histogram, money_by,
                                        options, top_k)
from vitrina.operators.sinks import export_csv as write_and_check_csv
from vitrina.plans.common import Page, day_bounds, empty_like
from vitrina.session import shared_folder
from vitrina.sources.snapshot import SNAPSHOTS, SnapshotStore
from vitrina.sources.tables import ShopTables, open_tables, preload, source_key

DETAIL_COLUMNS = ["id_compra", "fecha_compra", "monto", "descuento", "monto_neto",
                  "id_producto", "codigo_producto", "descripcion", "color", "pais_fabrica",
                  "nombre_fabrica", "id_sucursal", "numero_sucursal", "ciudad_sucursal",
                  "id_cliente", "nombre_cliente", "ci", "ciudad_cliente", "tipo_pago",
                  "anio", "mes", "dia", "mes_anio"]

PURCHASES_PER_TASK = 50_000

# Percentiles shown beside the histogram.
PERCENTILES = [1, 5, 10, 25, 50, 75, 90, 95, 99]


def payment_type():
    """QR, then card, then cash, then transfer; 'SIN_REGISTRO' when none is set."""
    return (F.when(F.col("id_pago_qr").isNotNull(), F.lit("QR"))
            .when(F.col("id_pago_tarjeta").isNotNull(), F.lit("TARJETA"))
            .when(F.col("id_pago_efectivo").isNotNull(), F.lit("EFECTIVO"))
            .when(F.col("id_pago_transferencia").isNotNull(), F.lit("TRANSFERENCIA"))
            .otherwise(F.lit("SIN_REGISTRO")))


def purchase_frame(tables: ShopTables) -> DataFrame:
    """The lazy purchase frame.

    Client and article lookups run at purchase grain (both
    salted, as the walk-in client and some articles hold a large share of purchases); the
    branch list is exploded last and the (small) branch table looked up
    after it.
    """
    preload(tables, "compra", "cliente", "articulo", "sucursal")
    purchases = tables.compra.select(
        "id_compra", "fecha_compra", "monto",
        F.coalesce(F.col("descuento"), F.lit(0.0)).alias("descuento"),
        F.col("id_producto").alias("_articulo"), F.col("id_cliente").alias("_cliente"),
        payment_type().alias("tipo_pago"))
    clients = tables.cliente.select(
        F.col("id_cliente").alias("_cliente"), "id_cliente",
        full_name("nombre", "apellido_paterno", "apellido_materno").alias("nombre_cliente"),
        "ci", F.col("ciudad").alias("ciudad_cliente"))
    articles = tables.articulo.select(F.col("id_producto").alias("_articulo"), "id_producto", "codigo_producto", "descripcion", "color",
                                      "pais_fabrica", "nombre_fabrica", "sucursales")
    branches = tables.sucursal.select("id_sucursal", "numero_sucursal",
                                      F.col("ciudad").alias("ciudad_sucursal"))
    known = salted_join(purchases, clients, "_cliente", "left")
    # each purchase becomes a row for every branch, so a task gets fewer of them
    tasks = tasks_for(purchases, rows_per_task=PURCHASES_PER_TASK)
    wide = (salted_join(known, articles, "_articulo", "left", PURCHASES_PER_TASK, counted=purchases, tasks=tasks)
            .select("*", F.explode_outer("sucursales").alias("_sucursal")))
    stocked = wide.join(branches, F.col("_sucursal") == F.col("id_sucursal"), "left")
    ts = F.col("fecha_compra")
    return stocked.select(
        "id_compra", "fecha_compra", "monto", "descuento",
        (F.col("monto") - F.col("descuento")).alias("monto_neto"),
        "id_producto", "codigo_producto", "descripcion", "color",
        F.coalesce(F.col("pais_fabrica"), F.lit("Sin país")).alias("pais_fabrica"),
        "nombre_fabrica", "id_sucursal", "numero_sucursal",
        F.coalesce(F.col("ciudad_sucursal"), F.lit("Sin sucursal")).alias("ciudad_sucursal"),
        "id_cliente", "nombre_cliente", "ci",
        F.coalesce(F.col("ciudad_cliente"), F.lit("Sin ciudad")).alias("ciudad_cliente"),
        "tipo_pago",
        F.year(ts).alias("anio"), F.month(ts).alias("mes"), F.dayofmonth(ts).alias("dia"),
        month_label(ts).alias("mes_anio"))


def detail_snapshot(spark: SparkSession, folder: str,
                    store: SnapshotStore = SNAPSHOTS) -> DataFrame:
    """The purchase frame written once as a table and reused by the page results."""
    return store.frame(spark, "purchase_detail", source_key(folder),
                       lambda: purchase_frame(open_tables(spark, folder)),
                       cluster_by="fecha_compra")


def filter_rows(detail: DataFrame, first: dt.date | None, last: dt.date | None = None,
                products: Sequence[str] | None = None, cities: Sequence[str] | None = None,
                colors: Sequence[str] | None = None) -> DataFrame:
    """Rows on whole days first..last; for each non-empty list, rows in that list."""
    if first is None:
        return empty_like(detail)
    rows = day_range(detail, "fecha_compra", first, last)
    for column, chosen in (("descripcion", products), ("ciudad_cliente", cities),
                           ("color", colors)):
        rows = member(rows, column, chosen, Empty.ALL)
    return rows


# ---------------------------------------------------------------- results


def kpis(rows: DataFrame) -> DataFrame:
    """Net total, row count, mean net amount and top product description."""
    return headline(rows, "monto_neto", "descripcion",
                    ("total_ventas", "num_compras", "venta_promedio", "producto_top"))


def by_timestamp(rows: DataFrame) -> DataFrame:
    """Net purchase amount per exact purchase instant."""
    return money_by(rows, ["fecha_compra"], "monto_neto")


def net_histogram(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Net purchase amounts in equal-width bins."""
    return histogram(rows, "monto_neto", bins)


def top_products(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k descriptions with the largest net amount, ties by text."""
    return top_k(money_by(rows, ["descripcion"], "monto_neto"), k, "monto_neto", "descripcion")


def net_quantiles(rows: DataFrame) -> DataFrame:
    """Approximate percentiles of the net purchase amount."""
    return approx_percentiles(rows, "monto_neto", PERCENTILES)


def choice_options(detail: DataFrame) -> DataFrame:
    """Products, client cities and colours present; a null product or colour is a choice."""
    return options(detail, {"producto": "descripcion", "ciudad": "ciudad_cliente",
                            "color": "color"},
                   keep_null={"producto": True, "ciudad": False, "color": True})


RESULTS = {
    "purchase_kpis": kpis,
    "purchase_by_timestamp": by_timestamp,
    "purchase_histogram": net_histogram,
    "purchase_top_products": top_products,
    "purchase_net_quantiles": net_quantiles,
}


def page(spark: SparkSession, folder: str, first: dt.date | None = None,
         last: dt.date | None = None, store: SnapshotStore = SNAPSHOTS, **choices) -> Page:
    """The purchases page job: snapshot, default (or given) choices, results.

    The default range runs over whole days from the first to the last
    purchase day, which keeps exactly the dated rows, so without a chosen
    range no bounds need computing.
    """
    unknown = set(choices) - {"products", "cities", "colors"}
    if unknown:
        raise TypeError(f"unknown choices: {sorted(unknown)}")
    detail = detail_snapshot(spark, folder, store)
    if first is None and last is None:
        rows = detail.filter(F.col("fecha_compra").isNotNull())
        for column, chosen in (("descripcion", choices.get("products")),
                               ("ciudad_cliente", choices.get("cities")),
                               ("color", choices.get("colors"))):
            rows = member(rows, column, chosen, Empty.ALL)
        return Page(rows, dict(RESULTS), {"detail": detail})
    lo, hi = day_bounds(detail, "fecha_compra")
    rows = filter_rows(detail, first or lo, last or hi, **choices)
    return Page(rows, dict(RESULTS), {"first": lo, "last": hi, "detail": detail})


def export(rows: DataFrame, out: str) -> DataFrame:
    """Write the (filtered) rows as a CSV folder and read them back checked."""
    return write_and_check_csv(rows.select(*DETAIL_COLUMNS), out)


# ------------------------------------------------- jobs by name (spark, folder)


def purchase_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase frame: each purchase per stocking branch."""
    return detail_snapshot(spark, folder).select(*DETAIL_COLUMNS)


def purchase_page(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase frame rows kept by the page defaults."""
    return page(spark, folder).rows.select(*DETAIL_COLUMNS)


def purchase_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """An example user choice: first half of 2024, three colours."""
    return filter_rows(detail_snapshot(spark, folder), dt.date(2024, 1, 1),
                       dt.date(2024, 6, 30),
                       colors=["Blanco", "Negro", "Rojo"]).select(*DETAIL_COLUMNS)


def purchase_options(spark: SparkSession, folder: str) -> DataFrame:
    """Products, client cities and colours present in the frame."""
    return choice_options(detail_snapshot(spark, folder))


def purchase_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the purchases page."""
    return kpis(page(spark, folder).rows)


def purchase_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Net purchase amount per instant on the page."""
    return by_timestamp(page(spark, folder).rows)


def purchase_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Net purchase amounts of the page in 20 bins."""
    return net_histogram(page(spark, folder).rows)


def purchase_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten descriptions with the highest net amount on the page."""
    return top_products(page(spark, folder).rows)


def purchase_net_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of net amount on the page."""
    return net_quantiles(page(spark, folder).rows)


def purchase_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the page rows as a CSV folder (a new one in the shared folder by default)."""
    target = out or f"{shared_folder(spark)}/exports/compras-{uuid.uuid4().hex}"
    return export(page(spark, folder).rows, target)


# ------------------------------------------------------ reference SQL (DuckDB)

PURCHASE_PAGE_CTE = """
WITH base AS (
  SELECT c.id_compra, c.fecha_compra, c.monto, coalesce(c.descuento, 0.0) AS descuento,
         c.monto - coalesce(c.descuento, 0.0) AS monto_neto,
         a.id_producto, a.codigo_producto, a.descripcion, a.color,
         coalesce(a.pais_fabrica, 'Sin país') AS pais_fabrica, a.nombre_fabrica,
         a.sucursales,
         cl.id_cliente,
         cl.nombre || ' ' || cl.apellido_paterno || ' ' || cl.apellido_materno AS nombre_cliente,
         cl.ci, coalesce(cl.ciudad, 'Sin ciudad') AS ciudad_cliente,
         CASE WHEN c.id_pago_qr IS NOT NULL THEN 'QR'
              WHEN c.id_pago_tarjeta IS NOT NULL THEN 'TARJETA'
              WHEN c.id_pago_efectivo IS NOT NULL THEN 'EFECTIVO'
              WHEN c.id_pago_transferencia IS NOT NULL THEN 'TRANSFERENCIA'
              ELSE 'SIN_REGISTRO' END AS tipo_pago
  FROM compra c
  LEFT JOIN articulo a ON a.id_producto = c.id_producto
  LEFT JOIN cliente cl ON cl.id_cliente = c.id_cliente
),
expanded AS (
  SELECT base.*, u.branch
  FROM base, LATERAL (
    SELECT unnest(CASE WHEN base.sucursales IS NULL OR len(base.sucursales) = 0
                       THEN [NULL::BIGINT] ELSE base.sucursales END) AS branch) u
),
detail AS (
  SELECT e.id_compra, e.fecha_compra, e.monto, e.descuento, e.monto_neto,
         e.id_producto, e.codigo_producto, e.descripcion, e.color, e.pais_fabrica,
         e.nombre_fabrica, s.id_sucursal, s.numero_sucursal,
         coalesce(s.ciudad, 'Sin sucursal') AS ciudad_sucursal,
         e.id_cliente, e.nombre_cliente, e.ci, e.ciudad_cliente, e.tipo_pago,
         CAST(year(e.fecha_compra) AS INTEGER) AS anio,
         CAST(month(e.fecha_compra) AS INTEGER) AS mes,
         CAST(day(e.fecha_compra) AS INTEGER) AS dia,
         strftime(e.fecha_compra, '%Y-%m') AS mes_anio
  FROM expanded e LEFT JOIN sucursal s ON s.id_sucursal = e.branch
),
page AS (SELECT * FROM detail WHERE fecha_compra IS NOT NULL)
"""

PURCHASE_DETAIL_SQL = PURCHASE_PAGE_CTE + "SELECT * FROM detail"
PURCHASE_PAGE_SQL = PURCHASE_PAGE_CTE + "SELECT * FROM page"
PURCHASE_FILTERED_SQL = PURCHASE_PAGE_CTE + """
SELECT * FROM detail
WHERE fecha_compra >= TIMESTAMP '2024-01-01 00:00:00'
  AND fecha_compra < TIMESTAMP '2024-07-01 00:00:00'
  AND color IN ('Blanco', 'Negro', 'Rojo')
"""
PURCHASE_OPTIONS_SQL = PURCHASE_PAGE_CTE + """
SELECT DISTINCT campo, valor FROM (
  SELECT 'producto' AS campo, descripcion AS valor FROM detail
  UNION ALL SELECT 'ciudad', ciudad_cliente FROM detail
  UNION ALL SELECT 'color', color FROM detail
)
"""
PURCHASE_KPIS_SQL = PURCHASE_PAGE_CTE + """
, per_product AS (
  SELECT descripcion, sum(CAST(monto_neto AS DECIMAL(18,2))) AS s
  FROM page WHERE descripcion IS NOT NULL GROUP BY descripcion
)
SELECT CAST(coalesce(sum(CAST(monto_neto AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_ventas,
       count(*) AS num_compras,
       CAST(sum(CAST(monto_neto AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(monto_neto), 0)
         AS venta_promedio,
       coalesce((SELECT descripcion FROM per_product ORDER BY s DESC, descripcion LIMIT 1),
                'N/A') AS producto_top
FROM page
"""
PURCHASE_BY_TIMESTAMP_SQL = PURCHASE_PAGE_CTE + """
SELECT fecha_compra, CAST(sum(CAST(monto_neto AS DECIMAL(18,2))) AS DOUBLE) AS monto_neto
FROM page GROUP BY fecha_compra
"""
PURCHASE_HISTOGRAM_SQL = PURCHASE_PAGE_CTE + """
, b AS (SELECT min(monto_neto) AS lo, max(monto_neto) AS hi FROM page),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor((monto_neto - lo) / ((hi - lo) / 20.0)) AS INTEGER) + 1, 20)
         END AS bin, lo, hi
  FROM page, b WHERE monto_neto IS NOT NULL
)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 20.0) AS lim_inf,
       lo + bin * ((hi - lo) / 20.0) AS lim_sup, count(*) AS frecuencia
FROM binned GROUP BY bin, lo, hi
"""
PURCHASE_TOP_PRODUCTS_SQL = PURCHASE_PAGE_CTE + """
SELECT descripcion, CAST(sum(CAST(monto_neto AS DECIMAL(18,2))) AS DOUBLE) AS monto_neto
FROM page WHERE descripcion IS NOT NULL GROUP BY descripcion
ORDER BY sum(CAST(monto_neto AS DECIMAL(18,2))) DESC, descripcion LIMIT 10
"""
PURCHASE_EXPORT_SQL = PURCHASE_PAGE_SQL
