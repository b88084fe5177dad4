"""Sales-analysis page: every dated sale with its products and all dimensions.

Grain: one row per dated sale and product sold (a sale without products keeps
one row with empty product columns), so sale amounts repeat once per product
and those repeats count in every total.  Each sale is matched to at most one
client, employee (and the employee's branch) and payment.

Here a null discount counts as 0, so the net amount is never null.  Missing
labels are filled ('Sin ciudad', 'Sin sucursal', 'Sin marca', 'Sin
categoría'); the branch name is not filled, so sales without a known branch
drop out of the branch table.  The payment type checks card before cash.

Page defaults: whole calendar days from the first to the last sale day and no
list choice, so the page rows equal the frame.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import cents, from_cents, full_name, month_label
from vitrina.operators.filters import Empty, day_range, member
from vitrina.operators.joins import dealt, joined_in_place, left_join, salted_join, tasks_for
from vitrina.operators.measures import (headline, money_by, non_null, options, top_k, with_share,
                                       with_share_in)
from vitrina.operators.sinks import export_csv as write_and_check_csv
from vitrina.plans.common import Page, day_bounds, empty_like
from vitrina.session import shared_folder
from vitrina.sources.snapshot import SNAPSHOTS, SnapshotStore
from vitrina.sources.tables import ShopTables, open_tables, preload, source_key

DETAIL_COLUMNS = [
    "id_venta", "fecha_venta", "monto_total", "impuesto", "descuento_aplicado",
    "precio_momento", "monto_neto", "id_producto", "nombre_producto", "marca", "precio",
    "material", "talla", "temporada", "estado_producto", "nombre_categoria",
    "descripcion_categoria", "id_cliente", "nombre_cliente", "genero", "ci",
    "ciudad_cliente", "pais_cliente", "id_empleado", "nombre_empleado", "nombre_sucursal",
    "ciudad_sucursal", "pais_sucursal", "numero_factura", "nit", "razon_social",
    "tipo_pago", "tipo_promocion", "valor_promocion", "nombre_promocion",
    "nombre_proveedor", "tipo_proveedor", "anio", "mes", "dia", "mes_anio", "trimestre",
    "dia_semana"]

FILTERED_COLUMNS = ["id_venta", "fecha_venta", "monto_neto", "nombre_producto", "marca",
                    "nombre_categoria", "ciudad_cliente", "tipo_pago", "nombre_cliente",
                    "nombre_sucursal", "genero", "mes_anio"]

EXPORT_COLUMNS = ["id_venta", "fecha_venta", "monto_neto", "nombre_producto", "marca",
                  "nombre_cliente", "ciudad_cliente", "tipo_pago"]


def payment_type(qr: str = "id_qr", card: str = "id_tarjeta", cash: str = "id_efectivo"):
    """Payment type checking QR, then card, then cash; else 'SIN_REGISTRO'."""
    return (F.when(F.col(qr).isNotNull(), F.lit("QR"))
            .when(F.col(card).isNotNull(), F.lit("TARJETA"))
            .when(F.col(cash).isNotNull(), F.lit("EFECTIVO"))
            .otherwise(F.lit("SIN_REGISTRO")))


def star_frame(tables: ShopTables, sales: DataFrame | None = None, extra: Sequence[str] = (),
               by_month: bool = False) -> DataFrame:
    """The lazy wide frame of all sales, or of those given, with ``extra`` columns of the sales at its end.

    Lookups (client, employee with branch, payment) run at sale grain; the
    1:N product join comes last, so the fan-out is never shuffled again.  The
    client lookup is salted (the walk-in client holds a large share of sales);
    the sales side is always the preserved (left) side, which also lets
    adaptive execution split a hot employee partition.  Products sold grow
    with the sales, so that join is a sort-merge join, never a broadcast, and
    its tasks grow in number with them: each can sort its wide rows in memory.

    ``by_month`` is for a large frame that is written by month: each task then has rows of one month, so
    they need no further shuffle.
    """
    preload(tables, "venta", "cliente", "empleado", "sucursal", "pago", "producto")
    sales = (tables.venta if sales is None else sales).filter(F.col("fecha_venta").isNotNull()).select(
        "id_venta", "fecha_venta", "monto_total", "impuesto",
        F.coalesce(F.col("descuento_aplicado"), F.lit(0.0)).alias("descuento_aplicado"),
        "precio_momento", F.col("id_cliente").alias("_cliente"),
        F.col("id_empleado").alias("_empleado"), F.col("id_pago").alias("_pago"),
        "numero_factura", "nit", "razon_social", "tipo_promocion", "valor_promocion",
        "nombre_promocion", *extra)
    clients = tables.cliente.select(
        F.col("id_cliente").alias("_cliente"), "id_cliente",
        full_name("nombre", "apellido_paterno", "apellido_materno").alias("nombre_cliente"),
        "genero", "ci", F.col("ciudad").alias("ciudad_cliente"),
        F.col("pais").alias("pais_cliente"))
    branches = tables.sucursal.select(
        "id_sucursal", "nombre_sucursal", F.col("ciudad").alias("ciudad_sucursal"),
        F.col("pais").alias("pais_sucursal"))
    staff = tables.empleado.select(
        "id_empleado",
        full_name("nombre", "apellido_paterno", "apellido_materno").alias("nombre_empleado"),
        "id_sucursal").join(branches, "id_sucursal", "left").drop("id_sucursal")
    payments = tables.pago.select(F.col("id_pago").alias("_pago"), payment_type().alias("tipo_pago"))
    products = tables.producto.select(
        F.col("id_venta").alias("_venta"), "id_producto", "nombre_producto", "marca",
        "precio", "material", "talla", "temporada", F.col("estado").alias("estado_producto"),
        "nombre_categoria", "descripcion_categoria", "nombre_proveedor", "tipo_proveedor")

    if by_month:
        wide = joined_in_place(sales.withColumn("_mes", month_label("fecha_venta")), "_mes", "id_venta", {
            "_cliente": clients, "_pago": payments, "_empleado": staff.withColumn("_empleado", F.col("id_empleado")),
            "id_venta": products.withColumnRenamed("_venta", "id_venta")})
    else:
        known = salted_join(sales, clients, "_cliente", "left")
        looked_up = (left_join(known, payments, "_pago")
                     .join(staff, F.col("_empleado") == F.col("id_empleado"), "left"))
        tasks = tasks_for(tables.producto)
        wide = dealt(looked_up, tasks, "id_venta").join(
            dealt(products, tasks, "_venta").hint("merge"), F.col("id_venta") == F.col("_venta"), "left")
    ts = F.col("fecha_venta")
    return wide.select(
        "id_venta", "fecha_venta", "monto_total", "impuesto", "descuento_aplicado",
        "precio_momento",
        (F.col("monto_total") - F.col("descuento_aplicado")).alias("monto_neto"),
        "id_producto", "nombre_producto",
        F.coalesce(F.col("marca"), F.lit("Sin marca")).alias("marca"),
        "precio", "material", "talla", "temporada", "estado_producto",
        F.coalesce(F.col("nombre_categoria"), F.lit("Sin categoría")).alias("nombre_categoria"),
        "descripcion_categoria", "id_cliente", "nombre_cliente", "genero", "ci",
        F.coalesce(F.col("ciudad_cliente"), F.lit("Sin ciudad")).alias("ciudad_cliente"),
        "pais_cliente", "id_empleado", "nombre_empleado", "nombre_sucursal",
        F.coalesce(F.col("ciudad_sucursal"), F.lit("Sin sucursal")).alias("ciudad_sucursal"),
        "pais_sucursal", "numero_factura", "nit", "razon_social",
        F.coalesce(F.col("tipo_pago"), F.lit("SIN_REGISTRO")).alias("tipo_pago"),
        "tipo_promocion", "valor_promocion", "nombre_promocion", "nombre_proveedor",
        "tipo_proveedor",
        F.year(ts).alias("anio"), F.month(ts).alias("mes"), F.dayofmonth(ts).alias("dia"),
        month_label(ts).alias("mes_anio"), F.quarter(ts).alias("trimestre"),
        F.date_format(ts, "EEEE").alias("dia_semana"), *extra)


def detail_snapshot(spark: SparkSession, folder: str,
                    store: SnapshotStore = SNAPSHOTS) -> DataFrame:
    """The wide frame written once as a table and reused by the page results."""
    return store.frame(spark, "star_detail", source_key(folder),
                       lambda: star_frame(open_tables(spark, folder)),
                       cluster_by="fecha_venta")


def filter_rows(detail: DataFrame, first: dt.date | None, last: dt.date | None = None,
                products: Sequence[str] | None = None, cities: Sequence[str] | None = None,
                brands: Sequence[str] | None = None, categories: Sequence[str] | None = None,
                payment_types: Sequence[str] | None = None) -> DataFrame:
    """Rows on whole days first..last (one date: that day); empty lists remove nothing."""
    if first is None:
        return empty_like(detail)
    rows = day_range(detail, "fecha_venta", first, last)
    for column, chosen in _list_choices(dict(products=products, cities=cities, brands=brands,
                                             categories=categories,
                                             payment_types=payment_types)):
        rows = member(rows, column, chosen, Empty.ALL)
    return rows


def _list_choices(choices: dict) -> list[tuple[str, Sequence[str] | None]]:
    """(column, chosen values) for each list choice of the page."""
    columns = {"products": "nombre_producto", "cities": "ciudad_cliente", "brands": "marca",
               "categories": "nombre_categoria", "payment_types": "tipo_pago"}
    unknown = set(choices) - set(columns)
    if unknown:
        raise TypeError(f"unknown choices: {sorted(unknown)}")
    return [(columns[name], choices.get(name)) for name in columns]


# ---------------------------------------------------------------- results


def kpis(rows: DataFrame) -> DataFrame:
    """Net total, row count, mean net amount and top product."""
    return headline(rows, "monto_neto", "nombre_producto",
                    ("total_ventas", "num_ventas", "venta_promedio", "producto_top"))


def by_timestamp(rows: DataFrame) -> DataFrame:
    """Net sales per exact sale instant."""
    return money_by(rows, ["fecha_venta"], "monto_neto")


def by_month(rows: DataFrame) -> DataFrame:
    """Net sales per 'yyyy-MM' month."""
    return money_by(rows, ["mes_anio"], "monto_neto")


def top_products(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest net sales, ties by name."""
    return top_k(money_by(rows, ["nombre_producto"], "monto_neto"), k, "monto_neto",
                 "nombre_producto")


def by_brand(rows: DataFrame) -> DataFrame:
    """Net sales and share of total per brand (filled label)."""
    return with_share(money_by(rows, ["marca"], "monto_neto"), "monto_neto", money=True)


def by_category(rows: DataFrame) -> DataFrame:
    """Net sales per category (filled label)."""
    return money_by(rows, ["nombre_categoria"], "monto_neto")


def top_clients(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k client names with the largest net purchases (namesakes merge)."""
    return top_k(money_by(rows, ["nombre_cliente"], "monto_neto"), k, "monto_neto",
                 "nombre_cliente")


def by_gender(rows: DataFrame) -> DataFrame:
    """Net sales and share per client gender, over rows with a gender."""
    return with_share(money_by(rows, ["genero"], "monto_neto"), "monto_neto", money=True)


def top_cities(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k client cities with the largest net sales."""
    return top_k(money_by(rows, ["ciudad_cliente"], "monto_neto"), k, "monto_neto",
                 "ciudad_cliente")


def by_branch(rows: DataFrame) -> DataFrame:
    """Net sales per branch of the selling employee, known branches only."""
    return money_by(rows, ["nombre_sucursal"], "monto_neto")


def by_payment(rows: DataFrame) -> DataFrame:
    """Net sales and share of total per payment type."""
    return with_share(money_by(rows, ["tipo_pago"], "monto_neto"), "monto_neto", money=True)


def payment_month(rows: DataFrame) -> DataFrame:
    """Net sales per month and payment type."""
    return money_by(rows, ["mes_anio", "tipo_pago"], "monto_neto")


def by_weekday(rows: DataFrame) -> DataFrame:
    """Net sales, rows and share of total per weekday of the sale."""
    grouped = rows.filter(F.col("dia_semana").isNotNull()).groupBy("dia_semana").agg(
        from_cents(F.coalesce(F.sum(cents("monto_neto")), F.lit(0))).alias("monto_neto"),
        F.count(F.lit(1)).alias("filas"))
    return with_share(grouped, "monto_neto", money=True)


def branch_month(rows: DataFrame) -> DataFrame:
    """Net sales per branch and month, known branches only."""
    return money_by(rows, ["nombre_sucursal", "mes_anio"], "monto_neto")


def branch_share(rows: DataFrame) -> DataFrame:
    """Net sales per month and branch, with the branch's share of the month, known branches only."""
    return with_share_in(money_by(rows, ["mes_anio", "nombre_sucursal"], "monto_neto"), ["mes_anio"], "monto_neto")


def by_quarter(rows: DataFrame) -> DataFrame:
    """Net sales and rows per calendar quarter of the sale."""
    return (non_null(rows, ["anio", "trimestre"]).groupBy("anio", "trimestre")
            .agg(from_cents(F.coalesce(F.sum(cents("monto_neto")), F.lit(0))).alias("monto_neto"),
                 F.count(F.lit(1)).alias("filas")))


def choice_options(detail: DataFrame) -> DataFrame:
    """Products, cities, brands, categories and payment types present."""
    return options(detail, {"producto": "nombre_producto", "ciudad": "ciudad_cliente",
                            "marca": "marca", "categoria": "nombre_categoria",
                            "tipo_pago": "tipo_pago"})


def export(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows (all frame columns) as a CSV folder and read them back checked."""
    return write_and_check_csv(rows.select(*DETAIL_COLUMNS), folder)


RESULTS = {
    "star_kpis": kpis,
    "star_by_timestamp": by_timestamp,
    "star_by_month": by_month,
    "star_top_products": top_products,
    "star_by_brand": by_brand,
    "star_by_category": by_category,
    "star_top_clients": top_clients,
    "star_by_gender": by_gender,
    "star_top_cities": top_cities,
    "star_by_branch": by_branch,
    "star_by_payment": by_payment,
    "star_payment_month": payment_month,
    "star_by_weekday": by_weekday,
    "star_by_quarter": by_quarter,
    "star_branch_month": branch_month,
    "star_branch_share": branch_share,
}


def page(spark: SparkSession, folder: str, first: dt.date | None = None,
         last: dt.date | None = None, store: SnapshotStore = SNAPSHOTS,
         detail: DataFrame | None = None, **choices) -> Page:
    """The sales-analysis page job: snapshot, default (or given) choices, results.

    ``detail`` is a stored frame to use instead of a snapshot, such as the nightly load's.

    The default range runs over whole days from the first to the last sale
    day, which keeps every dated row; the frame holds dated sales only, so
    without a chosen range no bounds need computing.
    """
    detail = detail_snapshot(spark, folder, store) if detail is None else detail
    if first is None and last is None:
        rows = detail
        for column, chosen in _list_choices(choices):
            rows = member(rows, column, chosen, Empty.ALL)
        return Page(rows, dict(RESULTS), {"detail": detail})
    lo, hi = day_bounds(detail, "fecha_venta")
    rows = filter_rows(detail, first or lo, last or hi, **choices)
    return Page(rows, dict(RESULTS), {"first": lo, "last": hi, "detail": detail})


# ------------------------------------------------- jobs by name (spark, folder)


def star_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The wide frame: every dated sale with products and dimensions."""
    return detail_snapshot(spark, folder).select(*DETAIL_COLUMNS)


def star_page(spark: SparkSession, folder: str) -> DataFrame:
    """The wide frame rows kept by the page defaults (all of them)."""
    return page(spark, folder).rows.select(*DETAIL_COLUMNS)


def star_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """An example user choice: year 2024, QR and card payments, unbranded products."""
    detail = detail_snapshot(spark, folder)
    return filter_rows(detail, dt.date(2024, 1, 1), dt.date(2024, 12, 31),
                       brands=["Sin marca"],
                       payment_types=["QR", "TARJETA"]).select(*FILTERED_COLUMNS)


def star_options(spark: SparkSession, folder: str) -> DataFrame:
    """Filter choices of the sales-analysis page."""
    return choice_options(detail_snapshot(spark, folder))


def star_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the sales-analysis page."""
    return kpis(page(spark, folder).rows)


def star_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per exact sale instant on the page."""
    return by_timestamp(page(spark, folder).rows)


def star_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per month on the page."""
    return by_month(page(spark, folder).rows)


def star_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products with the highest net sales on the page."""
    return top_products(page(spark, folder).rows)


def star_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and share per brand on the page."""
    return by_brand(page(spark, folder).rows)


def star_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per category on the page."""
    return by_category(page(spark, folder).rows)


def star_top_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Ten client names with the highest net purchases on the page."""
    return top_clients(page(spark, folder).rows)


def star_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and share per client gender on the page."""
    return by_gender(page(spark, folder).rows)


def star_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Ten client cities with the highest net sales on the page."""
    return top_cities(page(spark, folder).rows)


def star_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per branch on the page."""
    return by_branch(page(spark, folder).rows)


def star_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and share per payment type on the page."""
    return by_payment(page(spark, folder).rows)


def star_payment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per month and payment type on the page."""
    return payment_month(page(spark, folder).rows)


def star_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, rows and share per weekday on the page."""
    return by_weekday(page(spark, folder).rows)


def star_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and rows per year and quarter on the page."""
    return by_quarter(page(spark, folder).rows)


def star_branch_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per branch and month on the page."""
    return branch_month(page(spark, folder).rows)


def star_branch_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each branch in the monthly net sales on the page."""
    return branch_share(page(spark, folder).rows)


def export_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the page rows as a CSV folder (a new one in the shared folder by default)."""
    target = out or f"{shared_folder(spark)}/exports/ventas-{uuid.uuid4().hex}"
    return export(page(spark, folder).rows, target).select(*EXPORT_COLUMNS)


# ------------------------------------------------------ reference SQL (DuckDB)

STAR_PAGE_CTE = """
WITH detail AS (
  SELECT v.id_venta, v.fecha_venta, v.monto_total, v.impuesto,
         coalesce(v.descuento_aplicado, 0) AS descuento_aplicado, v.precio_momento,
         v.monto_total - coalesce(v.descuento_aplicado, 0) AS monto_neto,
         p.id_producto, p.nombre_producto, coalesce(p.marca, 'Sin marca') AS marca,
         p.precio, p.material, p.talla, p.temporada, p.estado AS estado_producto,
         coalesce(p.nombre_categoria, 'Sin categoría') AS nombre_categoria,
         p.descripcion_categoria,
         c.id_cliente,
         c.nombre || ' ' || c.apellido_paterno || ' ' || c.apellido_materno AS nombre_cliente,
         c.genero, c.ci, coalesce(c.ciudad, 'Sin ciudad') AS ciudad_cliente,
         c.pais AS pais_cliente,
         e.id_empleado,
         e.nombre || ' ' || e.apellido_paterno || ' ' || e.apellido_materno AS nombre_empleado,
         s.nombre_sucursal, coalesce(s.ciudad, 'Sin sucursal') AS ciudad_sucursal,
         s.pais AS pais_sucursal,
         v.numero_factura, v.nit, v.razon_social,
         CASE WHEN pg.id_qr IS NOT NULL THEN 'QR'
              WHEN pg.id_tarjeta IS NOT NULL THEN 'TARJETA'
              WHEN pg.id_efectivo IS NOT NULL THEN 'EFECTIVO'
              ELSE 'SIN_REGISTRO' END AS tipo_pago,
         v.tipo_promocion, v.valor_promocion, v.nombre_promocion,
         p.nombre_proveedor, p.tipo_proveedor,
         CAST(year(v.fecha_venta) AS INTEGER) AS anio,
         CAST(month(v.fecha_venta) AS INTEGER) AS mes,
         CAST(day(v.fecha_venta) AS INTEGER) AS dia,
         strftime(v.fecha_venta, '%Y-%m') AS mes_anio,
         CAST(quarter(v.fecha_venta) AS INTEGER) AS trimestre,
         dayname(v.fecha_venta) AS dia_semana
  FROM venta v
  LEFT JOIN producto p ON p.id_venta = v.id_venta
  LEFT JOIN cliente c ON c.id_cliente = v.id_cliente
  LEFT JOIN empleado e ON e.id_empleado = v.id_empleado
  LEFT JOIN sucursal s ON s.id_sucursal = e.id_sucursal
  LEFT JOIN pago pg ON pg.id_pago = v.id_pago
  WHERE v.fecha_venta IS NOT NULL
),
page AS (SELECT * FROM detail)
"""


def _money_sum_sql(column: str) -> str:
    return f"CAST(coalesce(sum(CAST({column} AS DECIMAL(18,2))), 0) AS DOUBLE)"


def _grouped_sql(cte: str, keys: str, measure: str = "monto_neto", where: str | None = None,
                 source: str = "page") -> str:
    cond = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    if where:
        cond += f" AND {where}"
    return (cte + f"SELECT {keys}, {_money_sum_sql(measure)} AS {measure} FROM {source} "
            f"WHERE {cond} GROUP BY {keys}")


def _top_sql(cte: str, key: str, k: int, measure: str = "monto_neto") -> str:
    return (cte + f"SELECT {key}, {_money_sum_sql(measure)} AS {measure} FROM page "
            f"WHERE {key} IS NOT NULL GROUP BY {key} "
            f"ORDER BY sum(CAST({measure} AS DECIMAL(18,2))) DESC, {key} LIMIT {k}")


def _share_sql(cte: str, key: str, measure: str = "monto_neto") -> str:
    return (cte + f", g AS (SELECT {key}, sum(CAST({measure} AS DECIMAL(18,2))) AS d "
            f"FROM page WHERE {key} IS NOT NULL GROUP BY {key}) "
            f"SELECT {key}, CAST(d AS DOUBLE) AS {measure}, CASE WHEN sum(d) OVER () <> 0 "
            f"THEN CAST(d AS DOUBLE) / CAST(sum(d) OVER () AS DOUBLE) END AS share FROM g")


STAR_DETAIL_SQL = STAR_PAGE_CTE + "SELECT * FROM detail"
STAR_PAGE_SQL = STAR_PAGE_CTE + "SELECT * FROM page"
STAR_FILTERED_SQL = STAR_PAGE_CTE + f"""
SELECT {', '.join(FILTERED_COLUMNS)} FROM detail
WHERE fecha_venta >= TIMESTAMP '2024-01-01 00:00:00'
  AND fecha_venta < TIMESTAMP '2025-01-01 00:00:00'
  AND marca IN ('Sin marca') AND tipo_pago IN ('QR', 'TARJETA')
"""
STAR_OPTIONS_SQL = STAR_PAGE_CTE + """
SELECT DISTINCT campo, valor FROM (
  SELECT 'producto' AS campo, nombre_producto AS valor FROM detail
  UNION ALL SELECT 'ciudad', ciudad_cliente FROM detail
  UNION ALL SELECT 'marca', marca FROM detail
  UNION ALL SELECT 'categoria', nombre_categoria FROM detail
  UNION ALL SELECT 'tipo_pago', tipo_pago FROM detail
) WHERE valor IS NOT NULL
"""
STAR_KPIS_SQL = STAR_PAGE_CTE + """
, per_product AS (
  SELECT nombre_producto, sum(CAST(monto_neto AS DECIMAL(18,2))) AS s
  FROM page WHERE nombre_producto IS NOT NULL GROUP BY nombre_producto
)
SELECT CAST(coalesce(sum(CAST(monto_neto AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_ventas,
       count(*) AS num_ventas,
       CAST(sum(CAST(monto_neto AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(monto_neto), 0)
         AS venta_promedio,
       coalesce((SELECT nombre_producto FROM per_product ORDER BY s DESC, nombre_producto
                 LIMIT 1), 'N/A') AS producto_top
FROM page
"""
STAR_BY_TIMESTAMP_SQL = _grouped_sql(STAR_PAGE_CTE, "fecha_venta")
STAR_BY_MONTH_SQL = _grouped_sql(STAR_PAGE_CTE, "mes_anio")
STAR_TOP_PRODUCTS_SQL = _top_sql(STAR_PAGE_CTE, "nombre_producto", 10)
STAR_BY_BRAND_SQL = _share_sql(STAR_PAGE_CTE, "marca")
STAR_BY_CATEGORY_SQL = _grouped_sql(STAR_PAGE_CTE, "nombre_categoria")
STAR_TOP_CLIENTS_SQL = _top_sql(STAR_PAGE_CTE, "nombre_cliente", 10)
STAR_BY_GENDER_SQL = _share_sql(STAR_PAGE_CTE, "genero")
STAR_TOP_CITIES_SQL = _top_sql(STAR_PAGE_CTE, "ciudad_cliente", 10)
STAR_BY_BRANCH_SQL = _grouped_sql(STAR_PAGE_CTE, "nombre_sucursal")
STAR_BY_PAYMENT_SQL = _share_sql(STAR_PAGE_CTE, "tipo_pago")
STAR_PAYMENT_MONTH_SQL = _grouped_sql(STAR_PAGE_CTE, "mes_anio, tipo_pago")
EXPORT_CSV_SQL = STAR_PAGE_CTE + f"SELECT {', '.join(EXPORT_COLUMNS)} FROM page"
STAR_BY_WEEKDAY_SQL = STAR_PAGE_CTE + """
, g AS (SELECT dia_semana, sum(CAST(monto_neto AS DECIMAL(18,2))) AS d, count(*) AS filas
        FROM page WHERE dia_semana IS NOT NULL GROUP BY dia_semana)
SELECT dia_semana, CAST(d AS DOUBLE) AS monto_neto, filas,
       CASE WHEN sum(d) OVER () <> 0
            THEN CAST(d AS DOUBLE) / CAST(sum(d) OVER () AS DOUBLE) END AS share
FROM g
"""
STAR_BY_QUARTER_SQL = STAR_PAGE_CTE + """
SELECT anio, trimestre, CAST(sum(CAST(monto_neto AS DECIMAL(18,2))) AS DOUBLE) AS monto_neto,
       count(*) AS filas
FROM page WHERE anio IS NOT NULL AND trimestre IS NOT NULL GROUP BY anio, trimestre
"""
STAR_BRANCH_MONTH_SQL = _grouped_sql(STAR_PAGE_CTE, "nombre_sucursal, mes_anio")
STAR_BRANCH_SHARE_SQL = STAR_PAGE_CTE + """
, g AS (SELECT mes_anio, nombre_sucursal, sum(CAST(monto_neto AS DECIMAL(18,2))) AS d
        FROM page WHERE nombre_sucursal IS NOT NULL GROUP BY ALL)
SELECT mes_anio, nombre_sucursal, CAST(d AS DOUBLE) AS monto_neto,
       CASE WHEN sum(d) OVER (PARTITION BY mes_anio) <> 0
            THEN CAST(d AS DOUBLE) / CAST(sum(d) OVER (PARTITION BY mes_anio) AS DOUBLE) END AS share
FROM g
"""
