"""Inventory page: the stock snapshot with brand, category and state choices.

The page reads the inventory snapshot once (written as a table and reused by
every result) and keeps the rows whose brand, category and state are in the
user's lists; an empty list means every value, so by default every row stays,
nulls included.

Entry dates arrive as text.  Rows whose entry date is not a valid
'yyyy-MM-dd' date are set aside from the timeline and counted, instead of
failing the page.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import cents, from_cents, iso_date, money_mean, month_label
from vitrina.operators.filters import Empty, member, regex_search
from vitrina.operators.measures import (count_by, min_max_scaled, non_null, options,
                                        ranked_top, top_k, with_position, with_share)
from vitrina.plans.common import Page
from vitrina.sources.snapshot import SNAPSHOTS, SnapshotStore
from vitrina.sources.tables import open_tables, source_key

COLUMNS = ["id", "nombre", "marca", "categoria", "precio", "stock_actual", "stock_minimo",
           "stock_maximo", "estado", "proveedor", "fecha_ingreso", "ultima_venta"]

SEARCH_COLUMNS = ["posicion", "id", "nombre", "marca", "categoria", "precio", "stock_actual",
                  "stock_minimo", "stock_maximo", "estado", "proveedor"]

# Columns the search table may be sorted by.
SORTABLE = ("id", "nombre", "precio", "stock_actual", "marca")


def snapshot(spark: SparkSession, folder: str, store: SnapshotStore = SNAPSHOTS,
             refresh: bool = False) -> DataFrame:
    """The inventory snapshot, read once (schema-checked) and kept until refreshed."""
    return store.frame(spark, "inventory", source_key(folder),
                       lambda: open_tables(spark, folder).inventario,
                       ttl_seconds=math.inf, refresh=refresh)


def filter_rows(stock: DataFrame, brands: Sequence[str] | None = None,
                categories: Sequence[str] | None = None,
                states: Sequence[str] | None = None) -> DataFrame:
    """Rows whose brand, category and state are in their lists (empty: all)."""
    rows = member(stock, "marca", brands, Empty.ALL)
    rows = member(rows, "categoria", categories, Empty.ALL)
    return member(rows, "estado", states, Empty.ALL)


# ---------------------------------------------------------------- results


def _value() -> Column:
    """Stock value in cents (price times current stock); null when either is null."""
    return cents("precio") * F.col("stock_actual")


def kpis(rows: DataFrame) -> DataFrame:
    """Products, available, stock, below minimum, prices, stock value, suppliers, brands."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_productos"),
        F.count_if(F.col("estado") == "Disponible").alias("disponibles"),
        F.coalesce(F.sum("stock_actual"), F.lit(0)).cast("long").alias("stock_total"),
        F.count_if(F.col("stock_actual") < F.col("stock_minimo")).alias("bajo_minimo"),
        money_mean("precio").alias("precio_promedio"),
        F.min("precio").alias("precio_minimo"),
        from_cents(F.coalesce(F.sum(_value()), F.lit(0))).alias("valor_inventario"),
        F.count_distinct("proveedor").alias("proveedores"),
        F.count_distinct("marca").alias("marcas"))


def low_stock(rows: DataFrame) -> DataFrame:
    """Products below their minimum stock, with the missing units."""
    return (rows.filter(F.col("stock_actual") < F.col("stock_minimo"))
            .select("id", "nombre", "marca", "stock_actual", "stock_minimo",
                    (F.col("stock_minimo") - F.col("stock_actual")).alias("faltante")))


def stock_by_brand(rows: DataFrame) -> DataFrame:
    """Current, minimum and maximum stock per brand."""
    return non_null(rows, ["marca"]).groupBy("marca").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("stock_actual", "stock_minimo", "stock_maximo")])


def status(rows: DataFrame) -> DataFrame:
    """Products and share per stock state."""
    return with_share(count_by(rows, ["estado"], "productos"), "productos")


def price_by_category(rows: DataFrame) -> DataFrame:
    """Minimum, mean and maximum price per category."""
    return non_null(rows, ["categoria"]).groupBy("categoria").agg(
        F.min("precio").alias("precio_min"), money_mean("precio").alias("precio_promedio"),
        F.max("precio").alias("precio_max"))


def by_provider(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k suppliers with the most products."""
    return top_k(count_by(rows, ["proveedor"], "productos"), k, "productos", "proveedor")


def timeline_and_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products entering stock per month, and the rows whose entry date is unusable."""
    dated = rows.withColumn("_ingreso", iso_date("fecha_ingreso"))
    rejects = dated.filter(F.col("_ingreso").isNull()).drop("_ingreso")
    timeline = (dated.filter(F.col("_ingreso").isNotNull())
                .groupBy(F.trunc("_ingreso", "month").alias("mes"))
                .agg(F.count(F.lit(1)).alias("productos")))
    return timeline, rejects


def timeline(rows: DataFrame) -> DataFrame:
    """Products entering stock per month (valid entry dates only)."""
    return timeline_and_rejects(rows)[0]


def timeline_rejects(rows: DataFrame) -> DataFrame:
    """One row: how many products were left out of the timeline for their entry date."""
    return timeline_and_rejects(rows)[1].agg(F.count(F.lit(1)).alias("sin_fecha_valida"))


def search(rows: DataFrame, term: str | None = "", sort_by: str = "id",
           descending: bool = False) -> DataFrame:
    """Rows matching the term in id, name or brand, with their place in the chosen order."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}, not {sort_by!r}")
    found = regex_search(rows, ["id", "nombre", "marca"], term)
    key = F.col(sort_by)
    order = [key.desc_nulls_last() if descending else key.asc_nulls_last(), F.col("id").asc()]
    return with_position(found, order).select(*SEARCH_COLUMNS)


def scaled(rows: DataFrame) -> DataFrame:
    """Price and current stock scaled to 0..1."""
    out = min_max_scaled(rows, {"precio": "precio_escala", "stock_actual": "stock_escala"})
    return out.select("id", "precio", "precio_escala", "stock_actual", "stock_escala")


def top_stock(rows: DataFrame) -> DataFrame:
    """Three brands with the most current stock, ranked."""
    return ranked_top(stock_by_brand(rows).select("marca", "stock_actual"), 3,
                      "stock_actual", "marca")


def top_value(rows: DataFrame) -> DataFrame:
    """Three brands with the highest stock value, ranked."""
    per_brand = non_null(rows, ["marca"]).groupBy("marca").agg(
        from_cents(F.coalesce(F.sum(_value()), F.lit(0))).alias("valor"))
    return ranked_top(per_brand, 3, "valor", "marca")


def top_count(rows: DataFrame) -> DataFrame:
    """Three brands with the most products, ranked."""
    return ranked_top(count_by(rows, ["marca"], "productos"), 3, "productos", "marca")


def choice_options(stock: DataFrame) -> DataFrame:
    """Brands, categories and states present in the snapshot."""
    return options(stock, {"marca": "marca", "categoria": "categoria", "estado": "estado"})


def movements(rows: DataFrame, lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Units entering and leaving stock per month, as a paired series.

    Entering: current units of the products whose entry date falls in the
    month.  Leaving: units on the invoice lines of the sales dated in the
    month.  Months present on either side appear; the other side is 0.
    """
    entering = (rows.withColumn("_ingreso", iso_date("fecha_ingreso"))
                .filter(F.col("_ingreso").isNotNull())
                .groupBy(month_label("_ingreso").alias("mes"))
                .agg(F.coalesce(F.sum("stock_actual"), F.lit(0)).cast("double")
                     .alias("entradas")))
    dated = sales.filter(F.col("fecha_venta").isNotNull() & F.col("id_factura").isNotNull())
    leaving = (dated.select("id_factura", month_label("fecha_venta").alias("mes"))
               .join(lines.select("id_factura", "cantidad"), "id_factura")
               .groupBy("mes").agg(F.sum("cantidad").alias("salidas")))
    return (entering.join(leaving, "mes", "full")
            .select("mes", F.coalesce("entradas", F.lit(0.0)).alias("entradas"),
                    F.coalesce("salidas", F.lit(0.0)).alias("salidas")))


RESULTS = {
    "inv_kpis": kpis,
    "inv_low_stock": low_stock,
    "inv_stock_by_brand": stock_by_brand,
    "inv_status": status,
    "inv_price_by_category": price_by_category,
    "inv_by_provider": by_provider,
    "inv_timeline": timeline,
    "inv_timeline_rejects": timeline_rejects,
    "inv_search": search,
    "inv_scaled": scaled,
    "inv_top_stock": top_stock,
    "inv_top_value": top_value,
    "inv_top_count": top_count,
}


def page(spark: SparkSession, folder: str, brands: Sequence[str] | None = None,
         categories: Sequence[str] | None = None, states: Sequence[str] | None = None,
         store: SnapshotStore = SNAPSHOTS, refresh: bool = False) -> Page:
    """The inventory page job: snapshot (rebuilt on ``refresh``), choices, results."""
    stock = snapshot(spark, folder, store, refresh)
    return Page(filter_rows(stock, brands, categories, states), dict(RESULTS),
                {"snapshot": stock})


# ------------------------------------------------- jobs by name (spark, folder)


def inventory_page(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory rows kept by the page choices (all by default)."""
    return page(spark, folder).rows.select(*COLUMNS)


def inv_options(spark: SparkSession, folder: str) -> DataFrame:
    """Filter choices of the inventory page."""
    return choice_options(snapshot(spark, folder))


def inv_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline inventory figures."""
    return kpis(page(spark, folder).rows)


def inv_low_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Products below their minimum stock."""
    return low_stock(page(spark, folder).rows)


def inv_stock_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Stock sums per brand."""
    return stock_by_brand(page(spark, folder).rows)


def inv_status(spark: SparkSession, folder: str) -> DataFrame:
    """Products and share per stock state."""
    return status(page(spark, folder).rows)


def inv_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Price profile per category."""
    return price_by_category(page(spark, folder).rows)


def inv_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Ten suppliers with the most products."""
    return by_provider(page(spark, folder).rows)


def inv_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Products entering stock per month."""
    return timeline(page(spark, folder).rows)


def inv_timeline_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """How many products the timeline leaves out, as their entry date is missing or not a valid date."""
    return timeline_rejects(page(spark, folder).rows)


def inv_search(spark: SparkSession, folder: str) -> DataFrame:
    """An example search: names, ids or brands containing 'an', dearest first."""
    return search(page(spark, folder).rows, "an", "precio", descending=True)


def inv_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Price and stock scaled for cell shading."""
    return scaled(page(spark, folder).rows)


def inv_top_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Three brands with the most stock."""
    return top_stock(page(spark, folder).rows)


def inv_top_value(spark: SparkSession, folder: str) -> DataFrame:
    """Three brands with the highest stock value."""
    return top_value(page(spark, folder).rows)


def inv_top_count(spark: SparkSession, folder: str) -> DataFrame:
    """Three brands with the most products."""
    return top_count(page(spark, folder).rows)


def inv_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Units entering and leaving stock per month."""
    tables = open_tables(spark, folder)
    return movements(page(spark, folder).rows, tables.detalle_factura, tables.venta)


# ------------------------------------------------------ reference SQL (DuckDB)

_VALID_DATE = ("CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN try_strptime(fecha_ingreso, '%Y-%m-%d') END")

INVENTORY_PAGE_SQL = "SELECT * FROM inventario"
INV_OPTIONS_SQL = """
SELECT DISTINCT campo, valor FROM (
  SELECT 'marca' AS campo, marca AS valor FROM inventario
  UNION ALL SELECT 'categoria', categoria FROM inventario
  UNION ALL SELECT 'estado', estado FROM inventario
) WHERE valor IS NOT NULL
"""
INV_KPIS_SQL = """
SELECT count(*) AS total_productos,
       count(*) FILTER (WHERE estado = 'Disponible') AS disponibles,
       CAST(coalesce(sum(stock_actual), 0) AS BIGINT) AS stock_total,
       count(*) FILTER (WHERE stock_actual < stock_minimo) AS bajo_minimo,
       CAST(sum(CAST(precio AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(precio), 0)
         AS precio_promedio,
       min(precio) AS precio_minimo,
       CAST(coalesce(sum(CAST(precio AS DECIMAL(18,2)) * stock_actual), 0) AS DOUBLE)
         AS valor_inventario,
       count(DISTINCT proveedor) AS proveedores,
       count(DISTINCT marca) AS marcas
FROM inventario
"""
INV_LOW_STOCK_SQL = """
SELECT id, nombre, marca, stock_actual, stock_minimo, stock_minimo - stock_actual AS faltante
FROM inventario WHERE stock_actual < stock_minimo
"""
INV_STOCK_BY_BRAND_SQL = """
SELECT marca, CAST(coalesce(sum(stock_actual), 0) AS BIGINT) AS stock_actual,
       CAST(coalesce(sum(stock_minimo), 0) AS BIGINT) AS stock_minimo,
       CAST(coalesce(sum(stock_maximo), 0) AS BIGINT) AS stock_maximo
FROM inventario WHERE marca IS NOT NULL GROUP BY marca
"""
INV_STATUS_SQL = """
SELECT estado, count(*) AS productos,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM inventario WHERE estado IS NOT NULL GROUP BY estado
"""
INV_PRICE_BY_CATEGORY_SQL = """
SELECT categoria, min(precio) AS precio_min,
       CAST(sum(CAST(precio AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(precio), 0)
         AS precio_promedio,
       max(precio) AS precio_max
FROM inventario WHERE categoria IS NOT NULL GROUP BY categoria
"""
INV_BY_PROVIDER_SQL = """
SELECT proveedor, count(*) AS productos FROM inventario WHERE proveedor IS NOT NULL
GROUP BY proveedor ORDER BY productos DESC, proveedor LIMIT 10
"""
INV_TIMELINE_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS mes, count(*) AS productos
FROM (SELECT {_VALID_DATE} AS d FROM inventario) WHERE d IS NOT NULL GROUP BY 1
"""
INV_TIMELINE_REJECTS_SQL = f"""
SELECT count(*) AS sin_fecha_valida FROM inventario WHERE {_VALID_DATE} IS NULL
"""
INV_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY precio DESC NULLS LAST, id) AS posicion,
       id, nombre, marca, categoria, precio, stock_actual, stock_minimo, stock_maximo,
       estado, proveedor
FROM inventario
WHERE regexp_matches(id, 'an', 'i') OR regexp_matches(nombre, 'an', 'i')
   OR regexp_matches(marca, 'an', 'i')
"""
INV_SCALED_SQL = """
WITH b AS (SELECT min(precio) AS plo, max(precio) AS phi,
                  min(stock_actual) AS slo, max(stock_actual) AS shi FROM inventario)
SELECT id, precio,
       CASE WHEN precio IS NULL THEN NULL WHEN phi = plo THEN 0.0
            ELSE (precio - plo) / (phi - plo) END AS precio_escala,
       stock_actual,
       CASE WHEN stock_actual IS NULL THEN NULL WHEN shi = slo THEN 0.0
            ELSE CAST(stock_actual - slo AS DOUBLE) / (shi - slo) END AS stock_escala
FROM inventario, b
"""
INV_TOP_STOCK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s DESC, marca) AS INTEGER) AS rango, marca,
       s AS stock_actual
FROM (SELECT marca, CAST(coalesce(sum(stock_actual), 0) AS BIGINT) AS s FROM inventario
      WHERE marca IS NOT NULL GROUP BY marca)
ORDER BY s DESC, marca LIMIT 3
"""
INV_TOP_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC, marca) AS INTEGER) AS rango, marca,
       CAST(v AS DOUBLE) AS valor
FROM (SELECT marca, coalesce(sum(CAST(precio AS DECIMAL(18,2)) * stock_actual), 0) AS v
      FROM inventario WHERE marca IS NOT NULL GROUP BY marca)
ORDER BY v DESC, marca LIMIT 3
"""
INV_TOP_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, marca) AS INTEGER) AS rango, marca,
       n AS productos
FROM (SELECT marca, count(*) AS n FROM inventario WHERE marca IS NOT NULL GROUP BY marca)
ORDER BY n DESC, marca LIMIT 3
"""
INV_MOVEMENTS_SQL = f"""
WITH entering AS (
  SELECT strftime(d, '%Y-%m') AS mes, CAST(coalesce(sum(stock_actual), 0) AS DOUBLE) AS entradas
  FROM (SELECT {_VALID_DATE} AS d, stock_actual FROM inventario) WHERE d IS NOT NULL GROUP BY 1
),
leaving AS (
  SELECT strftime(v.fecha_venta, '%Y-%m') AS mes, sum(d.cantidad) AS salidas
  FROM venta v JOIN detalle_factura d ON d.id_factura = v.id_factura
  WHERE v.fecha_venta IS NOT NULL GROUP BY 1
)
SELECT coalesce(e.mes, l.mes) AS mes, coalesce(entradas, 0.0) AS entradas,
       coalesce(salidas, 0.0) AS salidas
FROM entering e FULL JOIN leaving l ON e.mes = l.mes
"""
