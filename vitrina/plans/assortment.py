"""Products sold together, units to expect of each product, and a clean catalogue.

Sales of thousands of products are no exception here: the products of a sale are cut into
blocks, and each two blocks are paired in a task of their own.  The pairs are counted
before they are shuffled, and there are at most as many as the catalogue allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import money_sum
from vitrina.sources.tables import ShopTables, open_tables, preload

BLOCK = 200  # products of a sale that are paired with as many others in one task

SMOOTHING = (0.05, 0.1, 0.2, 0.4)  # weights of the latest month that the forecast chooses from
SEASON = 12  # months


def baskets(sold: DataFrame) -> DataFrame:
    """The distinct products of each sale, in ascending order."""
    return sold.groupBy("id_venta").agg(F.array_sort(F.collect_set("id_producto")).alias("productos"))


def pair_counts(sales: DataFrame) -> DataFrame:
    """For each two products a < b sold together, the number of sales with both (juntas)."""
    last = F.floor((F.size("productos") - 1) / BLOCK).cast("int")
    blocks = (sales.filter(F.size("productos") > 1)
              .withColumn("i", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("j", F.explode(F.sequence("i", last))))

    def block(number: str) -> Column:
        return F.slice("productos", F.col(number) * BLOCK + 1, F.lit(BLOCK))

    # dealt out by block, as one huge sale gives many
    dealt = blocks.select("id_venta", "i", "j", block("i").alias("these"), block("j").alias("those")).repartition("id_venta", "i", "j")
    pairs = dealt.select(F.explode("these").alias("a"), "those").select("a", F.explode("those").alias("b"))
    return pairs.filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("juntas"))


def companions(sold: DataFrame, most: int = 10) -> DataFrame:
    """For each product, the ``most`` others that share the most sales with it, ties to the smaller id.

    ``confianza`` is the part of the product's sales that have the other one too.
    """
    sales = baskets(sold)
    pairs = pair_counts(sales)
    both = pairs.union(pairs.select("b", "a", "juntas"))
    order = Window.partitionBy("a").orderBy(F.desc("juntas"), "b")
    best = both.withColumn("posicion", F.row_number().over(order)).filter(F.col("posicion") <= most)
    each = sales.select(F.explode("productos").alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("ventas"))
    return best.join(each, "a").select(
        F.col("a").alias("id_producto"), "posicion", F.col("b").alias("id_companero"),
        F.col("juntas").alias("ventas_juntas"), (F.col("juntas") / F.col("ventas")).alias("confianza"))


def monthly_units(tables: ShopTables) -> tuple[DataFrame, int | None]:
    """Each product's units per month (unidades, an array from the first month of all sales), and the last month.

    Months are numbers: 12 times the year, plus the month from 0.  Undated and unknown sales don't count.
    """
    preload(tables, "venta", "producto")
    month = F.year("fecha_venta") * 12 + F.month("fecha_venta") - 1
    dated = tables.venta.filter(F.col("fecha_venta").isNotNull()).select("id_venta", month.alias("mes"))
    low, high = dated.agg(F.min("mes"), F.max("mes")).first()
    sold = tables.producto.select("id_producto", "id_venta").join(dated.hint("merge"), "id_venta")
    counts = sold.groupBy("id_producto", "mes").agg(F.count(F.lit(1)).alias("n"))
    seen = F.map_from_entries(F.collect_list(F.struct("mes", "n")))
    months = F.sequence(F.lit(low or 0), F.lit(high or 0))
    by_product = counts.groupBy("id_producto").agg(seen.alias("seen"))
    units = F.transform(months, lambda m: F.coalesce(F.element_at("seen", m), F.lit(0).cast("long")))
    return by_product.select("id_producto", units.alias("unidades")), high


def smoothed(units: Column, weight: float) -> Column:
    """Exponential smoothing from the mean of the first year on: the sum of its errors, and the level at the end."""
    first = F.slice(units, 1, SEASON)
    start = F.aggregate(first, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size(first), F.lit(1))

    def follow(state: Column, x: Column) -> Column:
        return F.struct((state["error"] + F.abs(x - state["level"])).alias("error"),
                        (state["level"] + weight * (x - state["level"])).alias("level"))

    return F.aggregate(units, F.struct(F.lit(0.0).alias("error"), start.alias("level")), follow)


def expected_units(units: Column) -> Column:
    """Units to expect in the month after ``units`` (an array, one entry a month).

    Each product gets the smoothing that would have forecast its own months best.
    """
    return F.array_min(F.array(*[smoothed(units, weight) for weight in SMOOTHING]))["level"]


def forecast(products: DataFrame, last: int) -> DataFrame:
    """Units expected of each product in the last month, from earlier months alone, and in the month after."""
    def label(month: int) -> Column:
        return F.lit(f"{month // 12:04d}-{month % 12 + 1:02d}")

    before = F.slice("unidades", 1, F.size("unidades") - 1)
    sold_before = F.exists(before, lambda x: x > 0)
    rows = F.array(
        F.struct(label(last).alias("mes"), F.element_at("unidades", -1).alias("unidades"),
                 F.when(sold_before, expected_units(before)).alias("pronostico")),
        F.struct(label(last + 1).alias("mes"), F.lit(None).cast("long").alias("unidades"),
                 expected_units(F.col("unidades")).alias("pronostico")))
    return products.select("id_producto", F.inline(rows)).filter(F.col("pronostico").isNotNull())


LABELS = ["nombre_producto", "marca", "material", "nombre_categoria"]


def bare(name: str) -> Column:
    """A text without surrounding white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), F.lit(""))


def catalogue(sold: DataFrame) -> DataFrame:
    """One row per product: for each label and the price, what most of its rows carry, and how many rows differ in price.

    Spellings that differ in case or surrounding space are one value, written as on most rows of
    the whole table.  Ties go to the smaller one.
    """
    texts = sold.select("id_producto", F.inline(F.array(*[
        F.struct(F.lit(name).alias("label"), bare(name).alias("text")) for name in LABELS]))).filter(F.col("text").isNotNull())
    counts = texts.groupBy("id_producto", "label", "text").agg(F.count(F.lit(1)).alias("n")).withColumn("value", F.lower("text"))
    spellings = counts.groupBy("label", "value", "text").agg(F.sum("n").alias("n"))
    written = spellings.groupBy("label", "value").agg(F.min(F.struct(-F.col("n"), "text"))["text"].alias("written"))
    values = counts.groupBy("id_producto", "label", "value").agg(F.sum("n").alias("n")).join(written, ["label", "value"])
    best = values.groupBy("id_producto").agg(*[
        F.min(F.when(F.col("label") == name, F.struct(-F.col("n"), "written")))["written"].alias(name) for name in LABELS])
    prices = sold.groupBy("id_producto", "precio").agg(F.count(F.lit(1)).alias("n")).groupBy("id_producto").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "precio")).alias("usual"), F.sum("n").alias("filas"))
    return prices.join(best, "id_producto", "left").select(
        "id_producto", *LABELS, "usual.precio", "filas", (F.col("filas") + F.col("usual.less")).alias("filas_otro_precio"))


def described_products(lines: DataFrame, sold: DataFrame) -> DataFrame:
    """Each invoice description with the product it names, its lines and their amount.

    A description names a product if it is the product's name, or starts with it and goes on
    with ' - '; the longest such name counts.  So each of its beginnings that could be a name
    is looked up, and no description meets every product.
    """
    described = lines.filter(F.col("descripcion_producto").isNotNull()).groupBy("descripcion_producto").agg(
        F.count(F.lit(1)).alias("lineas"), money_sum("monto_total").alias("monto")).withColumn("text", F.lower(bare("descripcion_producto")))
    names = sold.select(F.lower(bare("nombre_producto")).alias("name"), "id_producto").filter(F.col("name").isNotNull()).groupBy(
        "name").agg(F.min("id_producto").alias("id_producto"))
    parts = described.select("text").filter(F.col("text").isNotNull()).distinct().withColumn("parts", F.split("text", "(?= - )"))
    starts = parts.select("text", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("parts")), lambda k: F.array_join(F.slice("parts", 1, k), ""))).alias("name"))
    found = starts.join(names, "name").groupBy("text").agg(F.max_by("id_producto", F.length("name")).alias("id_producto"))
    labels = catalogue(sold).select("id_producto", "marca", "material", "nombre_categoria")
    return described.join(found, "text", "left").join(labels, "id_producto", "left").select(
        "descripcion_producto", "id_producto", "marca", "material", "nombre_categoria", "lineas", "monto")


# ------------------------------------------------- jobs by name (spark, folder)


def invoice_products(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue product behind each invoice description."""
    tables = preload(open_tables(spark, folder), "detalle_factura", "producto")
    return described_products(tables.detalle_factura, tables.producto)


def product_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per product and one spelling per brand."""
    return catalogue(open_tables(spark, folder).producto)


def product_companions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often sold with each product."""
    return companions(open_tables(spark, folder).producto)


def product_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units expected of each product in the latest month, as a check, and in the coming one."""
    products, last = monthly_units(open_tables(spark, folder))
    return forecast(products, last or 0)


# ------------------------------------------------------ reference SQL (DuckDB)

PRODUCT_COMPANIONS_SQL = """
WITH s AS (SELECT DISTINCT id_venta, id_producto FROM producto),
n AS (SELECT id_producto, count(*) AS ventas FROM s GROUP BY id_producto),
p AS (SELECT a.id_producto, b.id_producto AS id_companero, count(*) AS ventas_juntas
      FROM s a JOIN s b ON a.id_venta = b.id_venta AND a.id_producto <> b.id_producto GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_producto ORDER BY ventas_juntas DESC, id_companero) AS posicion FROM p)
SELECT r.id_producto, CAST(posicion AS INTEGER) AS posicion, id_companero, ventas_juntas,
       CAST(ventas_juntas AS DOUBLE) / ventas AS confianza
FROM r JOIN n ON n.id_producto = r.id_producto WHERE posicion <= 10
"""


def _catalogue_sql() -> str:
    parts, columns, joins = [], [], []
    for c in LABELS:
        parts.append(f"""
{c}_t AS (SELECT id_producto, nullif(trim({c}, ' ' || chr(9) || chr(10) || chr(13)), '') AS t FROM producto),
{c}_w AS (SELECT lower(t) AS v, t AS w FROM {c}_t WHERE t IS NOT NULL GROUP BY t
          QUALIFY row_number() OVER (PARTITION BY lower(t) ORDER BY count(*) DESC, t) = 1),
{c}_b AS (SELECT id_producto, w FROM {c}_t JOIN {c}_w ON v = lower(t) GROUP BY id_producto, w
          QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY count(*) DESC, w) = 1)""")
        columns.append(f"{c}_b.w AS {c}")
        joins.append(f"LEFT JOIN {c}_b ON {c}_b.id_producto = p.id_producto")
    return ("WITH " + ",".join(parts) + """,
p AS (SELECT id_producto, precio, count(*) AS n, CAST(sum(count(*)) OVER (PARTITION BY id_producto) AS BIGINT) AS filas
      FROM producto GROUP BY id_producto, precio
      QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY count(*) DESC, precio) = 1)
""" + f"SELECT p.id_producto, {', '.join(columns)}, precio, filas, filas - n AS filas_otro_precio FROM p {' '.join(joins)}")


PRODUCT_CATALOGUE_SQL = _catalogue_sql()

INVOICE_PRODUCTS_SQL = f"""
WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}),
d AS (SELECT descripcion_producto, count(*) AS lineas, CAST(sum(CAST(monto_total AS DECIMAL(18,2))) AS DOUBLE) AS monto,
             lower(trim(descripcion_producto, ' ' || chr(9) || chr(10) || chr(13))) AS t
      FROM detalle_factura WHERE descripcion_producto IS NOT NULL GROUP BY descripcion_producto),
n AS (SELECT lower(trim(nombre_producto, ' ' || chr(9) || chr(10) || chr(13))) AS name, min(id_producto) AS id FROM producto GROUP BY 1),
f AS (SELECT t, id FROM (SELECT DISTINCT t FROM d) JOIN n ON name <> '' AND (t = name OR starts_with(t, name || ' - '))
      QUALIFY row_number() OVER (PARTITION BY t ORDER BY length(name) DESC) = 1)
SELECT descripcion_producto, id AS id_producto, marca, material, nombre_categoria, lineas, monto
FROM d LEFT JOIN f ON f.t = d.t LEFT JOIN catalogue c ON c.id_producto = f.id
"""
