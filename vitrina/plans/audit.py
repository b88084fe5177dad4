"""Checks a delivered extract before the pages use it.

The pages read bad values leniently: an unknown client gives empty client columns, an
unreadable number gives 0.  This job finds such values first, counts them per column, and
writes the rows that hold them to quarantine tables, one for each source table, for repair.

References are checked on distinct values.  Only these meet the table they refer to, and
only the few that lead nowhere are joined back to the rows, so a value with a large share
of the rows costs no more than any other.  Those values are stored first: Spark then knows
how few they are and brings them to the rows, which stay where they are.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitrina.functions.columns import PLAIN_DECIMAL, iso_date
from vitrina.operators.joins import left_join
from vitrina.session import shared_folder
from vitrina.sources.snapshot import delete_path
from vitrina.sources.tables import ShopTables, open_tables, preload

# For each table, its columns that refer to another table, and the column and table that must hold their values.
REFERENCES = {
    "venta": {"id_cliente": ("id_cliente", "cliente"), "id_empleado": ("id_empleado", "empleado"), "id_pago": ("id_pago", "pago")},
    "detalle_factura": {"id_factura": ("id_factura", "venta")},
    "producto": {"id_venta": ("id_venta", "venta")},
    "telefono_cliente": {"id_cliente": ("id_cliente", "cliente")},
    "historial_membresia": {"id_cliente_registrado": ("id_cliente_registrado", "cliente")},
    "empleado": {"id_sucursal": ("id_sucursal", "sucursal")},
    "compra": {"id_cliente": ("id_cliente", "cliente"), "id_producto": ("id_producto", "articulo")},
    "articulo": {"sucursales": ("id_sucursal", "sucursal")},
}


def unreadable() -> dict[str, dict[str, Column]]:
    """For each table, its text columns with a format, and what holds for a value that breaks it."""
    def not_a_number(name: str) -> Column:
        return ~F.col(name).rlike(PLAIN_DECIMAL)

    return {"inventario": {"fecha_ingreso": iso_date("fecha_ingreso").isNull()},
            "cliente": {name: not_a_number(name) for name in ("puntos_acumulados", "puntos_fidelizacion")}}


def dangling(values: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Distinct non-null values of ``column`` that ``known``, a frame of one column, lacks.

    A list is missing if one of its elements is; its null elements don't count.
    """
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    is_list = isinstance(values.schema[column].dataType, ArrayType)
    each = distinct.withColumn("_id", F.explode(column) if is_list else F.col(column))
    missing = each.filter(F.col("_id").isNotNull()).join(known.toDF("_id").distinct(), "_id", "left_anti")
    return missing.select(column).distinct()


def failing_rows(tables: ShopTables, name: str, scratch: str) -> DataFrame:
    """Rows of a table with a failing value, once for each such column, which ``columna`` names.

    The values that lead nowhere are stored below ``scratch``, which the result reads.
    """
    rows = tables[name]
    failed = []
    for column, (key, target) in REFERENCES.get(name, {}).items():
        values = f"{scratch}/{name}.{column}"
        dangling(tables[name], column, tables[target].select(key)).write.parquet(values)
        bad = tables.spark.read.parquet(values).withColumn(f"_bad_{column}", F.lit(True))
        rows = left_join(rows, bad, column)
        failed.append(F.when(F.col(f"_bad_{column}"), F.lit(f"{name}.{column}")))
    for column, breaks in unreadable().get(name, {}).items():
        failed.append(F.when(F.col(column).isNotNull() & breaks, F.lit(f"{name}.{column}")))
    return rows.select(F.explode(F.array_compact(F.array(*failed))).alias("columna"), *tables[name].columns)


def audit(tables: ShopTables, quarantine: str) -> DataFrame:
    """Rows, nulls and failing values of each checked column; failing rows go to ``quarantine``/<table>.

    Every checked column has a row, even in an empty or clean table.
    """
    names = [*REFERENCES, *unreadable()]
    preload(tables, *names)
    scratch = f"{shared_folder(tables.spark)}/audit-values-{uuid.uuid4().hex}"
    with ThreadPoolExecutor(max_workers=4) as pool:  # small jobs leave room for each other
        list(pool.map(lambda name: failing_rows(tables, name, scratch).write.parquet(f"{quarantine}/{name}"), names))
    delete_path(tables.spark, scratch)
    counts, failures = None, None
    for name in names:
        found = tables.spark.read.parquet(f"{quarantine}/{name}").select("columna")
        columns = [*REFERENCES.get(name, {}), *unreadable().get(name, {})]
        totals = tables[name].agg(F.count(F.lit(1)).alias("filas"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        long = totals.select("filas", F.inline(F.array(*[
            F.struct(F.lit(f"{name}.{c}").alias("columna"), F.col(c).alias("nulos")) for c in columns])))
        counts = long if counts is None else counts.union(long)
        failures = found if failures is None else failures.union(found)
    bad = failures.groupBy("columna").agg(F.count(F.lit(1)).alias("malos"))
    return counts.join(bad, "columna", "left").select(
        "columna", "filas", "nulos", F.coalesce("malos", F.lit(0).cast("long")).alias("malos"))


# ------------------------------------------------- jobs by name (spark, folder)


def shop_audit(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Check the extract; failing rows go to a new folder in the shared one by default."""
    target = quarantine or f"{shared_folder(spark)}/quarantine/{uuid.uuid4().hex}"
    return audit(open_tables(spark, folder), target)


# ------------------------------------------------------ reference SQL (DuckDB)


def _count_sql(name: str, column: str, bad: str) -> str:
    return (f"SELECT '{name}.{column}' AS columna, count(*) AS filas, count(*) FILTER (WHERE {column} IS NULL) AS nulos, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {bad}) AS malos FROM {name}")


_NUMBER = "NOT regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*')"

SHOP_AUDIT_SQL = " UNION ALL ".join([
    *[_count_sql(name, column, f"{column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)")
      for name, references in REFERENCES.items() for column, (key, target) in references.items() if column != "sucursales"],
    _count_sql("articulo", "sucursales", "len(list_filter(sucursales, lambda x: x IS NOT NULL AND NOT list_contains(known, x))) > 0")
    + ", (SELECT list(id_sucursal) AS known FROM sucursal)",
    _count_sql("inventario", "fecha_ingreso", "(NOT regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "OR TRY_CAST(fecha_ingreso AS DATE) IS NULL)"),
    *[_count_sql("cliente", c, _NUMBER.format(c=c)) for c in ("puntos_acumulados", "puntos_fidelizacion")]])
