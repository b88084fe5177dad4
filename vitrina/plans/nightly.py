"""Nightly load: keeps the sales-analysis frame in a table by month.

Newly recorded sales, late ones included, belong to the months of their sale dates.  Only
these months are built again, each from all of its sales, so a load gives what a full
rebuild would, however often it is repeated.  The table changes in one step at the end.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import money_sum, month_label
from vitrina.operators.joins import tasks_for
from vitrina.plans.star import STAR_PAGE_CTE, star_frame
from vitrina.session import shared_folder
from vitrina.sources.tables import ShopTables, open_tables
from vitrina.sources.versions import VersionedTable


def build_months(tables: ShopTables, store: VersionedTable, changed: Column, sales: Column) -> list[str]:
    """Build the months again that have a sale for which ``changed`` holds, from the sales for which ``sales`` does.

    Returns the months.  The newest recording time is noted with the version.
    """
    dated = tables.venta.filter(F.col("fecha_venta").isNotNull() & sales)
    touched = dated.filter(changed).groupBy(month_label("fecha_venta").alias("month")).agg(
        F.min("fecha_venta").alias("first"), F.max("fecha_venta").alias("last")).collect()
    months = sorted(row["month"] for row in touched)
    until = tables.venta.filter(sales).agg(F.max("registrado_en").cast("string")).first()[0]
    parts = {}
    if months:
        # the first and last month also bound the scan
        first = min(row["first"] for row in touched).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        after = (max(row["last"] for row in touched).replace(day=28) + dt.timedelta(days=4)).replace(
            day=1, hour=0, minute=0, second=0, microsecond=0)
        inside = F.col("fecha_venta").between(F.lit(first).cast("timestamp_ntz"), F.lit(after).cast("timestamp_ntz"))
        rows = dated.filter(inside & month_label("fecha_venta").isin(months))
        large = tasks_for(tables.producto) is not None
        path = store.write_parts(star_frame(tables, rows, ["registrado_en"], by_month=large), "mes_anio", "fecha_venta", dealt=large)
        parts = {month: f"{path}/_part={month}" for month in months}
    store.replace(parts, until=until)
    return months


def load_sales(tables: ShopTables, store: VersionedTable, since: dt.datetime | None = None) -> list[str]:
    """Take in the sales recorded at ``since`` or later; by default, since the newest that the table knows.

    Returns the months that were built again; all months when the table is new.
    """
    known = store.version().get("until")
    start = F.lit(since or known).cast("timestamp_ntz")
    changed = F.col("registrado_en") >= start if since or known else F.lit(True)
    return build_months(tables, store, changed, F.lit(True))


def month_report(rows: DataFrame, since: Column) -> DataFrame:
    """Rows per month, those of sales recorded at ``since`` or later, net amount, and whether there are such sales."""
    new = F.count_if(F.col("registrado_en") >= since)
    return rows.groupBy("mes_anio").agg(
        F.count(F.lit(1)).alias("filas"), new.alias("filas_nuevas"), money_sum("monto_neto").alias("monto_neto"),
        (new > 0).alias("recargado"))


# ------------------------------------------------- jobs by name (spark, folder)


def sales_nightly_load(spark: SparkSession, folder: str, since: dt.datetime | None = None,
                       target: str | None = None) -> DataFrame:
    """Store the sales recorded before ``since``, load the others, and report the months.

    ``since`` is 00:00 of the last sale day by default, the table a new one in the shared folder.
    """
    tables = open_tables(spark, folder)
    store = VersionedTable(spark, target or f"{shared_folder(spark)}/sales/{uuid.uuid4().hex}")
    start = since or tables.venta.agg(F.to_date(F.max("fecha_venta")).cast("timestamp_ntz")).first()[0]
    before = F.col("registrado_en") < F.lit(start).cast("timestamp_ntz")
    if not store.version()["parts"]:
        build_months(tables, store, F.lit(True), before)
    load_sales(tables, store, start)
    return month_report(store.read(), F.lit(start).cast("timestamp_ntz"))


# ------------------------------------------------------ reference SQL (DuckDB)

SALES_NIGHTLY_LOAD_SQL = STAR_PAGE_CTE + """
, c AS (SELECT date_trunc('day', max(fecha_venta)) AS corte FROM venta)
SELECT p.mes_anio, count(*) AS filas, count(*) FILTER (WHERE v.registrado_en >= corte) AS filas_nuevas,
       CAST(sum(CAST(p.monto_neto AS DECIMAL(18,2))) AS DOUBLE) AS monto_neto,
       bool_or(v.registrado_en >= corte) AS recargado
FROM page p JOIN venta v ON v.id_venta = p.id_venta, c GROUP BY p.mes_anio
"""
