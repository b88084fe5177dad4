"""Continuously maintained sales totals, fed by sales records as they are recorded.

Sales rows arrive as Parquet files in a landing folder, in the order they are
recorded (``registrado_en``).  A sale may be recorded weeks after it happened
and must still count in its own month, so the totals are grouped by the sale
date and never closed: there is no watermark.  The state is one row per month
(or per payment type), so it stays small however long the stream runs.

Each trigger writes the whole (small) totals table from the aggregation state
(complete output mode through ``foreachBatch``) as a new version, which takes
the place of the last one in a single step: ``read_totals`` always gives a
whole table.  Rerunning a batch after a failure writes the same table again,
and the checkpoint records which files were consumed, so a restart resumes
after the last committed batch without losing or double counting any row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.columns import cents, from_cents, month_label
from vitrina.plans.star import payment_type
from vitrina.sources.schemas import SCHEMAS
from vitrina.sources.versions import VersionedTable


def sales_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sales rows arriving in ``landing`` as an unbounded stream with the fixed schema."""
    reader = spark.readStream.schema(SCHEMAS["venta"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def month_totals(sales: DataFrame) -> DataFrame:
    """Running count, net amount and discounts per sale month (state: one row per month)."""
    discount = F.coalesce(F.col("descuento_aplicado"), F.lit(0.0))
    return (sales.filter(F.col("fecha_venta").isNotNull())
            .groupBy(month_label("fecha_venta").alias("mes"))
            .agg(F.count(F.lit(1)).alias("num_ventas"),
                 F.sum(cents(F.col("monto_total") - discount)).alias("_net"),
                 F.sum(cents("descuento_aplicado")).alias("_disc")))


def month_table(state: DataFrame) -> DataFrame:
    """The month totals table written from the aggregation state."""
    return state.select("mes", "num_ventas", from_cents("_net").alias("monto_neto"),
                        from_cents(F.coalesce("_disc", F.lit(0))).alias("descuentos"))


def payment_totals(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Running count and net amount of dated sales per payment type.

    Each sale looks up its payment row in the ``payments`` table
    (stream-static join); a missing or unknown payment is 'SIN_REGISTRO'.
    """
    kinds = payments.select(F.col("id_pago").alias("_pago"), payment_type().alias("_tipo"))
    dated = sales.filter(F.col("fecha_venta").isNotNull())
    joined = dated.join(kinds, dated["id_pago"] == kinds["_pago"], "left")
    discount = F.coalesce(F.col("descuento_aplicado"), F.lit(0.0))
    return (joined.groupBy(F.coalesce("_tipo", F.lit("SIN_REGISTRO")).alias("tipo_pago"))
            .agg(F.count(F.lit(1)).alias("num_ventas"),
                 F.sum(cents(F.col("monto_total") - discount)).alias("_net")))


def payment_table(state: DataFrame) -> DataFrame:
    """The payment-type totals table written from the aggregation state."""
    return state.select("tipo_pago", "num_ventas", from_cents("_net").alias("monto_neto"))


def _rewrite(table: str, shape):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table}/data/{uuid.uuid4().hex}"
        shape(batch).coalesce(1).write.parquet(path)
        VersionedTable(batch.sparkSession, table).replace({"totals": path})
    return write


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals as of the last finished trigger."""
    return VersionedTable(spark, table).read()


def start_totals(totals: DataFrame, shape, table: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``totals`` in ``table``, which :func:`read_totals` reads.

    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the query runs continuously with ``processing_time``.
    """
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_rewrite(table, shape)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_month_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Start keeping sales totals per month from the landing folder."""
    stream = sales_stream(spark, landing, files_per_trigger)
    return start_totals(month_totals(stream), month_table, table, checkpoint, **trigger)


def start_payment_totals(spark: SparkSession, landing: str, payments: DataFrame, table: str,
                         checkpoint: str, files_per_trigger: int | None = None,
                         **trigger) -> StreamingQuery:
    """Start keeping sales totals per payment type from the landing folder."""
    stream = sales_stream(spark, landing, files_per_trigger)
    return start_totals(payment_totals(stream, payments), payment_table, table, checkpoint,
                        **trigger)

