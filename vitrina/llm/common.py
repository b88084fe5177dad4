"""Helpers the operators share."""

from __future__ import annotations

import gc
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    The copy cuts the lineage and outlives any executor.  Spark deletes it once the
    DataFrame is gone, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are saved and that nothing refers to.

    It does so when the driver collects garbage, which can be long after a step ended.  Python's
    own garbage goes first, as it refers to objects of the JVM.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def text_column(df: DataFrame, text: str = "text"):
    """The text, with null taken as empty."""
    return F.coalesce(df[text].cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with a-z for A-Z and all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold at most ``max_bytes`` (or a single row)."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
