"""CSV sink: RFC 4180 text that reads back unchanged.

Fields with commas, quotes or line breaks are quoted, quotes are doubled,
nulls are empty fields and empty strings are written as "" so the two stay
apart.  Timestamps keep their microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vitrina.functions.columns import checksum


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    # keep leading and trailing spaces of text exactly (the writer trims by default)
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Text with line breaks in its fields can't be split, so one task reads a whole part.
ROWS_PER_PART = 100_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write the rows as a folder of UTF-8 CSV parts of bounded length, each with a header line."""
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_PART).mode("errorifexists").csv(folder)


# Read-side stand-in for a quoted empty field, so it is not taken for a null
# (both would otherwise read as the empty null marker); turned back into ''.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a known schema.

    An unquoted empty field is a null and a quoted one ("") an empty string.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
           .option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST")
           .schema(schema).csv(folder))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both hold the same rows with the same repeats.

    Compares a row count and two order-independent hash sums in one pass per
    side, with no shuffle of the rows themselves.
    """
    cols = left.columns
    a = left.agg(*checksum(*cols)).first()
    b = right.select(*cols).agg(*checksum(*cols)).first()
    return tuple(a) == tuple(b)


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write rows as a CSV folder, read it back and check it equals the rows.

    Returns the rows read back.  Raises when the round trip is not exact.
    """
    write_csv(df, folder)
    back = read_csv(df.sparkSession, folder, df.schema)
    if not same_rows(df, back):
        raise ValueError(f"CSV written to {folder} does not read back unchanged")
    return back


def dated_name(prefix: str, day: dt.date | None = None) -> str:
    """``<prefix><yyyyMMdd>.csv`` for the given (default: today's) date."""
    return f"{prefix}{(day or dt.date.today()).strftime('%Y%m%d')}.csv"


def write_listing(df: DataFrame, folder: str, file_name: str) -> str:
    """Write the rows as CSV parts in the folder ``folder/file_name``; returns its path.

    Every task writes its own rows, so a listing may be of any size.  If the name is
    taken, by an earlier run on the same day, a number is added: nothing is overwritten.
    """
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    first = target = f"{folder.rstrip('/')}/{file_name}"
    number = 1
    while (path := jvm.org.apache.hadoop.fs.Path(target)).getFileSystem(conf).exists(path):
        number += 1
        target = f"{first.removesuffix('.csv')}-{number}.csv"
    write_csv(df, target)
    return target


__all__ = ["CSV_OPTIONS", "write_csv", "read_csv", "same_rows", "export_csv",
           "dated_name", "write_listing"]
