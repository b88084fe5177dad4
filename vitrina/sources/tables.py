"""Schema-checked readers for the shop's base tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` (a file or a
folder of part files).  Reading checks the footer schema against the fixed
schema before any job runs, so a changed extract fails fast instead of
producing wrong totals.  Nothing is scanned here: the returned DataFrames are
lazy, and Catalyst pushes each result's filters and column choice into the
scans.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vitrina.sources.schemas import SCHEMAS, schema_differences


class SchemaMismatch(ValueError):
    """Raised when an input table's schema differs from the fixed one."""


def table_path(folder: str, name: str) -> str:
    """Path of a base table inside an extract folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one base table, rejecting it when its schema differs."""
    expected = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    problems = schema_differences(expected, df.schema)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*expected.fieldNames())


class LazyTables:
    """Lazy, memoised access to base tables; subclasses say how one is read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.read(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def preload(self, *names: str) -> "LazyTables":
        """Open several tables at once (schema checks run concurrently on the driver)."""
        todo = [n for n in names if n not in self._frames]
        if len(todo) > 1:
            with ThreadPoolExecutor(max_workers=min(8, len(todo))) as pool:
                self._frames.update(zip(todo, pool.map(self.read, todo)))
        return self


class ShopTables(LazyTables):
    """The base tables of one extract folder of Parquet datasets."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder.rstrip("/"))

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def open_tables(spark: SparkSession, source) -> "ShopTables":
    """Tables of an extract folder, or ``source`` itself when it already gives tables."""
    return ShopTables(spark, source) if isinstance(source, str) else source


def preload(tables, *names: str):
    """Open the named tables together when the source supports it; returns ``tables``."""
    if hasattr(tables, "preload"):
        tables.preload(*names)
    return tables


def source_key(source) -> str:
    """A stable name of a source, used to key page snapshots."""
    return source if isinstance(source, str) else source.folder
