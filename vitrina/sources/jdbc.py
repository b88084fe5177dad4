"""Base tables read from the shop's relational database over JDBC.

Each base table is given as a table name or a query that returns it with the
column names of the fixed schema (for example the join of a sale with its
invoice header).  No single task pulls a whole table: reads are split into
ranges of a numeric key column, with the bounds taken from the database first,
or by a hash of a text key.  Columns are read with the fixed Spark types
(``customSchema``; date-times as ``timestamp_ntz``), lists from a text such as
'1,2,3', and a relation that lacks a column of the fixed schema is rejected.

The JDBC driver jar of the database must be on the Spark classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from vitrina.sources.schemas import SCHEMAS
from vitrina.sources.tables import LazyTables, SchemaMismatch


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to read the base tables.

    ``relations`` maps a base table name to a table name or a ``SELECT ...``
    query, in brackets and with an alias or without; ``keys`` maps it to the
    column that splits its reads (default: the first column of the fixed
    schema).  ``text_hash`` is the database's expression for a whole-number
    hash of a text column.
    """

    url: str
    relations: Mapping[str, str]
    properties: Mapping[str, str] = field(default_factory=dict)
    keys: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 64
    text_hash: str = "CRC32({column})"

    def relation(self, name: str) -> str:
        """The relation as it stands after FROM."""
        text = self.relations[name].strip()
        if text.lower().startswith("select"):
            text = f"({text})"
        return f"{text} r" if text.startswith("(") and text.endswith(")") else text

    def key(self, name: str) -> StructField:
        return SCHEMAS[name][self.keys.get(name, SCHEMAS[name].fieldNames()[0])]

    def bounds_statement(self, name: str) -> str:
        """The smallest and largest key, for reads by range."""
        key = self.key(name).name
        return f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {self.relation(name)}"

    def hash_conditions(self, name: str) -> list[str]:
        """Conditions that deal the rows of a text key over the reads, those without a key to the first."""
        key = self.key(name).name
        found = [f"MOD({self.text_hash.format(column=key)}, {self.partitions}) = {i}" for i in range(self.partitions)]
        return [f"{found[0]} OR {key} IS NULL", *found[1:]]


def _custom_schema(name: str) -> str:
    return ", ".join(f"{f.name} {'string' if isinstance(f.dataType, ArrayType) else f.dataType.simpleString()}"
                     for f in SCHEMAS[name].fields)


def fixed_type(column: StructField) -> Column:
    """A column read from the database in its fixed type; lists are read from text, brackets or not."""
    if not isinstance(column.dataType, ArrayType):
        return F.col(column.name).cast(column.dataType).alias(column.name)
    bare = F.regexp_replace(column.name, r"[\[\]{}\s]", "")
    items = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, ","))
    return F.transform(items, lambda x: x.try_cast(column.dataType.elementType)).alias(column.name)


def read_jdbc_table(spark: SparkSession, source: JdbcSource, name: str) -> DataFrame:
    """Read one base table with parallel reads and the fixed types."""
    options = {"url": source.url, "preferTimestampNTZ": "true", **source.properties}
    table = {**options, "customSchema": _custom_schema(name)}
    if isinstance(source.key(name).dataType, StringType):
        df = spark.read.jdbc(source.url, source.relation(name), predicates=source.hash_conditions(name), properties=table)
    else:
        bounds = spark.read.format("jdbc").options(**options, query=source.bounds_statement(name)).load().first()
        if bounds["lo"] is not None:
            table |= {"partitionColumn": source.key(name).name, "numPartitions": str(source.partitions),
                      "lowerBound": str(bounds["lo"]), "upperBound": str(bounds["hi"])}
        df = spark.read.format("jdbc").options(**table, dbtable=source.relation(name)).load()
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {', '.join(missing)}")
    return df.select(*[fixed_type(f) for f in SCHEMAS[name].fields])


class JdbcShopTables(LazyTables):
    """The same lazy, memoised table access as ``ShopTables``, over JDBC."""

    def __init__(self, spark: SparkSession, source: JdbcSource):
        super().__init__(spark, f"jdbc:{source.url}")
        self.source = source

    def read(self, name: str) -> DataFrame:
        return read_jdbc_table(self.spark, self.source, name)
