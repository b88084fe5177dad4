"""Joins that stay balanced when one key holds a large share of the rows.

A sales fact joined on the client id sends every sale of the walk-in client to one task,
and every sale without a client to another.  The joins here add a salt to the key:

* Keys with more than ``per_task`` rows are found inside the plan, and each is dealt over
  as many salt values as its rows need; the other side's rows of that key are copied once
  per value.  At most MOST_HOT keys can be that large, as ``per_task`` is never less than
  that part of all rows, so Spark may broadcast their table.
* Rows without a key match nothing, so they are dealt out by a hash of the row.

Adaptive execution sizes tasks by what they read, compressed.  A join that multiplies rows can
write many times that, so a join may be given a number of tasks from :func:`tasks_for`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_HOT = 10_000
PER_TASK = 100_000
ROWS_PER_TASK = 200_000  # wide rows of this number sort in a few hundred MB
PER_PLACE = 50_000
FEW = 1_000_000  # rows of two numbers that may be broadcast


def tasks_for(*tables: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Over how many tasks to deal a join with about as many rows as the tables have together.

    None, which leaves the number to Spark, when one task per core is enough.  Otherwise never less than
    Spark's number of shuffle partitions: it would shuffle the rows again to reach that.
    """
    spark = tables[0].sparkSession
    tasks = -(-sum(table.count() for table in tables) // rows_per_task)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """The rows dealt over this many tasks by their keys; as they are when it is None."""
    return df if tasks is None else df.repartition(tasks, *keys)


def hot_keys(df: DataFrame, key: str, per_task: int = PER_TASK, other: DataFrame | None = None) -> DataFrame:
    """Keys with more than ``per_task`` rows, and over how many buckets to deal each.

    With ``other``, the rows are those that an inner join with it makes of the key.
    Counted with partial aggregation, so the count itself never meets a hot
    key whole in one task.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if other is not None:
        matches = other.groupBy(key).agg(F.count(F.lit(1)).alias("_matches"))
        counts = counts.join(matches, key).select(key, (F.col("_n") * F.col("_matches")).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    most = F.greatest(F.lit(per_task).cast("double"), F.col("_total") / MOST_HOT)
    return (counts.crossJoin(F.broadcast(total)).filter(F.col("_n") > most)
            .select(key, F.ceil(F.col("_n") / most).alias("_buckets")))


def _row_hash(df: DataFrame) -> Column:
    """A hash of all columns, so a retried task salts a row the same way."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40))


def salted_join(fact: DataFrame, dimension: DataFrame, key: str, how: str = "inner",
                per_task: int = PER_TASK, counted: DataFrame | None = None,
                tasks: int | None = None, multiplies: bool = False) -> DataFrame:
    """``fact.join(dimension, key, how)`` with hot and missing keys of ``fact`` dealt out.

    ``how`` is 'inner' or 'left' (the fact is the preserved side).  Keys are counted in
    ``counted``, by default the fact: a narrower table with the same keys saves work.
    ``tasks`` fixes the number of tasks of the join.  ``multiplies`` says that the dimension
    has several rows of some keys, so a key is dealt out by the rows that the join makes of it.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(fact if counted is None else counted, key, per_task,
                               dimension if multiplies else None))
    salt = (F.when(F.col(key).isNull(), _row_hash(fact))
            .when(F.col("_buckets").isNotNull(), F.pmod(_row_hash(fact), F.col("_buckets")))
            .otherwise(F.lit(0).cast("long")))
    salted_fact = fact.join(hot, key, "left").withColumn("_salt", salt).drop("_buckets")
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce("_buckets", F.lit(1).cast("long")) - 1)
    salted_dimension = (dimension.join(hot, key, "left").withColumn("_salt", F.explode(copies))
                        .drop("_buckets"))
    return (dealt(salted_fact, tasks, key, "_salt")
            .join(dealt(salted_dimension, tasks, key, "_salt"), [key, "_salt"], how).drop("_salt"))


def left_join(fact: DataFrame, dimension: DataFrame, key: str, merge: bool = False,
              tasks: int | None = None) -> DataFrame:
    """``fact.join(dimension, key, "left")`` for a key without hot values, rows without it dealt out.

    ``merge`` asks for a sort-merge join, for a dimension that grows with the fact; ``tasks``
    fixes the number of tasks of the join.
    """
    salt = F.when(F.col(key).isNull(), _row_hash(fact)).otherwise(F.lit(0).cast("long"))
    # always 0, but not as a constant: Spark would drop that from the keys that deal out the rows
    zero = F.pmod(F.xxhash64(key), F.lit(1).cast("long"))
    other = dealt(dimension.withColumn("_salt", zero), tasks, key, "_salt")
    return (dealt(fact.withColumn("_salt", salt), tasks, key, "_salt")
            .join(other.hint("merge") if merge else other, [key, "_salt"], "left").drop("_salt"))


def joined_in_place(fact: DataFrame, group: str, row_key: str, lookups: dict[str, DataFrame],
                    per_task: int = PER_PLACE) -> DataFrame:
    """``fact`` left-joined with each of ``lookups`` by its key; a task has rows of one ``group`` only.

    A group has a task for every ``per_task`` rows, and ``row_key`` decides between them; groups are few
    and not null.  The wide fact is shuffled once.  A lookup's row is sent to each task that asks
    for its key, so a key with a large share of the rows meets no task alone.
    """
    spark = fact.sparkSession
    counts = fact.groupBy(group).count().sort(group).collect()
    places, tasks = [], 0
    for value, rows in counts:
        places.append((value, tasks, -(-rows // per_task)))
        tasks += places[-1][2]
    of_group = spark.createDataFrame(places, f"{group} {fact.schema[group].dataType.simpleString()}, _first int, _tasks int")
    place = F.col("_first") + F.pmod(F.hash(row_key), F.col("_tasks"))
    placed = fact.join(F.broadcast(of_group), group).withColumn("_place", place).drop("_first", "_tasks")
    few = sum(rows for _, rows in counts) <= FEW
    joined = placed.repartitionById(max(tasks, 1), "_place")
    for key, lookup in lookups.items():
        asked = placed.filter(F.col(key).isNotNull()).select(key, "_place").distinct()
        found = lookup.join(F.broadcast(asked) if few else asked.hint("merge"), key)
        joined = joined.join(found.repartitionById(max(tasks, 1), "_place").hint("shuffle_hash"), [key, "_place"], "left")
    return joined.drop("_place")
