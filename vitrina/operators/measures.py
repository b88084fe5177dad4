"""Grouped measures, top-k lists, shares, bins, scaling and positions.

Scale notes, which every function here follows:

* Group keys are filtered to non-null first: a dashboard never shows a null
  group, and Spark (unlike pandas) would keep one.
* Sums and counts are algebraic, so Spark aggregates partially before the
  shuffle; a hot key (a walk-in client, a best-selling product) collapses to
  one partial row per task instead of landing whole in one reducer.
* Totals for shares, bounds for bins and scaling come from a one-row
  aggregate joined back by broadcast.  One row is a proven size bound, and no
  global window ever pulls the rows into a single task.
* Top-k uses ``orderBy().limit(k)``, planned as ``TakeOrderedAndProject``:
  each task keeps k rows, the final merge sees k per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import cents, col, from_cents
from vitrina.session import shared_folder


def non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` are all non-null."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.filter(cond)


def money_by(df: DataFrame, keys: Sequence[str], measure: str,
             alias: str | None = None) -> DataFrame:
    """Exact money sum per non-null key, 0 for a group of nulls only."""
    return (non_null(df, keys).groupBy(*keys)
            .agg(from_cents(F.coalesce(F.sum(cents(measure)), F.lit(0))).alias(alias or measure)))


def count_by(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Row count per non-null key."""
    return non_null(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def distinct_by(df: DataFrame, keys: Sequence[str], counted: str, alias: str) -> DataFrame:
    """Distinct non-null ``counted`` values per non-null key.

    Spark first aggregates on (key, value) with partial aggregation, then
    counts per key, so a key holding many rows never meets one reducer whole.
    """
    return non_null(df, keys).groupBy(*keys).agg(F.count_distinct(F.col(counted)).alias(alias))


def top_k(df: DataFrame, k: int, measure: str, key: str | Sequence[str],
          descending: bool = True) -> DataFrame:
    """The k groups with the largest (or smallest) measure, ties by ascending key."""
    keys = [key] if isinstance(key, str) else list(key)
    first = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(first, *[F.col(k_).asc() for k_ in keys]).limit(k)


def ranked_top(df: DataFrame, k: int, measure: str, key: str,
               rank: str = "rango") -> DataFrame:
    """Top k with a 1..k rank column first (the window sees at most k rows)."""
    top = top_k(df, k, measure, key)
    order = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias(rank), key, measure)


def with_share(grouped: DataFrame, measure: str, share: str = "share",
               money: bool = False) -> DataFrame:
    """Add measure / total over all groups; null when the total is 0.

    With ``money`` the measure holds two-decimal amounts and the total is
    added in exact cents, so the shares do not depend on summation order.
    """
    if money:
        total = grouped.agg(from_cents(F.sum(cents(measure))).alias("_total"))
    else:
        total = grouped.agg(F.sum(F.col(measure).cast("double")).alias("_total"))
    return (grouped.crossJoin(F.broadcast(total))
            .withColumn(share, F.when(F.col("_total") != 0,
                                      F.col(measure).cast("double") / F.col("_total")))
            .drop("_total"))


def options(df: DataFrame, fields: Mapping[str, str | Column],
            keep_null: bool | Mapping[str, bool] = False) -> DataFrame:
    """Distinct values of several fields in long form (campo, valor), one pass.

    Each row is expanded into one (campo, valor) pair per field and the pairs
    are de-duplicated with partial aggregation.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("campo"),
                               col(value).cast("string").alias("valor"))
                      for name, value in fields.items()])
    long = df.select(F.inline(pairs))
    if isinstance(keep_null, Mapping):
        allowed = [name for name, keep in keep_null.items() if keep]
        long = long.filter(F.col("valor").isNotNull() | F.col("campo").isin(allowed))
    elif not keep_null:
        long = long.filter(F.col("valor").isNotNull())
    return long.distinct()


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the minimum and the maximum.

    x falls in bin floor((x - lo) / w) + 1 with the maximum in the last bin;
    when lo = hi every value is in bin 1.  Only non-empty bins are returned.
    """
    values = df.select(F.col(column).alias("_x")).filter(F.col("_x").isNotNull())
    bounds = values.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / width) + 1, F.lit(bins)))
        .cast("int").alias("bin"),
        "_lo", "_hi")
    counted = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("frecuencia"))
    return (counted.crossJoin(F.broadcast(bounds))
            .select("bin",
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("lim_inf"),
                    (F.col("_lo") + F.col("bin") * width).alias("lim_sup"),
                    "frecuencia"))


def min_max_scaled(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add (x - lo) / (hi - lo) per column; 0 when flat, null when x is null."""
    bounds = df.agg(*[agg for name in columns
                      for agg in (F.min(name).alias(f"_lo_{name}"),
                                  F.max(name).alias(f"_hi_{name}"))])
    out = df.crossJoin(F.broadcast(bounds))
    for name, scaled in columns.items():
        lo, hi, x = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(name)
        out = out.withColumn(
            scaled,
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((x - lo).cast("double") / (hi - lo).cast("double")))
    return out.drop(*[c for name in columns for c in (f"_lo_{name}", f"_hi_{name}")])


def with_position(df: DataFrame, order: Sequence[Column], name: str = "posicion") -> DataFrame:
    """Add the 1-based place of every row in a total order, without a global window.

    The rows are range-partitioned on the order and sorted inside each
    partition, so every task holds one slice of the order.  The slice is
    written to the checkpoint folder (a stable layout that survives executor
    loss), each slice's size is counted (one row per slice) and the running
    offsets are broadcast back.  No task ever holds more than its slice.
    """
    spark = df.sparkSession
    shared_folder(spark)  # checkpoint() below writes there
    # no slice count: adaptive execution may merge neighbouring slices, which
    # keeps the order (slices stay contiguous ranges)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_seq", F.monotonically_increasing_id()))
    # partition index in the upper 31 bits, record index in the lower 33
    ordered = ordered.withColumn("_slice", F.shiftright("_seq", 33)).checkpoint(eager=True)
    sizes = ordered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    local = F.col("_seq") - F.shiftleft(F.col("_slice"), 33)
    return (ordered.join(F.broadcast(offsets), "_slice")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_seq", "_slice", "_offset"))


def approx_percentiles(df: DataFrame, column: str, percents: Sequence[int],
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (values that occur in the data), one row each.

    ``percentile_approx`` keeps a bounded quantile sketch per task and merges
    the sketches, so its memory does not grow with the rows; the rank error is
    at most n / accuracy.
    """
    fractions = F.array(*[F.lit(p / 100.0) for p in percents])
    labels = F.array(*[F.lit(int(p)) for p in percents])
    sketch = df.agg(F.percentile_approx(F.col(column), fractions, accuracy).alias("_v"))
    return (sketch.filter(F.col("_v").isNotNull())
            .select(F.inline(F.arrays_zip(labels.alias("percentil"), F.col("_v").alias(column))))
            .select(F.col("percentil").cast("int"), F.col(column).cast("double")))


def headline(rows: DataFrame, measure: str, label: str, names: Sequence[str]) -> DataFrame:
    """Total, row count, mean of ``measure`` and the ``label`` with the largest total.

    One pass: rows are reduced per label first (partial aggregation absorbs a
    dominant label), and the four figures come from that per-label table.  The
    top label ignores null labels, breaks ties by the smaller label and is
    'N/A' when there is none; the total is 0 and the mean null on no rows.
    ``names`` gives the four output column names in that order.
    """
    per_label = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(measure)).alias("_c"),
        F.count(F.col(measure)).alias("_k"))
    tag = F.col(label)
    figures = per_label.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_c"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_k"), F.lit(0)).alias("_k"),
        F.min_by(tag, F.when(tag.isNotNull(),
                             F.struct(-F.coalesce(F.col("_c"), F.lit(0)), tag))).alias("_top"))
    total, count, mean, top = names
    return figures.select(
        from_cents("_c").alias(total),
        F.col("_n").cast("long").alias(count),
        F.try_divide(from_cents("_c"), F.col("_k")).cast("double").alias(mean),
        F.coalesce(F.col("_top"), F.lit("N/A")).alias(top))


def with_bands(df: DataFrame, measures: Mapping[str, str], bands: int = 5) -> DataFrame:
    """Add a band from 1 (smallest) to ``bands`` for each whole-number measure.

    A row's band is 1 + floor(bands * below / rows), where ``below`` is the number of rows
    with a smaller value, so equal values share a band.  ``measures`` maps a column to the
    name of its band; null has none.

    The bands follow from the count of each distinct value.  The values are range-partitioned
    and counted up slice by slice, and only the values at which a band starts reach Spark's
    driver, so no window spans all rows.
    """
    shared_folder(df.sparkSession)  # checkpoint() below writes there
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in measures])
    counts = (df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
              .groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")))
    ordered = (counts.repartitionByRange("measure", "value")
               .withColumn("slice", F.spark_partition_id()).checkpoint())
    slices = ordered.groupBy("measure", "slice").agg(F.sum("n").alias("in_slice"))
    earlier = Window.partitionBy("measure").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("measure", "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"),
                           F.sum("in_slice").over(Window.partitionBy("measure")).alias("rows"))
    smaller = (Window.partitionBy("measure", "slice").orderBy("value")
               .rowsBetween(Window.unboundedPreceding, -1))
    below = F.col("before") + F.coalesce(F.sum("n").over(smaller), F.lit(0))
    placed = ordered.join(F.broadcast(slices), ["measure", "slice"]).withColumn("below", below)
    starts = placed.groupBy("measure").agg(*[
        F.min(F.when(F.col("below") * bands >= F.col("rows") * band, F.col("value"))).alias(str(band))
        for band in range(1, bands)])
    found = {row["measure"]: row[1:] for row in starts.collect()}
    for measure, name in measures.items():
        band = F.lit(1)
        for start in found.get(measure, ()):
            if start is not None:
                band = band + (F.col(measure).cast("long") >= start).cast("int")
        df = df.withColumn(name, F.when(F.col(measure).isNotNull(), band))
    return df


def with_share_in(grouped: DataFrame, within: Sequence[str], measure: str, share: str = "share") -> DataFrame:
    """Add a money measure's share of the total of its ``within`` group; null when that is 0.

    For grouped results, where a group has few rows.
    """
    total = from_cents(F.sum(cents(measure)).over(Window.partitionBy(*within)))
    return grouped.withColumn(share, F.when(total != 0, F.col(measure) / total))
