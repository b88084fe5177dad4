"""Shards of near equal bytes, cut along the documents' metadata as in a k-d tree.

Every step cuts each node at the weighted median of its widest dimension, so documents
that are alike share a shard.  Medians are found from histograms, which executors add up:
the driver sees a fixed number of sums and keeps one bound per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import saved

BINS = 12  # bits that a pass over the histogram settles
PLACES = 62  # bits of a coordinate: the upper 22 tell the metadata, the rest any order within it


def coordinate(value: Column, kind: str) -> Column:
    """22 bits for a value: numbers by magnitude, text by hash, as its order means nothing."""
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        place = (F.log1p(F.greatest(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0))) * 90_000).cast("long")
    else:
        place = F.shiftrightunsigned(F.xxhash64(value.cast("string")), PLACES - 20)
    return F.least(place, F.lit((1 << 22) - 1))


def weighted_median(rows: DataFrame, axis: dict[int, int], share: float, close: float) -> dict[int, int]:
    """For each node, the bound on its axis below which about ``share`` of its bytes lie."""
    place = F.element_at("places", F.element_at(F.create_map(*[F.lit(x) for p in axis.items() for x in p]), F.col("node")) + 1)
    low, below, total = {n: 0 for n in axis}, {n: 0 for n in axis}, {}
    open_nodes, width = set(axis), PLACES
    while open_nodes and width > 0:
        width = max(0, width - BINS)
        floor = F.element_at(F.create_map(*[F.lit(x) for n in axis for x in (n, low[n])]), F.col("node"))
        bins = F.shiftright(place - floor, width)
        inside = (bins >= 0) & (bins < (1 << BINS)) & F.col("node").isin(*open_nodes)
        sums = rows.withColumn("bin", F.when(inside, bins).otherwise(-1)).groupBy("node", "bin").agg(F.sum("size").alias("size"))
        by_node: dict[int, list[tuple[int, int]]] = {n: [] for n in axis}
        for node, number, size in sums.collect():  # at most 2 ** BINS + 1 sums for each node
            by_node[node].append((number, size))
        for node in list(open_nodes):
            total.setdefault(node, sum(s for _, s in by_node[node]))
            goal = share * total[node]
            for number, size in sorted(x for x in by_node[node] if x[0] >= 0):
                if below[node] + size >= goal:
                    low[node] += number << width
                    # The last pass puts the document at the median on the side that comes out nearer.
                    over = below[node] + size - goal
                    if over <= close * total[node] or (width == 0 and over < goal - below[node]):
                        low[node] += 1 << width
                        open_nodes.discard(node)
                    break
                below[node] += size
    return low


def balanced_shards(docs: DataFrame, dimensions: list[str], size: str = "size", shards: int = 8,
                    close: float = 0.0005) -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot (gapless from 0 within the shard).

    ``shards`` is a power of two.  Rows with equal metadata are told apart by a hash of the
    whole row, so a value that a third of all rows share is cut like any other.  Only rows
    equal in every column stay together.
    """
    if shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    kinds = dict(docs.dtypes)
    order = F.shiftrightunsigned(F.xxhash64(*names), 64 - (PLACES - 22))
    places = F.array(*[F.shiftleft(coordinate(F.col(d), kinds[d]), PLACES - 22) + order for d in dimensions])
    rows = saved(docs.select(F.struct(*names).alias("doc"), F.col(size).alias("size"), places.alias("places"), F.lit(0).alias("node")))
    nodes = 1
    while nodes < shards:
        spread = rows.groupBy("node").agg(*[
            (F.stddev_pop(F.shiftright(F.col("places")[i], PLACES - 22))).alias(f"d{i}") for i in range(len(dimensions))])
        axis = {r[0]: max(range(len(dimensions)), key=lambda i, r=r: r[i + 1]) for r in spread.collect()}  # one row a node
        if not axis:
            break
        bounds = weighted_median(rows, axis, 0.5, close)
        above = F.lit(False)
        for node, bound in bounds.items():
            above = F.when(F.col("node") == node, F.col("places")[axis[node]] >= bound).otherwise(above)
        rows = rows.withColumn("node", F.col("node") * 2 + above.cast("int"))
        nodes *= 2
    rows = saved(rows.select("doc", F.col("node").alias("shard"), F.pmod(F.xxhash64("doc"), F.lit(4096)).alias("part")))
    return with_slots(rows).select("doc.*", "shard", "slot")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard: within one of many parts by a window, then by what earlier parts hold."""
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.xxhash64("doc")))
    return rows.withColumn("own", own).join(before, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("own") - 1)
