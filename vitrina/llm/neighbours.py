"""Nearest neighbours by inner product, from robustly pruned graphs.

Vectors are dealt over shards of a bounded size, and each shard gets a directed graph.
A shard holds vectors of like length only, and is scaled to it: beside a very long vector,
the differences of all others would be lost in rounding.
To place a vector, a greedy search of the graph so far proposes neighbours; pruning keeps
those that no kept neighbour is clearly nearer to, so edges lead in all directions.  A
query walks every shard's graph with a beam, and the shards' best are merged.

Equal vectors are indexed once, with the smallest ids that hold them: copies would
otherwise crowd each other out of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import saved

DEGREE = 28
RELAXED = 1.2 ** 2  # on squared distances
STARTS = 24


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` nearest points found and their squared distances (less the query's own square)."""
    many = np.arange(len(queries))
    square = np.einsum("ij,ij->i", points, points)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, starts] = True
    seen[:, -1] = True  # edges that are not used point there
    found = np.broadcast_to(starts, (len(queries), len(starts)))
    apart = square[starts] - 2 * queries @ points[starts].T
    done = np.zeros(found.shape, bool)
    while True:
        order = np.argsort(apart, axis=1)[:, :width]
        found, apart, done = (np.take_along_axis(x, order, axis=1) for x in (found, apart, done))
        waiting = ~done
        active = waiting.any(axis=1)
        if not active.any():
            return found, apart
        best = waiting.argmax(axis=1)
        done[many[active], best[active]] = True
        near = np.where(active[:, None], edges[found[many, best]], len(points))
        new = ~seen[many[:, None], near]
        seen[many[:, None], near] = True
        near = np.where(new, near, 0)
        far = square[near] - 2 * np.matmul(points[near], queries[:, :, None])[:, :, 0]
        found, apart = np.hstack([found, near]), np.hstack([apart, np.where(new, far, np.inf).astype(apart.dtype)])
        done = np.hstack([done, ~new])


def robust_prune(points: np.ndarray, at: np.ndarray, near: np.ndarray) -> np.ndarray:
    """DEGREE neighbours or fewer for each point ``at``, out of ``near`` (filled up with len(points))."""
    size = len(points)
    near = np.where(near == at[:, None], size, near)
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = size
    vectors = points[np.minimum(near, size - 1)]
    apart = np.where(near < size, ((vectors - points[at][:, None]) ** 2).sum(axis=2), np.inf)
    square = (vectors ** 2).sum(axis=2)
    between = square[:, :, None] + square[:, None] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept, rows = np.full((len(at), DEGREE), size), np.arange(len(at))
    for slot in range(DEGREE):
        best = apart.argmin(axis=1)
        alive = np.isfinite(apart[rows, best])
        if not alive.any():
            break
        kept[alive, slot] = near[rows, best][alive]
        apart[RELAXED * between[rows, best] <= apart] = np.inf
        apart[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, width: int = 48, batch: int = 512, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Edges (DEGREE a point, unused ones len(points)) and the points where searches start."""
    size = len(points)
    order = np.random.default_rng(seed).permutation(size)
    starts = order[:STARTS]
    edges = np.full((size, DEGREE), size)
    edges[starts] = robust_prune(points, starts, np.broadcast_to(starts, (len(starts), len(starts))))
    for turn in range(2):
        at = len(starts) if turn == 0 else 0
        while at < size:
            now = order[at:at + min(batch, max(at, 32) if turn == 0 else batch)]
            at += len(now)
            near, apart = beam_search(points, edges, starts, points[now], width)
            near = np.where(np.isfinite(apart), near, size)
            edges[now] = robust_prune(points, now, np.hstack([near, edges[now]]))
            # Each new neighbour gets an edge back, and is pruned again if it has too many.
            source, target = np.repeat(now, DEGREE), edges[now].ravel()
            source, target = source[target < size], target[target < size]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            changed, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            few = place < DEGREE
            back = np.full((len(changed), DEGREE), size)
            back[np.repeat(np.arange(len(changed)), count)[few], place[few]] = source[few]
            for some in range(0, len(changed), 1024):
                part = slice(some, some + 1024)
                edges[changed[part]] = robust_prune(points, changed[part], np.hstack([edges[changed[part]], back[part]]))
    return edges, starts


def with_level(points: np.ndarray) -> np.ndarray:
    """``points``, scaled, with a coordinate that gives all the norm 1: nearest then means largest inner product."""
    points = points.astype(np.float64)
    points /= np.sqrt((points ** 2).sum(axis=1).max())
    square = (points ** 2).sum(axis=1)
    return np.hstack([points, np.sqrt(np.maximum(1 - square, 0))[:, None]]).astype(np.float32)


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, most: int, per_shard: int = 8000) -> DataFrame:
    """One row per shard: shard, the distinct vectors, up to ``most`` ids of each, edges and starts.

    ``vectors`` has id and vector.  Ids are narrowed down in two steps, so a vector that a
    third of all rows hold does not meet in one task.
    """
    def fewest(ids: str, *keys: str) -> Column:
        return F.slice(F.array_sort(ids), 1, most)

    parts = vectors.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(1024)).alias("part")).agg(F.collect_set("id").alias("ids"))
    distinct = saved(parts.withColumn("ids", fewest("ids")).groupBy("vector")
                     .agg(F.flatten(F.collect_list("ids")).alias("ids")).withColumn("ids", fewest("ids")))
    # Lengths in a band differ by a factor of 256 at most.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    distinct = distinct.withColumn("band", F.floor(F.log2(square) / 16).cast("int"))
    sizes = {band: count for band, count in distinct.groupBy("band").count().collect()}  # a few numbers
    if not sizes:
        sizes = {0: 0}
    shards = F.create_map(*[F.lit(x) for band, count in sizes.items() for x in (band, max(1, -(-count // per_shard)))])
    shard = F.pmod(F.xxhash64("vector"), shards[F.col("band")]) * 1024 + F.col("band") + 512

    def build(table: pa.Table) -> pa.Table:
        points = np.stack([x.values.to_numpy() for x in table.column("vector").combine_chunks()]).astype(np.float32)
        edges, starts = build_graph(with_level(points))
        ids = table.column("ids").combine_chunks()
        return pa.table({
            "shard": table.column("shard")[:1], "points": [points.tobytes()],
            "ids": pa.array([np.asarray(ids.flatten(), np.int64).tobytes()]),
            "counts": pa.array([np.diff(ids.offsets.to_numpy()).astype(np.int64).tobytes()]),
            "edges": [edges.astype(np.int32).tobytes()], "starts": [starts.astype(np.int32).tobytes()]})

    return saved(distinct.withColumn("shard", shard).drop("band").groupBy("shard").applyInArrow(
        build, "shard long, points binary, ids binary, counts binary, edges binary, starts binary"))


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20, width: int = 96, per_block: int = 1000,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), id and score of the ``most`` nearest vectors of each query but itself.

    Score is the inner product in double precision; ties go to the smaller id.  Vectors
    that are null, zero or hold null or non-finite numbers take no part.  Vectors must have
    one length.
    """
    def plain(df: DataFrame) -> DataFrame:
        return df.select(df[key].cast("long").alias("id"), df[vector].cast("array<float>").alias("vector")).filter(
            F.col("id").isNotNull() & usable(F.col("vector")))

    index = build_index(plain(vectors), most + 1)
    asked = plain(queries).distinct()
    blocks = max(1, -(-asked.count() // per_block))
    shards = [r[0] for r in index.select("shard").collect()]  # numbers only
    asked = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries"))
    asked = asked.withColumn("shard", F.explode(F.array(*[F.lit(s).cast("long") for s in shards]) if shards
                                                else F.array().cast("array<bigint>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda n, kind: np.frombuffer(batch.column(n)[row].as_buffer(), kind)  # noqa: B023, E731
                counts = value("counts", np.int64)
                points = value("points", np.float32).reshape(len(counts), -1)
                ids, ends = value("ids", np.int64), np.cumsum(counts)
                edges = value("edges", np.int32).reshape(len(counts), -1)
                rows = batch.column("queries")[row].values
                asked_ids = rows.field("id").to_numpy()
                wanted = np.stack([x.values.to_numpy() for x in rows.field("vector")]).astype(np.float32)
                level = with_level(points)
                for at in range(0, len(wanted), 256):
                    some = wanted[at:at + 256]
                    # A query's length doesn't change the order of its neighbours.
                    short = (some / np.abs(some).max(axis=1, keepdims=True)).astype(np.float32)
                    found, apart = beam_search(level, edges, value("starts", np.int32),
                                               np.hstack([short, np.zeros((len(some), 1), np.float32)]), width)
                    best = []
                    for i, query in enumerate(some.astype(np.float64)):
                        near = found[i][np.isfinite(apart[i])]
                        scores = points[near].astype(np.float64) @ query
                        each = np.concatenate([ids[ends[n] - counts[n]:ends[n]] for n in near])
                        scores = np.repeat(scores, counts[near])
                        other = each != asked_ids[at + i]
                        each, scores = each[other], scores[other]
                        order = np.lexsort([each, -scores])[:most]
                        best.append([{"less": -s, "id": d} for s, d in zip(scores[order].tolist(), each[order].tolist())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked_ids[at:at + 256]),
                         pa.array(best, pa.list_(pa.struct([("less", pa.float64()), ("id", pa.int64())])))], ["query_id", "best"])

    found = asked.join(index, "shard").mapInArrow(search, "query_id long, best array<struct<less: double, id: long>>")
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, most).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("rank", "one")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("one.id").alias(key), (-F.col("one.less")).alias("score"))
