"""Near duplicates by 64-bit SimHash fingerprints.

A text's fingerprint sums up the hashes of its word shingles.  Two texts are linked if
few bits of their fingerprints differ.  Linked pairs are found by joining binary tries
of distinct fingerprints with themselves: pairs of nodes are followed downwards
together, the bits in which they differ are added up, and a pair is dropped once they
exceed the limit.

The trie is spread over the cluster by parts of the fingerprint.  With d bits allowed
to differ and d + 2 parts, linked fingerprints agree in two parts at least, so every
link lies within one of the subtries that share two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from vitrina.llm.common import saved, slices, text_column
from vitrina.llm.components import connected_components

BITS = 64
# Pairs of trie nodes followed at a time.
MAX_NODE_PAIRS = 1 << 20


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> bytes:
    """The 8 bytes, highest bit first, of a text's fingerprint.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    size = min(shingle, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[a:b], seed) for a, b in spans]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at:at + (1 << 14)], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and simhash (a signed long) of each document; a null text counts as empty."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = b"".join([fingerprint(x, shingle) for x in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], ["key", "simhash"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("simhash", T.LongType())])
    return (docs.select(docs[key].alias("key"), text_column(docs, text).alias("text"))
            .mapInArrow(each, schema).withColumnRenamed("key", key))


def join_roots(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each entry's root) after a[i] and b[i] are joined for all i."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_roots(prints: np.ndarray, tries: np.ndarray, distance: int) -> np.ndarray:
    """For fingerprints sorted within tries, the index of the first one each is linked to.

    ``tries`` holds where each trie starts, and the end.  A node is a range of the sorted
    fingerprints.  A fingerprint has at most a fixed number of neighbours within
    ``distance`` bits, so the node pairs grow with the fingerprints, and only
    MAX_NODE_PAIRS of them are followed at a time.
    """
    labels = np.arange(len(prints))
    low, high = tries[:-1], tries[1:]
    low, high = low[high - low > 1], high[high - low > 1]
    stack = [(BITS - 1, np.stack([low, high, low, high, np.zeros_like(low)]))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        if bit < 0:
            labels = join_roots(labels, pairs[0], pairs[2])
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
        count = ones[bit]
        a, a_end, b, b_end, apart = pairs
        a_mid = a_end - (count[a_end] - count[a])
        b_mid = b_end - (count[b_end] - count[b])
        other = a != b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, apart]), np.stack([a_mid, a_end, b_mid, b_end, apart]),
            np.stack([a, a_mid, b_mid, b_end, apart + 1]),
            np.stack([a_mid, a_end, b, b_mid, apart + 1])[:, other]], axis=1)
        a, a_end, b, b_end, apart = below
        alive = (a < a_end) & (b < b_end) & (apart <= distance) & ((a != b) | (a_end - a > 1))
        below = below[:, alive]
        stack += [(bit - 1, below[:, i:i + MAX_NODE_PAIRS]) for i in range(0, below.shape[1], MAX_NODE_PAIRS)]
    return labels


def linked_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    ``prints`` has one column, simhash.  Within a subtrie only the links of a spanning
    forest are returned, so there are at most as many as fingerprints in it.
    """
    parts = np.array_split(np.arange(BITS), distance + 2)
    masks = [sum(1 << int(b) for part in pair for b in part) for pair in combinations(parts, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select("simhash", F.posexplode(F.array(*[
        F.col("simhash").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("part", "value"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain_end(batches):
            if batch is not None:
                now = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
                rest = now if rest is None else np.concatenate([rest, now], axis=1)
            if rest is None or not rest.shape[1]:
                continue
            new = np.flatnonzero((np.diff(rest[1]) != 0) | (np.diff(rest[2]) != 0)) + 1
            tries = np.concatenate([[0], new, [rest.shape[1]] if batch is None else []]).astype(np.int64)
            if len(tries) < 2:
                continue
            whole = rest[0, :tries[-1]]
            rest = rest[:, tries[-1]:]
            order = np.lexsort([whole.view(np.uint64), np.repeat(np.arange(len(tries) - 1), np.diff(tries))])
            whole = whole[order]
            labels = trie_roots(whole.view(np.uint64), tries, distance)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(whole[linked]), pa.array(whole[labels[linked]])], ["a", "b"])

    return (keyed.repartition("part", "value").sortWithinPartitions("part", "value")
            .select("simhash", "part", "value").mapInArrow(join, "a long, b long"))


def chain_end(batches: Iterator) -> Iterator:
    """``batches``, then None."""
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, simhash and component_id: the smallest key reachable over links, the own one included.

    Documents with equal fingerprints are linked.  They are grouped first, so copies
    never meet as pairs.  Null keys and repeated rows are kept; a component without any
    key has a null id.
    """
    each = saved(fingerprints(docs, shingle, key, text))
    distinct = saved(each.groupBy("simhash").agg(F.min(key).alias("low")))
    roots = connected_components(linked_fingerprints(distinct.select("simhash"), distance))
    rooted = saved(distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left")
                   .withColumn("root", F.coalesce("root", "simhash")))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("simhash", "component_id")
    return each.join(named, "simhash").select(key, "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: that of the smallest key, and of the smallest text hash among equal keys.

    A document without a key stays only if its whole component has none.  Of rows equal in key and text one stays.
    """
    order = F.struct(docs[key].isNull().alias("unnamed"), docs[key].alias("id"), F.xxhash64(docs[text].cast("string")).alias("sum"))
    found = near_duplicates(docs.select(order.alias("_order"), docs[text].alias("_text")), shingle, distance, "_order", "_text")
    firsts = found.filter(found["_order"] == found["component_id"]).select("_order").distinct()
    kept = docs.withColumn("_order", order).join(firsts, "_order", "left_semi").dropDuplicates(["_order"])
    return kept.drop("_order")
