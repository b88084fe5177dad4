"""Draws the documents that are most like a target collection.

Words (and runs of words, if asked for) are hashed into buckets.  A bucket's gain says how
much more often the target has it than the corpus.  The sum of a document's gains is its
weight, and a weight with Gumbel noise makes the largest scores a draw without replacement
in proportion to the weights.

The cutoff is found without sorting the corpus.  A quantile sketch proposes a bracket of
scores around it, exact counts above and inside the bracket confirm it or widen it, and
only the rows inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import saved, slices
from vitrina.operators.measures import with_position

# Lower-cases A-Z, and puts a space for every other ASCII character but digits and letters.
TO_WORDS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
ACCURACY = 10_000  # ranks that the quantile sketch tells apart


class Buckets(dict):
    """The bucket of each feature, worked out when first asked for."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        found = self[feature] = zlib.crc32(feature) % self.count
        return found


def features(texts: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features of all texts in a row, where each text's end, and its number of words."""
    bucket, found, ends, n_words = Buckets(buckets), [], [], []
    for text in texts.cast(pa.binary()).to_pylist():
        words = (text or b"").translate(TO_WORDS).split()
        found += [bucket[word] for word in words]
        for size in range(2, longest + 1):
            found += [bucket[b" ".join(words[i:i + size])] for i in range(len(words) - size + 1)]
        ends.append(len(found))
        n_words.append(len(words))
    return np.array(found, np.int64), np.array(ends, np.int64), np.array(n_words, np.int64)


def bucket_counts(docs: DataFrame, buckets: int, longest: int, text: str = "text") -> np.ndarray:
    """How often the texts have a feature of each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(features(part.column("text"), buckets, longest)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen, "n": total[seen]})

    counted = docs.select(docs[text].cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # a row a bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the corpus, one added to each count."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, n_words, n_features and weight, the sum of the gains of its features."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, ends, n_words = features(part.column("text"), len(gains), longest)
                sums = np.concatenate([[0], np.cumsum(gains[found])])[np.concatenate([[0], ends])]
                yield pa.record_batch({"id": part.column("id"), "n_words": n_words,
                                       "n_features": np.diff(ends, prepend=0), "weight": np.diff(sums)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("id"), docs[text].cast("string").alias("text")).mapInArrow(
        add_up, f"id {kind}, n_words long, n_features long, weight long")


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0)))


def cutoff(rows: DataFrame, count: int, total: int):
    """The last of the ``count`` first rows by score (descending), id and row; 0 < count <= ``total`` rows."""
    place = 1 - count / total
    near = [max(0.0, place - 2 / ACCURACY), min(1.0, place + 2 / ACCURACY)]
    low, high = rows.agg(F.percentile_approx("score", near, ACCURACY)).first()[0]
    step = max(1, high - low)
    while True:
        above, inside = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < count <= above + inside:
            break
        low, high = (low, high + step) if above >= count else (low - step, high)
        step *= 2
    order = [F.desc("score"), F.asc("id"), F.asc("row")]
    bracket = with_position(rows.filter(F.col("score").between(low, high)), order, "place")
    return bracket.filter(F.col("place") == count - above).first()


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's key, n_words, n_features, weight, score and drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, rounded down: those
    with the highest scores, ties to the smaller key.  Among rows with the same key any may be
    drawn, and rows without a key come before others of their score.  A null text has no
    words.  Features are runs of 1 to ``longest`` words.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text), bucket_counts(target, buckets, longest))
    weighed = weigh(docs, gains, longest, key, text)
    rows = saved(weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed))
                 .withColumn("row", F.monotonically_increasing_id()))
    able = rows.filter(F.col("n_words") >= least_words)
    total = able.count()
    count = total * percent // 100
    drawn = F.lit(False)
    if count:
        last = cutoff(able, count, total)
        tie = F.struct("id", "row") <= F.struct(F.lit(last["id"]).cast(rows.schema["id"].dataType).alias("id"),
                                                F.lit(last["row"]).alias("row"))
        drawn = (F.col("n_words") >= least_words) & (
            (F.col("score") > last["score"]) | (F.col("score") == last["score"]) & tie)
    return rows.withColumn("drawn", drawn).drop("row").withColumnRenamed("id", key)


def ranked(drawn: DataFrame, key: str = "doc_id") -> DataFrame:
    """``drawn``, a result of :func:`resample`, with the rank of each drawn document, from 1; null for the others."""
    order = [F.desc("score"), F.asc(key)]
    return with_position(drawn.filter("drawn"), order, "rank").unionByName(
        drawn.filter(~F.col("drawn")).withColumn("rank", F.lit(None).cast("long")))
