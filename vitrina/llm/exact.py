"""Exact duplicates, found with a Bloom filter so that only possible copies are shuffled.

The first pass counts the hashes of all texts, 8 bytes a row, and sets a bit for each one
that occurs twice.  The second pass looks every hash up: rows without a bit have no equal
and pass straight through.  Only the others, copies and a few false positives, are grouped
by their full digest.

The filter has 16 bits a row, up to ``MOST_BITS`` (256 MB), so it may be broadcast at any
size of the corpus.  Beyond that, more rows pass for possible copies; results stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import ascii_lower, saved, text_column
from vitrina.operators.joins import salted_join

MOST_BITS = 1 << 31
BLOCK = 1 << 15  # bits of the bitmaps that Spark builds
PER_TASK = 5_000  # rows of one text that a task joins


def filter_of_repeated(hashes: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """A Bloom filter of the values of ``hash`` that occur twice or more: its blocks, and its number of bits."""
    bits = min(MOST_BITS, max(BLOCK, 1 << (16 * rows).bit_length()))
    bit = F.pmod("hash", F.lit(bits))
    twice = hashes.groupBy("hash").count().filter("count > 1").select(
        F.floor(bit / BLOCK).alias("block"), (bit % BLOCK).alias("bit"))
    return twice.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")), bits


def with_repeated(rows: DataFrame, blocks: DataFrame, bits: int) -> DataFrame:
    """``rows`` with ``repeated``: whether the filter has the bit of their ``hash``."""
    bit = F.pmod("hash", F.lit(bits))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit % BLOCK / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("block", F.floor(bit / BLOCK)).join(F.broadcast(blocks), "block", "left")
            .withColumn("repeated", found).drop("block", "bitmap"))


def digests(text: Column) -> list[Column]:
    """The hash for the filter, and the digest that decides."""
    return [F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256")]


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's group of equal texts: key, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are after A-Z became a-z; null counts as empty.  The row with the
    largest key stays, one of them if that key is repeated.  Rows without a key stay only if
    no row of their group has one.  Texts are read once: both passes run over their digests.
    """
    lower = ascii_lower(text_column(docs, text))
    rows = saved(docs.select(docs[key].alias("id"), *digests(lower), F.monotonically_increasing_id().alias("row")))
    marked = with_repeated(rows, *filter_of_repeated(rows.select("hash"), rows.count())).drop("hash")
    single = marked.filter(~F.col("repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")

    copies = marked.filter("repeated").drop("repeated")
    groups = copies.groupBy("text_sha256").agg(
        F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
    grouped = salted_join(copies, groups, "text_sha256", per_task=PER_TASK).select(
        "id", F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")
    return single.union(grouped).withColumnRenamed("id", key)


def without_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest key.

    Whole rows are shuffled only for possible copies, and each task sends on at most one of a
    group.  Equal keys are decided by a hash of the row.
    """
    lower = ascii_lower(text_column(docs, text))
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    rows = docs.select(whole, docs[key].alias("id"), *digests(lower))
    hashes = saved(docs.select(F.xxhash64(lower).alias("hash")))
    marked = with_repeated(rows, *filter_of_repeated(hashes, hashes.count()))
    kept = marked.filter("repeated").groupBy("text_sha256").agg(
        F.max_by("doc", F.struct("id", F.xxhash64("doc"))).alias("doc"))
    return marked.filter(~F.col("repeated")).select("doc.*").union(kept.select("doc.*"))
