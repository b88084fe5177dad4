"""Each operator applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (credentials, divergence, exact, licenses, neighbours, packing, quality, resampling, shards,
                         simhash, suffixes, tokens)
from vitrina.llm import toxicity as tox
from vitrina.llm.common import read_table


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to byte-level tokens and decoded again, with digests of both."""
    raw = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = tokens.round_trip(read_table(spark, folder, "documents"), raw)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut into pieces of at most 2048 tokens and packed into few sequences of that length."""
    return packed_documents(read_table(spark, folder, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    pieces = tokens.token_pieces(docs, tokens.tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the group of near duplicates they are in."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their toxicity, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = tox.train_on(docs, labels.filter(~held_out))
    return tox.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of all strings of 200 bytes that start more than once in the corpus."""
    found = suffixes.without_repeats(read_table(spark, folder, "documents"), depth=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the counts behind the quality rules and the verdict on each."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the licenses that their text names."""
    return licenses.license_labels(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Possible secrets in the documents, each with a digest instead of its value, and the verdict on it."""
    found = credentials.find_secrets(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "place", F.length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of near equal bytes, alike documents together."""
    docs = read_table(spark, folder, "documents")
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
                       "lang", "source")
    found = shards.balanced_shards(rows, ["lang", "source", "size"])
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "lang", "source")


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), most=20)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group of equal texts they are in, and whether they stay."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source is from every other one of its language, and the ten terms that tell it from the language."""
    profiles = divergence.Profiles(read_table(spark, folder, "documents"))
    found = {"pair": divergence.best(profiles.pairs()), "term": divergence.best(profiles.telling_terms(), 10)}
    pair, term = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in found.items()]
    return pair.union(term)


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Documents weighted by how much their words are like those of the benchmark, a tenth of them drawn and ranked."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return resampling.ranked(drawn).select("doc_id", "n_features", "weight", "score", "rank")
