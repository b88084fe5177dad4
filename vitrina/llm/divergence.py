"""How the sources of a language differ in their words.

CountVectorizer turns each document into a sparse vector of exact term counts.  One fit
serves all languages, as a term carries its language with it.  The vectors are summed by
source, and a source's smoothed shares of the terms are compared with those of every other
source, and of the language.

The vocabulary goes through Spark's driver, as CountVectorizer keeps it there.  It holds
the terms of ``min_docs`` documents or more, so it grows far slower than the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import saved, slices

# Lower-cases A-Z, and puts a space for every other ASCII character but letters.
TO_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SHARES = 1_000_000_000  # what the shares of a source add up to, about
BLOCK = 2000   # terms that a task compares
TOGETHER = 200  # sources that a task compares with as many others


def terms_of(rows: DataFrame, once: bool = False) -> DataFrame:
    """The source of each text, and its terms (each ``once``, if asked for), a space and the language after each."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                terms = []
                for text, lang in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("lang").to_pylist()):
                    found, tail = text.translate(TO_TERMS).split(), b" " + lang.encode()
                    terms.append([term + tail for term in (set(found) if once else found)])
                yield pa.record_batch({"source": part.column("source"),
                                       "terms": pa.array(terms, pa.list_(pa.binary())).cast(pa.list_(pa.string()))})

    return rows.select("text", "lang", "source").mapInArrow(split, "source string, terms array<string>")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all terms, as a whole number; decimals keep it exact at any count."""
    exact = "decimal(38,0)"
    top = F.lit(SHARES).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    bottom = F.greatest(total + 2 * terms, F.lit(1))  # 0 without any term
    return F.call_function("div", top.cast(exact), bottom.cast(exact)).cast("long") + 1


class Profiles:
    """Term counts by source and by language.

    ``sources``: lang, source, number (from 0 in its language), total (of its counts), and
    terms (that the language keeps).  ``counts``: lang, source, term, n, and p, its share.
    """

    def __init__(self, docs: DataFrame, min_docs: int = 10):
        """Null texts, languages and sources count as empty.  A language keeps the terms of ``min_docs`` documents or more."""
        text, lang, source = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
        rows = docs.select(text, lang, source)
        # CountVectorizer refuses a corpus without any term to keep, so there is one of no language.
        spark = docs.sparkSession
        spare = spark.range(min_docs).select(F.lit("").alias("source"), F.array(F.lit("")).alias("terms"))
        # How often a document has a term doesn't matter to the vocabulary.
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=2**31 - 1).fit(
            terms_of(rows, once=True).union(spare))
        kept = pd.DataFrame({"at": np.arange(len(model.vocabulary), dtype=np.int32), "token": model.vocabulary})
        vocabulary = spark.createDataFrame(kept, "at int, token string").filter("token != ''").select(
            "at", F.substring_index("token", " ", 1).alias("term"), F.expr("substring(token, instr(token, ' ') + 1)").alias("lang"))

        vectors = model.transform(terms_of(rows)).select("source", F.unwrap_udt("vector").alias("vector"))
        sums = (vectors.select("source", F.inline(F.arrays_zip("vector.indices", "vector.values")))
                .groupBy("source", F.col("indices").alias("at")).agg(F.sum(F.col("values").cast("long")).alias("n")))
        sums = saved(sums.join(vocabulary, "at").drop("at"))
        in_lang = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
        totals = sums.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        sources = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                   .join(in_lang, "lang", "left").fillna(0, ["total", "terms"]))
        numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
        self.sources = saved(sources.withColumn("number", numbered))
        self.counts = (sums.join(self.sources, ["lang", "source"])
                       .withColumn("p", share(F.col("n"), F.col("total"), F.col("terms"))))

    def telling_terms(self) -> DataFrame:
        """Terms more frequent in a source than in its language: lang, source, item and value, how far apart the shares are."""
        of_lang = self.sources.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
        whole = (self.counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(of_lang, "lang")
                 .select("lang", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("q")))
        p, q = F.col("p"), F.col("q")
        return self.counts.join(whole, ["lang", "term"]).filter(p > q).select(
            "lang", "source", F.col("term").alias("item"),
            F.call_function("div", (p - q) * (p - q), p + q).alias("value"))

    def pairs(self) -> DataFrame:
        """Each source with every other one of its language: lang, source, item and value, how far apart all shares are.

        Terms are dealt into blocks, and a task compares the sources of two parts in one block.
        Besides its counts, a source sends its share of an absent term to each block.
        """
        blocks = F.ceil(F.greatest("terms", F.lit(1)) / BLOCK)
        absent = self.sources.select(
            "lang", "number", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
            F.lit("").alias("term"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
        present = self.counts.select("lang", "number", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term", "p")
        parts = self.sources.groupBy("lang").agg(F.floor(F.max("number") / TOGETHER).cast("int").alias("last"))
        part = F.floor(F.col("number") / TOGETHER).cast("int")
        rows = (absent.union(present).join(parts, "lang").withColumn("part", part)
                .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
                .withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")}).drop("last", "other"))
        compared = rows.groupBy("lang", "block", "a", "b").applyInPandas(compare, "lang string, one int, two int, value long")
        sums = compared.groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))
        both = sums.union(sums.select("lang", "two", "one", "value"))
        names = self.sources.select("lang", F.col("number").alias("one"), "source")
        return both.join(names, ["lang", "one"]).join(
            names.select("lang", F.col("one").alias("two"), F.col("source").alias("item")), ["lang", "two"]).select(
            "lang", "source", "item", "value")


def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of the distances of all terms here, for each two sources of the parts ``key`` names."""
    numbers, first, at = np.unique(rows["number"].to_numpy(), return_index=True, return_inverse=True)
    terms, term = np.unique(rows["term"].to_numpy(object), return_inverse=True)
    p, absent = rows["p"].to_numpy(), rows["term"].to_numpy() == ""
    shares = np.zeros((len(numbers), len(terms)), np.int64)
    shares[at[absent]] = p[absent][:, None]
    shares[at, term] = p
    shares = shares[:, 1:]  # without the share of absent terms, which sorts first
    lang, _, a, b = key
    part, found = rows["part"].to_numpy()[first], []
    for i in np.flatnonzero(part == a):
        others = np.flatnonzero((part == b) & (numbers > numbers[i]))
        apart, both = shares[others] - shares[i], shares[others] + shares[i]
        found.append(pd.DataFrame({"lang": lang, "one": numbers[i], "two": numbers[others], "value": (apart * apart // both).sum(1)}))
    return pd.concat(found)


def best(items: DataFrame, most: int | None = None) -> DataFrame:
    """``items`` with their rank in their source, by value (descending) and item; ``most`` of them, if given."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = items.withColumn("rank", F.row_number().over(order))
    return ranked if most is None else ranked.filter(F.col("rank") <= most)
