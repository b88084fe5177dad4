"""Quality rules: counts of each text, fixed limits, and robust outliers among documents alike.

Documents of one language and source should look alike.  Their transformed counts get a
robust centre and covariance by the minimum-covariance-determinant method: starting from
medians, the half of the documents nearest to the centre gives the next centre and
covariance, a few times over.  A document far from the centre by Mahalanobis distance is
rejected.  All of it is column expressions and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import saved

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
FEATURES = ("word_length", "marks", "capitals", "repeats")
# Spread that is normal for each feature, so that documents alike in it do not make others outliers.
USUAL_SPREAD = (0.15, 0.5, 0.5, 2.0)
CHI2_MEDIAN = 3.357  # of four squared standard normals
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct doc, beside the struct stats: counts of the whole text and features made from them.

    A null text has no words.  Windows of eight words are compared by their hashes; only
    texts with a repeated one are looked at further.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    rows = rows.withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))))
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ordered", F.when(again, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.withColumn("places", F.sort_array(F.transform(F.filter("ordered", lambda x, k: (
        F.get("ordered", k - 1)["h"].eqNullSafe(x["h"]) | F.get("ordered", k + 1)["h"].eqNullSafe(x["h"]))),
        lambda x: x["i"])))
    covered = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda done, i: F.struct(
        (done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last")))["n"]
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, "")).cast("long")

    rows = rows.select(
        "doc", F.size("words").cast("long").alias("n_words"), left(SPACE).alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        left(r"[\p{L}\p{N}\x20\x09-\x0D]+").alias("n_marks"), left(r"[^\p{Lu}]+").alias("n_capitals"))
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return rows.select("doc", F.struct(
        *STATISTICS, F.log(chars / words).alias("word_length"), F.log1p(100 * F.col("n_marks") / chars).alias("marks"),
        F.log1p(100 * F.col("n_capitals") / chars).alias("capitals"),
        F.log1p(100 * F.col("n_repeat_words") / words).alias("repeats"), F.spark_partition_id().alias("part")).alias("stats"))


def with_factor(estimates: DataFrame) -> DataFrame:
    """``estimates`` with the Cholesky factor of their covariance, s00 to s33, as the columns f00 to f33.

    Every entry is a column of its own, so that later entries refer to it and don't repeat it.
    """
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"s{i}{j}") - sum((F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"f{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"f{j}{j}"))
    return estimates


def with_distance(rows: DataFrame) -> DataFrame:
    """``rows`` with distance: the squared Mahalanobis distance of x0 to x3 from the centre c0 to c3."""
    size = range(len(FEATURES))
    for i in size:
        rest = F.col(f"x{i}") - F.col(f"c{i}") - sum((F.col(f"f{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z{i}", rest / F.col(f"f{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"z{i}") ** 2 for i in size), F.lit(0.0)))


def alike(row: str = "doc", language: str = "lang", source: str = "source") -> list[Column]:
    """Language and source as text, a missing one as its own value."""
    return [F.coalesce(F.col(f"{row}.{c}").cast("string"), F.lit("\0")).alias(f"_{c}") for c in (language, source)]


def robust_estimates(rows: DataFrame, steps: int = 3, least: int = 50) -> DataFrame:
    """Centre, factored covariance and scale of the features of each language and source.

    ``rows`` are those of ``with_statistics``.  Sources with fewer than ``least`` documents have
    the estimate of their whole language, and where that is missing or has fewer, of all documents.
    """
    size = len(FEATURES)
    names = [f"x{i}" for i in range(size)]
    rows = rows.filter("stats.n_words > 0").select(
        F.col("_lang"), F.col("_source"), *[F.col(f"stats.{f}").alias(n) for f, n in zip(FEATURES, names)])
    def group(language: Column, source: Column) -> Column:
        return F.struct(language.alias("language"), source.alias("source"))

    whole = F.lit("\1")
    sizes = saved(rows.groupBy("_lang", "_source").agg(F.count("*").alias("n")))
    languages = sizes.groupBy("_lang").agg(
        ((F.sum("n") >= least) & (F.col("_lang") != "\0")).alias("wide"), F.max(F.col("n") < least).alias("small"))
    rest = languages.agg(F.coalesce(F.max(F.col("small") & ~F.col("wide")), F.lit(False)).alias("rest"))
    own = F.when(F.col("n") >= least, group(F.col("_lang"), F.col("_source")))
    of_language, of_all = F.when(F.col("wide"), group(F.col("_lang"), whole)), group(whole, whole)
    counts = sizes.join(languages, "_lang").crossJoin(F.broadcast(rest))
    # A document counts for every estimate over it that some source needs.
    counts = saved(counts.select("_lang", "_source", F.coalesce(own, of_language, of_all).alias("group"), F.array_compact(
        F.array(own, F.when(F.col("small"), of_language), F.when(F.col("rest"), of_all))).alias("groups")))
    rows = saved(rows.join(counts, ["_lang", "_source"]).select(F.explode("groups").alias("group"), *names))

    def estimate(some: DataFrame) -> DataFrame:
        spread = [F.covar_pop(a, names[j]) + (USUAL_SPREAD[i] ** 2 if i == j else 0.0)
                  for i, a in enumerate(names) for j in range(i + 1)]
        places = [f"s{i}{j}" for i in range(size) for j in range(i + 1)]
        found = some.groupBy("group").agg(*[F.avg(n).alias(f"c{i}") for i, n in enumerate(names)],
                                          *[c.alias(p) for c, p in zip(spread, places)])
        return saved(with_factor(found).drop(*places))

    def distances(estimates: DataFrame) -> DataFrame:
        return with_distance(rows.join(estimates, "group"))

    def nearest(by_distance: DataFrame) -> DataFrame:
        middle = by_distance.groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("middle"))
        return by_distance.join(middle, "group").filter("distance <= middle").select("group", *names)

    middle = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5).alias(f"m{i}") for i, n in enumerate(names)])
    start = rows.join(middle, "group").withColumn("distance", sum(
        ((F.col(n) - F.col(f"m{i}")) / USUAL_SPREAD[i]) ** 2 for i, n in enumerate(names)))
    estimates = estimate(nearest(start))
    for _ in range(steps):
        estimates = estimate(nearest(distances(estimates)))
    scale = distances(estimates).groupBy("group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5) / CHI2_MEDIAN).alias("scale"), F.count("*").alias("all"))
    found = estimates.join(scale, "group").filter(F.col("all") >= least).drop("all")
    return saved(counts.select("_lang", "_source", "group").join(found, "group").drop("group"))


def judged(rows: DataFrame, estimates: DataFrame, furthest: float = 6.0) -> DataFrame:
    """``rows`` with base_failed, distance (null without an estimate) and kept."""
    names = rows.columns
    failed = (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))
    rows = rows.join(estimates, ["_lang", "_source"], "left").withColumns(
        {f"x{i}": F.col(f"stats.{f}") for i, f in enumerate(FEATURES)})
    return (with_distance(rows).select(*names, (F.col("distance") / F.col("scale")).alias("distance"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("distance") <= furthest, F.lit(True)))
            .drop("_lang", "_source"))


def quality_verdicts(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                     key: str = "doc_id") -> DataFrame:
    """key, the counts, base_failed, distance and kept of each document; repeated rows are judged one by one."""
    rows = with_statistics(docs.select(key, text, language, source), text)
    rows = saved(rows.select(F.struct(f"doc.{key}").alias("doc"), "stats", *alike("doc", language, source)))
    return judged(rows, robust_estimates(rows)).select(f"doc.{key}", *[f"stats.{s}" for s in STATISTICS],
                                                       "base_failed", "distance", "kept")


def good_documents(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass, with all their columns."""
    rows = with_statistics(docs, text).select("doc", "stats", *alike("doc", language, source))
    estimates = robust_estimates(saved(rows.select("stats", "_lang", "_source")))
    # The partition number is never negative.  It keeps the filter above the counts: below
    # them, Catalyst would have to repeat their expressions many times over.
    return judged(rows, estimates).filter((F.col("stats.part") >= 0) & F.col("kept")).select("doc.*")
