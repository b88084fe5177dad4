"""License notices found by diagonal voting.

Every run of three words of every text is joined by hash to the places where notices have
it.  A hit votes for a diagonal: its place in the text less its place in the notice.  A
notice that stands in the text as it is puts all its votes on one diagonal; words put in or
left out move the rest to neighbouring diagonals, which are merged.  Where enough different
votes gather, the words there are compared with the notice: they must follow each other as in
the notice, and agree in the words that tell licenses apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import saved

GRAM = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words that tell licenses apart, in which a text must agree with a notice; so must the first number.
TELLING = r"\b(sharealike|noncommercial|noderiv|lesser|library|affero)"
# Phrases that count wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening words of common license texts and notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution share alike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution non commercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def notice_grams(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Each run of GRAM words of each phrase and notice with its place: a table as small as the two lists."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = text.split()
        rows += [(number, label, number < len(phrases), words, len(words) - GRAM + 1, i, " ".join(words[i:i + GRAM]))
                 for i in range(len(words) - GRAM + 1)]
    grams = docs.sparkSession.createDataFrame(
        rows, "notice int, label string, exact boolean, wording array<string>, grams int, place int, gram string")
    return grams.withColumn("hash", F.xxhash64(*[F.split("gram", " ")[i] for i in range(GRAM)]))


def same_notice(notice: Column, near: Column, enough: float, drift: int) -> Column:
    """Whether the words ``near`` (structs of at, word and inner) are those of ``notice``, an array of words.

    ``enough`` of the notice's words must follow in its order, at most ``drift`` left out at a time.
    Inner words are where the notice should be; the others come right after.
    """
    def spelled(words: Column) -> Column:
        """One text, with parted words joined and without the v of versions."""
        joined = F.regexp_replace(F.array_join(words, " "), r"\b(share|non|no) (alike|commercial|deriv)", "$1$2")
        return F.regexp_replace(joined, r"\bv([0-9])", "$1")

    def telling(words: Column) -> Column:
        return F.array_sort(F.array_distinct(F.regexp_extract_all(spelled(words), F.lit(TELLING), F.lit(1))))

    def number(words: Column) -> Column:
        return F.regexp_extract(spelled(words), r"\b([0-9]+)\b", 1)

    def follow(done: Column, word: Column) -> Column:
        step = F.array_position(F.slice(notice, done["next"], drift + 1), word).cast("int")
        return F.struct((done["next"] + step).alias("next"), (done["n"] + F.signum(step).cast("int")).alias("n"))

    words = F.transform(near, lambda x: x["word"])
    inner = F.transform(F.filter(near, lambda x: x["inner"]), lambda x: x["word"])
    followed = F.aggregate(words, F.struct(F.lit(1).alias("next"), F.lit(0).alias("n")), follow)["n"]
    return ((followed >= enough * F.size(notice)) & (telling(inner) == telling(notice))
            & ((number(notice) == "") | (number(words) == number(notice))))


def license_labels(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                   enough: float = 0.7, drift: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Labels of each document: those of phrases, and of notices with ``enough`` of their word runs and words found.

    Returns key, n_words, n_base (places of phrases), first_word and last_word (where the
    first and last such place starts), base_labels, labels and score (share of the best
    notice found; 1 for a phrase).  A null text has no words.  Rows equal in key and text
    each get the same result.
    """
    body = F.lower(F.coalesce(docs[text].cast("string"), F.lit("")))
    rows = docs.select(docs[key].alias("id"), F.xxhash64(docs[text].cast("string")).alias("sum"),
                       F.array_remove(F.split(body, NOT_WORD), "").alias("words"))
    # Most runs are in no notice.  The others, and the start of each text, go on with the words around them.
    grams = saved(notice_grams(docs, phrases, notices))
    known = [r[0] for r in grams.select("hash").distinct().collect()]
    around = max(len(notice.split()) for notice in [*phrases, *notices]) + drift + GRAM
    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))), lambda i: (i == 0) | F.xxhash64(
        *[F.get("words", i + j) for j in range(GRAM)]).isin(known))
    rows = rows.select("id", "sum", F.size("words").cast("long").alias("n_words"), F.explode(F.transform(places, lambda i: F.struct(
        i.alias("at"), F.slice("words", F.greatest(i - around, F.lit(0)) + 1, F.lit(2 * around)).alias("words")))).alias("x"))
    rows = rows.select("id", "sum", "n_words", "x.*", F.greatest(F.col("x.at") - around, F.lit(0)).alias("base"))
    run = [F.get("words", F.col("at") - F.col("base") + i) for i in range(GRAM)]
    hits = rows.withColumn("hash", F.xxhash64(*run)).join(F.broadcast(grams), "hash", "left")
    true_hit = F.col("gram") == F.concat_ws(" ", *run)
    # A row for each hit, and one for the start of each text, so that every text stays.
    # Hits of one diagonal have the same words near: where the notice should be, and some after it.
    first = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    end = F.col("at") - F.col("place") + F.size("wording")
    near = F.when(~F.col("exact"), F.transform(F.slice("words", first - F.col("base") + 1, end - first + drift), lambda word, i: F.struct(
        (first + i).alias("at"), word.alias("word"), (first + i < end).alias("inner"))))
    hits = hits.filter(F.coalesce(F.col("at"), F.lit(0)).eqNullSafe(0) | true_hit).select(
        "id", "sum", "n_words", "at",
        F.when(true_hit, F.struct("notice", "label", "exact", "wording", "grams", "place", near.alias("near"))).alias("hit"))
    # Each row has one start in every group that a start is in.
    copies = F.count(F.when(F.coalesce(F.col("at"), F.lit(0)) == 0, 1))
    hits = hits.select("id", "sum", "n_words", "at", "hit.*", (F.col("at") - F.col("hit.place")).alias("diagonal"))

    of_text = Window.partitionBy("id", "sum", "notice").orderBy("diagonal")
    votes = (hits.groupBy("id", "sum", "n_words", "notice", "label", "exact", "wording", "grams", "diagonal")
             .agg(F.collect_set("place").alias("places"), F.first("near").alias("near"), copies.alias("copies")))
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(of_text) > drift)
    merged = (votes.withColumn("cluster", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(of_text))
              .groupBy("id", "sum", "n_words", "notice", "label", "exact", "wording", "grams", "cluster")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
                   F.max("copies").alias("copies"), F.min("diagonal").cast("long").alias("start"), F.flatten(F.collect_list("near")).alias("near")))
    # A word near several diagonals is inner if it is for one of them.
    near = F.array_sort(F.array_distinct("near"))
    near = F.filter(near, lambda x, i: ~F.coalesce(F.get(near, i + 1)["at"] == x["at"], F.lit(False)))
    merged = merged.withColumn("near", near)
    share = F.col("found") / F.col("grams")
    base = F.col("exact") & (share == 1)
    label = F.when(base | (
        ~F.col("exact") & (share >= enough) & same_notice(F.col("wording"), F.col("near"), enough, drift)), F.col("label"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = merged.groupBy("id", "sum", "n_words").agg(
        F.max("copies").alias("copies"),
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), listed(F.when(base, F.col("label"))).alias("base_labels"),
        listed(label).alias("labels"),
        F.coalesce(F.max(F.when(base, 1.0).when(~F.col("exact"), share)), F.lit(0.0)).alias("score"))
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.drop("sum", "copies", "copy").withColumnRenamed("id", key)
