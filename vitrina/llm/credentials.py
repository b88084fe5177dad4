"""Secrets in texts: candidates by their looks, false findings removed by a random forest.

A candidate is a long run of letters, digits and a few signs, or whatever is assigned to a
secret's name or stands as a password before a host.  The forest
sees its length, how usual its character transitions are, how much of it dictionary words
cover, where it comes from, and the words beside it.  It is trained from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import saved

RUN = "[A-Za-z0-9+/_-]"
# A JSON web token with its three parts, or a long run.
VALUE = rf"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+|(?<!{RUN}){RUN}{{16,}}+"
# Names that secrets are assigned to.
NAMES = r"(?i:pass(?:word|wd|phrase)?|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth)"
# An identifier with such a name, up to the value: a sign of assignment, an opening quote.
ASSIGNMENT = rf"""(?<![\w.-])(?>[\w.-]*?{NAMES})[\w.-]*+["'\]]*+\s*+(?::=|=>|[=:])\s*+["']?"""
# What is assigned: words in quotes, unless one is a long run, or all up to a quote or a space without the signs that end
# a phrase or lead to the next name.
SHORT = rf"{RUN}{{1,15}}+(?!{RUN})"
ASSIGNED = (rf"""(?<=")(?:{SHORT}|[^"\nA-Za-z0-9+/_-])++(?=")|(?<=')(?:{SHORT}|[^'\nA-Za-z0-9+/_-])++(?=')"""
            r"""|[^\s"'](?:[^\s"'.,;&<>)\]}]+"""
            r"""|[.,;&<>)\]}]++(?![\s"'.,;&<>)\]}/]|$|[\w-]++["']?[=:]))*+""")
# An assigned value, unless it is a name with a value of its own; the password in user:password@host; a long value.
CANDIDATE = (rf"""({ASSIGNMENT})(?!{NAMES}[\w.-]*+["']?\s*+[=:])({ASSIGNED})"""
             rf"""|(?<=\w)(:)([^\s:@/"'<>]++)(?=@\w)|({VALUE})""")
# Signs that Unicode keeps out of texts: before what leads to a value, between the two, and after the value.
LEAD, GIVEN, END = "\uFDD0", "\uFDD1", "\uFDD2"
# Formats that issuers of keys give them: AWS, GitHub, Slack, Stripe, Google, JSON web tokens.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[opsu]_[A-Za-z0-9]{36}$|^xox[abprs]-|^sk_live_|^AIza[A-Za-z0-9_-]{35}$|^eyJ[^.]+\.eyJ"
FEATURES = ["length", "digits", "capitals", "switches", "transitions", "dictionary", "assigned", "named_before", "plain_source"]


def pieces(text: Column) -> Column:
    """The text cut after each candidate: what is before it, LEAD, what leads to it, GIVEN, the candidate.  The rest comes last.

    One pass over the text finds all candidates, so long texts and long values take no more than their length.
    """
    for sign in (LEAD, GIVEN, END):
        text = F.replace(text, F.lit(sign), F.lit(" "))
    return F.split(F.regexp_replace(text, CANDIDATE, f"{LEAD}$1$3{GIVEN}$2$4$5{END}"), END)


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every candidate of every whole text: id, sum (hash of the text), number, source, place (its word, from 0), value, lead, before, login.

    ``number`` counts the candidates of a text from 0.  ``lead`` is what stands right before the
    value, ``before`` the end of what stands before that.  ``login``: a password before a host.
    """
    def spaces(part: Column) -> Column:
        return F.size(F.split(part, r"\s+")) - 1

    rows = docs.select(docs[key].alias("id"), F.xxhash64(docs[text].cast("string")).alias("sum"),
                       docs[source].cast("string").alias("source"), F.monotonically_increasing_id().alias("row"),
                       pieces(docs[text].cast("string")).alias("pieces"))
    rows = rows.select("id", "sum", "source", "row", F.posexplode("pieces").alias("number", "piece"))
    gap, value = F.substring_index("piece", LEAD, 1), F.substring_index("piece", GIVEN, -1)
    lead = F.substring_index(F.substring_index("piece", LEAD, -1), GIVEN, 1)
    rows = rows.filter(F.col("piece").contains(GIVEN)).select(
        "id", "sum", "source", "row", "number", value.alias("value"), F.substring(gap, -40, 40).alias("before"), lead.alias("lead"),
        spaces(F.concat(gap, lead)).alias("skipped"), spaces(value).alias("inside"))
    earlier = Window.partitionBy("row").orderBy("number")
    place = F.sum(F.col("skipped") + F.col("inside")).over(earlier) - F.col("inside")
    return rows.select("id", "sum", "number", "source", place.cast("int").alias("place"), "value",
                       F.concat(F.regexp_extract("before", r"(\S*)$", 1), "lead").alias("lead"), "before",
                       (F.col("lead") == ":").alias("login"))


def usual_parts(docs: DataFrame, text: str = "text", language: str = "lang", least: float = 1e-5) -> DataFrame:
    """What usual text is made of: part and n.

    Parts are all pairs of letters, with how often they occur, and the dictionary: words of
    three letters and more that make up a share of ``least`` of a language's words.  A word
    seen once is none, as it can be a piece of a secret.  The empty part has the number of all pairs.
    """
    spoken = docs[language].cast("string") if language in docs.columns else F.lit(None).cast("string")
    words = docs.select(spoken.alias("spoken"), F.explode(F.split(F.lower(docs[text].cast("string")), r"[^\p{L}]+")).alias("part"))
    words = saved(words.filter(F.length("part") >= 2).groupBy("spoken", "part").agg(F.count("*").alias("n")))
    pairs = words.select("n", F.explode(letter_pairs(F.col("part"))).alias("part")).groupBy("part").agg(F.sum("n").alias("n"))
    sizes = words.groupBy("spoken").agg(F.sum("n").alias("all"))
    usual = words.join(F.broadcast(sizes), words["spoken"].eqNullSafe(sizes["spoken"])).filter(
        (F.length("part") >= 3) & (F.col("n") > 1) & (F.col("n") >= least * F.col("all")))
    total = pairs.agg(F.lit("").alias("part"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return saved(pairs.unionByName(usual.groupBy("part").agg(F.sum("n").alias("n"))).unionByName(total))


def letter_pairs(word: Column) -> Column:
    letters = F.split(word, "")
    return F.array_compact(F.zip_with(letters, F.slice(letters, 2, F.size(letters)), lambda a, b: F.concat(a, b)))


def with_features(found: DataFrame, usual: DataFrame) -> DataFrame:
    """``found`` with FEATURES; ``usual`` is what ``usual_parts`` returns."""
    value, size = F.col("value"), F.length("value")
    low = F.lower("value")
    words = F.filter(F.split(low, r"[^\p{L}]+"), lambda x: F.length(x) >= 3)
    # Each distinct value's parts, under its hash, as a value can be long.
    parts = found.select("value").distinct().select(F.xxhash64("value").alias("hash"), F.concat(
        F.coalesce(letter_pairs(low), F.array().cast("array<string>")), words).alias("parts"))
    parts = parts.select("hash", F.explode("parts").alias("part")).groupBy("hash", "part").agg(F.count("*").alias("times"))
    total = F.broadcast(usual.filter("part = ''").select(F.col("n").alias("total")))
    is_pair = F.length("part") == 2
    known = parts.join(usual, "part", "left").crossJoin(total).groupBy("hash").agg(
        F.sum(F.when(is_pair, F.col("times") * F.log((F.coalesce("n", F.lit(0)) + 1.0) / (F.col("total") + 1.0)))).alias("strange"),
        F.sum(F.when(~is_pair & F.col("n").isNotNull(), F.col("times") * F.length("part"))).alias("covered"))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    return found.withColumn("hash", F.xxhash64("value")).join(known, "hash", "left").select(
        *found.columns, size.cast("double").alias("length"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / size).alias("digits"),
        (F.length(F.regexp_replace(value, "[^A-Z]", "")) / size).alias("capitals"),
        (F.length(kinds) / size).alias("switches"),
        (F.coalesce("strange", F.lit(0.0)) / size).alias("transitions"),
        (F.coalesce("covered", F.lit(0)) / size).alias("dictionary"),
        flag(F.col("lead").rlike("[=:]")).alias("assigned"),
        flag(F.concat_ws(" ", "before", "lead").rlike(NAMES)).alias("named_before"),
        flag(F.col("source").rlike(r"(?i)test|example|docs?/|\.md$")).alias("plain_source"))


def labelled_by_format(found: DataFrame) -> DataFrame:
    """``found`` with label: 1 for issued formats and values assigned to a secret's name, else 0.

    Null where the format can't tell: several words in quotes, and what stands before a host without a scheme.
    """
    named = F.concat_ws(" ", "before", "lead").rlike(rf"({NAMES})\W*$") & ~F.col("value").rlike("^[A-Za-z]+$")
    in_url = F.col("login") & F.col("before").rlike(r"://[^\s/]*$")
    unsure = F.col("value").rlike(r"\s") | (F.col("login") & (F.length("value") < 16))
    return found.withColumn("label", F.when(F.col("value").rlike(ISSUED) | in_url, 1.0).when(~unsure, named.cast("double")))


def train(labelled: DataFrame, per_label: int = 10_000, trees: int = 30, seed: int = 11) -> PipelineModel | None:
    """A forest from featured findings with a label (0 or 1), at most ``per_label`` distinct values of each.

    None if only one label occurs: then there is nothing to tell apart.
    """
    distinct = labelled.filter("label is not null").groupBy("value").agg(F.max("label").alias("label"), *[F.max(f).alias(f) for f in FEATURES])
    some = [distinct.filter(F.col("label") == x).orderBy(F.xxhash64("value"), "value").limit(per_label) for x in (0.0, 1.0)]
    sample = saved(some[0].unionByName(some[1]))
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, least: float = 0.5, key: str = "doc_id",
                 text: str = "text", source: str = "source") -> DataFrame:
    """Candidates with their score and whether they are secrets: id, sum, number, place, value, lead, score, secret.

    ``labelled`` holds findings as ``candidates`` returns them, with a label; by default the
    corpus' own findings are labelled by format.  Without two kinds of labels, the format
    decides.  Null texts have no candidates.
    """
    found = saved(candidates(docs, key, text, source))
    usual = usual_parts(docs, text)
    featured = with_features(found, usual)
    model = train(labelled_by_format(featured) if labelled is None else with_features(labelled, usual))
    if model is None:
        scored = labelled_by_format(featured).withColumn("score", F.coalesce("label", F.lit(0.0)))
    else:
        scored = model.transform(featured).withColumn("score", vector_to_array("probability")[1])
    return scored.select("id", "sum", "number", "place", "value", "lead", "score", (F.col("score") >= least).alias("secret"))


def without_secrets(docs: DataFrame, mark: str = "[secret]", key: str = "doc_id", text: str = "text",
                    source: str = "source") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``.  Other documents keep their text as it is.

    A long value found secret anywhere is one wherever it stands; a short one, which can be a
    usual word, only where it is assigned.
    """
    found = saved(find_secrets(docs, None, 0.5, key, text, source))
    known = found.filter("secret").filter(F.col("value").rlike(f"^({VALUE})$")).select("value").distinct()
    hidden = found.join(known.withColumn("known", F.lit(True)), "value", "left").groupBy("sum", "number").agg(
        F.max(F.col("secret") | F.coalesce("known", F.lit(False))).alias("secret"))
    by_text = hidden.groupBy("sum").agg(F.array_sort(F.collect_list(F.struct("number", "secret"))).alias("hidden")).filter(
        F.exists("hidden", lambda x: x["secret"]))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(docs[text].cast("string")).alias("sum"))
    # The rest of the text is a piece without a verdict.
    clean = F.array_join(F.zip_with(pieces(F.col(f"doc.{text}").cast("string")), "hidden", lambda piece, x: F.when(
        x["secret"], F.concat(F.substring_index(piece, GIVEN, 1), F.lit(mark))).otherwise(piece)), "")
    clean = F.replace(F.replace(clean, F.lit(LEAD), F.lit("")), F.lit(GIVEN), F.lit(""))
    rows = rows.join(by_text, "sum", "left")
    return rows.select(F.when(F.col("hidden").isNull(), F.col("doc")).otherwise(
        F.col("doc").withField(text, clean)).alias("doc")).select("doc.*")
