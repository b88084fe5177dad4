"""Exact duplicates, source divergence and resampling against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vitrina.llm import divergence, exact, jobs, resampling

SCHEMA = "doc_id long, text string, lang string, source string, id string, n int, rank string, row int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choices(["The", "stone", "ver", "É", "ción", "x1", "don't", "日本", "la,", "of"], k=words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Null and empty texts, copies in other case, a repeated row, missing keys, long texts, clashing columns."""
    texts = [None, "", " \n", "Stone É", "sTONE É", "stone é", made_up(1, 20_000), made_up(1, 20_000)]
    texts += [made_up(seed, seed % 60) for seed in range(150)]
    places = [("en", "web"), ("en", "books"), ("es", "web"), ("es", "news"), ("es", None), (None, "web"), ("zz", "one two"), ("e n", "")]
    found = [(i, text, *places[i % 8 if i % 3 else 0], "clash", 7, "clash", 8) for i, text in enumerate(texts)]
    return [*found, found[30], found[30], (None, "alone", "en", "web", None, None, None, None), (None, None, None, None, None, None, None, None),
            (None, "twice", "en", "web", None, None, None, None), (None, "twice", "en", "web", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_equal_texts_keep_the_largest_key(docs, rows):
    groups: dict[str, list] = {}
    for key, text, *_ in rows:
        groups.setdefault(lower(text), []).append(key)
    want = Counter()
    for text, keys in groups.items():
        last = max((k for k in keys if k is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((k, last, len(keys), digest) for k in keys)
    found = exact.exact_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    kept = Counter(r["text_sha256"] for r in found if r["kept"])
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])

    left = exact.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter((lower(r["text"]), r["doc_id"]) for r in left.collect()) == Counter(
        (text, max((k for k in keys if k is not None), default=None)) for text, keys in groups.items())


def test_filter_has_every_repeated_hash_and_few_others(spark):
    hashes = spark.range(40_000).selectExpr("xxhash64(id % 30000) AS hash", "id % 30000 < 10000 AS twice")
    found = exact.with_repeated(hashes, *exact.filter_of_repeated(hashes.select("hash"), 40_000))
    counts = {(r["twice"], r["repeated"]): r["count"] for r in found.groupBy("twice", "repeated").count().collect()}
    assert (True, False) not in counts
    assert counts.get((False, True), 0) < 0.05 * counts[False, False]


def plain_divergence(rows: list[tuple], min_docs: int, most: int) -> set[tuple]:
    counts: dict[tuple, Counter] = {}
    documents: dict[str, Counter] = {}
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    found = set()

    def shares(seen: Counter, kept: list) -> dict:
        total = sum(seen[t] for t in kept)
        return {t: 1 + 10**9 * (seen[t] + 2) // (total + 2 * len(kept)) for t in kept}

    def apart(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def ranked(lang, source, part, values: dict, most=None):
        order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
        found.update((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order[:most]))

    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        sources = {s: shares(c, kept) for (other, s), c in counts.items() if other == lang}
        whole = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()), kept)
        for source, p in sources.items():
            ranked(lang, source, "pair", {s: sum(apart(p[t], q[t]) for t in kept) for s, q in sources.items() if s != source})
            ranked(lang, source, "term", {t: apart(p[t], whole[t]) for t in kept if counts[lang, source][t] and p[t] > whole[t]}, most)
    return found


def table(spark, rows, tmp_path, **more) -> str:
    """A folder with the table documents, and others."""
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for name, frame in more.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_sources_are_compared_exactly(spark, rows, tmp_path):
    found = jobs.source_divergence(spark, table(spark, rows, tmp_path)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_divergence(rows, 10, 10)


def test_many_sources_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TOGETHER", 3)
    monkeypatch.setattr(divergence, "BLOCK", 2)
    rows = [(i, made_up(i, 40), "en", f"host {i % 11}", None, None, None, None) for i in range(80)]
    found = divergence.best(divergence.Profiles(spark.createDataFrame(rows, SCHEMA)).pairs()).collect()
    want = {(lang, source, item, value, rank) for lang, source, part, item, value, rank in plain_divergence(rows, 10, 10) if part == "pair"}
    assert len(found) == 110 and {(r["lang"], r["source"], r["item"], r["value"], r["rank"]) for r in found} == want


def plain_resampling(rows: list[tuple], target: list[str | None], percent: int) -> tuple[Counter, int]:
    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))]

    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(buckets(text))
    for text in target:
        wanted.update(buckets(text))
    all_corpus, all_target = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    found, able = [], 0
    for key, text, *_ in rows:
        inside = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_target))) for b in inside)
        part = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 4294967296)))
        able += len(inside) >= 20
        found.append((key, len(inside), weight, score))
    order = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = Counter((*r, i + 1) for i, r in enumerate(order[:able * percent // 100]))
    rest = Counter(found) - Counter(r[:4] for r in drawn.elements())
    return drawn + Counter({(*r, None): n for r, n in rest.items()}), able


def test_documents_like_the_target_are_drawn(spark, rows, tmp_path):
    target = ["stone stone ver", None, "La of unseen"]
    folder = table(spark, rows, tmp_path, benchmark=spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string"))
    found = Counter(tuple(r) for r in jobs.target_resampling(spark, folder).collect())
    want, able = plain_resampling(rows, target, 10)
    assert found == want and able > 50


def test_cutoff_is_exact_with_many_ties_and_a_wrong_bracket(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id", "id AS row", "IF(id % 3 = 0, 5L, id % 7 * 1000) AS score")
    order = sorted(((5 if i % 3 == 0 else i % 7 * 1000), i) for i in range(3000))
    order.sort(key=lambda x: (-x[0], x[1]))
    for accuracy in (10_000, 3):  # the sketch is far off with 3
        monkeypatch.setattr(resampling, "ACCURACY", accuracy)
        for count in (1, 1500, 3000):
            last = resampling.cutoff(rows, count, 3000)
            assert (last["score"], last["id"]) == order[count - 1]


def test_runs_of_words_are_features():
    import pyarrow as pa
    found, ends, n_words = resampling.features(pa.array(["A b, c", None, "b c"]), 1 << 32, 2)
    assert found.tolist() == [zlib.crc32(x) for x in (b"a", b"b", b"c", b"a b", b"b c", b"b", b"c", b"b c")]
    assert ends.tolist() == [5, 5, 8] and n_words.tolist() == [3, 0, 2]
    gains = resampling.bucket_gains(np.array([3, 0]), np.array([0, 3]))
    assert gains[0] < 0 < gains[1]


def test_empty_tables(spark, tmp_path):
    folder = table(spark, [], tmp_path, benchmark=spark.createDataFrame([], "item_id int, text string"))
    for job in (jobs.exact_dedup, jobs.source_divergence, jobs.target_resampling):
        assert job(spark, folder).count() == 0
