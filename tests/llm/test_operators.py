"""The operators against plain versions of themselves, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from vitrina.llm import (components, credentials, licenses, neighbours, packing, quality, shards, simhash, suffixes,
                         tokens, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, words string, n_words int"


def text(seed: int, size: int) -> str:
    pick = random.Random(seed)
    parts = ["the", "ver", "ción", "é", "stone", "ing", "Ö", "ra", "lo", "mi"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, a null key, a repeated row, copies, a near copy, a long text, clashing columns."""
    passage = text(99, 80)
    texts = [None, "", " \n ", text(1, 300), text(1, 300), text(1, 300) + " more", text(2, 5000), passage + text(3, 40),
             text(4, 40) + passage, "For " * 300, "Σ 'S don't x  y\n\nÁ 1234 日本語 \U0001f600!", "a b"]
    rows = [(i, t, "en", "src", "clash", 7) for i, t in enumerate(texts)]
    rows += [rows[6], (None, text(5, 50), None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(docs) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_byte_tokens_equal_tiktoken_and_decode_back(docs):
    raw = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=tokens.BYTE_PATTERN, mergeable_ranks=tokens.read_ranks(raw), special_tokens={})
    encoded = tokens.encode_texts(docs, raw)
    want = Counter((k, tuple(plain.encode_ordinary(t))) for k, t in rows_of(docs))
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in encoded.collect()) == want
    decoded = tokens.decode_ids(encoded, raw).collect()
    assert Counter((r["doc_id"], bytes(r["decoded"])) for r in decoded) == Counter((k, t.encode()) for k, t in rows_of(docs))
    assert all(not r["ends"] or r["ends"][-1] == len(r["decoded"]) for r in decoded)
    back = Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in tokens.round_trip(docs, raw).collect())
    assert back == Counter((k, tuple(plain.encode_ordinary(t)), t.encode()) for k, t in rows_of(docs))


def test_pieces_equal_the_tokenizer_and_pack_without_gaps(docs):
    from tokenizers import Tokenizer
    raw = tokens.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_str(raw.decode())
    pieces = tokens.token_pieces(docs, raw, capacity=256)
    got = Counter((r["doc_id"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in pieces.collect())
    want = Counter()
    for key, one in rows_of(docs):
        ids = plain.encode(one, add_special_tokens=False).ids + [0]
        want.update((key, i, tuple(ids[i:i + 256])) for i in range(0, len(ids), 256))
    assert got == want
    packed = packing.pack(pieces.drop("ids"), 256, per_partition=20).collect()
    assert len(packed) == sum(want.values())
    by_sequence: dict[int, list] = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert packing.pack(pieces.drop("ids").limit(0), 256).count() == 0


def test_bound_never_exceeds_a_packing():
    for seed in range(30):
        sizes = np.random.default_rng(seed).integers(1, 101, 60)
        sequence, _ = packing.best_fit(sizes, 100)
        assert -(-sizes.sum() // 100) <= packing.fewest_sequences(sizes, 100) <= sequence.max() + 1


def test_repeated_strings_go_like_in_a_plain_search(docs):
    depth, rows = 200, [t.encode() for _, t in rows_of(docs)]
    seen = Counter(t[i:i + depth] for t in rows for i in range(len(t) - depth + 1))
    want = Counter()
    for (key, _), t in zip(rows_of(docs), rows):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - depth + 1):
            if seen[t[i:i + depth]] > 1:
                gone[i:i + depth] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[key, bytes(np.frombuffer(t, np.uint8)[~gone]), int(gone.sum()), spans] += 1
    got = suffixes.without_repeats(docs, depth).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in got) == want
    cut = suffixes.documents_without_repeats(docs, depth)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_fingerprints_and_groups(docs):
    def plain(one: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), one))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(k, plain(t)) for k, t in rows_of(docs)]
    low = {k: k for k, _ in prints if k is not None}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if a is not None and b is not None and (x ^ y).bit_count() <= 3:
                    low[a] = min(low[a], low[b])
    for r in simhash.near_duplicates(docs).collect():
        assert (r["simhash"] & (1 << 64) - 1) in {p for k, p in prints if k == r["doc_id"]}
        assert r["doc_id"] is None or r["component_id"] == low[r["doc_id"]]
    kept = [r["doc_id"] for r in simhash.without_near_duplicates(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(low.values())) and kept.count(None) == 1


def test_texts_stay_apart_under_one_key_or_none(spark):
    one, other, third, last = (text(i, 80) for i in range(4))
    rows = [(1, one), (1, other), (2, one), (None, one), (None, third), (None, third), (3, last), (3, last)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (1, other), (None, third), (3, last)])


def test_trie_join_finds_all_links():
    base = np.random.default_rng(1).integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.random.default_rng(2).integers(0, 64, (40, 6)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << flips[:, i]) ^ (np.uint64(1) << flips[:, i - 1])
                                               for i in range(6)]]))
    got = simhash.trie_roots(prints, np.array([0, len(prints)]), 3)
    want = np.arange(len(prints))
    for i in range(len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3)
        want = simhash.join_roots(want, np.full(len(near), i), near)
    assert (got == want).all()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(31)}, 100: 100, 101: 100}
    assert components.connected_components(edges.limit(0)).count() == 0


def test_quality_counts_and_filter(docs):
    def plain(one: str) -> tuple:
        words, seen, lines = re.findall(r"[^\x20\x09-\x0D]+", one), set(), 0
        for line in one.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                lines += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", one)), lines, len(again)

    found = quality.quality_verdicts(docs).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((k, *plain(t)) for k, t in rows_of(docs))
    assert all(not r["kept"] for r in found if r["n_words"] < 20)
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and good.count() == sum(r["kept"] for r in found)


def test_robust_distance_rejects_symbols_among_prose(spark):
    rows = [(i, text(i, 120), "en", "s") for i in range(80)]
    rows.append((999, text(999, 120).replace(" ", "$$$ "), "en", "s"))
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in found.filter("not kept").collect()] == [999]


def test_small_sources_and_languages_are_judged_too(spark):
    rows = [(i, text(i, 120), "en", "s") for i in range(80)]
    small = [("en", "t"), ("de", "s"), (None, None)]
    rows += [(100 + i, text(100 + i, 120), *small[i % 3]) for i in range(9)]
    rows += [(900 + i, text(900 + i, 120).replace(" ", "$$$ "), *one) for i, one in enumerate(small)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r["doc_id"] for r in found.filter("not kept").collect()) == [900, 901, 902]


def test_license_phrases_and_longer_notices(spark):
    rows = [(1, "Released under the MIT License. x Under the MIT license"), (2, None), (3, "mit license under the"),
            (4, "Redistribution and use, in source or in binary forms, with or without modification, are permitted"),
            (5, "CC BY-NC 4.0"), (5, "CC BY-NC 4.0"), (6, "the Apache License, Version 2.0"), (None, None), (None, None),
            (7, "under the MIT license"), (7, "under the MIT license"), (7, "under the MIT license")]
    found = licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
                  for r in found.collect())
    assert got == {(1, 10, 2, 1, 6, "mit", "mit"): 1, (2, 0, 0, None, None, "", ""): 1, (3, 4, 0, None, None, "", ""): 1,
                   (4, 15, 0, None, None, "", "bsd"): 1, (5, 5, 1, 0, 0, "cc-by-nc", "cc-by-nc"): 2,
                   (6, 6, 1, 1, 1, "apache-2", "apache-2"): 1, (None, 0, 0, None, None, "", ""): 2,
                   (7, 4, 1, 0, 0, "mit", "mit"): 3}


def test_licenses_with_alike_notices_are_told_apart(spark):
    commons, gnu = "Licensed under a Creative Commons Attribution{} 4.0 International License", "under the terms of the GNU {} License"
    after = " as published by the Free Software Foundation"
    rows = {commons.format(""): "cc-by", commons.format("-ShareAlike"): "cc-by-sa", commons.format("-Share Alike"): "cc-by-sa",
            commons.format("-NonCommercial"): "cc-by-nc", gnu.format("General Public") + after: "gpl",
            gnu.format("Lesser General Public") + after: "lgpl", gnu.format("Affero General Public") + after: "agpl",
            "This work is licensed under the GNU General Public License version 2": "gpl-2",
            "This work is licensed under the GNU General Public License (GPL), version 3.": "gpl-3",
            "x This work is licensed under the GNU General Public License v3": "gpl-3"}
    found = licenses.license_labels(spark.createDataFrame([(t, t) for t in rows], "doc_id string, text string"))
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == rows


def test_secrets_are_masked_and_words_are_not(spark):
    # Keys and passwords here are made up for the test.
    pick = random.Random(4)
    made = ["AKIA" + "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZ234567", k=16)) for _ in range(40)]
    rows = [(i, f"{text(i, 30)} {key} and card {pick.randint(10**15, 10**16 - 1)} end", "s") for i, key in enumerate(made)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in credentials.without_secrets(docs).collect()}
    assert len(clean) == 41 and clean[None] is None
    for i, before, _ in rows:
        assert clean[i] == before.replace(made[i], "[secret]")


def test_every_value_of_a_word_is_a_candidate(spark):
    # Keys and tokens here are made up for the test.
    key, web = "ghp_" + "a1B2c3" * 6, "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJl"
    rows = [(1, f'{{"first":"{key}","second":"AKIA{"Q7" * 8}"}}', "s"), (2, f"https://example.com/some-long-path-name/?token={key}", "s"),
            (3, f"Bearer {web}", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {(r["id"], r["value"], r["lead"]) for r in credentials.candidates(docs).collect()}
    assert found >= {(1, key, '{"first":"'), (1, "AKIA" + "Q7" * 8, '","second":"'), (2, key, "?token="), (3, web, "")}


def test_assigned_values_of_any_length_are_masked(spark):
    # Passwords here are made up for the test.
    pick = random.Random(5)
    made = ["".join(pick.choices("abcdefgXYZ23456789&!#", k=pick.randint(8, 14))) + "7x" for _ in range(40)]
    rows = [(i, f'{text(i, 30)} password = "{one}" and a long-winded-explanation here', "s") for i, one in enumerate(made)]
    more = ['the  db_password = "Tr0ub4dor&3" of the', "see user:pa55word@host now", "passphrase: correct-horse-battery-staple.",
            'passphrase = "correct horse battery staple" x token=a,b;c&user=me']
    docs = spark.createDataFrame([*rows, *((100 + i, t, "s") for i, t in enumerate(more))], "doc_id long, text string, source string")
    found = {(r["id"], r["place"], r["value"]) for r in credentials.candidates(docs.filter("doc_id >= 100")).collect()}
    assert found == {(100, 3, "Tr0ub4dor&3"), (101, 1, "pa55word"), (102, 1, "correct-horse-battery-staple"),
                     (103, 2, "correct horse battery staple"), (103, 7, "a,b;c")}
    clean = {r["doc_id"]: r["text"] for r in credentials.without_secrets(docs).collect()}
    for i, before, _ in rows:
        assert clean[i] == before.replace(f'"{made[i]}"', '"[secret]"')
    assert clean[100] == 'the  db_password = "[secret]" of the'


def test_words_of_a_small_language_are_in_the_dictionary(spark):
    # The large language has 3000 words, each more frequent than any of the small one.
    letters = "abcdefghijklmno"
    large = " ".join("q" + letters[i % 15] + letters[i // 15 % 15] + letters[i // 225] for i in range(3000))
    rows = [*((i, large, "xx") for i in range(5)), (9, "zeitung und zeitung", "de")]
    usual = credentials.usual_parts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r["part"]: r["n"] for r in usual.collect()}
    assert found["zeitung"] == 2 and found["ze"] == 2 and found["qaaa"] == 5 and "und" not in found
    assert found[""] == 5 * 3000 * 3 + 14


def test_shards_are_near_equal_and_gapless(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("size"),
                                    F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 20)).alias("source"))
    found = shards.balanced_shards(rows, ["source", "size"]).toPandas()
    total = found.groupby("shard")["size"].sum()
    assert len(total) == 8 and total.max() - total.min() < 0.03 * total.mean()
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert shards.balanced_shards(rows.limit(0), ["source"]).count() == 0


def test_vector_search_finds_most_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    points[100:160] = points[7]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), per_block=30).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = points.astype(float) @ points[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.lexsort([np.arange(1500), -scores.round(9)])[:20]) & set(part["vec_id"]))
        assert query not in set(part["vec_id"]) and list(part.sort_values("rank")["score"]) == sorted(part["score"], reverse=True)
    assert set(found["query_id"]) == set(range(0, 1500, 20)) and hits >= 0.9 * 20 * 75


def test_toxicity_on_held_out_texts_and_altered_insults():
    # Insults stand in for toxic sentences; the texts are made up for the test.
    texts, labels = [], []
    for i in range(400):
        words = text(i, 60).split()
        if i % 4 == 0:
            words.insert(i % 50, ["worthless", "moron", "pathetic"][i // 4 % 3])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts[:300], np.array(labels[:300]))
    assert ((model.scores(texts[300:]) >= 0.5) == np.array(labels[300:], bool)).mean() > 0.95
    assert model.scores([text(900, 40) + " you w-o-r-t-h-l-e-s-s thing"])[0] >= 0.5
    clean = model.scores([t for t, label in zip(texts, labels) if not label])
    assert model.scores([text(901, 40) + " worthxless"])[0] > 5 * clean.max()
    assert (model.scores(["", "a"]) < 0.5).all()
    assert len(set(toxicity.train(["a b", "c d"], np.array([0, 0])).scores(["x", "y"]))) == 1


def test_toxicity_of_usual_words_together_and_spaced_letters():
    # The texts are made up for the test; each word of the toxic phrase is in clean texts too.
    texts, labels = [], []
    for i in range(400):
        words = text(i, 60).split()
        words[i % 50:i % 50] = ["kill yourself"] if i % 4 == 0 else ["kill time", "help yourself"][i % 2:i % 2 + 1]
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts[:300], np.array(labels[:300]))
    assert ((model.scores(texts[300:]) >= 0.5) == np.array(labels[300:], bool)).mean() > 0.95
    assert model.scores([text(900, 40) + " k i l l y o u r s e l f"])[0] >= 0.5


def test_digest_of_kept_text_is_of_bytes(docs):
    kept = suffixes.without_repeats(docs.filter("doc_id = 10"), 200).first()
    one = docs.filter("doc_id = 10").first()["text"]
    assert hashlib.sha256(kept["kept"]).digest() == hashlib.sha256(one.encode()).digest()


def test_words_of_a_large_vocabulary_are_encoded_once():
    class Counting:
        calls = 0

        def tokenize(self, word):
            self.calls += 1
            return []

    model = Counting()
    encoder = tokens.PieceEncoder(model, tokens.WORD_PATTERN, folds=True)
    letters = "abcdefghijklmnopqrst"
    words = ["".join(w) for w in itertools.islice(itertools.product(letters, repeat=4), 120_000)]
    for _ in range(2):
        encoder(pa.array([" ".join(words)]))
    assert model.calls == len(words)


def test_workers_keep_no_words_after_a_task():
    class Shared:
        value = tokens.tokenizer_file("word_bpe_49k.json")

    with tokens.Encoding("tokenizer", Shared()).encoder() as encoder:
        encoder(pa.array(["one two", "two three"]))
        assert encoder.pieces and encoder.words
    assert not encoder.pieces and not encoder.words
