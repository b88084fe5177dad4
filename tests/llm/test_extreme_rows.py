"""Texts with very long values or very many findings take no more than their length.  All keys and passwords are made up."""

from __future__ import annotations

import base64
import random
import time

import numpy as np
from pyspark.sql import functions as F

from vitrina.llm import credentials, licenses, neighbours

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def test_secrets_beside_an_embedded_image_and_among_many(spark):
    image = base64.b64encode(random.Random(1).randbytes(750_000)).decode()
    pick = random.Random(2)
    made = ["AKIA" + "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZ234567", k=16)) for _ in range(60)]
    many = " ".join(f"password=x{i}y;" for i in range(100_000))
    texts = [f"see {image} and {made[0]} here", f"{many} {made[1]}", "token" * 100_000, "a,b;c:" * 100_000,
             *(f"the key {key} of the stone and the river" for key in made[2:])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    start = time.monotonic()
    found = credentials.candidates(docs).groupBy("id").agg(F.count("*").alias("n"), F.max("place").alias("last")).collect()
    assert {r["id"]: (r["n"], r["last"]) for r in found if r["id"] < 2} == {0: (2, 3), 1: (100_001, 100_000)}
    clean = {r["doc_id"]: r["text"] for r in credentials.without_secrets(docs).collect()}
    assert made[0] not in clean[0] and clean[0].endswith(" here") and made[1] not in clean[1]
    assert clean[3] == texts[3] and all(key not in clean[i + 2] for i, key in enumerate(made[2:], 2))
    assert time.monotonic() - start < 120


def test_licenses_in_a_text_of_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0 (the License); some other words follow it here. "
    rows = [(1, notice * 6000), (2, "word " * 2990 + notice + "word " * 3000), (3, notice)]
    start = time.monotonic()
    found = {r["doc_id"]: r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    size = len(notice.replace(".0", ". 0").split())
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (6000, 3, 5999 * size + 3)
    assert (found[2]["n_base"], found[2]["first_word"]) == (1, 2993)
    assert all(found[i]["labels"] == "apache-2" and found[i]["score"] == 1 for i in found)
    assert time.monotonic() - start < 120


def test_very_long_and_very_short_vectors_are_ranked_exactly(spark):
    points = np.random.default_rng(4).normal(size=(400, 8)).astype(np.float32)
    points[3] *= np.float32(1e25)
    points[4] *= np.float32(-1e30)
    points[5] *= np.float32(1e-30)
    points[40] *= np.float32(1e37)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0")).toPandas().sort_values("rank")
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = points.astype(float) @ points[query].astype(float)
        scores[query] = -np.inf
        best = np.argsort(-scores)[:20]
        hits += len(set(best) & set(part["vec_id"]))
        assert part["vec_id"].iloc[0] == best[0] and np.isfinite(part["score"]).all() and len(part) == 20
    assert found["query_id"].nunique() == 20 and hits >= 0.95 * 400
