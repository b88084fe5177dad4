"""Operators on small hand-built frames, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrina.operators import joins
from vitrina.operators.filters import (Empty, day_range, instant_range, member, member_or_null,
                                       regex_search)
from vitrina.operators.measures import (approx_percentiles, headline, histogram, min_max_scaled,
                                        options, ranked_top, top_k, with_position, with_share)

TS = dt.datetime


@pytest.fixture
def stamps(spark):
    rows = [(1, TS(2024, 1, 1, 0, 0)), (2, TS(2024, 1, 1, 10, 0)), (3, TS(2024, 1, 31, 0, 0)),
            (4, TS(2024, 1, 31, 23, 59)), (5, TS(2024, 2, 1, 0, 0)), (6, None)]
    return spark.createDataFrame(rows, "id long, ts timestamp_ntz")


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_instant_range_cuts_the_last_day_at_midnight(stamps):
    assert ids(instant_range(stamps, "ts", dt.date(2024, 1, 1), dt.date(2024, 1, 31))) == [1, 2, 3]


def test_day_range_keeps_whole_days(stamps):
    assert ids(day_range(stamps, "ts", dt.date(2024, 1, 1), dt.date(2024, 1, 31))) == [1, 2, 3, 4]
    assert ids(day_range(stamps, "ts", dt.date(2024, 1, 31))) == [3, 4]


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(1, "QR"), (2, "qr"), (3, None), (4, "Efectivo "), (5, "QR")],
                                 "id long, m string")


def test_member_modes(labels):
    assert ids(member(labels, "m", [], Empty.ALL)) == [1, 2, 3, 4, 5]
    assert ids(member(labels, "m", [], Empty.NONE)) == []
    assert ids(member(labels, "m", None, Empty.NONE)) == [1, 2, 4, 5]
    assert ids(member(labels, "m", ["QR"], Empty.ALL)) == [1, 5]
    assert ids(member(labels, "m", ["Efectivo"], Empty.NONE)) == []


def test_member_or_null(labels):
    assert ids(member_or_null(labels, "m", ["qr"])) == [2, 3]
    assert ids(member_or_null(labels, "m", [])) == [1, 2, 3, 4, 5]


def test_regex_search_ignores_case_of_accented_letters(spark):
    # invented names for the test
    df = spark.createDataFrame([(1, "Óscar Ruiz", None), (2, "a+b", "x"), (3, "AAB", None),
                                (4, None, None)], "id long, a string, b string")
    assert ids(regex_search(df, ["a", "b"], "óscar")) == [1]
    assert ids(regex_search(df, ["a", "b"], "A+")) == [1, 2, 3]
    assert ids(regex_search(df, ["a", "b"], "A\\+")) == [2]
    assert ids(regex_search(df, ["a", "b"], "X")) == [2]
    assert ids(regex_search(df, ["a", "b"], "")) == [1, 2, 3, 4]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 7.0), ("d", 1.0)], "k string, m double")
    assert [r["k"] for r in top_k(df, 3, "m", "k").collect()] == ["c", "a", "b"]
    ranked = ranked_top(df, 2, "m", "k").collect()
    assert [(r["rango"], r["k"]) for r in ranked] == [(1, "c"), (2, "a")]


def test_shares_add_up_and_zero_total_gives_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "k string, m double")
    shares = {r["k"]: r["share"] for r in with_share(df, "m").collect()}
    assert shares == {"a": 0.25, "b": 0.75}
    flat = spark.createDataFrame([("a", 2.0), ("b", -2.0)], "k string, m double")
    assert all(r["share"] is None for r in with_share(flat, "m").collect())


def test_histogram_edges(spark):
    values = [0.0, 1.0, 2.5, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r["bin"]: (r["lim_inf"], r["lim_sup"], r["frecuencia"])
           for r in histogram(df, "x", 4).collect()}
    assert got == {1: (0.0, 2.5, 2), 2: (2.5, 5.0, 1), 4: (7.5, 10.0, 2)}
    flat = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [(r["bin"], r["frecuencia"]) for r in histogram(flat, "x").collect()] == [(1, 2)]
    assert histogram(flat.filter("false"), "x").count() == 0


def test_min_max_scaled(spark):
    df = spark.createDataFrame([(1, 10.0, 5), (2, 20.0, 5), (3, None, 5), (4, 15.0, None)],
                               "id long, p double, s long")
    got = {r["id"]: (r["pe"], r["se"]) for r in
           min_max_scaled(df, {"p": "pe", "s": "se"}).collect()}
    assert got == {1: (0.0, 0.0), 2: (1.0, 0.0), 3: (None, 0.0), 4: (0.5, None)}


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_with_position_matches_a_sorted_list(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        _check_positions(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _check_positions(spark):
    rng = random.Random(7)
    rows = [(f"id{rng.randint(0, 40):02d}", rng.choice([None, 1.0, 2.0, 3.5, 9.0]))
            for _ in range(300)]
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "id string, v double")
    got = with_position(df, [F.col("v").desc_nulls_last(), F.col("id").asc()]).collect()
    positions = sorted(r["posicion"] for r in got)
    assert positions == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    by_place = sorted(got, key=lambda r: r["posicion"])
    assert [(r["id"], r["v"]) for r in by_place] == expected


def test_options_long_form(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "x")], "p string, c string")
    got = sorted((r["campo"], r["valor"]) for r in options(df, {"p": "p", "c": "c"}).collect())
    assert got == [("c", "x"), ("p", "a")]
    kept = options(df, {"p": "p", "c": "c"}, keep_null={"p": True, "c": False}).collect()
    assert sorted((r["campo"], r["valor"] or "") for r in kept) == [("c", "x"), ("p", ""), ("p", "a")]


def test_headline_figures(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 1.0), ("a", 1.0), (None, 5.0), ("c", None)],
                               "n string, m double")
    row = headline(df, "m", "n", ("t", "c", "avg", "top")).first()
    assert (row["t"], row["c"], row["avg"], row["top"]) == (9.0, 5, 2.25, "a")
    empty = headline(df.filter("false"), "m", "n", ("t", "c", "avg", "top")).first()
    assert (empty["t"], empty["c"], empty["avg"], empty["top"]) == (0.0, 0, None, "N/A")


def test_approx_percentiles_are_close_to_exact_ranks(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(0, 1000), 2) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    n = len(values)
    for row in approx_percentiles(df, "x", [1, 25, 50, 99]).collect():
        target = -(-row["percentil"] * n // 100)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row["x"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_keys_are_dealt_out_by_the_rows_that_a_join_makes(spark):
    from vitrina.operators.joins import hot_keys, salted_join

    fact = spark.createDataFrame([(i % 2 + 1, i) for i in range(100)] + [(None, 7)], "k long, v long")
    dim = spark.createDataFrame([(1, i) for i in range(20)] + [(2, 0), (None, 1)], "k long, d long")
    assert [tuple(r) for r in hot_keys(fact, "k", 100, dim).collect()] == [(1, 10)]
    for how in ("inner", "left"):
        salted = salted_join(fact, dim, "k", how, per_task=100, multiplies=True).select("k", "v", "d")
        plain = fact.join(dim, "k", how).select("k", "v", "d")
        assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_salted_join_equals_the_plain_join(spark):
    from vitrina.operators.joins import hot_keys, salted_join
    # key 1 holds most rows, key None never matches, key 9 has no dimension row
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 7), float(i)) for i in range(600)] + [(900, None, 1.0),
                                                                       (901, 9, 2.0)],
        "id long, k long, v double")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None), (5, "e")],
                                "k long, label string")
    assert [tuple(r) for r in hot_keys(fact, "k", 100).collect()] == [(1, 5)]
    for how in ("inner", "left"):
        plain = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=str)
        salted = sorted(map(tuple, salted_join(fact, dim, "k", how, per_task=100)
                            .select("k", "id", "v", "label").collect()), key=str)
        assert salted == sorted(map(tuple, fact.join(dim, "k", how)
                                    .select("k", "id", "v", "label").collect()), key=str)
        assert len(salted) == len(plain)


def test_left_join_deals_out_rows_without_a_key(spark):
    from vitrina.operators.joins import left_join
    fact = spark.createDataFrame([(i, None if i % 2 else i % 5) for i in range(400)], "id long, k long")
    dim = spark.createDataFrame([(0, "a"), (2, "b"), (2, "c"), (None, "d")], "k long, label string")
    joined = left_join(fact, dim, "k", merge=True)
    assert sorted(map(tuple, joined.select("id", "k", "label").collect()), key=str) == sorted(
        map(tuple, fact.join(dim, "k", "left").select("id", "k", "label").collect()), key=str)


def test_rows_without_a_key_reach_several_tasks(spark):
    from vitrina.operators.joins import left_join
    fact = spark.range(400).select("id", F.when(F.col("id") < 0, F.col("id")).alias("k"))
    dim = spark.range(5).select(F.col("id").alias("k"), F.lit("a").alias("label"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = left_join(fact, dim, "k", merge=True)
        assert joined.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_joins_over_a_given_number_of_tasks(spark):
    from vitrina.operators.joins import left_join, salted_join, tasks_for
    fact = spark.range(600).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("k"))
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, label string")
    plain = sorted(map(tuple, fact.join(dim, "k", "left").select("id", "k", "label").collect()), key=str)
    for joined in (salted_join(fact, dim, "k", "left", per_task=50, tasks=19), left_join(fact, dim, "k", True, 19)):
        assert joined.rdd.getNumPartitions() == 19
        assert sorted(map(tuple, joined.select("id", "k", "label").collect()), key=str) == plain
    assert tasks_for(fact) is None and tasks_for(fact, fact, rows_per_task=10) == 120


@pytest.mark.parametrize("few", [0, 1000])
def test_joined_in_place_equals_plain_left_joins(spark, monkeypatch, few):
    monkeypatch.setattr(joins, "FEW", few)
    fact = spark.createDataFrame([(i % 9, None if i % 5 == 0 else i % 4, "ab"[i % 7 == 0]) for i in range(60)],
                                 "id int, k int, g string")
    one = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "n"), (8, "w")], "k int, a string")
    two = spark.createDataFrame([(i, i * i) for i in (0, 1, 1, 5)], "id int, b int")
    found = joins.joined_in_place(fact, "g", "id", {"k": one, "id": two}, per_task=10).select("id", "k", "g", "a", "b")
    plain = fact.join(one, "k", "left").join(two, "id", "left").select("id", "k", "g", "a", "b")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, plain.collect()))
    groups = found.groupBy(F.spark_partition_id()).agg(F.count_distinct("g").alias("n")).collect()
    assert len(groups) > 2 and {r["n"] for r in groups} == {1}
