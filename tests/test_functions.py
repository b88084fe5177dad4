"""Column expressions on hand-built values, including awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrina.functions.columns import (cents, full_name, iso_date, lenient_number, money_mean,
                                       money_sum, month_label, round_half_up_ratio)


def test_money_sum_is_exact_and_order_free(spark):
    values = [0.1] * 10 + [0.2] * 10 + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    row = df.agg(money_sum("x").alias("s"), money_mean("x").alias("m")).first()
    assert row["s"] == 3.0
    assert row["m"] == pytest.approx(0.15)


def test_money_sum_of_nothing_is_zero_and_mean_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    row = df.agg(money_sum("x").alias("s"), money_mean("x").alias("m")).first()
    assert row["s"] == 0.0 and row["m"] is None


def test_cents_rounds_binary_noise(spark):
    df = spark.createDataFrame([(100.10, 5.05)], "a double, b double")
    assert df.select(cents(F.col("a") - F.col("b"))).first()[0] == 9505


@pytest.mark.parametrize("text, value", [
    ("120", 120.0), (" 120 ", 120.0), ("300.5", 300.5), ("1.250", 1.25), ("-7", -7.0),
    ("+3.", 3.0), (".5", 0.5), ("n/a", 0.0), ("", 0.0), ("sin dato", 0.0), ("1e5", 0.0),
    ("NaN", 0.0), ("1,250", 0.0), (None, 0.0)])
def test_lenient_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_number("t")).first()[0] == value


def test_full_name_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Pérez", "Soto"), ("Ana", "Pérez", None)],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(full_name("a", "b", "c")).collect()]
    assert got == ["Ana Pérez Soto", None]


@pytest.mark.parametrize("num, den, want", [
    (2675, 1000, 2.68), (-2675, 1000, -2.68), (1, 8, 0.13), (1, 3, 0.33), (2, 3, 0.67),
    (0, 5, 0.0), (5, 0, None), (125, 1000, 0.13), (-125, 1000, -0.13)])
def test_round_half_up_ratio(spark, num, den, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(round_half_up_ratio("n", "d", 2)).first()[0] == want


def test_month_label_and_iso_date(spark):
    df = spark.createDataFrame(
        [("2025-02-28",), ("2025-02-30",), ("08/11/2025",), ("2025-2-1",), (None,)], "t string")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert [str(g) if g else None for g in got] == ["2025-02-28", None, None, None, None]
    assert df.select(month_label(iso_date("t"))).first()[0] == "2025-02"


def test_round_half_up_ratio_against_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(1500)]
    pairs += [(k * 5, 1000) for k in range(-300, 300)]  # exact halves at the third decimal
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio("n", "d", 2)).collect()]
    for (n, d), value in zip(pairs, got):
        want = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == float(want), (n, d, value, want)
