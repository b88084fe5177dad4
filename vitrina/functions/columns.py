"""Column expressions shared by the pages.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional '.' fraction,
# white space allowed around it.  Exponents, 'NaN' or thousands marks are not.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"

# A date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """Money (a double with at most two decimals) as an exact count of cents."""
    return F.round(col(c) * 100).cast("long")


def from_cents(c: str | Column) -> Column:
    """Cents back to a money double."""
    return (col(c) / F.lit(100)).cast("double")


def money_sum(c: str | Column) -> Column:
    """Exact sum of two-decimal money, 0 when there is nothing to add.

    Summing whole cents as longs makes totals independent of row order (a
    double sum is not) and keeps the aggregation buffer a primitive long.
    """
    return from_cents(F.coalesce(F.sum(cents(c)), F.lit(0)))


def money_mean(c: str | Column) -> Column:
    """Mean of the non-null money values; null when there is none."""
    return F.try_divide(from_cents(F.sum(cents(c))), F.count(col(c))).cast("double")


def exact_mean(c: str | Column, scale: int = 6) -> Column:
    """Mean of non-null decimal values: an exact decimal sum, then one division.

    Independent of row order and partitioning (a double average is not).
    Null when there is no value.
    """
    value = col(c)
    total = F.sum(value.cast(f"decimal(38,{scale})")).cast("double")
    return F.try_divide(total, F.count(value)).cast("double")


def full_name(*parts: str | Column) -> Column:
    """Parts joined by single spaces; null when any part is null."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(col(part))
    return F.concat(*pieces)


def lenient_number(c: str | Column) -> Column:
    """Text read as a plain decimal number, else 0 (never fails on bad text)."""
    text = col(c)
    return (F.when(text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))
            .otherwise(F.lit(0.0)))


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp or date; null stays null."""
    return F.date_format(col(ts), "yyyy-MM")


def midnight(day: dt.date | str) -> Column:
    """00:00:00 of a calendar day as a zone-less timestamp literal."""
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return F.lit(f"{text[:10]} 00:00:00").cast("timestamp_ntz")


def iso_date(c: str | Column) -> Column:
    """A 'yyyy-MM-dd' text as a date; null for any other writing or an invalid day."""
    text = col(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def round_half_up_ratio(numerator: str | Column, denominator: str | Column,
                        scale: int = 2) -> Column:
    """numerator / denominator rounded to ``scale`` decimals, halves away from zero.

    Computed in exact integer arithmetic on the (long) sum and count, so no
    binary rounding of the mean can move a value across a half.  Null when the
    denominator is 0 or null.
    """
    num, den = col(numerator).cast("long"), col(denominator).cast("long")
    factor = 10 ** scale
    top, bottom = F.abs(num) * (2 * factor) + den, den * 2
    guess = F.floor(top / bottom).cast("long")
    # integer floor division: correct the double estimate by at most one step
    magnitude = (F.when(guess * bottom > top, guess - 1)
                 .when((guess + 1) * bottom <= top, guess + 1)
                 .otherwise(guess))
    value = F.signum(num) * magnitude / F.lit(factor)
    return F.when(den > 0, value.cast("double"))


def checksum(*cols: str | Column) -> list[Column]:
    """Order-independent fingerprints of a set of rows (with repeats)."""
    fields = [col(c) for c in cols]
    return [F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*fields).cast("decimal(38,0)")).alias("xx"),
            F.sum(F.hash(*fields).cast("decimal(38,0)")).alias("mm")]
