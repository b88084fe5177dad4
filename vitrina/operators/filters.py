"""User-choice filters of the dashboard pages.

Two date rules exist and must never be mixed:

* ``instant_range`` compares instants: the end bound is 00:00:00 of the last
  day, so later rows of that day drop (sales and client pages).
* ``day_range`` keeps whole calendar days, any time of the last day included
  (sales-analysis and purchase pages).  It is written as a half-open range on
  the raw timestamp, so the bound reaches the Parquet scan as a pushed filter
  (a ``to_date(ts)`` comparison would not).

Two list rules exist as well: on some pages an empty choice means every value
(``Empty.ALL``), on others it means no row (``Empty.NONE``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.columns import midnight


class Empty(Enum):
    ALL = "all"    # an empty list removes nothing
    NONE = "none"  # an empty list keeps no row


def _day(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def instant_range(df: DataFrame, column: str, first: dt.date | str,
                  last: dt.date | str) -> DataFrame:
    """Rows with first 00:00:00 <= column <= last 00:00:00 (nulls drop)."""
    c = F.col(column)
    return df.filter((c >= midnight(_day(first))) & (c <= midnight(_day(last))))


def day_range(df: DataFrame, column: str, first: dt.date | str,
              last: dt.date | str | None = None) -> DataFrame:
    """Rows whose timestamp falls on a calendar day from first to last inclusive.

    One date means that day only.  Nulls never match.
    """
    start = _day(first)
    stop = _day(last) if last is not None else start
    c = F.col(column)
    return df.filter((c >= midnight(start)) & (c < midnight(stop + dt.timedelta(days=1))))


def member(df: DataFrame, column: str, values: Iterable[str] | None,
           empty: Empty = Empty.ALL) -> DataFrame:
    """Keep rows whose column is in ``values`` (exact match; null never matches).

    ``values=None`` means the caller made no choice: with ``Empty.NONE`` that
    is "every value present", i.e. every non-null value; with ``Empty.ALL`` it
    removes nothing.  An empty list follows ``empty``.
    """
    c = F.col(column)
    if values is None:
        return df.filter(c.isNotNull()) if empty is Empty.NONE else df
    chosen = list(values)
    if not chosen:
        return df.filter(F.lit(False)) if empty is Empty.NONE else df
    return df.filter(c.isin(chosen))


def member_or_null(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Keep rows whose column is in a non-empty list or is null; empty keeps all."""
    chosen = list(values or [])
    if not chosen:
        return df
    c = F.col(column)
    return df.filter(c.isin(chosen) | c.isNull())


def regex_search(df: DataFrame, columns: Sequence[str], term: str | None) -> DataFrame:
    """Rows where any of ``columns`` contains a match of the regular expression.

    Case is ignored for every letter, accented ones included (Java's
    ``(?iu)``).  Regex characters keep their meaning.  '' or None means no
    search; a null field never matches.
    """
    if not term:
        return df
    pattern = "(?iu)" + term
    hit: Column | None = None
    for name in columns:
        test = F.coalesce(F.col(name).rlike(pattern), F.lit(False))
        hit = test if hit is None else (hit | test)
    return df.filter(hit)
