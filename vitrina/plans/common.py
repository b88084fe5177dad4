"""Pieces shared by the page jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Page:
    """One dashboard page: its filtered rows and the results computed from them.

    ``rows`` is lazy over the page snapshot; every result is built on demand
    from exactly these rows, so a caller pays only for what it shows.  A page
    whose results all start from the same reduction of its rows gives that
    reduction as ``basis``; it is built once, on the first result asked for.
    """

    rows: DataFrame
    builders: dict[str, Callable[[DataFrame], DataFrame]]
    extras: dict[str, object] = field(default_factory=dict)
    basis: Callable[[], DataFrame] | None = None

    def base(self) -> DataFrame:
        """What the results are computed from: the rows, or their shared reduction."""
        if self.basis is None:
            return self.rows
        if "basis" not in self.extras:
            self.extras["basis"] = self.basis()
        return self.extras["basis"]

    def result(self, name: str) -> DataFrame:
        return self.builders[name](self.base())

    def results(self) -> dict[str, DataFrame]:
        return {name: self.result(name) for name in self.builders}


def day_bounds(df: DataFrame, column: str) -> tuple[dt.date | None, dt.date | None]:
    """Calendar dates of the earliest and latest non-null value (one small job)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    return (lo.date() if lo is not None else None, hi.date() if hi is not None else None)


def instant_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: fecha_min and fecha_max, the extreme non-null instants."""
    return df.agg(F.min(column).alias("fecha_min"), F.max(column).alias("fecha_max"))


def empty_like(df: DataFrame) -> DataFrame:
    """No rows, same columns (for a page whose date range is empty)."""
    return df.filter(F.lit(False))
