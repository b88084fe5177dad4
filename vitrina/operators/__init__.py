"""Reusable DataFrame operators: filters, measures, positions and the CSV sink."""

from vitrina.operators.filters import (Empty, day_range, instant_range, member,
                                       member_or_null, regex_search)
from vitrina.operators.measures import (approx_percentiles, count_by, distinct_by,
                                        histogram, min_max_scaled, money_by,
                                        non_null, options, ranked_top, top_k,
                                        with_position, with_share)
from vitrina.operators.sinks import (export_csv, read_csv, same_rows, write_csv,
                                     write_listing)

__all__ = ["Empty", "day_range", "instant_range", "member", "member_or_null",
           "regex_search", "approx_percentiles", "count_by", "distinct_by",
           "histogram", "min_max_scaled", "money_by", "non_null", "options",
           "ranked_top", "top_k", "with_position", "with_share", "export_csv",
           "read_csv", "same_rows", "write_csv", "write_listing"]
