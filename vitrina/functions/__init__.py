"""Column expressions: money in cents, names, labels, lenient parsing, rounding."""

from vitrina.functions.columns import (cents, checksum, exact_mean, from_cents, full_name,
                                       iso_date, lenient_number, midnight,
                                       money_mean, money_sum, month_label,
                                       round_half_up_ratio)

__all__ = ["cents", "checksum", "exact_mean", "from_cents", "full_name", "iso_date",
           "lenient_number", "midnight", "money_mean", "money_sum",
           "month_label", "round_half_up_ratio"]
