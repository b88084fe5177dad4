"""Structured Streaming jobs: sales totals kept up to date as records arrive."""

from vitrina.streaming.sales_totals import (month_totals, payment_totals, read_totals, sales_stream,
                                            start_month_totals, start_payment_totals)

__all__ = ["month_totals", "payment_totals", "read_totals", "sales_stream", "start_month_totals",
           "start_payment_totals"]
