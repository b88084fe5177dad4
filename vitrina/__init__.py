"""Retail analytics for a sports-goods shop, written as Spark DataFrame jobs.

The package turns the shop's raw extracts (sales, invoice lines, payments,
products sold, clients, memberships, staff, branches, an older purchase
system and an inventory snapshot) into the tables a shop dashboard shows:
headline figures, totals by month, product, brand, city, branch and payment
method, top-k lists, client and loyalty summaries, stock and price profiles,
histograms and shares of total.

Layout:

* ``vitrina.sources``   fixed table schemas, schema-checked readers and the
                         page snapshot store.
* ``vitrina.functions`` column expressions (money in cents, labels, names,
                         lenient number parsing, exact rounding).
* ``vitrina.operators`` reusable DataFrame operators: filters, grouped
                         measures, top-k, shares, histograms, scaling,
                         positions, option lists and the CSV sink.
* ``vitrina.plans``     one module per dashboard page: frame builders, page
                         defaults and every result of the page.
* ``vitrina.streaming`` continuously maintained totals fed by sales records
                         as they are recorded.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
