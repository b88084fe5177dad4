"""Every job with a reference statement gives the same rows as DuckDB on the same tables.

Run on the smallest extract and on the odd extract (nulls, repeated rows,
repeated keys); the sales family also runs at the next size.
"""

from __future__ import annotations

import pytest

from tests.conftest import duck, frame_difference
from vitrina.plans import catalog
from vitrina.sources.snapshot import SNAPSHOTS

NAMES = sorted(catalog.REFERENCE_SQL)


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, extract, name):
    folder = f"{data_dir}/{extract}"
    got = catalog.JOBS[name](spark, folder).toPandas()
    want = duck(folder).sql(catalog.REFERENCE_SQL[name]).df()
    assert frame_difference(got, want) is None, frame_difference(got, want)


@pytest.mark.parametrize("name", [n for n in NAMES if n.startswith(("sales_", "star_by"))])
def test_sales_jobs_at_larger_extract(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    got = catalog.JOBS[name](spark, folder).toPandas()
    want = duck(folder).sql(catalog.REFERENCE_SQL[name]).df()
    assert frame_difference(got, want) is None, frame_difference(got, want)


def test_snapshots_are_reused_within_a_page(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = catalog.JOBS["sales_detail"](spark, folder).inputFiles()
    second = catalog.JOBS["sales_kpis"](spark, folder).inputFiles()
    assert set(first) == set(second)
    SNAPSHOTS.clear(spark)
    third = catalog.JOBS["sales_detail"](spark, folder).inputFiles()
    assert not set(third) & set(first)


@pytest.mark.parametrize("name", ["star_detail", "client_detail", "client_detail_reduced",
                                  "purchase_detail"])
def test_frames_with_salted_client_joins(spark, data_dir, name):
    """Client-id joins are salted, whatever the size."""
    from vitrina.plans import client, purchase, star
    from vitrina.sources.tables import ShopTables
    build = {"star_detail": lambda t: star.star_frame(t).select(*star.DETAIL_COLUMNS),
             "client_detail": lambda t: client.client_frame(t).select(*client.DETAIL_COLUMNS),
             "client_detail_reduced": client.reduced_frame,
             "purchase_detail": purchase.purchase_frame}[name]
    folder = f"{data_dir}/odd"
    frame = build(ShopTables(spark, folder))
    assert "_salt" in frame._jdf.queryExecution().optimizedPlan().toString()
    got = frame.toPandas()
    want = duck(folder).sql(catalog.REFERENCE_SQL[name]).df()
    assert frame_difference(got, want) is None, frame_difference(got, want)
