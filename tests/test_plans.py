"""Physical plans: filters reach the scans, columns are pruned, no Python in the jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from vitrina.plans import catalog, client, sales, star
from vitrina.sources.tables import ShopTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_choice_reaches_the_snapshot_scan(spark, data_dir):
    detail = sales.detail_snapshot(spark, f"{data_dir}/sf0.001")
    rows = sales.filter_rows(detail, dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    text = plan_text(sales.by_payment(rows))
    assert "PushedFilters: [IsNotNull(fecha_venta), GreaterThanOrEqual(fecha_venta" in text


def test_frame_scans_read_only_needed_columns(spark, data_dir):
    frame = star.star_frame(ShopTables(spark, f"{data_dir}/sf0.001"))
    text = plan_text(frame)
    venta_scan = [line for line in text.splitlines() if "venta.parquet" in line][0]
    assert "registrado_en" not in venta_scan
    assert "IsNotNull(fecha_venta)" in venta_scan


@pytest.mark.parametrize("name", sorted(set(catalog.JOBS) - {"export_csv", "client_directory"}))
def test_no_python_evaluation_in_jobs(spark, data_dir, name):
    text = plan_text(catalog.JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES), name
    assert "CartesianProduct" not in text


def test_client_frame_joins_sales_without_an_outer_join_on_the_hot_side(spark, data_dir):
    frame = client.client_frame(ShopTables(spark, f"{data_dir}/sf0.001"))
    text = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in text and "Inner" in text
