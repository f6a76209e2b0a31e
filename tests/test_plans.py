"""Tests for physical plan properties that affect job scalability."""

import inspect
import re

import pytest

from haulcast.cli import discover_jobs
from haulcast.deliveries.enrichment import enrich_receivals
from haulcast.forecasting import backtests, baselines
from haulcast.plans import deliveries, forecasts
from haulcast.session import session_settings
from haulcast.sources.dataset import read_tables
from tests.support import get_executed_plan

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
}


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    spark, sample, cluster_sized_joins, name, capsys
):
    REPORT_JOBS[name](spark, sample).explain()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        capsys.readouterr().out,
    )


def test_period_filter_is_pushed_down_and_timestamps_are_parsed_once(spark, sample):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(deliveries.material_totals_in_period(spark, sample))
    assert (
        "GreaterThanOrEqual(date_arrival,2013-12-31), LessThan(date_arrival,2014-06-02)"
        in plan
    )
    assert (
        "ReadSchema: struct<rm_id:bigint,date_arrival:string,net_weight:double>" in plan
    )
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    ("forecast", "other_tables", "first", "stop"),
    [
        (baselines.prior_year_forecast, [], "2013-12-31", "2014-06-02"),
        (backtests.past_solutions, [], "2011-12-31", "2014-06-02"),
        (baselines.historical_quantile_forecast, [], "2013-12-31", "2015-01-03"),
        (
            baselines.order_book_forecast,
            ["purchase_orders"],
            "2013-12-31",
            "2015-01-03",
        ),
    ],
)
def test_date_range_derived_from_mapping_is_pushed_down(
    spark, sample, forecast, other_tables, first, stop
):
    tables = read_tables(
        spark, sample, "prediction_mapping", *other_tables, "receivals"
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(forecast(*tables))
    assert (
        f"GreaterThanOrEqual(date_arrival,{first}), LessThan(date_arrival,{stop})"
        in plan
    )


def test_enrichment_uses_skew_joins_for_material_ticket_and_order_line_keys(
    spark, cluster_sized_joins
):
    def build_input_df(key_expr):
        return spark.range(0, 60_000, 1, 8).selectExpr(
            "xxhash64(id) AS row_no",
            *[
                f"{key_expr} AS {name}"
                for name in ("rm_id", "ticket_no", "purchase_order_id", "item_no")
            ],
            *[f"sqrt(id) AS {name}" for name in ("net_weight", "quantity")],
            *[
                f"'x' AS {name}"
                for name in ("status", "alloy", "format_type", "transporter_name")
            ],
            *[
                f"TIMESTAMP_NTZ '2014-01-01' AS {name}"
                for name in ("date_arrival", "modified_at", "weighed_at")
            ],
            "DATE '2014-01-01' AS delivery_date",
        )

    enriched_df = enrich_receivals(
        build_input_df("if(id % 2 = 0, 0, id)"),
        build_input_df("id"),
        build_input_df("id"),
        build_input_df("id"),
    )
    assert (
        get_executed_plan(enriched_df.selectExpr("max(hash(*))")).count("skew=true")
        == 3
    )


def test_exported_submission_is_read_with_single_scan(spark, sample):
    plan = get_executed_plan(forecasts.export_zero_submission(spark, sample))
    assert plan.startswith("FileScan csv") and len(plan.splitlines()) == 1
