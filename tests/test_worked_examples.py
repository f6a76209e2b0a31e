"""Tests that jobs match hand-computed results on small synthetic inputs with ties, boundary values and nulls."""

from datetime import date, datetime

import pytest

from haulcast.cli import discover_jobs
from tests.support import INF, NAN, assert_same_rows, collect_sorted_rows, write_folder


def table(columns, *rows, **constant_cols):
    return [dict(zip(columns.split(), row), **constant_cols) for row in rows]


def day(month, day_of_month, year=2014):
    return date(year, month, day_of_month)


def make_curve_point(arrival_day, label, weight):
    return {"arrival_day": arrival_day, "date_label": label, "cumsum_weight": weight}


MAPPING_COLUMNS = "id rm_id forecast_start_date forecast_end_date"

DELIVERIES = {
    "receivals": table(
        "rm_id date_arrival net_weight supplier_id",
        (1, "2013-12-31 23:30:00 -01:00", 10, 5),
        (1, "2014-01-03", 30, 5),
        (2, "2014-05-30 23:59:59", 40, 6),
        (2, "2014-05-31", 100, 6),
        (None, "2014-01-02", 7, None),
        (3, "soon", 1000, 6),
        (1, "2014-01-03", NAN, 5),
        (2, "2013-01-02", -5, 6),
        (None, "2014-01-02", 7, None),
    ),
    "materials": table("rm_id alloy format_type", (1, "old", "old"), (1, " al ", "")),
}
ORDERS = {
    "purchase_orders": table(
        "purchase_order_id quantity delivery_date status modified_at",
        (1, 100, day(1, 20), " Open ", datetime(2013, 12, 10)),
        (1, 100, day(1, 20), "open", datetime(2013, 12, 15)),
        (1, 70, day(1, 20), "open", datetime(2014, 1, 5)),
        (1, 80, day(1, 20), "open", datetime(2014, 1, 5)),
        (2, 50, day(1, 30), "cancelled", datetime(2014, 1, 1)),
        (3, 20, day(2, 9), "open", datetime(2014, 2, 1)),
        item_no=1,
        rm_id=7,
        supplier_id=5,
    ),
    "receivals": table(
        "purchase_order_id date_arrival net_weight",
        *[
            (1, "2014-01-18", 30),
            (1, "2014-02-01", 10),
            (None, "2014-01-30", 5),
            (9, "2014-03-12", 1),
        ],
        item_no=1,
        rm_id=7,
        supplier_id=5,
    ),
    "prediction_mapping": table(
        MAPPING_COLUMNS,
        (1, 7, day(2, 2), day(2, 9)),
        (2, 8, day(2, 2), day(2, 9)),
        (3, 7, day(2, 2), day(2, 21)),
    ),
}
SUBMISSIONS = {
    "solution": table("id weight", (1, 100), (2, 50), (3, 10), (3, 10), (None, 5)),
    "submissions": table(
        "id predicted_weight",
        (1, 80),
        (2, 60),
        (3, 0),
        (9, -1),
        (9, -1),
        submission_name="a",
    )
    + table(
        "id predicted_weight",
        (1, 100),
        (2, 50),
        (None, NAN),
        (None, None),
        (3, INF),
        submission_name="b",
    ),
    "prediction_mapping": table(
        MAPPING_COLUMNS,
        (1, 7, day(1, 1), day(1, 30)),
        (2, 8, day(1, 1), day(1, 30)),
        (4, 8, day(1, 1), day(3, 1)),
    ),
}
SPREAD_WEIGHTS = {
    "receivals": table(
        "net_weight", *zip([3, 10, 10, 10, 11, 12, 12, 18, 19, INF]), rm_id=1
    )
}
YEAR_OF_HISTORY = {
    "receivals": table(
        "date_arrival net_weight",
        ("2013-12-31", 99),
        ("2014-01-01", 10),
        ("2014-06-01", 5),
        ("2014-12-31", 20),
        rm_id=1,
    ),
    "prediction_mapping": table(
        MAPPING_COLUMNS,
        (1, 1, day(1, 1, 2015), day(12, 30, 2015)),
        (2, 1, day(1, 1, 2015), day(1, 1, 2016)),
    ),
}
LEAP_DAY_AND_TWO_STARTS = {
    "receivals": table(
        "date_arrival net_weight",
        *[
            ("2015-02-28", 10),
            ("2015-03-01 23:30:00 -01:00", 99),
            ("2013-12-31 23:30:00 -01:00", 30),
        ],
        rm_id=1,
    ),
    "prediction_mapping": table(
        MAPPING_COLUMNS,
        (1, 1, day(2, 29, 2016), day(3, 1, 2016)),
        (2, 1, day(1, 1, 2015), day(1, 1, 2015)),
    ),
    "solution": table("id weight", (1, 20), (2, 20)),
}
WEIGHINGS = {
    "transportation": table(
        "ticket_no gross_weight tare_weight packaging_weight",
        *[
            (1, 300, 100, None),
            (1, 300, 100, None),
            (1, 300, 100, 20),
            (2, 300, 100, 0),
            (3, 9, NAN, 0),
            (4, 2, 1, 0),
        ],
    ),
    "receivals": table("ticket_no net_weight", (1, 0), (1, 250), (2, 149), (3, 9)),
}
UPLOADS = {
    "upload_lines": table(
        "file_name csv_line",
        *[
            ("a", '"ID",predicted_weight'),
            ("a", "1,NA"),
            ("a", ""),
            ("a", "2,12 kg"),
            ("a", "3,true"),
        ],
        *[("b", "id,predicted_weight"), ("b", "1,TRUE"), ("c", "ID")],
        submission_name="mine",
    )
}

# Job name -> (input tables, options, columns to compare (all if empty), expected rows).
EXAMPLES = {
    "receivals_in_period": (
        DELIVERIES,
        {},
        "row_no net_weight",
        [(1, 10), (2, 30), (3, 40), (5, 7), (7, None), (9, 7)],
    ),
    "top_material_deliveries": (
        DELIVERIES,
        {"k": 1},
        "row_no supplier_id",
        [(1, 5), (2, 5), (7, 5)],
    ),
    "top_material_chart_series": (
        DELIVERIES,
        {},
        "",
        [
            (
                1,
                1,
                "RM ID 1",
                40,
                [
                    make_curve_point(day(1, 1), "Jan 01", 10),
                    make_curve_point(day(1, 3), "Jan 03", 40),
                ],
            ),
            (2, 2, "RM ID 2", 40, [make_curve_point(day(5, 30), "May 30", 40)]),
        ],
    ),
    "daily_cumulative_grid": (
        DELIVERIES,
        {"n_days": 2},
        "",
        [
            (1, 1, day(1, 1), 10, 10, 0),
            (1, 2, day(1, 2), 0, 10, 0),
            (2, 1, day(1, 1), 0, 0, 0),
            (2, 2, day(1, 2), 0, 0, -5),
        ],
    ),
    "yearly_top_materials": (
        DELIVERIES,
        {},
        "",
        [
            (2013, 2, 1, -5, 1, None, None),
            (2014, 1, 1, 40, 0.5, None, None),
            (2014, 2, 2, 40, 0.5, -5, 1),
        ],
    ),
    "approx_heavy_materials": (
        DELIVERIES,
        {},
        "",
        [(day(1, 1), 1, 40, 40), (day(5, 1), 2, 140, 140)],
    ),
    "material_weight_concentration": (
        DELIVERIES,
        {},
        "",
        [
            (3, 1000, 1, 1000 / 1175, 1000 / 1175),
            (2, 135, 2, 135 / 1175, 1135 / 1175),
            (1, 40, 3, 40 / 1175, 1),
        ],
    ),
    "alloy_format_totals": (
        DELIVERIES,
        {},
        "",
        [
            (0, None, None, None, 6, 2, 175),
            (1, 2013, None, None, 1, 1, -5),
            (1, 2014, None, None, 5, 2, 180),
            (2, 2013, "UNKNOWN", None, 1, 1, -5),
            (3, 2013, "UNKNOWN", "UNKNOWN", 1, 1, -5),
            (2, 2014, "AL", None, 3, 1, 40),
            (3, 2014, "AL", "UNKNOWN", 3, 1, 40),
            (2, 2014, "UNKNOWN", None, 2, 1, 140),
            (3, 2014, "UNKNOWN", "UNKNOWN", 2, 1, 140),
        ],
    ),
    "delivery_gaps": (
        DELIVERIES,
        {},
        "",
        [
            (1, 2, day(1, 1), day(1, 3), 2, 2, 363, True),
            (2, 3, day(1, 2, 2013), day(5, 31), 257, 513, 215, False),
        ],
    ),
    "material_season_profile": (
        DELIVERIES,
        {},
        "rm_id total_weight weekday_shares peak_month",
        [
            (1, 40, [0, 0, 0.25, 0, 0.75, 0, 0], 1),
            (2, 140, [0, 0, 0, 0, 2 / 7, 5 / 7, 0], 5),
        ],
    ),
    "receival_quality_report": (
        DELIVERIES,
        {},
        "",
        [
            (None, 2, 2, 0, 0, 0, 0, 2, 1),
            (5, 3, 0, 0, 0, 1, 0, 3, 0),
            (6, 4, 0, 0, 1, 0, 1, 4, 0),
        ],
    ),
    "weight_outliers": (
        SPREAD_WEIGHTS,
        {},
        "",
        [(1, 1, 3, 10, 12, "low"), (9, 1, 19, 10, 12, "high")],
    ),
    "purchase_order_history": (
        ORDERS,
        {},
        "purchase_order_id version_no quantity valid_from valid_to",
        [
            (1, 1, 100, datetime(2013, 12, 10), datetime(2014, 1, 5)),
            (1, 2, 80, datetime(2014, 1, 5), None),
            (2, 1, 50, datetime(2014, 1, 1), None),
            (3, 1, 20, datetime(2014, 2, 1), None),
        ],
    ),
    "order_line_fulfilment": (
        ORDERS,
        {},
        "purchase_order_id quantity n_deliveries received_weight fill_rate",
        [
            (1, 80, 2, 40, 0.5),
            (2, 50, 0, 0, 0),
            (3, 20, 0, 0, 0),
        ],
    ),
    "open_order_backlog": (
        ORDERS,
        {"last": day(3, 1)},
        "",
        [
            (day(1, 1), 7, 1, 100, 0),
            (day(2, 1), 7, 1, 50, 50),
            (day(3, 1), 7, 2, 60, 60),
        ],
    ),
    "ordered_vs_received_monthly": (
        ORDERS,
        {},
        "",
        [
            (7, day(1, 1), 80, 35, 45),
            (7, day(2, 1), 20, 10, 55),
            (7, day(3, 1), 0, 1, 54),
        ],
    ),
    "supplier_delay_percentiles": (ORDERS, {}, "", [(5, 2, 0.5, -2, -2, 12)]),
    "match_unreferenced_receivals": (
        ORDERS,
        {},
        "",
        [(3, 1, 1, 10), (4, None, None, None)],
    ),
    "key_integrity_audit": (
        ORDERS,
        {},
        "",
        [
            ("receival_material", 4, 0, 4, 1),
            ("receival_order", 4, 1, 1, 1),
            ("order_material", 6, 0, 6, 1),
            ("transport_receival", 0, 0, 0, 0),
            ("mapping_receival", 3, 0, 1, 1),
            ("solution_mapping", 0, 0, 0, 0),
        ],
    ),
    "build_prediction_mapping": (
        ORDERS,
        {"start": day(2, 2), "lengths": (30, 1), "active_days": 1},
        "",
        [
            (1, 7, day(2, 2), day(2, 2)),
            (2, 7, day(2, 2), day(3, 3)),
        ],
    ),
    "order_book_submission": (
        ORDERS,
        {},
        "",
        [(1, 20, 45 / 130, 90 / 13), (2, 0, 1, 0), (3, 20, 45 / 130, 90 / 13)],
    ),
    # Order 1 is expected the day before the forecast periods start, and order 3 on the last day of the longer period.
    "delay_aware_submission": (ORDERS, {}, "", [(1, 0), (2, 0), (3, 20)]),
    "intermittent_demand_submission": (
        ORDERS,
        {},
        "",
        [
            (1, 25.75, 11, 25.75 / 11 * 8),
            (2, None, None, 0),
            (3, 25.75, 11, 25.75 / 11 * 20),
        ],
    ),
    "best_method_submission": (
        ORDERS,
        {},
        "",
        [
            (1, 1, 3, 3, 0.2 * (15 - 30 * 8 / 90), "recent_rate", 4),
            (2, 0, None, None, None, "zero", 0),
            (3, 0, None, None, None, "zero", 0),
        ],
    ),
    "forecast_features": (
        ORDERS,
        {"history_end": day(3, 1)},
        "",
        [
            (day(2, 1), 7, 35, 35, 35, 2, 0, None),
            (day(3, 1), 7, 15, 45, 45, 28, 0, None),
        ],
    ),
    "rolling_origin_backtest": (
        ORDERS,
        {"last": day(2, 1)},
        "horizon_days method score",
        [
            (30, "zero", 2),
            (30, "prior_year", 2),
            (30, "recent_rate", 0.8 * (35 / 3 - 10)),
            (90, "zero", 2.2),
            (90, "prior_year", 2.2),
            (90, "recent_rate", 0.8 * (35 - 11)),
            (150, "zero", 2.2),
            (150, "prior_year", 2.2),
            (150, "recent_rate", 0.8 * (175 / 3 - 11)),
        ],
    ),
    "historical_quantile_submission": (
        YEAR_OF_HISTORY,
        {},
        "",
        [(1, 2, 15), (2, 0, 0)],
    ),
    "compare_baseline_forecasts": (
        LEAP_DAY_AND_TWO_STARTS,
        {},
        "",
        [("zero", 2, 4), ("prior_year", 2, 5)],
    ),
    "backtest_solutions": (
        LEAP_DAY_AND_TWO_STARTS,
        {"years_back": [1]},
        "id period_start weight",
        [
            (1, day(2, 28, 2015), 10),
            (2, day(1, 1), 30),
        ],
    ),
    "known_predictions": (
        SUBMISSIONS,
        {},
        "submission_name id",
        [
            ("a", 1),
            ("a", 2),
            ("a", 3),
            ("b", None),
            ("b", None),
            ("b", 1),
            ("b", 2),
            ("b", 3),
        ],
    ),
    "duplicate_ids": (
        SUBMISSIONS,
        {},
        "",
        [("solution", None, 3, 2, 1), ("submission", "b", None, 2, 1)],
    ),
    "submission_value_audit": (
        SUBMISSIONS,
        {},
        "",
        [
            ("a", 5, 2, 0, 0, 0, 1, 2, True),
            ("b", 5, 0, 2, 0, 1, 0, 2, False),
        ],
    ),
    "loss_by_horizon": (
        SUBMISSIONS,
        {},
        "",
        [("a", 30, 2, 6, 75, 70, 0.5, 0.5), ("b", 30, 2, 0, 75, 75, 0, 1)],
    ),
    "worst_materials_by_loss": (
        SUBMISSIONS,
        {},
        "",
        [
            ("a", 8, 1, 8, 8, 2 / 3),
            ("a", 7, 2, 4, 0, 1 / 3),
            ("b", 7, 1, 0, 0, None),
            ("b", 8, 2, 0, 0, None),
        ],
    ),
    "pairwise_submission_comparison": (
        SUBMISSIONS,
        {},
        "",
        [("a", "b", 2, 6, 0, 0, 2, None)],
    ),
    "median_ensemble_submission": (
        SUBMISSIONS,
        {},
        "",
        [(1, 2, 90, 80, 100), (2, 2, 55, 50, 60), (4, 0, 0, None, None)],
    ),
    "transport_weight_reconciliation": (
        WEIGHINGS,
        {},
        "",
        [
            (1, 2, 200, 250, 50, "ok"),
            (2, 1, 200, 149, -51, "mismatch"),
            (3, 1, None, 9, None, "no_weight"),
            (4, 1, 1, None, None, "no_receival"),
        ],
    ),
    "upload_schema_audit": (
        UPLOADS,
        {},
        "",
        [
            ("mine", "a", 3, True, True, "text", 2, 4),
            ("mine", "b", 1, False, True, "boolean", 0, None),
            ("mine", "c", 0, True, False, None, 0, None),
        ],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_matches_hand_computed_results(spark, tmp_path, job):
    tables, options, columns, expected = EXAMPLES[job]
    result_df = discover_jobs()[job](spark, write_folder(tmp_path, **tables), **options)
    assert_same_rows(collect_sorted_rows(result_df, *columns.split()), expected)
