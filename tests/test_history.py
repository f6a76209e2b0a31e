"""Tests for the consolidated delivery history. The malformed bookings are synthetic."""

from datetime import datetime

import pytest

from haulcast import Dataset
from haulcast.plans import deliveries, ingestion
from tests.support import (
    INF,
    collect_sorted_rows,
    stages_run,
    write_files,
    write_folder,
)

DAY = datetime(2014, 1, 2)
WEIGHED = datetime(2014, 1, 3)
WHOLE = {"rm_id": 7, "date_arrival": "2014-01-02", "net_weight": 5.0}
ORDER_LINE = {"purchase_order_id": 1, "item_no": 10}
RECEIVALS = [
    {**WHOLE, "ticket_no": 1},
    {**WHOLE, "ticket_no": 1, "net_weight": -2.0},
    {**ORDER_LINE, "ticket_no": 2, "date_arrival": "soon", "net_weight": INF},
    {**WHOLE, "net_weight": None},
]
GATE_FILES = {
    "a.csv": "ticket_no,rm_id,date_arrival,net_weight\n3,7,2014-01-02,1\n1.0,7,2014-01-02,9\n",
    "b.CSV": (
        "net_weight,date_arrival,rm_id,ticket_no,purchase_order_id,item_no\n30,2014-01-02,7,3\n4,2014-01-02,x,,1,10\n"
    ),
}
WEIGHINGS = [
    {"ticket_no": 2, "weighed_at": WEIGHED, "gross_weight": 50.0, "tare_weight": 10.0},
    {
        "ticket_no": 2,
        "weighed_at": datetime(2014, 1, 4),
        "gross_weight": 110.0,
        "tare_weight": 10.0,
    },
    {"ticket_no": 1, "weighed_at": WEIGHED, "gross_weight": 50.0, "tare_weight": 10.0},
    {
        "ticket_no": None,
        "weighed_at": WEIGHED,
        "gross_weight": 50.0,
        "tare_weight": 10.0,
    },
]


def test_history_is_imputed_quarantined_overwritten_and_usable_as_chart_input(
    spark, tmp_path
):
    data_dir = write_folder(
        tmp_path / "data",
        receivals=RECEIVALS,
        purchase_orders=[{**ORDER_LINE, "rm_id": 8}],
    )
    gate_dir = write_files(tmp_path / "gates", GATE_FILES)
    output_dir = str(tmp_path / "out")
    history_dir = f"{output_dir}/delivery_history"

    ingestion.consolidate_delivery_history(
        spark, data_dir, output_dir, gate_files=gate_dir
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{history_dir}/quarantine.parquet"),
        "source",
        "source_row_no",
        "lacks",
    ) == [
        ("gate", 6, ["rm_id"]),
        ("table", 3, ["arrival_utc", "net_weight"]),
        ("table", 4, ["net_weight"]),
    ]

    write_folder(tmp_path / "data", transportation=WEIGHINGS)
    assert collect_sorted_rows(
        ingestion.consolidate_delivery_history(
            spark, data_dir, output_dir, gate_files=gate_dir
        )
    ) == [
        ("gate", 5, 3, 7, DAY, 30, 2, "ok"),
        ("gate", 6, None, None, DAY, 4, 1, "incomplete"),
        ("table", 2, 1, 7, DAY, -2, 3, "ok"),
        ("table", 3, 2, 8, WEIGHED, 100, 1, "filled"),
        ("table", 4, None, 7, DAY, None, 1, "incomplete"),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    Dataset(spark, history_dir).table("receivals"), "row_no"
                )
            )
        )
        == 3
    )
    chart_df = deliveries.top_materials_cumulative_weight(spark, history_dir)
    assert collect_sorted_rows(chart_df, "rm_id", "seq", "cumsum_weight") == [
        (7, 1, -2),
        (7, 2, 28),
        (8, 1, 100),
    ]


def test_complete_bookings_are_scanned_once_for_write_and_once_for_result(
    spark, tmp_path
):
    n_rows = 5_000
    receivals = [
        {**WHOLE, **ORDER_LINE, "ticket_no": n, "rm_id": 7 if n % 100 else None}
        for n in range(n_rows)
    ]
    data_dir = write_folder(
        tmp_path,
        receivals=receivals,
        receival_lines=[],
        purchase_orders=[{**ORDER_LINE, "rm_id": 8}],
    )
    with stages_run(spark) as stages:
        assert (
            len(
                collect_sorted_rows(
                    ingestion.consolidate_delivery_history(spark, data_dir)
                )
            )
            == n_rows
        )
    assert sum(stage.rows_scanned for stage in stages) < 2.1 * n_rows


@pytest.mark.parametrize(
    "statuses",
    [[], ["ok"], ["filled"], ["incomplete"], ["ok", "filled", "incomplete"] * 2],
)
def test_output_schema_is_stable_for_unticketed_and_duplicate_bookings(
    spark, tmp_path, statuses
):
    bookings = {
        "ok": WHOLE,
        "filled": {**WHOLE, **ORDER_LINE, "rm_id": None},
        "incomplete": {},
    }
    expected_values = {
        "ok": (7, DAY, 5),
        "filled": (8, DAY, 5),
        "incomplete": (None, None, None),
    }
    data_dir = write_folder(
        tmp_path / "data",
        receivals=[bookings[status] for status in statuses],
        receival_lines=[],
        purchase_orders=[{**ORDER_LINE, "rm_id": 8}, {"rm_id": 9}] * 2,
        transportation=WEIGHINGS * 2,
    )
    result_rows = collect_sorted_rows(
        ingestion.consolidate_delivery_history(spark, data_dir, str(tmp_path / "out"))
    )
    numbered_statuses = list(enumerate(statuses, start=1))
    assert result_rows == [
        ("table", row_no, None, *expected_values[status], 1, status)
        for row_no, status in numbered_statuses
    ]

    history_dir = tmp_path / "out/delivery_history"
    assert [path.name for path in history_dir.parent.iterdir()] == [history_dir.name]
    valid_df, quarantine_df = (
        spark.read.parquet(f"{history_dir}/{name}.parquet")
        for name in ("receivals", "quarantine")
    )
    common_columns = [
        "source",
        *Dataset(spark, data_dir).table("receivals").columns,
        "arrival_utc",
        "n_bookings",
        "status",
    ]
    assert valid_df.columns == [*common_columns, "source_row_no", "arrival_month"]
    assert quarantine_df.columns == [*common_columns, "lacks", "source_row_no"]
    assert collect_sorted_rows(valid_df, "row_no", "status") == [
        row for row in numbered_statuses if "incomplete" not in row
    ]
    assert collect_sorted_rows(quarantine_df, "row_no", "status") == [
        row for row in numbered_statuses if "incomplete" in row
    ]
