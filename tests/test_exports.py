"""Ingestion of duplicate, appended, overlapping and edited exports. All rows are synthetic."""

import itertools

import pyarrow.parquet as pq
import pytest

from haulcast import Dataset, InputError
from haulcast.plans import ingestion
from haulcast.sources import files
from tests.support import (
    Stopped,
    make_arrow_table,
    collect_sorted_rows,
    crash_on_call,
    write_files,
)


@pytest.fixture
def send(spark, tmp_path):
    """Run a job on an export, reusing one output folder. The export has ``row_no`` only if its rows do."""
    export_counter = itertools.count()

    def run_job(job, rows, n_batches=1):
        table = make_arrow_table(
            "receivals",
            [{"rm_id": 7, "date_arrival": "2014-01-01", **row} for row in rows],
        )
        path = str(tmp_path / f"{next(export_counter)}.parquet")
        pq.write_table(
            table if "row_no" in rows[0] else table.drop_columns("row_no"), path
        )
        return job(spark, path, str(tmp_path / "out"), n_batches=n_batches)

    return run_job


def ingest_and_get_total(send, weights, **options):
    rows = [row if isinstance(row, dict) else {"net_weight": row} for row in weights]
    return send(ingestion.refresh_daily_cumulative, rows, **options).first().day_weight


@pytest.mark.parametrize(
    ("exports", "totals"),
    [
        pytest.param(
            [[10], [20], [20, 30], [20]], [10, 30, 60, 60], id="a later export grows"
        ),
        pytest.param(
            [[1], [2], [1, 4], [1, 4, 8]],
            [1, 3, 7, 15],
            id="an earlier export grows twice",
        ),
        pytest.param(
            [[1, 2], [4], [1, 2, 4, 8], [1]],
            [3, 7, 15, 15],
            id="the whole history and a part of it",
        ),
        pytest.param(
            [[1, 2, 4], [2, 4, 8], [16, 8, 8]],
            [7, 15, 47],
            id="a moving window and true repeats",
        ),
    ],
)
def test_unnumbered_rows_are_deduplicated_across_exports(send, exports, totals):
    assert [ingest_and_get_total(send, export) for export in exports] == totals


def test_rejects_edited_unnumbered_export(send):
    assert ingest_and_get_total(send, [1, 2, 4, 8, 16]) == 31
    for edited in ([1, 2, 5, 8, 16], [32, 1, 2, 4, 8, 16]):
        with pytest.raises(InputError, match="repeats most of an earlier one"):
            ingest_and_get_total(send, edited)
    assert ingest_and_get_total(send, [1, 2, 4, 8, 16, 32]) == 63


def test_rejects_modified_row_or_null_row_number(send):
    rows = [{"row_no": n, "net_weight": 1.0} for n in range(100)]
    assert ingest_and_get_total(send, rows) == 100
    with pytest.raises(InputError, match="Row 41 differs"):
        ingest_and_get_total(
            send, [*rows[:41], {"row_no": 41, "net_weight": 2.0}, *rows[42:]]
        )
    with pytest.raises(InputError, match="1 of its rows have no number"):
        ingest_and_get_total(send, [{"row_no": None, "net_weight": 1.0}])
    assert (
        ingest_and_get_total(send, [*rows[50:], {"row_no": -5, "net_weight": 1.0}])
        == 101
    )


def test_appended_export_does_not_revert_corrections(send):
    original_rows = [{"ticket_no": 2, "net_weight": 20.0}, {"net_weight": 5.0}]
    for rows in (
        [{"ticket_no": 1}],
        original_rows,
        [{"ticket_no": 2, "net_weight": 99.0}],
        [*original_rows, {"ticket_no": 3}],
    ):
        stored_df = send(ingestion.upsert_receivals_by_ticket, rows)
    expected = [(1, 1, None), (3, None, 5), (4, 2, 99), (5, 3, None)]
    assert (
        collect_sorted_rows(stored_df, "row_no", "ticket_no", "net_weight") == expected
    )


def test_appended_export_resumes_interrupted_ingestion(send):
    with crash_on_call(files, "write_json", 4), pytest.raises(Stopped):
        ingest_and_get_total(send, [1, 2, 4, 8], n_batches=2)
    assert ingest_and_get_total(send, [1, 2, 4, 8, 16]) == 31
    assert ingest_and_get_total(send, [1, 2, 4, 8]) == 31


def test_csv_export_can_be_appended_in_place(spark, tmp_path):
    lines = ["rm_id,date_arrival,net_weight", "7,2014-01-01,10", "", "7,2014-01-01,10"]
    for n_lines in (2, 4):
        path = (
            write_files(tmp_path, {"export.csv": "\n".join(lines[:n_lines])})
            + "/export.csv"
        )
        stored_df = ingestion.refresh_daily_cumulative(
            spark, path, str(tmp_path / "out"), n_batches=1
        )
    assert collect_sorted_rows(stored_df, "n_deliveries", "day_weight") == [(2, 20)]


def test_parquet_rows_are_numbered_in_file_name_order(spark, tmp_path):
    for name, rm_ids in {"a": [1], "b": range(2, 5000), "c": [5000]}.items():
        table = make_arrow_table(
            "receivals", [{"rm_id": rm_id} for rm_id in rm_ids]
        ).drop_columns("row_no")
        pq.write_table(table, tmp_path / f"{name}.parquet")
    receivals_df = Dataset(spark, paths={"receivals": str(tmp_path)}).table("receivals")
    assert collect_sorted_rows(receivals_df, "row_no", "rm_id") == [
        (n, n) for n in range(1, 5001)
    ]
