"""A small batch on large stored tables writes and scans only what it changes."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulcast import StoredTable
from haulcast.plans import ingestion, orders, streams
from haulcast.session import session_settings
from haulcast.sources import stored_table
from tests.support import make_arrow_table, write_folder

N_STORED, N_KEYS, PAGE_ROWS = 15_000, 5000, 100
# Late rows concern the oldest, a middle and the newest keys.
LATE_IDS = [0, N_STORED // 2, N_STORED - 1]


def make_row(n):
    """One made-up row with the columns of receivals, weighings, order versions, submissions and the solution."""
    day = datetime(2014, 1, 1, 12) + timedelta(days=7 * (n // N_KEYS))
    keys = {
        "row_no": n,
        "ticket_no": n,
        "rm_id": n % N_KEYS,
        "purchase_order_id": n % N_KEYS,
        "item_no": 1,
        "id": n,
    }
    weights = {
        "net_weight": 1.0,
        "quantity": 2.0,
        "predicted_weight": 1.0,
        "weight": 2.0,
    }
    return {
        **keys,
        **weights,
        "date_arrival": str(day),
        "weighed_at": day,
        "submission_name": "mine",
    }


def rows_scanned(table, folder):
    """Run ``table``, and count the rows that its scans of files in ``folder`` decode."""
    with session_settings(table.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        table = table.select("*")
        table.collect()
    leaves = table._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    ]
    stored = [
        scan
        for scan in scans
        if str(folder) in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in stored)


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (ingestion.upsert_receivals_by_ticket, ["receivals"]),
        (ingestion.refresh_daily_cumulative, ["receivals"]),
        (orders.upsert_purchase_orders, ["purchase_orders"]),
        (streams.stream_weekly_material_totals, ["receivals"]),
        (streams.stream_top_materials_cumulative, ["receivals"]),
        (streams.stream_order_completion, ["receivals"]),
        (streams.stream_match_weighings, ["receivals", "transportation"]),
        (streams.stream_submission_scores, ["submissions"]),
    ],
)
def test_a_few_rows_cost_a_few_pages(spark, tmp_path, monkeypatch, job, names):
    rows = [make_row(n) for n in range(N_STORED + 1)]
    output = tmp_path / "out"
    lookups = []
    data = write_folder(
        tmp_path / "data",
        **dict.fromkeys({"purchase_orders", "solution"} - {*names}, rows),
    )
    is_stream = job.__name__.startswith("stream")

    def rows_stored():
        return sum(
            pq.read_metadata(path).num_rows
            for path in output.glob("**/data/*/shard=*/*.parquet")
        )

    def rows_written_for(file, new_rows, folder=data):
        before = rows_stored()
        lookups.clear()
        for name in names:
            Path(folder, f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, new_rows), f"{folder}/{name}.parquet/{file}"
            )
        job(spark, folder, str(output), **({} if is_stream else {"n_batches": 1}))
        return rows_stored() - before

    def recorded(table, *arguments):
        lookups.append((table.path, matching(table, *arguments)))
        return lookups[-1][1]

    matching = StoredTable.matching
    monkeypatch.setattr(StoredTable, "matching", recorded)
    monkeypatch.setattr(stored_table, "_PAGE_ROWS", PAGE_ROWS)
    assert rows_written_for("0.parquet", rows[:-1]) >= N_KEYS

    # For a batch job the folder is now a grown export, all of whose rows have to be held against the list of rows.
    assert 0 < rows_written_for("1.parquet", rows[-1:]) <= 20
    assert (
        sum(found.count() for path, found in lookups if not path.endswith("/rows"))
        <= 20
    )

    late = [
        make_row(n) | {"row_no": N_STORED + i} for i, n in enumerate(LATE_IDS, start=1)
    ]
    assert (
        0
        < rows_written_for(
            "2.parquet", late, data if is_stream else str(tmp_path / "late")
        )
        <= 10 * len(LATE_IDS)
    )
    # A repeated prediction has the block of ids around it added up anew.
    rows_per_key = 2 * PAGE_ROWS + 1024 * (job is streams.stream_submission_scores)
    scanned = [rows_scanned(found, output) for _, found in lookups]
    assert not lookups or 0 < max(scanned) <= rows_per_key * len(LATE_IDS)
