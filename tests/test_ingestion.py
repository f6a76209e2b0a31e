"""Tests for table ingestion: quarantining, reruns and crash recovery. The malformed records are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulcast import Dataset, InputError
from haulcast.orders import lines
from haulcast.plans import deliveries, ingestion, orders
from haulcast.plans.sql import get_job_sql
from haulcast.sources import files
from tests.support import (
    Stopped,
    assert_same_table,
    run_query,
    collect_sorted_rows,
    run_sql,
    crash_on_call,
    write_files,
    write_folder,
)


def test_gate_files_are_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    write_files(
        input_dir,
        {"a.csv": "net_weight,rm_id,date_arrival\n5,1.0,2014-01-01\n\n12 kg,2,\n"},
    )
    ingestion.ingest_receival_files(spark, str(input_dir), output_dir)

    write_files(input_dir, {"b.csv": "rm_id\n3\n3\n"})
    with crash_on_call(files, "move", 1), pytest.raises(Stopped):
        ingestion.ingest_receival_files(spark, str(input_dir), output_dir)
    ingestion.ingest_receival_files(spark, str(input_dir), output_dir)

    assert collect_sorted_rows(
        ingestion.ingest_receival_files(spark, str(input_dir), output_dir)
    ) == [
        (2, "a.csv", 1, datetime(2014, 1, 1), 5.0, "ok"),
        (2, "b.csv", 3, None, None, "ok"),
        (3, "b.csv", 3, None, None, "ok"),
        (4, "a.csv", 2, None, None, "bad_net_weight"),
    ]
    quarantine_df = spark.read.parquet(
        f"{output_dir}/gate_receivals/*/records/destination=quarantine"
    )
    assert collect_sorted_rows(quarantine_df, "file_name", "raw_line", "status") == [
        ("a.csv", "12 kg,2,", "bad_net_weight")
    ]


def test_jobs_prune_month_partitions_of_normalised_table(spark, awkward, tmp_path):
    for _ in range(2):
        stored_df = ingestion.normalise_receivals(spark, awkward, str(tmp_path))
    assert_same_table(stored_df, run_sql(awkward, get_job_sql("normalise_receivals")))

    normalised_path = str(tmp_path / "normalised_receivals.parquet")
    assert set(Dataset(spark, awkward).table("receivals").columns) < set(
        spark.read.parquet(normalised_path).columns
    )
    totals_df = deliveries.material_totals_in_period(spark, normalised_path)
    for pruned_file in tmp_path.glob(
        "normalised_receivals.parquet/*/arrival_month=2012-*/*.parquet"
    ):
        pruned_file.write_text("unreadable on purpose")
    assert_same_table(
        totals_df, run_sql(awkward, get_job_sql("material_totals_in_period"))
    )


def test_strict_normalisation_fails_without_writing_output(spark, awkward, tmp_path):
    with pytest.raises(InputError, match="Malformed arrival times"):
        ingestion.normalise_receivals(spark, awkward, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "failing_commit"),
    [
        (ingestion.upsert_receivals_by_ticket, 3),
        (ingestion.refresh_daily_cumulative, 3),
        (orders.upsert_purchase_orders, 5),
    ],
)
def test_interrupted_run_resumes_with_different_batch_boundaries(
    spark, awkward, tmp_path, job, failing_commit
):
    with crash_on_call(files, "write_json", failing_commit), pytest.raises(Stopped):
        job(spark, awkward, str(tmp_path), n_batches=4)
    job(spark, awkward, str(tmp_path), n_batches=1)
    with crash_on_call(files, "write_json", 1):
        assert_same_table(
            job(spark, awkward, str(tmp_path)),
            run_sql(awkward, get_job_sql(job.__name__)),
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (ingestion.upsert_receivals_by_ticket, "receivals"),
        (ingestion.refresh_daily_cumulative, "receivals"),
        (orders.upsert_purchase_orders, "purchase_orders"),
    ],
)
def test_handles_overlapping_and_out_of_order_exports(
    spark, awkward, tmp_path, job, name
):
    rows = pq.read_table(f"{awkward}/{name}.parquet").to_pylist()
    for export in (rows[200:], rows[:200], rows[100:300]):
        stored_df = job(
            spark,
            write_folder(tmp_path / "export", **{name: export}),
            str(tmp_path),
            n_batches=1,
        )
    assert_same_table(stored_df, run_sql(awkward, get_job_sql(job.__name__)))


RECEIVAL_LINES = ["ticket_no,rm_id,date_arrival,net_weight"] + [
    f"{ticket},7,2014-01-0{day},{10 * day}"
    for day, ticket in enumerate([1, "", 1, "", 4], start=1)
]
ORDER_LINES = [
    "purchase_order_id,item_no,rm_id,quantity,delivery_date,status,modified_at"
] + [
    f"{order},1,7,{quantity},2014-02-01,open,2014-01-01"
    for quantity, order in enumerate([1, 2, 2, 3, 4])
]


@pytest.mark.parametrize("n_later_rows", [2, 3])
@pytest.mark.parametrize(
    ("job", "name", "csv_lines", "columns", "expected"),
    [
        (
            ingestion.upsert_receivals_by_ticket,
            "receivals",
            RECEIVAL_LINES,
            ["row_no", "ticket_no", "net_weight", "first_row_no"],
            [(2, None, 20, 2), (3, 1, 30, 1), (4, None, 40, 4), (5, 4, 50, 5)],
        ),
        (
            ingestion.refresh_daily_cumulative,
            "receivals",
            RECEIVAL_LINES,
            ["year_to_date_weight"],
            [(10,), (30,), (60,), (100,), (150,)],
        ),
        (
            orders.upsert_purchase_orders,
            "purchase_orders",
            ORDER_LINES,
            ["purchase_order_id", "quantity"],
            [(1, 0), (2, 2), (3, 3), (4, 4)],
        ),
    ],
    ids=["tickets", "days", "orders"],
)
def test_unnumbered_exports_are_sequenced_in_ingestion_order(
    spark, tmp_path, job, name, csv_lines, columns, expected, n_later_rows
):
    header, *rows = csv_lines
    exports = {
        "a.csv": [header, *rows[:2]],
        "b.csv": [header, *rows[2 : 2 + n_later_rows]],
    }
    write_files(tmp_path, {file: "\n".join(export) for file, export in exports.items()})
    for file in ("a.csv", "b.csv", "a.csv"):
        stored_df = job(
            spark,
            Dataset(spark, paths={name: str(tmp_path / file)}),
            str(tmp_path / "out"),
            n_batches=1,
        )
    assert collect_sorted_rows(stored_df, *columns) == (
        expected if n_later_rows == 3 else expected[:-1]
    )


def test_jobs_support_custom_time_format(spark, tmp_path):
    content = (
        "rm_id,date_arrival,net_weight\n7,04.03.2014 23:30,5\n7,31.02.2014 00:00,6\n"
    )
    path = write_files(tmp_path, {"export.csv": content}) + "/export.csv"
    chart_df = deliveries.top_materials_cumulative_weight(
        spark, path, time_format="dd.MM.yyyy HH:mm"
    )
    assert collect_sorted_rows(chart_df, "arrival_utc", "cumsum_weight") == [
        (datetime(2014, 3, 4, 23, 30), 5)
    ]
    stored_df = ingestion.normalise_receivals(
        spark, path, time_format="dd.MM.yyyy HH:mm"
    )
    assert collect_sorted_rows(stored_df, "row_no", "time_status") == [
        (1, "ok"),
        (2, "malformed"),
    ]


def test_order_versions_with_null_keys_are_quarantined(spark, awkward, tmp_path):
    orders.upsert_purchase_orders(spark, awkward, str(tmp_path), n_batches=2)
    quarantine = lines.order_quarantine(spark, f"{tmp_path}/order_quarantine")
    null_key_query = "SELECT row_no FROM purchase_orders WHERE purchase_order_id IS NULL OR item_no IS NULL ORDER BY 1"
    assert collect_sorted_rows(quarantine.read(), "row_no") == run_query(
        awkward, null_key_query
    )


def test_enrichment_succeeds_without_optional_tables(spark, awkward):
    dataset = Dataset(
        spark,
        paths={
            name: f"{awkward}/{name}.parquet"
            for name in ("receivals", "purchase_orders")
        },
    )
    enriched_df = ingestion.enriched_receivals(spark, dataset)
    counts = enriched_df.agg(
        F.count("*"),
        F.count("quantity") > 0,
        F.count("alloy"),
        F.count("transporter_name"),
    ).first()
    assert counts == (dataset.table("receivals").count(), True, 0, 0)
