"""Streams that watch a folder, are stopped, and get their rows late and in any order."""

import gzip
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haulcast import Dataset, InputError
from haulcast.plans import streams
from haulcast.plans.sql import get_job_sql
from haulcast.session import session_settings
from haulcast.sources import files
from haulcast.sources.csv_records import CsvScan
from haulcast.sources.csv_tables import write_csv
from haulcast.sources.dataset import read_declared_columns, fill_missing_row_numbers
from haulcast.streaming.weighings import bucket_by_day, find_new_pairs
from tests.support import (
    make_arrow_table,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    crash_on_call,
    write_files,
    write_folder,
)

STREAMED_TABLES = ("receivals", "transportation", "submissions")


def publish_file(inbox, name, table):
    """Let a complete new file appear in a watched folder."""
    folder = inbox / name
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / "_incoming")
    (folder / "_incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "failing_commit"),
    [
        (streams.stream_receival_ingest, 1),
        (streams.stream_match_weighings, 2),
        (streams.stream_weekly_material_totals, 1),
        (streams.stream_drop_resent_receivals, None),
        (streams.stream_top_materials_cumulative, 2),
        (streams.stream_order_completion, 2),
        (streams.stream_submission_scores, 2),
    ],
)
def test_shuffled_files_stops_and_replays_change_nothing(
    spark, awkward, tmp_path, job, failing_commit
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    dataset = Dataset(
        spark, awkward, {name: str(inbox / name) for name in STREAMED_TABLES}
    )

    def deliver_half(half):
        for name in STREAMED_TABLES:
            table = pq.read_table(f"{awkward}/{name}.parquet")
            publish_file(
                inbox,
                name,
                table.take(
                    random.Random(0).sample(range(len(table)), len(table))[half::2]
                ),
            )

    deliver_half(0)
    job(spark, dataset, str(output))
    deliver_half(1)
    if failing_commit:
        with crash_on_call(files, "write_json", failing_commit), pytest.raises(
            StreamingQueryException
        ):
            job(spark, dataset, str(output))
    job(spark, dataset, str(output))

    # Without its commit record, the stream takes the last batch for unfinished and plays it again.
    for record in list(output.glob("streams/*/checkpoint/commits/*1*")):
        record.unlink()
    assert_same_table(
        job(spark, dataset, str(output)), run_sql(awkward, get_job_sql(job.__name__))
    )


def test_a_single_file_is_replayed_in_several_batches(spark, sample, tmp_path):
    streams.stream_receival_ingest(spark, sample, str(tmp_path))
    assert len(list(tmp_path.glob("streams/*/checkpoint/commits/[0-9]"))) == 3


def test_a_stream_is_not_continued_with_another_file_or_period(
    spark, empty, sample, tmp_path
):
    streams.stream_top_materials_cumulative(spark, empty, str(tmp_path))
    with pytest.raises(InputError, match="checksum"):
        streams.stream_top_materials_cumulative(spark, sample, str(tmp_path))
    with pytest.raises(InputError, match="period"):
        streams.stream_top_materials_cumulative(
            spark, empty, str(tmp_path), start="2013-01-01"
        )


def test_a_watching_job_picks_up_new_files_until_it_is_stopped(spark, tmp_path):
    (tmp_path / "receivals.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            streams.stream_weekly_material_totals,
            spark,
            str(tmp_path),
            watch_seconds=0.2,
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.05)
        (stream,) = spark.streams.active
        try:
            for day in ("2014-01-12", "2014-01-06"):
                publish_file(
                    tmp_path,
                    "receivals.parquet",
                    make_arrow_table("receivals", [{"rm_id": 1, "date_arrival": day}]),
                )
                # The first wait may be ended by a look at the folder that began before the file came.
                stream.processAllAvailable()
                stream.processAllAvailable()
        finally:
            stream.stop()
    assert collect_sorted_rows(job.result(), "week_start", "n_deliveries") == [
        (date(2014, 1, 6), 2)
    ]


def test_a_folder_of_csv_files_can_be_watched(spark, tmp_path):
    # The malformed time is made up for the test.
    inbox = write_files(
        tmp_path / "gate.csv",
        {"1.csv": "net_weight,date_arrival,rm_id,row_no\nNA,soon,3.0,1\n"},
    )
    assert collect_sorted_rows(streams.stream_receival_ingest(spark, inbox)) == [
        (1, "quarantine", 3, None, None, "soon")
    ]


def test_watched_csv_files_may_differ_in_header_and_line_ends(spark, tmp_path):
    inbox = tmp_path / "gates.csv"
    output = tmp_path / "out"
    inbox.mkdir()

    def totals():
        weeks = streams.stream_weekly_material_totals(spark, str(inbox), str(output))
        return collect_sorted_rows(weeks, "rm_id", "n_deliveries", "total_weight")

    assert totals() == []
    mixed = 'note,rm_id,net_weight,date_arrival\r\n"a\nb",1,5,2014-01-06\n,1,6,2014-01-07\r\n,1,7,2014-01-08\n'
    write_files(
        inbox,
        {
            "a [1].csv": mixed,
            "b.csv": "date_arrival,net_weight,rm_id,rm_id\n2014-01-06,NA,2.0,9\n",
        },
    )
    assert totals() == [(1, 3, 18), (2, 1, 0)]

    # Without its commit record, the last batch of files is offered again.
    records = list(output.glob("streams/*/converted/*/checkpoint/commits/*1*"))
    for record in records:
        record.unlink()
    assert records and totals() == [(1, 3, 18), (2, 1, 0)]

    write_files(inbox, {"c.csv": "rm_id,date_arrival\n2,2014-01-06\n"})
    with pytest.raises(
        StreamingQueryException, match="lacks the required column net_weight"
    ):
        totals()
    write_files(inbox, {"c.csv": "rm_id,date_arrival,net_weight\n2,2014-01-06,4\n"})
    assert totals() == [(1, 3, 18), (2, 2, 4)]


def test_a_job_that_watches_csv_files_stops_with_its_feeder(spark, tmp_path):
    inbox = write_files(
        tmp_path / "gates.csv",
        {"a.csv": "rm_id,date_arrival,net_weight\n1,2014-01-06,5\n"},
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            streams.stream_weekly_material_totals, spark, inbox, watch_seconds=0.2
        )
        while len(spark.streams.active) < 2 and not job.done():
            time.sleep(0.05)
        running = spark.streams.active
        try:
            for stream in running * 3:
                stream.processAllAvailable()
        finally:
            running[0].stop()
    assert (
        collect_sorted_rows(job.result(), "rm_id", "total_weight") == [(1, 5)]
        and not spark.streams.active
    )


def test_rows_are_numbered_and_ids_found_file_by_file(spark, tmp_path):
    contents = {
        "a.csv": "rm_id,date_arrival,net_weight\n1,,\n2,,\n",
        "b.csv": "row_no,rm_id,date_arrival,net_weight\n7,3\n",
        "c.csv": "ID,weight\n1,5\n",
        "d.csv": "weight,id\n6,2\n",
    }
    write_files(tmp_path, contents)
    paths = [str(tmp_path / name) for name in contents]
    numbered = fill_missing_row_numbers(
        read_declared_columns(CsvScan(spark, paths[:2]), "receivals"), 100
    )
    assert collect_sorted_rows(numbered, "rm_id", "row_no") == [
        (1, 101),
        (2, 102),
        (3, 7),
    ]
    assert collect_sorted_rows(
        read_declared_columns(CsvScan(spark, paths[2:]), "solution"), "id", "weight"
    ) == [(1, 5), (2, 6)]


def test_gate_files_are_read_by_their_own_headers_and_bad_records_quarantined(
    spark, tmp_path
):
    # The damaged records are made up for the test.
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    inbox.mkdir()
    dataset = Dataset(spark, paths={"receivals": str(inbox)})
    assert (
        collect_sorted_rows(streams.stream_receival_ingest(spark, dataset, output))
        == []
    )
    write_files(
        inbox,
        {
            "a [1].csv": "rm_id,date_arrival,net_weight\r\n1,2014-01-01,5\n2,2014-01-01,12 kg\n"
        },
    )
    streams.stream_receival_ingest(spark, dataset, output)
    write_files(
        inbox,
        {
            "b.csv": "net_weight,gate,rm_id,date_arrival\n7,x,3,NA\n",
            "c.csv": "rm_id\n4\n",
        },
    )
    stored = collect_sorted_rows(streams.stream_receival_ingest(spark, dataset, output))
    assert len({row[0] for row in stored}) == 4
    assert sorted(row[1:] for row in stored) == [
        ("quarantine", 2, datetime(2014, 1, 1), None, "2,2014-01-01,12 kg"),
        ("quarantine", 4, None, None, "4"),
        ("table", 1, datetime(2014, 1, 1), 5, None),
        ("table", 3, None, 7, None),
    ]


def test_a_csv_export_with_line_breaks_in_its_notes_gives_each_row_once(
    spark, larger_sample, tmp_path
):
    receivals = Dataset(spark, larger_sample).table("receivals")
    assert not receivals.filter(F.col("note").contains("\n")).isEmpty()
    write_csv(receivals.repartition(2), str(tmp_path / "kernel/receivals.csv"))
    expected = run_sql(larger_sample, get_job_sql("stream_receival_ingest"))
    assert_same_table(streams.stream_receival_ingest(spark, str(tmp_path)), expected)


def test_a_cut_off_line_harms_no_other_record_and_counted_numbers_avoid_given_ones(
    spark, tmp_path
):
    # The cut-off lines are made up for the test.
    gate = 'rm_id,date_arrival,net_weight,note\n1,,,"cut\n2,,,\n3,,,"a, b"\n4,,,"two\n9,,,lines"\n5,,,"cut\n6,,,\n'
    (tmp_path / "a.CSV.GZ").write_bytes(gzip.compress(gate.encode()))
    inbox = write_files(
        tmp_path, {"b.csv": "row_no,rm_id,date_arrival,net_weight\n1,7,,\n2,8,,\n"}
    )
    stored = collect_sorted_rows(
        streams.stream_receival_ingest(spark, inbox), "rm_id", "row_no"
    )
    assert [rm_id for rm_id, _ in stored] == list(range(1, 9)) and stored[-2:] == [
        (7, 1),
        (8, 2),
    ]
    assert len({row_no for _, row_no in stored}) == 8


def test_another_file_of_the_same_size_is_refused(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"{n}.csv": f"rm_id,date_arrival,net_weight\n1,2014-01-01,{n}\n"
            for n in (1, 2)
        },
    )
    streams.stream_receival_ingest(
        spark, str(tmp_path / "1.csv"), str(tmp_path / "out")
    )
    with pytest.raises(InputError, match="checksum"):
        streams.stream_receival_ingest(
            spark, str(tmp_path / "2.csv"), str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    ("hot", "calm"), [("arrival_utc", "weighed_at"), ("weighed_at", "arrival_utc")]
)
def test_a_ticket_that_turns_hot_on_either_side_is_spread(
    spark, tiny_tasks, cluster_sized_joins, hot, calm
):
    def events(count, own, other):
        times = (
            f"TIMESTAMP_NTZ '2014-01-01 12:00:00' AS {own}",
            f"CAST(NULL AS timestamp_ntz) AS {other}",
        )
        weights = "1D AS net_weight", "2D AS scale_weight"
        return bucket_by_day(
            spark.range(count).selectExpr(
                "id AS row_no", "1L AS ticket_no", *times, *weights
            )
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs = find_new_pairs(
            events(200, hot, calm),
            events(2, calm, hot).unionByName(events(1, hot, calm)),
        )
        per_task = [
            count
            for _, count in collect_sorted_rows(
                pairs.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(per_task) == 400 and max(per_task) < 150


def test_a_late_row_moves_or_withdraws_a_completion(spark, tmp_path):
    line = {"purchase_order_id": 1, "item_no": 10}
    data = write_folder(
        tmp_path / "data", purchase_orders=[{**line, "quantity": 100.0}]
    )

    def completions_after(row_no, day, weight):
        row = {
            **line,
            "row_no": row_no,
            "date_arrival": f"2014-01-{day:02d}",
            "net_weight": weight,
        }
        publish_file(
            tmp_path / "data", "receivals.parquet", make_arrow_table("receivals", [row])
        )
        completions = streams.stream_order_completion(
            spark, data, str(tmp_path / "out")
        )
        return collect_sorted_rows(completions, "completed_at", "weight_at_completion")

    assert completions_after(1, day=20, weight=100.0) == [(datetime(2014, 1, 20), 100)]
    assert completions_after(2, day=10, weight=-1.0) == []
    assert completions_after(3, day=5, weight=120.0) == [(datetime(2014, 1, 5), 120)]
