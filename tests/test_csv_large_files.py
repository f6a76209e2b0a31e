"""Tests for non-seekable files, either compressed or accessible only through Spark. Truncated lines are synthetic."""

import bz2
import gzip
import random

import pytest
from pyspark.sql import functions as F

from haulcast import InputError
from haulcast.session import session_settings
from haulcast.sources import files
from haulcast.sources.csv_records import CsvScan
from tests.support import get_executed_plan, collect_sorted_rows, write_files

NOTES = [
    "x",
    '5" nail',
    '"a, b"',
    '"a\r\n\n""b""\n"',
    '"é\nb","c\nd"',
    '"%s"' % ("long\n" * 150),
]
TRUNCATED_NOTES = [*NOTES[2:], "x", '"cut', '"cut ""a']


def make_records(notes, count=60):
    return [
        f"{n},{note}" for n, note in enumerate(random.Random(0).choices(notes, k=count))
    ]


@pytest.fixture
def only_spark_opens(spark, monkeypatch):
    """Disable direct file access in tasks, use tiny splits and batches, and cap whole-file reads at 1,000 bytes."""
    monkeypatch.setattr(
        files,
        "open_in_task",
        lambda path: files.resolve_arrow_path("unknown://host/path"),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "1200",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.sources.binaryFile.maxLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def test_only_large_compressed_files_are_repartitioned(spark, tmp_path):
    records = [f'{n},"a\nb"' for n in range(4000)]
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(["n,note", *records]).encode())
    )
    folder = write_files(tmp_path, {"b.csv": "n,note\nlast,\n"})
    records_df = CsvScan(spark, folder, block_bytes=6000).records()
    assert collect_sorted_rows(records_df) == list(
        enumerate([*records, "last,"], start=1)
    )
    assert max(
        collect_sorted_rows(records_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (600,)
    assert (
        get_executed_plan(records_df)
        .lower()
        .count("exchange shufflepartitionidpassthrough")
        == 1
    )
    assert (
        "shufflepartitionidpassthrough"
        not in get_executed_plan(CsvScan(spark, folder).records()).lower()
    )


@pytest.mark.parametrize("cut_lines", [False, True])
def test_spark_fallback_reads_large_files_in_chunks(
    spark, tmp_path, only_spark_opens, cut_lines
):
    records = make_records(TRUNCATED_NOTES if cut_lines else NOTES)
    text = "\r\n".join(["\ufeff", "n,note", *records])
    contents = {
        "a b+c.csv": text.encode(),
        "b.CSV.GZ": gzip.compress(text.encode()),
        "c.csv.bz2": bz2.compress(text.encode()),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    scan = CsvScan(
        spark,
        write_files(tmp_path, {"d.csv": "n,note\nlast,\n"}),
        cut_lines=cut_lines,
        block_bytes=200,
    )
    expected = [
        *((name, record) for name in contents for record in records),
        ("d.csv", "last,"),
    ]
    records_df = scan.records(file=F.substring_index("path", "/", -1))
    assert (scan.header, scan.n_records) == (["n", "note"], len(expected))
    assert collect_sorted_rows(records_df, "record_no", "file", "record") == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('n,note\n1,"' + "open\n" * 100, "ends within a quoted field"),
        ("n,note\r" + '1,"a\nb"\r' * 100, "can be opened only by Spark"),
        ("\n" * 300 + "n,note\n1,x\n", "can be opened only by Spark"),
    ],
    ids=["unclosed quote", "lone CR", "late header"],
)
def test_chunked_read_raises_with_file_name_on_unsupported_input(
    spark, tmp_path, only_spark_opens, text, complaint
):
    with pytest.raises(InputError, match=f"a.csv {complaint}"):
        CsvScan(spark, write_files(tmp_path, {"a.csv": text}), block_bytes=200)
