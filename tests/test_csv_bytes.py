"""Tests for compression and line endings in tables, gate files and uploads. The corrupt archives are synthetic."""

import bz2
import gzip
import io
import lzma
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from haulcast import InputError, read_csv
from haulcast.evaluation.uploads import audit_files, with_submission_names
from haulcast.plans import deliveries, ingestion
from haulcast.session import session_settings
from haulcast.sources import csv_lines, files
from haulcast.sources.csv_blocks import BlockReader
from haulcast.sources.csv_bytes import DECOMPRESSION_ERRORS, DECOMPRESSORS
from tests.support import collect_sorted_rows, write_files
from tests.test_csv_records import HEADER, read_in_blocks, parse_reference_csv


def zipped(data, names=("export/", "export/table.csv", "__MACOSX/export/._table.csv")):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in names:
            archive.writestr(name, data)
    return buffer.getvalue()


COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".xz": lzma.compress,
    ".zst": lambda data: pa.compress(data, "zstd", asbytes=True),
    ".zip": zipped,
}


def read_whole_file(extension, content, cut_lines=False):
    with BlockReader(f"f.csv{extension}", 0, 1 << 62, cut_lines, content) as reader:
        return [
            reader.header.decode(),
            *(
                record.as_py().decode()
                for batch in reader.records(False)
                for record in batch
            ),
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("ending", ["", *DECOMPRESSORS])
def test_records_round_trip_for_all_codecs_and_line_endings(
    ending, line_end, monkeypatch
):
    monkeypatch.setattr("haulcast.sources.csv_blocks._CHUNK_BYTES", 70_001)
    records = ['n,"my\rlong\nnote"', *(f'{n},"a\rb\r\nc\n"' for n in range(20_000))]
    content = COMPRESSORS[ending](line_end.join(["\ufeff", "", *records, ""]).encode())
    assert (
        read_whole_file(ending, content)
        == read_whole_file(ending, content, cut_lines=True)
        == records
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from(['"', '""', ",", "\r", "a", ',"', '",']), max_size=30),
    st.integers(1, 12),
)
def test_block_reader_matches_reference_parser_with_cr_line_endings(
    tokens, block_bytes
):
    body = "".join(tokens)
    records, in_quotes = read_in_blocks(f"h\r{body}", block_bytes)
    assert in_quotes == (parse_reference_csv(f"{body}\rend")[-1] != ["end"])
    if not in_quotes:
        assert [parse_reference_csv(record) for record in records] == [
            [fields] for fields in parse_reference_csv(body)
        ]


@pytest.mark.parametrize("ending", DECOMPRESSORS)
def test_all_codecs_reject_truncated_or_uncompressed_input(ending):
    uncompressed = "".join(f"{n}\n" for n in range(50_000)).encode()
    for content in (COMPRESSORS[ending](uncompressed)[:-30], uncompressed):
        with pytest.raises(DECOMPRESSION_ERRORS):
            read_whole_file(ending, content)


def test_zip_input_must_contain_single_table(spark, tmp_path):
    path = tmp_path / "receivals.csv.zip"
    text = f"{HEADER}7,2014-01-02,5,\n7,2014-01-03,6,\n".replace("\n", "\r")
    path.write_bytes(zipped(text))
    assert collect_sorted_rows(
        deliveries.top_materials_cumulative_weight(spark, str(path)), "cumsum_weight"
    ) == [(5,), (11,)]
    path.write_bytes(zipped(text, ["a.csv", "b.csv"]))
    with pytest.raises(InputError, match=r"receivals\.csv\.zip .* holds 2 files"):
        read_csv(spark, str(path))


def test_gate_file_ingestion_handles_all_codecs_and_blank_lines(spark, tmp_path):
    for n, (extension, compress) in enumerate(COMPRESSORS.items()):
        (tmp_path / f"gate {n}.csv{extension.upper()}").write_bytes(
            compress(f"\n \n{HEADER}\n{n},2014-01-02,5\n".encode())
        )
    ingested_df = ingestion.ingest_receival_files(spark, str(tmp_path))
    assert collect_sorted_rows(
        ingested_df, "file_name", "row_no", "rm_id", "arrival_utc"
    ) == [
        (f"gate {n}.csv{extension.upper()}", 5, n, datetime(2014, 1, 2))
        for n, extension in enumerate(COMPRESSORS)
    ]


def test_submission_name_strips_csv_and_compression_extensions(spark, tmp_path):
    (tmp_path / "trees.csv.zip").write_bytes(zipped("ID,predicted_weight\n1,5\n"))
    (tmp_path / "zeros.CSV.GZ").write_bytes(
        gzip.compress(b"\nID,predicted_weight\n1,0\n2,0\n")
    )
    audit = audit_files(
        with_submission_names(csv_lines.read_lines(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(audit, "submission_name", "n_records", "has_id") == [
        ("trees", 1, True),
        ("zeros", 2, True),
    ]


def test_blank_lines_before_header_can_span_blocks(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "\n" * 25 + "n\n\n1\n", "blank.csv": "\n"})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10"}):
        lines = collect_sorted_rows(csv_lines.read_lines(spark, folder))
    assert lines == [
        (1, "blank.csv", ""),
        (26, "a.csv", "n"),
        (27, "a.csv", ""),
        (28, "a.csv", "1"),
    ]


def test_read_lines_rejects_corrupt_xz_and_reads_empty_xz_via_spark_fallback(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "empty.csv.xz").write_bytes(lzma.compress(b""))
    (tmp_path / "broken.csv.xz").write_bytes(lzma.compress(HEADER.encode())[:-30])
    with pytest.raises(
        (Py4JJavaError, PySparkException),
        match=r"broken\.csv\.xz is cut off or damaged",
    ):
        csv_lines.read_lines(spark, str(tmp_path / "broken.csv.xz")).count()
    monkeypatch.setattr(
        files,
        "open_in_task",
        lambda path: files.resolve_arrow_path("unknown://host/path"),
    )
    assert collect_sorted_rows(
        csv_lines.read_lines(spark, str(tmp_path / "empty.csv.xz"))
    ) == [(1, "empty.csv.xz", "")]
