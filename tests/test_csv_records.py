"""Tests for splitting CSV files into records block by block. The truncated and corrupt files are synthetic."""

import bz2
import csv
import gzip
import io
import lzma
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from haulcast import Dataset, InputError, read_csv
from haulcast.cli import main
from haulcast.deliveries.ingest import load_exports
from haulcast.plans import deliveries, ingestion
from haulcast.session import scratch_folder, session_settings
from haulcast.sources import csv_blocks, csv_lines, files
from haulcast.sources.csv_blocks import BlockReader
from haulcast.sources.csv_records import CsvScan
from tests.support import get_executed_plan, collect_sorted_rows, write_files
from tests.test_sources import DATA_FOLDER

HEADER = "rm_id,date_arrival,net_weight,note\n"
NOTES = "".join(
    f'{n},"a\n\n""b"",\n"\n' if n % 3 else f'{n},5" nail\r\n' for n in range(300)
)


def read_in_blocks(content, block_bytes, cut_lines=False):
    """Read each block separately in two passes and return the records and whether the file ends inside quotes."""
    data, all_records, in_quotes = content.encode(), [], False
    for start in range(0, len(data), block_bytes):
        with BlockReader(
            "f.csv", start, start + block_bytes, cut_lines, data
        ) as reader:
            ends_in_quotes, n_records = reader.outcomes()[in_quotes]
        with BlockReader(
            "f.csv", start, start + block_bytes, cut_lines, data
        ) as reader:
            records = [
                record.decode()
                for batch in reader.records(in_quotes)
                for record in batch.to_pylist()
            ]
        all_records += [*records, *[None] * (n_records - len(records))]
        assert len(records) <= n_records
        in_quotes = ends_in_quotes
    return all_records, in_quotes


def parse_reference_csv(text):
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", ',"', '",']), max_size=30
    ),
    st.integers(1, 12),
)
def test_block_reader_matches_reference_parser(tokens, block_bytes):
    body = "".join(tokens)
    records, in_quotes = read_in_blocks(f"h\n{body}", block_bytes)
    assert in_quotes == (parse_reference_csv(f"{body}\nend")[-1] != ["end"])
    if not in_quotes:
        assert [parse_reference_csv(record) for record in records] == [
            [fields] for fields in parse_reference_csv(body)
        ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["x", '"a, b"', '"a\n\n""b""\n"', '"a\nb","c\nd"', '"cut', '"cut ""a']
        ),
        max_size=9,
    )
)
def test_truncated_line_is_read_as_separate_record(notes):
    records = [f"{n},{note}" for n, note in enumerate(notes)]
    for block_bytes in (4, 11, 1000):
        assert read_in_blocks(
            "\n".join(["h", *records]), block_bytes, cut_lines=True
        ) == (records, False)


def test_chunk_size_does_not_affect_records(monkeypatch):
    expected = read_in_blocks(f"n,note\n{NOTES}", 10**6)
    monkeypatch.setattr(csv_blocks, "_CHUNK_BYTES", 7)
    assert len(expected[0]) == 300
    assert (
        read_in_blocks(f"n,note\n{NOTES}", 10**6)
        == read_in_blocks(f"n,note\n{NOTES}", 500, cut_lines=True)
        == expected
    )


def test_partitioned_prefix_scan_does_not_join_or_materialise_text(
    spark, tmp_path, tiny_tasks
):
    folder = write_files(tmp_path, {"a.csv": f'n,"my\nnote"\n{NOTES}'})
    files_before = set(Path(scratch_folder(spark)).rglob("*.parquet"))
    scan = CsvScan(spark, folder, block_bytes=23)
    assert (scan.header, scan.n_records) == (["n", "my\nnote"], 300)
    assert [
        (n, *parse_reference_csv(record))
        for n, record in collect_sorted_rows(scan.records())
    ] == list(enumerate(parse_reference_csv(NOTES), start=1))
    assert "Join" not in get_executed_plan(scan.records())
    for path in set(Path(scratch_folder(spark)).rglob("*.parquet")) - files_before:
        assert b"nail" not in path.read_bytes()


def test_block_reads_do_not_modify_or_depend_on_session_config(spark, tmp_path):
    conf_before = spark.conf.getAll
    tables = Dataset(spark, write_files(tmp_path, DATA_FOLDER)).tables()
    assert spark.conf.getAll == conf_before
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.minPartitionNum": "9",
        },
    ):
        assert collect_sorted_rows(tables["receivals"], "row_no", "rm_id") == [
            (1, 365),
            (2, 7),
        ]


def test_dataset_load_commits_nothing_if_any_table_is_invalid(spark, tmp_path):
    data_dir = write_files(
        tmp_path / "data",
        DATA_FOLDER | {"sample_submission.csv": "ID,predicted_weight\n1,12 kg\n"},
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="12 kg"):
        ingestion.load_dataset_folder(spark, data_dir, str(tmp_path / "typed"))
    assert not list(tmp_path.glob("typed/*.parquet"))


def test_spark_whole_file_fallback_matches_direct_read(spark, tmp_path, monkeypatch):
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'n,note\n300,"x\ny"\n'))
    folder = write_files(tmp_path, {"a.csv": f"n,note\n{NOTES}"})
    expected = collect_sorted_rows(CsvScan(spark, folder).records())
    monkeypatch.setattr(
        files,
        "open_in_task",
        lambda path: files.resolve_arrow_path("unknown://host/path"),
    )
    assert (
        len(expected) == 301
        and collect_sorted_rows(CsvScan(spark, folder).records()) == expected
    )


def test_loads_folder_with_mixed_codecs_extensions_and_headers(spark, tmp_path):
    compressors = {
        "a.csv": bytes,
        "b.CSV.GZ": gzip.compress,
        "c.csv.bz2": bz2.compress,
        "sub/d.Csv.xz": lzma.compress,
    }
    folder = write_files(
        tmp_path / "in",
        {"sub/e.CSV": "net_weight,rm_id,date_arrival\n5,4,\n", "read me.txt": "x"},
    )
    for n, (name, compress) in enumerate(compressors.items()):
        Path(folder, name).write_bytes(
            compress(f'\n\r\n{HEADER}\n{n},2014-01-02,5," a\n\nb"\n\n'.encode())
        )
    assert (
        main(["load_exports", "--export", folder, "--output", str(tmp_path)], spark)
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "normalised_receivals.parquet"))
    assert collect_sorted_rows(output_df, "row_no", "rm_id", "note") == [
        *((n + 1, n, " a\n\nb") for n in range(4)),
        (5, 4, None),
    ]


def test_loader_and_chart_accept_compressed_tables(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        {
            name.replace(".csv", ".CSV"): text
            for name, text in list(DATA_FOLDER.items())[1:]
        },
    )
    gzip_path = tmp_path / "kernel/receivals.csv.gz"
    gzip_path.write_bytes(
        gzip.compress(f"\n{DATA_FOLDER['kernel/receivals.csv']}".encode())
    )
    assert ("receivals", "rm_id", 2, 0, 2, None) in collect_sorted_rows(
        ingestion.load_dataset_folder(spark, data_dir)
    )
    assert collect_sorted_rows(
        deliveries.top_materials_cumulative_weight(spark, str(gzip_path)),
        "cumsum_weight",
    ) == [(1000,)]


def test_single_file_format_is_detected_from_content(spark, tmp_path):
    write_files(tmp_path, {"export.txt": f"{HEADER}7,2014-01-02,5,\n"})
    receivals = Dataset(spark, str(tmp_path / "export.txt")).table("receivals")
    assert collect_sorted_rows(receivals, "row_no", "rm_id", "net_weight") == [
        (1, 7, 5)
    ]
    pq.write_table(receivals.toArrow(), tmp_path / "export.bin")
    assert collect_sorted_rows(
        Dataset(spark, str(tmp_path / "export.bin")).table("receivals")
    ) == collect_sorted_rows(receivals)


GZIPPED_CSV = gzip.compress((HEADER + "1,2014-01-01,5,\n" * 1000).encode())


@pytest.mark.parametrize(
    "content",
    [
        GZIPPED_CSV[:-30],
        GZIPPED_CSV[:-8] + bytes(8),
        GZIPPED_CSV[:40] + b"\xff" * 9 + GZIPPED_CSV[49:],
        HEADER.encode(),
        b"",
    ],
    ids=["cut off", "checksum", "overwritten", "not compressed", "no bytes"],
)
def test_corrupt_compressed_file_raises_with_file_name(spark, tmp_path, content):
    (tmp_path / "fine.csv.gz").write_bytes(GZIPPED_CSV)
    (tmp_path / "the broken.CSV.GZ").write_bytes(content)
    with pytest.raises(InputError, match="the broken.CSV.GZ is cut off or damaged"):
        read_csv(spark, str(tmp_path))


def test_reads_gzipped_and_empty_gate_files(spark, tmp_path):
    (tmp_path / "a.CSV.GZ").write_bytes(gzip.compress(b"n\n1\n"))
    lines = csv_lines.read_lines(
        spark, write_files(tmp_path, {"b c.csv": "", "d.csv": "n"})
    )
    assert collect_sorted_rows(csv_lines.renumber_across_files(lines)) == [
        (1, "a.CSV.GZ", "n"),
        (2, "a.CSV.GZ", "1"),
        (3, "b c.csv", ""),
        (4, "d.csv", "n"),
    ]


def test_load_exports_preserves_and_continues_row_numbers_with_per_export_time_formats(
    spark, tmp_path
):
    contents = {
        "north.csv": f"{HEADER}1,04.03.2014 23:30,5\n2,04.03.+12014 23:30,5\n",
        "west.csv": f"row_no,{HEADER}7,3,03/04/2014 06:30 PM -05:00,5\n",
        "iso.csv": f"{HEADER}4,2014-03-04 23:30:00,5\n",
    }
    write_files(tmp_path, contents)
    time_formats = ["dd.MM.yyyy HH:mm", "MM/dd/yyyy hh:mm a XXX", None]
    exports = list(zip((str(tmp_path / name) for name in contents), time_formats))
    arrival_utc = datetime(2014, 3, 4, 23, 30)
    output_df = load_exports(spark, exports, str(tmp_path / "out"))
    assert collect_sorted_rows(
        output_df, "row_no", "export_no", "rm_id", "arrival_utc", "destination"
    ) == [
        (7, 1, 3, arrival_utc, "table"),
        (8, 0, 1, arrival_utc, "table"),
        (9, 0, 2, None, "quarantine"),
        (11, 2, 4, arrival_utc, "table"),
    ]
    with pytest.raises(InputError, match=r"04\.03\.\+12014"):
        load_exports(spark, exports[:1], str(tmp_path / "refused"), strict=True)
    with pytest.raises(InputError, match="row_no 7 to more than one row"):
        load_exports(spark, [exports[1]] * 2, str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()
