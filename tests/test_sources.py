"""Tests for CSV readers and output writers. Malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haulcast import Dataset, InputError, read_csv, session, write_submission
from haulcast.functions.text import MISSING_TOKENS
from haulcast.plans.ingestion import load_dataset_folder
from haulcast.session import session_settings, create_small_dataframe
from haulcast.sources import csv_lines, stored_table
from haulcast.sources.csv_tables import read_text_columns, write_csv
from haulcast.sources.exports import iter_pending_batches
from haulcast.sources.sinks import write_table
from haulcast.sources.stored_table import StoredTable
from tests.support import assert_same_rows, collect_sorted_rows, write_files

DATA_FOLDER = {
    "kernel/receivals.csv": 'net_weight,gate,rm_id,date_arrival\r\n1e3," a,""b""\\",365.0,2014-01-01\r\nNA,,7,soon\r\n',
    "kernel/purchase_orders.csv": (
        "purchase_order_id,item_no,rm_id,quantity,delivery_date,status,modified_at\n"
        "1,10,7,5,2014-02-01,Open,2014-01-01 00:30:00 +01:00\n"
    ),
    "prediction_mapping.csv": "ID,rm_id,forecast_start_date,forecast_end_date\n1,7,2015-01-01,2015-01-30\n",
    "sample_submission.csv": "ID,predicted_weight\n",
}


def test_csv_columns_resolve_by_name_and_optional_tables_may_be_missing(
    spark, tmp_path
):
    data_dir = write_files(tmp_path / "data", DATA_FOLDER)
    output_dir = str(tmp_path / "typed")
    profile = collect_sorted_rows(load_dataset_folder(spark, data_dir, output_dir))
    assert {row[0] for row in profile} == {
        "receivals",
        "purchase_orders",
        "prediction_mapping",
        "sample_submission",
    }
    assert {
        ("receivals", "gate", 2, 1, 1, 7),
        ("sample_submission", "id", 0, 0, 0, None),
    } <= set(profile)

    typed_dataset = Dataset(spark, output_dir)
    receivals = collect_sorted_rows(
        typed_dataset.table("receivals"), "row_no", "rm_id", "net_weight", "gate"
    )
    assert receivals == [(1, 365, 1000.0, ' a,"b"\\'), (2, 7, None, None)]
    orders = collect_sorted_rows(
        typed_dataset.table("purchase_orders"), "delivery_date", "modified_at"
    )
    assert orders == [(date(2014, 2, 1), datetime(2013, 12, 31, 23, 30))]


def test_table_resolves_from_path_override_or_misspelled_file_name(spark, tmp_path):
    csv_template = "ticket_no,weighed_at,gross_weight,tare_weight\n{},,,\n"
    data_dir = write_files(
        tmp_path,
        {
            "extended/transportaton.csv": csv_template.format(1),
            "other.csv": csv_template.format(2),
        },
    )
    override_dataset = Dataset(
        spark, data_dir, {"transportation": f"{data_dir}/other.csv"}
    )
    assert collect_sorted_rows(
        Dataset(spark, data_dir).table("transportation"), "ticket_no"
    ) == [(1,)]
    assert collect_sorted_rows(
        override_dataset.table("transportation"), "ticket_no"
    ) == [(2,)]


def test_missing_tables_missing_columns_and_invalid_values_raise_clear_errors(
    spark, tmp_path
):
    invalid_files = {
        "kernel/receivals.csv": "RM_ID,date_arrival,net_weight\n",
        "solution.csv": "ID,weight\n1.5,2\n",
    }
    dataset = Dataset(spark, write_files(tmp_path, invalid_files))
    with pytest.raises(InputError, match="purchase_orders is required"):
        dataset.table("purchase_orders")
    with pytest.raises(InputError, match="lacks the required column rm_id"):
        dataset.table("receivals")
    with pytest.raises(
        PySparkException, match="Column ID has a value that is not of type bigint: 1.5"
    ):
        dataset.table("solution").collect()


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    with pytest.raises(InputError, match="header"):
        read_csv(spark, folder).collect()


def test_read_csv_infers_schema_when_none_is_declared(spark, tmp_path):
    df = read_csv(
        spark,
        write_files(tmp_path, {"t.csv": "a.b,c,d,e\n1,1.5,True,x\nNA,2,false,3\n"}),
    )
    assert df.dtypes == [
        ("a.b", "bigint"),
        ("c", "double"),
        ("d", "boolean"),
        ("e", "string"),
    ]


@pytest.mark.parametrize("name", ["receivals", "purchase_orders"])
def test_csv_round_trip_preserves_values(spark, awkward, tmp_path, name):
    original_df = Dataset(spark, awkward).table(name)
    path = str(tmp_path / "table.csv")
    write_csv(original_df, path)
    expected = [
        [None if str(value) in MISSING_TOKENS else value for value in row]
        for row in collect_sorted_rows(original_df)
    ]
    assert_same_rows(
        collect_sorted_rows(Dataset(spark, paths={name: path}).table(name)), expected
    )


@pytest.mark.parametrize("block_bytes", [97, 1000, 10**8])
def test_csv_parsing_is_independent_of_block_size_and_line_endings(
    spark, tmp_path, block_bytes
):
    rng = random.Random(0)
    notes = [
        "plain",
        '5" nail',
        '"a,b"',
        '"a\nb"',
        '"a\r\n\r\n""b"",\n"',
        '"x\n"',
        '"' + "long\n" * 60 + '"',
        " ",
        "é\\",
    ]
    line_endings = ["\n", "\r\n", "\n\n"]
    body = "".join(
        f"{n},{rng.choice(notes)},{rng.choice(notes)}{rng.choice(line_endings)}"
        for n in range(60)
    )
    content = f"n,note,n\r\n{body}  \n60"
    expected = [
        (*fields, None)[:2]
        for fields in list(csv.reader(io.StringIO(content, newline="")))[1:]
        if fields
    ]
    folder = write_files(
        tmp_path,
        {"a b+ø%20.csv": "\ufeff" + content, "b.csv": "\n \r\n" * 40 + content},
    )
    df = read_text_columns(spark, folder, "row_no", block_bytes=block_bytes)
    assert collect_sorted_rows(df, "row_no", "n", "note") == [
        (i, *row) for i, row in enumerate(expected * 2, start=1)
    ]
    assert (df.rdd.getNumPartitions() > 2) == (block_bytes < len(content))


def test_read_csv_rejects_unterminated_quoted_field(spark, tmp_path):
    with pytest.raises(InputError, match="ends within a quoted field"):
        read_csv(spark, write_files(tmp_path, {"cut.csv": 'n,note\n1,"cut\n2,lost\n'}))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["\ufeffn", *map(str, range(2, 3001))]
    contents = {
        "a b+ø/big.csv": "\n".join(lines),
        "small.csv": "n\n\n3",
        "notes.txt": "x",
    }
    folder = write_files(tmp_path / "in box", contents)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = csv_lines.read_lines(spark, folder)
        headers = csv_lines.parse_file_headers(lines_df, ["file_name"], ["n"])
        records = collect_sorted_rows(
            csv_lines.records(lines_df, headers, ["file_name"], ["n"]),
            "file_name",
            "row_no",
            "n",
        )
    assert records == [
        *(("a b+ø/big.csv", n, str(n)) for n in range(2, 3001)),
        ("small.csv", 3, "3"),
    ]


def test_write_submission_overwrites_atomically(spark, tmp_path):
    forecast_df = create_small_dataframe(
        spark, [(2**63 - 1, 1.5), (-(2**63), 0.0)], "id bigint, predicted_weight double"
    )
    path = Path(
        write_submission(
            forecast_df.withColumn("extra", F.lit(1)), str(tmp_path), "mine"
        )
    )
    assert {part.read_text().splitlines()[0] for part in path.glob("*.csv")} == {
        "ID,predicted_weight"
    }

    write_submission(forecast_df, str(tmp_path), "mine", single_file=True)
    expected_csv = f"ID,predicted_weight\n{-(2**63)},0.0\n{2**63 - 1},1.5\n"
    assert path.read_text() == expected_csv

    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('stopped'), 1D) AS predicted_weight"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        write_submission(failing_df, str(tmp_path), "mine")
    assert path.read_text() == expected_csv
    assert [entry.name for entry in tmp_path.glob("[!_.]*")] == ["mine.csv"]
    with pytest.raises(InputError):
        write_submission(forecast_df, str(tmp_path), "../elsewhere")


def test_write_table_archives_previous_output(spark, tmp_path):
    write_files(tmp_path, {"out/precious.txt": "keep me"})
    assert collect_sorted_rows(write_table(spark.range(2), str(tmp_path / "out"))) == [
        (0,),
        (1,),
    ]
    assert [
        path.read_text() for path in tmp_path.glob("_superseded/*/precious.txt")
    ] == ["keep me"]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        session.scratch_path(spark, "output")


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key int, value string")


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), F.expr("key DIV 10"))
    table.upsert(
        make_key_value_df(spark, (1, "a"), (2, "b"), (11, "c")), ["key"], position=1
    )
    snapshot_df = table.read()
    table.upsert(make_key_value_df(spark, (2, "B"), (21, "d")), ["key"], position=2)
    table.upsert(make_key_value_df(spark, (2, "replayed")), ["key"], position=2)
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "B"),
        (11, "c"),
        (21, "d"),
    ]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (11, "c")]
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, (1, "a")), position=1)
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        table.append(
            spark.range(9).selectExpr(
                "int(id) AS key", "if(id = 8, raise_error('stopped'), 'x') AS value"
            ),
            2,
        )
    assert (table.position, collect_sorted_rows(table.read())) == (1, [(1, "a")])


def test_repeated_appends_trigger_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for key in range(18):
        table.append(make_key_value_df(spark, (key, "x")), key)
    assert collect_sorted_rows(table.read(), "key") == [(key,) for key in range(18)]
    assert len(table.read().inputFiles()) == 2


def test_compaction_keeps_latest_row_per_key_without_rewriting_older_levels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_FOLDERS_PER_LEVEL", 2)
    table = StoredTable(spark, str(tmp_path))
    expected = {}
    for i, key in enumerate([None, 1, 2, 1, None, 3, 1, 2]):
        table.upsert(make_key_value_df(spark, (key, str(i))), ["key"])
        expected[key] = str(i)
    assert_same_rows(
        collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()),
        list(expected.items()),
    )
    # Versions 3 and 6 each compacted the two preceding versions.
    assert sorted(
        int(Path(file).parts[-3][:10]) for file in table.read().inputFiles()
    ) == [3, 6, 7, 8]


def test_batches_cover_extreme_row_numbers_exactly_once(spark, tmp_path):
    rows = [(-(2**63),), (0,), (2**63 - 1,)]
    table = StoredTable(spark, str(tmp_path))
    batches = iter_pending_batches(
        create_small_dataframe(spark, rows, "row_no bigint"), table, 3
    )
    assert [
        row for batch_df, _ in batches for row in collect_sorted_rows(batch_df)
    ] == rows


def test_load_dataset_folder_overrides_and_restores_huge_method_limit(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = set()
    original_table = Dataset.table
    monkeypatch.setattr(
        Dataset,
        "table",
        lambda *args: observed_limits.add(spark.conf.get(conf_key))
        or original_table(*args),
    )
    with session_settings(spark, {conf_key: "65535"}):
        load_dataset_folder(spark, write_files(tmp_path, DATA_FOLDER))
        assert observed_limits == {"8000"} and spark.conf.get(conf_key) == "65535"
