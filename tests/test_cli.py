"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from haulcast.cli import discover_jobs, main
from tests.support import write_files


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_report_applies_options_and_writes_output(spark, sample, tmp_path):
    options = [
        "--table",
        f"receivals={sample}/receivals.parquet",
        "--k",
        "2",
        "--start",
        "2013-01-01",
    ]
    assert main(["top_materials", "--output", str(tmp_path), *options], spark) == 0
    report = pq.read_table(tmp_path / "top_materials").to_pydict()
    assert report["weight_rank"] == [1, 2] and report["first_arrival"][0].year == 2013


def test_invalid_input_prints_error_instead_of_raising(spark, tmp_path, capsys):
    assert (
        main(["delivery_gaps", "--data", str(tmp_path), "--as-of", "2014-01-01"], spark)
        == 1
    )
    assert "Table receivals is required" in capsys.readouterr().err


def test_score_command_validates_and_scores_single_file(spark, tmp_path, capsys):
    # The prediction with a unit suffix is synthetic test data.
    header = "key,predicted_weight\n"
    tables = {
        "truth.csv": "key,weight\na,10",
        "good.csv": f"{header}a,5",
        "bad.csv": f"{header}a,5 kg",
    }
    command = [
        "score",
        "--id-column",
        "key",
        f"{write_files(tmp_path, tables)}/truth.csv",
    ]
    assert main([*command, f"{tmp_path}/good.csv"], spark) == 0
    assert capsys.readouterr().out == "1.0\n"
    assert main([*command, f"{tmp_path}/bad.csv"], spark) == 1
    assert "must hold numbers" in capsys.readouterr().err
