"""Tests for recording submissions from tables and files in the score log. All submissions are synthetic."""

from datetime import datetime

import pytest

from haulcast import Dataset, cli
from haulcast.evaluation import score_log
from haulcast.plans import evaluation
from haulcast.plans.sql import get_job_sql
from haulcast.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
    write_files,
)


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_upserting_notes_preserves_scores_of_other_submissions(spark, tmp_path, order):
    log = score_log.open_log(spark, str(tmp_path))
    solution = frame(spark, "solution", [{"id": 1, "weight": 100.0}])
    notes = frame(
        spark,
        "submission_notes",
        [{"submission_name": name, "notes": f"On {name}"} for name in "abc"],
    )
    for name in order:
        row = {
            "submission_name": name,
            "id": 1,
            "predicted_weight": {"a": 0.0, "b": 50.0}[name],
        }
        score_log.record(log, solution, frame(spark, "submissions", [row]), notes)
    entries = collect_sorted_rows(
        score_log.build_leaderboard(log),
        "submission_name",
        "notes",
        "score",
        "score_rank",
    )
    assert entries == [
        ("a", "On a", 20, 2),
        ("b", "On b", 10, 1),
        ("c", "On c", None, None),
    ]


def test_leaderboard_ranks_log_too_large_for_single_task(spark, tmp_path, tiny_tasks):
    days = [
        None if i % 11 == 0 else datetime(2015, 1 + i % 5, 1 + i % 28)
        for i in range(300)
    ]
    scores = [None if i % 7 == 0 else i % 13 + i % 9 * 0.0000004 for i in range(300)]
    rows = [
        (f"{i:03d}", day, score) for i, (day, score) in enumerate(zip(days, scores))
    ]
    log = score_log.open_log(spark, str(tmp_path))
    schema = "name string, submitted_at timestamp_ntz, score double"
    log.upsert(create_small_dataframe(spark, rows, schema), ["name"])
    scored = [row[1:] for row in rows if row[2] is not None]
    expected = []
    for name, day, score in rows:
        rank = (
            None
            if score is None
            else 1 + sum(score - other_score > 0.000001 for _, other_score in scored)
        )
        best_score = min(
            (
                other_score
                for other_day, other_score in scored
                if day and other_day and other_day <= day
            ),
            default=None,
        )
        expected.append((name, rank, best_score))
    assert (
        collect_sorted_rows(
            score_log.build_leaderboard(log), "name", "score_rank", "best_so_far"
        )
        == expected
    )


def test_log_command_records_file_with_name_and_note(spark, tmp_path):
    contents = {
        "solution.csv": "ID,weight\n1,100\n",
        "good.csv": "ID,predicted_weight\n1,50\n",
        "empty.csv": "",
    }
    folder = write_files(tmp_path, contents)

    def log_submission(file, name):
        args = [f"{folder}/solution.csv", f"{folder}/{file}", "--output", folder]
        return cli.main(["log", *args, "--name", name, "--note", f"From {file}"], spark)

    assert (
        log_submission("good.csv", "sub_2015-01-23_big_trees"),
        log_submission("empty.csv", "sub_2015-02-30_x"),
    ) == (0, 1)
    assert collect_sorted_rows(
        score_log.open_log(spark, folder).read().drop("is_upload")
    ) == [
        (
            "sub_2015-01-23_big_trees",
            datetime(2015, 1, 23),
            "big_trees",
            "From good.csv",
            "ok",
            10,
        ),
        ("sub_2015-02-30_x", None, None, "From empty.csv", "missing_column", None),
    ]


def test_empty_upload_has_missing_column_status(spark, tmp_path):
    uploads = write_files(
        tmp_path / "up loads",
        {"no bytes.csv": "", "good.csv": "ID,predicted_weight\n1,50\n"},
    )
    dataset = Dataset(
        spark,
        write_files(tmp_path, {"solution.csv": "ID,weight\n1,100\n"}),
        {"upload_lines": uploads},
    )
    statuses = collect_sorted_rows(
        evaluation.score_uploaded_files(spark, dataset), "submission_name", "status"
    )
    assert statuses == [("good", "ok"), ("no bytes", "missing_column")]


def test_uploads_are_merged_with_entries_from_tables(spark, sample):
    recorded = collect_sorted_rows(
        run_sql(sample, get_job_sql("record_submission_scores")),
        "submission_name",
        "notes",
        "score",
    )
    uploaded = collect_sorted_rows(
        run_sql(sample, get_job_sql("score_uploaded_files")),
        "submission_name",
        "status",
        "score",
    )
    expected = {name: (name, notes, None, score) for name, notes, score in recorded}
    expected |= {
        name: (name, f"Upload {name}", status, score)
        for name, status, score in uploaded
    }
    log = evaluation.log_submission_files(spark, sample)
    assert_same_rows(
        collect_sorted_rows(log, "submission_name", "notes", "upload_status", "score"),
        list(expected.values()),
    )
