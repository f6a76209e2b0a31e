"""Tests for the scorer's validation checks, their precedence, and the properties of the pinball loss."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulcast import Dataset, ValidationError, mean_pinball_loss, score
from haulcast.evaluation import score_log, scoring
from haulcast.operators import gaps
from haulcast.plans import evaluation
from haulcast.plans.sql import get_job_sql
from haulcast.session import create_small_dataframe
from haulcast.sources.stored_table import StoredTable
from tests.support import (
    INF,
    NAN,
    Stopped,
    assert_same_table,
    frame,
    reference_pinball_loss,
    collect_sorted_rows,
    run_sql,
    crash_on_call,
    write_files,
    write_folder,
)

BASE_ROWS = [(1, 100.0), (2, 200.0), (3, 0.0)]
MIXED_ERROR_ROWS = [(1, 90.0), (2, 220.0), (3, 0.0)]


def solution(spark, rows=BASE_ROWS):
    return create_small_dataframe(spark, rows, "ID bigint, weight double")


def submission(spark, rows=MIXED_ERROR_ROWS):
    return create_small_dataframe(spark, rows, "ID bigint, predicted_weight double")


def capture_validation_error(*args):
    with pytest.raises(ValidationError) as exc_info:
        score(*args)
    return exc_info.value


@pytest.mark.parametrize(
    ("actuals", "predictions", "expected"),
    [
        pytest.param(BASE_ROWS, MIXED_ERROR_ROWS, 6, id="mixed"),
        pytest.param(BASE_ROWS, BASE_ROWS[::-1], 0, id="perfect and reordered"),
        pytest.param(BASE_ROWS, [(1, 0.0), (2, 0.0), (3, 0.0)], 20, id="zeros"),
        pytest.param(
            BASE_ROWS, [(1, 110.0), (2, 210.0), (3, 10.0)], 8, id="ten too high"
        ),
        pytest.param(
            BASE_ROWS,
            [*MIXED_ERROR_ROWS, (9, -1.0), (9, None)],
            6,
            id="faults under an unknown id",
        ),
        pytest.param([(None, 10.0)], [(None, 0.0)], 2, id="null ids match"),
    ],
)
def test_score_matches_expected_loss(spark, actuals, predictions, expected):
    assert score(
        solution(spark, actuals), submission(spark, predictions)
    ) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("actuals", "predictions", "code"),
    [
        (BASE_ROWS, [*MIXED_ERROR_ROWS, (1, 90.0)], "duplicate_id"),
        ([(1, 5.0), (1, 5.0)], [(1, 5.0)], "duplicate_id"),
        (BASE_ROWS, [(1, 90.0), (1, 90.0)], "duplicate_id"),
        (BASE_ROWS, MIXED_ERROR_ROWS[:2], "missing_prediction"),
        (BASE_ROWS, [*MIXED_ERROR_ROWS[:2], (3, None)], "missing_prediction"),
        (BASE_ROWS, [*MIXED_ERROR_ROWS[:2], (3, NAN)], "missing_prediction"),
        (BASE_ROWS, [(1, -1.0), (2, 220.0)], "missing_prediction"),
        (BASE_ROWS, [], "missing_prediction"),
        (BASE_ROWS, [(1, -1.0), *MIXED_ERROR_ROWS[1:]], "negative_value"),
        (BASE_ROWS, [(1, -INF), *MIXED_ERROR_ROWS[1:]], "negative_value"),
        ([(1, -5.0), (2, None)], MIXED_ERROR_ROWS, "negative_value"),
        (BASE_ROWS, [(1, INF), *MIXED_ERROR_ROWS[1:]], "non_finite"),
        ([(1, INF)], [(1, INF)], "non_finite"),
        ([(1, 100.0), (2, NAN)], MIXED_ERROR_ROWS, "non_finite"),
        ([], MIXED_ERROR_ROWS, "non_finite"),
        ([], [], "non_finite"),
    ],
)
def test_first_failed_check_determines_error_code(spark, actuals, predictions, code):
    assert (
        capture_validation_error(
            solution(spark, actuals), submission(spark, predictions)
        ).code
        == code
    )


@pytest.mark.parametrize(
    ("columns", "code", "detail"),
    [
        (["id", "'x' AS other"], "missing_column", "ID in the submission"),
        (["id AS ID", "1 AS Predicted_Weight"], "missing_column", "predicted_weight"),
        (["id AS ID", "'1' AS predicted_weight"], "non_numeric", "predicted_weight"),
        (
            ["string(id) AS ID", "1 AS predicted_weight"],
            "id_type_mismatch",
            "bigint and string",
        ),
    ],
)
def test_schema_is_validated_before_reading_rows(spark, columns, code, detail):
    unreadable_df = (
        spark.range(1)
        .filter("if(id = 0, raise_error('a row was read'), true)")
        .selectExpr(*columns)
    )
    error = capture_validation_error(solution(spark), unreadable_df)
    assert error.code == code and detail in str(error)


def test_missing_solution_column_is_rejected(spark):
    assert "weight in the solution" in str(
        capture_validation_error(solution(spark).drop("weight"), submission(spark))
    )


@pytest.mark.parametrize(
    ("n_missing", "preview"), [(5, ": 8, 9, 10, 11, 12"), (6, ": 8, 9, 10, 11, 12...")]
)
def test_error_message_lists_up_to_five_missing_ids(spark, n_missing, preview):
    actuals = solution(spark, [(8 + n, 1.0) for n in reversed(range(n_missing))])
    assert str(capture_validation_error(actuals, submission(spark))).endswith(preview)


def test_score_supports_custom_id_column_booleans_and_extra_columns(spark):
    actuals = create_small_dataframe(
        spark,
        [("a", 1, 9), ("b", 1, 9)],
        "`my.key` string, weight int, predicted_weight int",
    )
    boolean_rows = [("a", True, 9), ("b", False, 9)]
    predictions = create_small_dataframe(
        spark, boolean_rows, "`my.key` string, predicted_weight boolean, weight int"
    )
    assert score(actuals, predictions, "my.key") == pytest.approx(0.1)


def test_integer_and_float_ids_match(spark):
    float_ids_df = submission(spark).selectExpr("double(ID) AS ID", "predicted_weight")
    assert score(solution(spark), float_ids_df) == pytest.approx(6)


@pytest.mark.parametrize(
    ("last_rows", "code"),
    [
        ([(3, 1.0), (3, 1.0)], "duplicate_id"),
        ([], "missing_prediction"),
        ([(3, -1.0)], "negative_value"),
        ([(3, INF)], "non_finite"),
    ],
)
def test_forecast_can_be_validated_without_solution(spark, last_rows, code):
    with pytest.raises(ValidationError) as exc_info:
        scoring.validate(
            submission(spark, [*MIXED_ERROR_ROWS[:2], *last_rows]), spark.range(1, 4)
        )
    assert exc_info.value.code == code


def compute_loss(spark, rows, q=0.2):
    return mean_pinball_loss(
        create_small_dataframe(spark, rows, "actual double, predicted double"),
        "actual",
        "predicted",
        q,
    )


def test_mean_pinball_loss_with_valid_and_invalid_inputs(spark):
    mixed_rows = [(100.0, 90.0), (200.0, 220.0), (0.0, 0.0)]
    assert [
        compute_loss(spark, mixed_rows, q) for q in (0.2, 0.5, 0.8)
    ] == pytest.approx([6, 5, 4])
    assert all(
        math.isnan(compute_loss(spark, rows))
        for rows in ([], [*mixed_rows, (None, 1.0)], [*mixed_rows, (1.0, NAN)])
    )
    with pytest.raises(ValidationError, match="below zero"):
        compute_loss(spark, [(NAN, -1.0)])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.floats(0, 1e9), st.floats(0, 1e9)), min_size=1, max_size=20),
    st.floats(0, 1),
)
def test_mean_pinball_loss_matches_reference(spark, rows, q):
    assert (
        0
        <= compute_loss(spark, rows, q)
        == pytest.approx(reference_pinball_loss(*zip(*rows), q))
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.score_submissions,
        evaluation.score_uploaded_files,
        evaluation.aligned_forecast_losses,
        evaluation.duplicate_ids,
        evaluation.missing_predictions,
        evaluation.submission_value_audit,
        evaluation.loss_by_quantile,
    ],
)
@pytest.mark.parametrize(
    "actuals",
    [[], [(1, 5.0), (1, NAN), (1, None), (2, -1.0), (3, INF), (4, 7.0), (None, None)]],
)
def test_jobs_match_reference_sql_on_invalid_solution(
    spark, awkward, tmp_path, job, actuals
):
    input_dir = write_folder(
        tmp_path, solution=[{"id": key, "weight": weight} for key, weight in actuals]
    )
    for name in ("submissions.parquet", "upload_lines.parquet"):
        (tmp_path / name).symlink_to(f"{awkward}/{name}")
    assert_same_table(
        job(spark, input_dir), run_sql(input_dir, get_job_sql(job.__name__))
    )


def test_scoring_upload_directory_reports_statuses_and_rejection_reasons(
    spark, tmp_path
):
    # The invalid uploads are synthetic test data.
    uploads = {
        "split/0.csv": "ID,predicted_weight\n1,90\n",
        "split/1.csv": 'note,predicted_weight,"ID"\n"a,b",2.2e2,2.0\n,0,3\n',
        "short.csv": "ID,predicted_weight\n1,NA\n2,5\n",
        "units.csv": "ID,predicted_weight\n1,90 kg\n",
        "lower.csv": "id,predicted_weight\n",
    }
    paths = {
        "upload_lines": write_files(tmp_path / "uploads", uploads),
        "solution": write_files(
            tmp_path, {"truth.csv": "ID,weight\n1,100\n2,200\n3,0\n"}
        )
        + "/truth.csv",
    }
    scores = evaluation.score_uploaded_files(
        spark, Dataset(spark, paths=paths), str(tmp_path)
    )
    assert collect_sorted_rows(scores.filter("status = 'ok'")) == [
        ("split", "ok", None, 6.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/upload_verdicts"), "submission_name", "reason"
    ) == [
        ("lower", "A required column is absent: ID"),
        ("short", "Required ids have no prediction: 1, 3"),
        ("split", None),
        ("units", "A column must hold numbers but does not: predicted_weight"),
    ]


def test_record_upserts_by_submission_name(spark, tmp_path):
    log = StoredTable(spark, str(tmp_path))
    actuals = frame(spark, "solution", [{"id": 1, "weight": 100.0}])

    def record_scores(**predictions):
        rows = [
            {"submission_name": name, "id": 1, "predicted_weight": value}
            for name, value in predictions.items()
        ]
        score_log.record(
            log,
            actuals,
            frame(spark, "submissions", rows),
            frame(spark, "submission_notes", []),
        )

    record_scores(a=0.0, b=50.0, c=50.000001)
    record_scores(a=100.0, d=-1.0, e=49.9999)
    ranks = collect_sorted_rows(
        score_log.build_leaderboard(log), "submission_name", "score_rank"
    )
    assert ranks == [("a", 1), ("b", 2), ("c", 2), ("d", None), ("e", 4)]


def test_scoring_complete_submissions_skips_id_indexing(spark, tmp_path):
    rows = [
        {"submission_name": "mine", "id": i, "weight": 5.0, "predicted_weight": 5.0}
        for i in range(3)
    ]
    lines = [
        {"submission_name": "mine", "file_name": "a", "csv_line": line}
        for line in ("ID,predicted_weight", "0,5")
    ]
    complete_dir = write_folder(
        tmp_path / "complete", solution=rows[:1], submissions=rows, upload_lines=lines
    )
    incomplete_dir = write_folder(
        tmp_path / "incomplete", solution=rows, submissions=rows[:1]
    )
    with crash_on_call(gaps, "accumulate", 1):
        assert collect_sorted_rows(
            evaluation.score_submissions(spark, complete_dir)
        ) == [("mine", "ok", 0, None)]
        assert collect_sorted_rows(
            evaluation.score_uploaded_files(spark, complete_dir)
        ) == [("mine", "ok", None, 0)]
        assert collect_sorted_rows(
            evaluation.missing_predictions(spark, complete_dir)
        ) == [("mine", 0, 0, 0, "")]
        with pytest.raises(Stopped):
            evaluation.score_submissions(spark, incomplete_dir)
