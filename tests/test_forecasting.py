"""Tests for ensembles against brute-force references, and for forecasting job output files."""

from pathlib import Path

import numpy as np
import pytest

from haulcast import Dataset, read_csv, score
from haulcast.forecasting import ensembles
from haulcast.plans import forecasts
from tests.support import (
    assert_same_rows,
    reference_pinball_loss,
    run_query,
    collect_sorted_rows,
)


def load_complete_submissions(folder):
    """Return the names of complete submissions, the actual weights, and one row of predictions per submission."""
    rows = run_query(
        folder,
        """SELECT submission_name, list(weight ORDER BY id), list(predicted_weight ORDER BY id) FROM pairs
           GROUP BY 1 HAVING count(*) = (SELECT count(*) FROM targets) ORDER BY 1""",
    )
    names, actuals, predictions = zip(*rows)
    return list(names), np.array(actuals[0]), np.array(predictions)


def read_output(spark, path):
    df = read_csv(spark, str(path), {"ID": "bigint", "predicted_weight": "double"})
    assert df.columns == ["ID", "predicted_weight"]
    return df


def test_greedy_selection_matches_brute_force(spark, folder, tmp_path):
    names, actual, predictions = load_complete_submissions(folder)
    expected, total = [], 0
    for size in range(1, 11):
        losses = np.array(
            [
                reference_pinball_loss(actual, (total + candidate) / size)
                for candidate in predictions
            ]
        )
        best_index = np.flatnonzero(losses <= losses.min() * (1 + 1e-9))[0]
        total = total + predictions[best_index]
        expected.append((size, names[best_index], losses[best_index]))
    assert_same_rows(
        collect_sorted_rows(
            forecasts.greedy_ensemble_selection(spark, folder, str(tmp_path))
        ),
        expected,
    )
    ensemble = [
        value
        for _, value in collect_sorted_rows(
            read_output(spark, tmp_path / "submissions/greedy_ensemble.csv")
        )
    ]
    assert reference_pinball_loss(actual, ensemble) == pytest.approx(
        min(loss for *_, loss in expected)
    )


def test_blend_loss_is_within_tolerance_of_random_search(spark, folder, tmp_path):
    names, actual, predictions = load_complete_submissions(folder)
    result_names, individual_scores, weights, blend_scores = zip(
        *collect_sorted_rows(forecasts.fit_blend_weights(spark, folder, str(tmp_path)))
    )
    blend_loss = reference_pinball_loss(actual, np.array(weights) @ predictions)
    assert list(result_names) == names and min(weights) >= 0
    assert individual_scores == pytest.approx(
        [reference_pinball_loss(actual, row) for row in predictions]
    )
    assert blend_scores == pytest.approx([blend_loss] * len(names)) and blend_scores[
        0
    ] <= min(individual_scores)
    blend = [
        value
        for _, value in collect_sorted_rows(
            read_output(spark, tmp_path / "submissions/blend.csv")
        )
    ]
    assert reference_pinball_loss(actual, blend) == pytest.approx(blend_loss)

    rng = np.random.default_rng(0)
    best_weights = np.array(weights)
    for noise_scale in 10 ** rng.uniform(-3, 0, 20_000):
        candidate_weights = np.maximum(
            best_weights
            + rng.normal(0, noise_scale, len(names)) * rng.integers(2, size=len(names)),
            0,
        )
        best_weights = min(
            best_weights,
            candidate_weights,
            key=lambda w: reference_pinball_loss(actual, w @ predictions),
        )
    assert blend_loss <= 1.005 * reference_pinball_loss(
        actual, best_weights @ predictions
    )


def test_zero_submission_scores_one_fifth_of_mean_weight(spark, sample, tmp_path):
    forecasts.export_zero_submission(spark, sample, str(tmp_path), single_file=True)
    zeros_df = read_output(spark, tmp_path / "submissions/sample_submission.csv")
    solution_df = Dataset(spark, sample).table("solution").withColumnRenamed("id", "ID")
    assert [(score(solution_df, zeros_df),)] == [
        pytest.approx(*run_query(sample, "SELECT 0.2 * avg(weight) FROM solution"))
    ]


@pytest.mark.parametrize(
    "job",
    [
        forecasts.historical_quantile_submission,
        forecasts.order_book_submission,
        forecasts.intermittent_demand_submission,
        forecasts.median_ensemble_submission,
    ],
)
def test_written_submission_matches_returned_predictions(spark, sample, tmp_path, job):
    forecast_df = job(spark, sample, str(tmp_path), name="mine")
    assert collect_sorted_rows(
        read_output(spark, tmp_path / "submissions/mine.csv")
    ) == collect_sorted_rows(forecast_df, "id", "predicted_weight")


def test_repair_is_idempotent_and_produces_valid_submissions(spark, awkward, tmp_path):
    mapping_df = Dataset(spark, awkward).table("prediction_mapping")
    repaired_df = forecasts.repair_submissions(spark, awkward, str(tmp_path))
    assert ensembles.repair(mapping_df, repaired_df).filter("changed").isEmpty()
    written_df = read_output(
        spark, tmp_path / "repaired_submissions/submission_name=repeats"
    )
    assert score(mapping_df.selectExpr("id AS ID", "1D AS weight"), written_df) > 0


def test_scorer_accepts_backtest_solutions(spark, sample, tmp_path):
    solutions_df = forecasts.backtest_solutions(spark, sample, str(tmp_path))
    perfect_forecast_df = solutions_df.filter("years_back = 2").selectExpr(
        "id AS ID", "weight AS predicted_weight"
    )
    assert (
        score(
            read_csv(spark, f"{tmp_path}/past_solutions/years_back=2"),
            perfect_forecast_df,
        )
        == 0
    )


def test_features_are_partitioned_by_origin(spark, sample, tmp_path):
    forecasts.forecast_features(spark, sample, str(tmp_path))
    assert len(list(Path(tmp_path, "forecast_features").glob("origin=*"))) == 37
