"""Model tests: holdout accuracy, data leakage, resuming interrupted runs, and brute-force numerical checks."""

import itertools
import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from haulcast import Dataset
from haulcast.deliveries.arrivals import daily_totals
from haulcast.evaluation.score_log import open_log
from haulcast.models import boosted_trees, sequence, tree_explanation, tuning
from haulcast.models.lstm import Lstm
from haulcast.models.sequence import SequenceSettings
from haulcast.models.series import (
    material_series,
    steps_to_cover,
    nullify_implausible_weights,
)
from haulcast.models.tabular import FEATURES, horizon_rows
from haulcast.models.tree_explanation import Condition, Leaf
from haulcast.plans import models
from tests.support import (
    Stopped,
    assert_same_rows,
    frame,
    reference_pinball_loss,
    run_query,
    collect_sorted_rows,
    crash_on_call,
    write_folder,
)

EDGE_CASE_CUTOFF = date(2014, 8, 31)


def to_column_arrays(rows):
    return [np.array(column) for column in zip(*rows)]


def load_experiment(folder, name):
    return json.loads((folder / "experiments" / f"{name}.json").read_text())


def align_with_solution(folder, result_df):
    """Return the actual weights and the predicted values as arrays aligned by ID."""
    (ids, actual), (result_ids, values) = zip(
        *run_query(folder, "FROM solution ORDER BY id")
    ), zip(*collect_sorted_rows(result_df))
    assert result_ids == ids
    return np.array(actual), np.array(values)


@pytest.mark.parametrize(
    "job", [models.boosted_tree_submission, models.sequence_model_submission]
)
def test_forecasts_beat_zero_baseline_on_holdout(spark, larger_sample, tmp_path, job):
    actual, predicted = align_with_solution(
        larger_sample, job(spark, larger_sample, str(tmp_path), name="mine")
    )
    assert reference_pinball_loss(actual, predicted) <= 0.7 * reference_pinball_loss(
        actual, 0
    )
    assert load_experiment(tmp_path, "mine")["score"] == pytest.approx(
        reference_pinball_loss(actual, predicted)
    )
    assert (tmp_path / "submissions/mine.csv").exists()
    logged = collect_sorted_rows(
        open_log(spark, str(tmp_path)).read(), "submission_name", "score"
    )
    assert logged == [("mine", load_experiment(tmp_path, "mine")["score"])]


@pytest.mark.parametrize(
    "job",
    [
        models.boosted_tree_submission,
        models.sequence_model_submission,
        models.delivery_occurrence_model,
    ],
)
def test_predictions_are_complete_valid_and_monotonic_in_horizon(spark, awkward, job):
    names = ("receivals", "purchase_orders", "prediction_mapping")
    without_solution = Dataset(
        spark, paths={name: f"{awkward}/{name}.parquet" for name in names}
    )
    predictions = dict(collect_sorted_rows(job(spark, without_solution)))
    sql = "SELECT list(id ORDER BY forecast_end_date) FROM prediction_mapping GROUP BY rm_id, forecast_start_date"
    for (ids,) in run_query(awkward, sql):
        curve = [predictions.pop(key) for key in ids]
        assert curve == sorted(curve) and 0 <= curve[0] and curve[-1] < math.inf
    assert not predictions


def load_material_series(spark, folder, cutoff, max_weight=1e15, **options):
    dataset = Dataset(spark, folder)
    receivals, orders = nullify_implausible_weights(
        dataset.table("receivals"), dataset.table("purchase_orders"), max_weight
    )
    return material_series(daily_totals(receivals), orders, cutoff, **options)


@pytest.mark.parametrize(("max_weight", "kept"), [(1e15, 570), (500, 70)])
def test_implausible_weights_do_not_discard_valid_same_day_deliveries(
    spark, tmp_path, max_weight, kept
):
    rows = [
        {"rm_id": 1, "date_arrival": "2014-12-20", "net_weight": kg}
        for kg in (70.0, 500.0, math.inf, -1e16)
    ]
    series = load_material_series(
        spark,
        write_folder(tmp_path, receivals=rows, purchase_orders=[]),
        date(2015, 1, 1),
        max_weight,
    )
    assert collect_sorted_rows(series.selectExpr("element_at(delivered, -1)")) == [
        (kept,)
    ]


def test_only_cutoff_matches_full_series_filtered_to_cutoff(spark, awkward):
    at_cutoff = load_material_series(spark, awkward, EDGE_CASE_CUTOFF).where(
        f"origin = '{EDGE_CASE_CUTOFF}'"
    )
    assert_same_rows(
        collect_sorted_rows(
            load_material_series(spark, awkward, EDGE_CASE_CUTOFF, only_cutoff=True)
        ),
        collect_sorted_rows(at_cutoff),
    )


@pytest.mark.parametrize(
    "job", [models.boosted_tree_submission, models.sequence_model_submission]
)
def test_order_due_on_day_400_increases_500_day_forecast(spark, sample, tmp_path, job):
    start = date(2015, 1, 1)
    ordered_rm_id = -1
    control_rm_id = -2
    period = {
        "forecast_start_date": start,
        "forecast_end_date": start + timedelta(days=499),
    }
    order = {
        "row_no": -1,
        "purchase_order_id": -1,
        "item_no": 1,
        "rm_id": ordered_rm_id,
        "quantity": 1e5,
        "status": "open",
    }
    order |= {
        "delivery_date": start + timedelta(days=399),
        "modified_at": datetime(2014, 12, 1),
    }
    tables = {
        name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in ("receivals", "purchase_orders")
    }
    # Give both test materials the history of the material with the most receivals.
    ((source_rm_id, _),) = Counter(
        row["rm_id"] for row in tables["receivals"]
    ).most_common(1)
    history = [row for row in tables["receivals"] if row["rm_id"] == source_rm_id]
    folder = write_folder(
        tmp_path,
        receivals=tables["receivals"]
        + [
            row | {"rm_id": rm_id}
            for row in history
            for rm_id in (ordered_rm_id, control_rm_id)
        ],
        purchase_orders=[*tables["purchase_orders"], order],
        prediction_mapping=[
            {"id": rm_id, "rm_id": rm_id, **period}
            for rm_id in (ordered_rm_id, control_rm_id)
        ],
    )
    forecast = dict(collect_sorted_rows(job(spark, folder)))
    assert forecast[ordered_rm_id] > forecast[control_rm_id]


def test_no_leakage_past_origin_in_features_or_past_cutoff_in_any_column(
    spark, awkward, tmp_path
):
    def load_series_with_events_at(timestamp):
        names = ("receivals", "purchase_orders")
        tables = {
            name: pq.read_table(f"{awkward}/{name}.parquet").to_pylist()
            for name in names
        }
        order = {
            "purchase_order_id": 100,
            "item_no": 10,
            "status": "open",
            "delivery_date": date(2014, 9, 9),
        }
        extra_row = {
            "row_no": 10**6,
            "rm_id": 7,
            "net_weight": 1e6,
            "quantity": 1e6,
            **order,
        }
        extra_row |= {"date_arrival": str(timestamp), "modified_at": timestamp}
        folder = write_folder(
            tmp_path / f"{timestamp:%m}",
            **{name: [*rows, extra_row] for name, rows in tables.items()},
        )
        return load_material_series(spark, folder, EDGE_CASE_CUTOFF)

    original = load_material_series(spark, awkward, EDGE_CASE_CUTOFF)
    assert_same_rows(
        collect_sorted_rows(load_series_with_events_at(datetime(2014, 8, 31))),
        collect_sorted_rows(original),
    )
    origin_filter = "origin <= '2014-04-30'"
    changed = load_series_with_events_at(datetime(2014, 4, 30)).where(origin_filter)
    original = original.where(origin_filter)
    assert collect_sorted_rows(changed) != collect_sorted_rows(original)
    assert_same_rows(
        collect_sorted_rows(changed.drop("outcome")),
        collect_sorted_rows(original.drop("outcome")),
    )


def test_training_rows_include_earliest_deliveries(spark, tmp_path):
    def collect_training_rows(first_weight):
        weights_by_day = {
            "2011-01-10": first_weight,
            "2011-03-20": 50.0,
            "2014-10-01": 70.0,
        }
        rows = [
            {"rm_id": 1, "date_arrival": day, "net_weight": weight}
            for day, weight in weights_by_day.items()
        ]
        folder = write_folder(
            tmp_path / str(first_weight), receivals=rows, purchase_orders=[]
        )
        return collect_sorted_rows(
            boosted_trees.training_rows(
                load_material_series(spark, folder, date(2015, 1, 1))
            ).drop("features")
        )

    assert collect_training_rows(100.0)[0][0] == date(2011, 3, 1)
    assert collect_training_rows(100.0) != collect_training_rows(900.0)


def test_step_count_covers_forecast_period():
    assert [
        steps_to_cover(date(2015, 1, 1), date(2015, *day))
        for day in [(1, 1), (5, 30), (5, 31)]
    ] == [1, 5, 6]


def test_step_count_for_long_period_is_capped_past_last_order(spark):
    orders = frame(
        spark,
        "purchase_orders",
        [{"delivery_date": date(2015, 1, 1) + timedelta(days=399)}],
    )
    assert steps_to_cover(date(2015, 1, 1), date(9999, 12, 31), orders) == 16


def test_saved_trees_are_reused_for_prediction_and_explanation(
    spark, sample, larger_sample, tmp_path
):
    forecast = collect_sorted_rows(
        models.boosted_tree_submission(spark, sample, str(tmp_path))
    )
    with crash_on_call(boosted_trees, "train", 1):
        assert_same_rows(
            collect_sorted_rows(
                models.boosted_tree_submission(spark, sample, str(tmp_path))
            ),
            forecast,
        )
        contributions = models.explain_tree_forecast(
            spark, sample, str(tmp_path)
        ).toPandas()
        with pytest.raises(Stopped):
            models.boosted_tree_submission(
                spark,
                sample,
                str(tmp_path),
                settings=boosted_trees.TreeSettings(depth=1),
            )
    with crash_on_call(boosted_trees, "training_rows", 1), pytest.raises(Stopped):
        models.boosted_tree_submission(spark, larger_sample, str(tmp_path))

    by_id = contributions.groupby("id")
    reconstructed = (
        by_id["contribution"].sum()
        + by_id["baseline"].first()
        + by_id["adjustment"].first()
    )
    assert_same_rows(list(reconstructed.items()), forecast)
    assert (contributions["adjustment"].abs() < 1e-6).any()
    importances = (
        contributions["contribution"]
        .abs()
        .groupby(contributions["feature_rank"])
        .mean()
    )
    assert (
        list(importances.index) == list(range(1, len(FEATURES) + 1))
        and importances.is_monotonic_decreasing
    )


def test_shapley_values_sum_to_spark_tree_predictions(spark, sample, tmp_path):
    cutoff = date(2015, 1, 1)
    path = str(tmp_path / "model")
    series = load_material_series(spark, sample, cutoff)
    model = boosted_trees.load_or_train(
        series, cutoff, boosted_trees.TreeSettings(n_trees=3, depth=5), path
    )
    inputs, outputs = to_column_arrays(
        collect_sorted_rows(
            model.predict(horizon_rows(series)).select("inputs", "prediction")
        )
    )
    leaves = tree_explanation.read_leaves(spark, model, path)
    mean_output = sum(leaf.expected_value for leaf in leaves)
    reconstructed = mean_output + tree_explanation.compute_shapley_values(
        leaves, inputs
    ).sum(axis=1)
    assert model.slope > 0 and reconstructed == pytest.approx(model.slope * outputs)


def test_shapley_values_match_mean_marginal_contribution_over_permutations():
    leaf = Leaf(
        3.0,
        {
            2: Condition(up_to=0.5, share=0.3),
            0: Condition(0.2, 0.9, 0.6),
            3: Condition(0.4, share=0.8),
        },
    )
    rows = np.random.default_rng(0).random((40, 4))

    def compute_expected_output(row, known_features):
        probabilities = (
            c.above < row[f] <= c.up_to if f in known_features else c.share
            for f, c in leaf.conditions.items()
        )
        return leaf.value * math.prod(probabilities)

    contributions = np.zeros(rows.shape)
    for (i, row), permutation in itertools.product(
        enumerate(rows), itertools.permutations(range(4))
    ):
        contributions[i, permutation] += (
            np.diff([compute_expected_output(row, permutation[:n]) for n in range(5)])
            / 24
        )
    assert tree_explanation.compute_shapley_values([leaf], rows) == pytest.approx(
        contributions
    )


def test_tuning_selects_best_candidate_and_reruns_only_incomplete_candidates(
    spark, sample, larger_sample, tmp_path
):
    result = models.tune_boosted_trees(spark, larger_sample, str(tmp_path)).toPandas()
    actuals = run_query(
        larger_sample,
        """SELECT origin, rm_id, greatest(sum(kg) FILTER (arrival_day - origin BETWEEN 0 AND 149), 0)
           FROM (SELECT *, unnest([DATE '2014-01-01', DATE '2014-07-01']) AS origin FROM deliveries)
           GROUP BY origin, rm_id HAVING min(arrival_day) < origin""",
    )
    losses = {}
    for candidate_no, rows in result.groupby("candidate_no"):
        assert_same_rows(
            rows[["origin", "rm_id", "actual_weight"]].values.tolist(), actuals
        )
        losses[candidate_no] = reference_pinball_loss(
            rows["actual_weight"], rows["predicted_weight"]
        )
    assert list(losses) == [1, 2, 3, 4] and result["settings"].nunique() == 4
    assert (
        result["chosen"] == (result["candidate_no"] == min(losses, key=losses.get))
    ).all()
    assert min(losses.values()) <= 0.7 * reference_pinball_loss(
        result["actual_weight"], 0
    )

    (tmp_path / "experiments/tree_tuning/candidate_3").rename(tmp_path / "unfinished")
    with crash_on_call(boosted_trees, "train", 3):
        assert models.tune_boosted_trees(
            spark, larger_sample, str(tmp_path)
        ).count() == len(result)
    with crash_on_call(tuning, "daily_totals", 1), pytest.raises(Stopped):
        models.tune_boosted_trees(spark, sample, str(tmp_path))


def test_lstm_gradient_matches_finite_differences():
    network = Lstm(n_inputs=3, n_hidden=4, n_outputs=2)
    rng = np.random.default_rng(0)
    weights = network.initial_weights(0)
    inputs = rng.normal(size=(6, 3, 5))
    output_gradient = rng.normal(size=(6, 2, 5))

    def objective(params):
        return (network.run(params, inputs)[0] * output_gradient).sum()

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.run(weights, inputs)[1](output_gradient) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_resumed_training_matches_uninterrupted_weights(spark, awkward, tmp_path):
    series = load_material_series(spark, awkward, EDGE_CASE_CUTOFF)
    settings = SequenceSettings(n_hidden=4, n_epochs=3)
    expected_weights = sequence.train(
        series, EDGE_CASE_CUTOFF, settings, str(tmp_path / "unbroken")
    )
    with crash_on_call(sequence, "sum_over_tasks", 3), pytest.raises(Stopped):
        sequence.train(series, EDGE_CASE_CUTOFF, settings, str(tmp_path / "stopped"))
    with crash_on_call(sequence, "sum_over_tasks", 2):
        assert sequence.train(
            series, EDGE_CASE_CUTOFF, settings, str(tmp_path / "stopped")
        ) == pytest.approx(expected_weights)


def test_delivery_probabilities_meet_auc_and_brier_thresholds_on_holdout(
    spark, larger_sample, tmp_path
):
    predictions_df = models.delivery_occurrence_model(
        spark, larger_sample, str(tmp_path)
    )
    actual, probabilities = align_with_solution(larger_sample, predictions_df)
    has_delivery = actual > 0
    roc_auc = (
        1
        + np.sign(
            probabilities[has_delivery][:, None] - probabilities[~has_delivery]
        ).mean()
    ) / 2
    brier_score = ((probabilities - has_delivery) ** 2).mean()
    assert (
        roc_auc >= 0.9
        and brier_score <= 0.5 * has_delivery.var()
        and probabilities.max() <= 1
    )
    experiment = load_experiment(tmp_path, "delivery_occurrence")
    assert [experiment["roc_area"], experiment["mean_squared_error"]] == pytest.approx(
        [roc_auc, brier_score]
    )
    assert (tmp_path / "models/delivery_occurrence").exists()


def test_delay_model_beats_best_constant_baseline(spark, larger_sample):
    rows = collect_sorted_rows(models.order_delay_model(spark, larger_sample))
    sql = """SELECT purchase_order_id, item_no, min(arrival_day - delivery_date) AS delay
             FROM order_lines JOIN timed USING (purchase_order_id, item_no)
             WHERE delivery_date >= '2014-01-01' GROUP BY ALL HAVING delay IS NOT NULL"""
    assert_same_rows([row[:3] for row in rows], run_query(larger_sample, sql))
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.7 * np.abs(actual - np.median(actual)).mean()
    )


def test_unseen_and_null_suppliers_fall_back_to_global_historical_delay(
    spark, tmp_path
):
    order_lines = [
        (1, date(2013, 5, 1), "2013-05-05"),
        (1, date(2013, 12, 1), "2014-01-01"),
        (1, date(2014, 1, 1), "2013-12-01"),
        (2, date(2014, 2, 1), "2014-02-02"),
        (None, date(2014, 2, 1), "2014-02-03"),
    ]
    rows = [
        {
            "purchase_order_id": n,
            "item_no": 1,
            "supplier_id": supplier,
            "delivery_date": due_date,
            "date_arrival": arrival_date,
        }
        for n, (supplier, due_date, arrival_date) in enumerate(order_lines)
    ]
    predicted = models.order_delay_model(
        spark, write_folder(tmp_path, purchase_orders=rows, receivals=rows)
    )
    assert collect_sorted_rows(predicted) == [
        (2, 1, -31, 4.0),
        (3, 1, 1, 4.0),
        (4, 1, 2, 4.0),
    ]


def test_linear_quantile_fit_loss_is_comparable_to_reweighted_least_squares(
    spark, sample
):
    sql = """SELECT sum(if(arrival_day >= origin, kg, 0)), 1, sum(if(origin - arrival_day BETWEEN 1 AND 90, kg, 0)),
                    sum(if(origin - arrival_day BETWEEN 1 AND 365, kg, 0)),
                    sum(if(origin - arrival_day BETWEEN 216 AND 365, kg, 0))
             FROM month_starts JOIN deliveries ON arrival_day < origin + 150 WHERE origin <= '2014-08-01'
             GROUP BY origin, rm_id HAVING min(arrival_day) < origin"""
    examples = np.array(run_query(sample, sql))
    actual, inputs = examples[:, 0], examples[:, 1:]
    ((n_examples, *coefficients, mean_loss),) = collect_sorted_rows(
        models.linear_quantile_fit(spark, sample)
    )
    assert n_examples == len(actual) and mean_loss == pytest.approx(
        reference_pinball_loss(actual, inputs @ coefficients)
    )

    residuals = actual
    for _ in range(2000):
        sqrt_weights = np.sqrt(
            np.where(residuals > 0, 0.2, 0.8) / (np.abs(residuals) + 0.01)
        )
        residuals = (
            actual
            - inputs
            @ np.linalg.lstsq(inputs * sqrt_weights[:, None], actual * sqrt_weights)[0]
        )
    assert mean_loss <= 1.002 * reference_pinball_loss(residuals, 0)


def assert_seasonal_totals_agree(spark, folder):
    fit = collect_sorted_rows(models.fit_seasonal_factors(spark, folder))
    estimates = {
        (term, month if rm_id is None else rm_id): estimate
        for term, rm_id, month, _, estimate in fit
    }
    fitted = Counter()
    observed = Counter()
    n_cells = Counter()
    sql = "SELECT rm_id, list(year(arrival_day) * 12 + month(arrival_day) - 1), list(kg) FROM inbound GROUP BY rm_id"
    for rm_id, months, weights in run_query(folder, sql):
        for month in range(min(months), max(months) + 1):
            terms = ("level", rm_id), ("factor", month % 12 + 1)
            for term in terms:
                n_cells[term] += 1
                fitted[term] += estimates[terms[0]] * estimates[terms[1]]
                observed[term] += sum(
                    weight
                    for weight, arrival_month in zip(weights, months)
                    if arrival_month == month
                )
    assert dict(fitted) == pytest.approx(dict(observed), rel=1e-7)
    assert {
        (term, month if rm_id is None else rm_id): n for term, rm_id, month, n, _ in fit
    } == n_cells
    assert np.mean(
        [estimate for (term, _), estimate in estimates.items() if term == "factor"]
    ) == pytest.approx(1)


def test_seasonal_factors_reproduce_material_and_month_totals(spark, folder):
    assert_seasonal_totals_agree(spark, folder)


@pytest.mark.parametrize(
    "loads",
    [
        pytest.param([(1, 1, 5.0), (1, 3, 7.0)], id="a month without weight"),
        pytest.param(
            [(1, 1, 5.0), (1, 3, 7.0), (2, 2, 4.0)], id="a factor that tends to zero"
        ),
        pytest.param(
            [(1, 1, 9e4), (1, 5, 2.0), (2, 2, 4.0), (2, 4, 7e3), (3, 3, 1.0)],
            id="a gap within a gap",
        ),
        pytest.param(
            [(1, 1, 5.0), (1, 2, 1.0), (2, 8, 4.0), (2, 9, 9.0)],
            id="seasons that never meet",
        ),
        pytest.param(
            [(1, 1, 1e6), (2, 2, 1e6), (3, 1, 1.0), (3, 2, 9.0)],
            id="seasons that barely meet",
        ),
    ],
)
def test_seasonal_factors_in_degenerate_cases(spark, tmp_path, loads):
    rows = [
        {"rm_id": rm_id, "date_arrival": f"2014-{month:02d}-15", "net_weight": kg}
        for rm_id, month, kg in loads
    ]
    assert_seasonal_totals_agree(spark, write_folder(tmp_path, receivals=rows))


def test_clusters_are_compact_and_materials_are_assigned_to_nearest_centroid(
    spark, folder, tmp_path
):
    monthly_shares_sql = ", ".join(
        f"sum(if(month(arrival_day) = {month}, kg, 0)) / sum(kg)"
        for month in range(1, 13)
    )
    rm_ids, profiles = to_column_arrays(
        run_query(
            folder,
            f"SELECT rm_id, [{monthly_shares_sql}] FROM inbound GROUP BY 1 ORDER BY 1",
        )
    )
    result_ids, clusters, distances = to_column_arrays(
        collect_sorted_rows(
            models.cluster_material_seasons(spark, folder, str(tmp_path))
        )
    )
    centroids = {
        cluster: profiles[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    min_distances = np.min(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )

    assert list(result_ids) == list(rm_ids) and centroids.keys() <= {0, 1, 2, 3}
    assert distances == pytest.approx(
        ((profiles - [centroids[cluster] for cluster in clusters]) ** 2).sum(axis=1)
    )
    assert np.mean(distances <= min_distances + 1e-12) >= 0.95
    assert distances.sum() <= 0.87 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    saved_centroids = collect_sorted_rows(
        pq.read_table(tmp_path / "models/season_centres"), "cluster_no", "centre"
    )
    assert_same_rows(
        saved_centroids,
        [(cluster, centroid.tolist()) for cluster, centroid in centroids.items()],
    )


def test_fewer_materials_than_clusters(spark, tmp_path):
    rows = [
        {"rm_id": rm_id, "date_arrival": "2014-01-01", "net_weight": 1.0}
        for rm_id in (1, 2)
    ]
    clustered = models.cluster_material_seasons(
        spark, write_folder(tmp_path, receivals=rows)
    )
    assert collect_sorted_rows(clustered) == [(1, 0, 0), (2, 0, 0)]
