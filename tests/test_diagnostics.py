"""Tests for submission scaling, bootstrap intervals and pairwise comparison against brute-force references."""

import numpy as np
import pytest

from haulcast.plans import evaluation
from haulcast.plans.sql import get_job_sql
from haulcast.session import session_settings
from tests.support import (
    assert_same_rows,
    assert_same_table,
    reference_pinball_loss,
    run_query,
    collect_sorted_rows,
    run_sql,
)


def test_best_scale_factor_minimises_pinball_loss(spark, folder):
    pairs = run_query(
        folder,
        "SELECT submission_name, list([weight, predicted_weight]) FROM pairs GROUP BY 1 ORDER BY 1",
    )
    for row, (expected_name, values) in zip(
        collect_sorted_rows(evaluation.best_scale_factor(spark, folder)),
        pairs,
        strict=True,
    ):
        actual, predicted = np.array(values).T
        breakpoints = [0, *(actual[predicted > 0] / predicted[predicted > 0])]
        min_loss = min(
            reference_pinball_loss(actual, candidate * predicted)
            for candidate in breakpoints
        )
        name, n_pairs, factor, loss_before, loss_after = row
        assert (name, n_pairs) == (expected_name, len(actual)) and factor >= 0
        assert loss_before == pytest.approx(reference_pinball_loss(actual, predicted))
        assert [
            loss_after,
            reference_pinball_loss(actual, factor * predicted),
        ] == pytest.approx([min_loss, min_loss], abs=1e-9)


def test_bootstrap_intervals_agree_with_numpy_resampling_of_materials(spark, folder):
    intervals = collect_sorted_rows(evaluation.bootstrap_score_intervals(spark, folder))
    material_losses = run_query(
        folder,
        """SELECT submission_name, list([loss, n]) FROM (
               SELECT submission_name, sum(loss) AS loss, count(*) AS n
               FROM pairs JOIN prediction_mapping USING (id) GROUP BY submission_name, rm_id
           ) GROUP BY 1 ORDER BY 1""",
    )
    for (name, n_materials, score, low, high), (expected_name, values) in zip(
        intervals, material_losses, strict=True
    ):
        loss, n_pairs = np.array(values).T
        assert (name, n_materials, score) == (
            expected_name,
            len(loss),
            pytest.approx(loss.sum() / n_pairs.sum()),
        )
        assert 0 <= low <= high
        if n_materials >= 20:
            sample_indices = np.random.default_rng(0).integers(
                n_materials, size=(20_000, n_materials)
            )
            bootstrap_scores = loss[sample_indices].sum(axis=1) / n_pairs[
                sample_indices
            ].sum(axis=1)
            p1, p11, p89, p99 = np.percentile(bootstrap_scores, [1, 11, 89, 99])
            assert p1 <= low <= p11 and p89 <= high <= p99
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            collect_sorted_rows(evaluation.bootstrap_score_intervals(spark, folder)),
            intervals,
        )


def test_pairwise_comparison_is_independent_of_partitioning_and_batch_size(
    spark, awkward
):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with session_settings(spark, conf_overrides):
        comparison_df = evaluation.pairwise_submission_comparison(spark, awkward)
        assert_same_table(
            comparison_df,
            run_sql(awkward, get_job_sql("pairwise_submission_comparison")),
        )
