"""Tests for parity between binned gradient boosting and Spark ML, and for reuse of intermediate results in tuning."""

from datetime import date
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals
from haulcast.models import boosted_trees, series, tuning
from haulcast.models.boosted_trees import TreeSettings
from haulcast.operators import boosting
from haulcast.session import reliable_checkpoint, materialised
from haulcast.sources.dataset import read_tables
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("n_rows", [25, 3_000, 45_000])
def test_trees_match_spark_gbt_and_train_on_all_rows(spark, n_rows):
    df = materialised(
        spark.range(n_rows)
        .selectExpr(
            "id DIV 5 AS key",
            "id % 5 AS place",
            "array(randn(1), id % 3, greatest(randn(2), 0), 7) AS inputs",
        )
        .selectExpr(
            "*",
            "sin(inputs[0]) + inputs[1] * inputs[2] + rand(3) AS label",
            "1 + 9 * rand(4) AS weight",
        )
    )
    binned = boosting.bin_rows(df, ["key"], "place", seed=5)
    trees = boosting.fit_boosted_trees(
        binned,
        n_trees=3,
        depth=3,
        learning_rate=0.3,
        min_leaf_rows=10,
        largest_label=2.0,
    )

    partitioned_df = reliable_checkpoint(
        df.repartition(n_rows // 30_000 + 1, "key").sortWithinPartitions("key", "place")
    )
    train_df = partitioned_df.withColumns(
        {"features": array_to_vector("inputs"), "label": F.least("label", F.lit(2.0))}
    )
    spark_gbt = GBTRegressor(
        weightCol="weight",
        maxIter=3,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=10,
        seed=5,
    )
    predictions_df = (
        spark_gbt.fit(train_df)
        .transform(train_df)
        .select("prediction", boosting.predict_ensemble(trees, "inputs"))
    )
    expected, actual = np.array(collect_sorted_rows(predictions_df)).T
    assert np.allclose(actual, expected, rtol=0, atol=1e-9)
    assert np.allclose(
        np.ravel(collect_sorted_rows(boosting.fitted(binned, trees), "prediction")),
        expected,
        rtol=0,
        atol=1e-9,
    )
    assert [tree[0].n_rows for tree in trees] == [n_rows] * 3


def test_tuning_builds_one_series_and_bins_it_once_per_origin(spark, awkward, tmp_path):
    candidates = [TreeSettings(n_trees=1, depth=depth) for depth in (1, 2)]
    tables = read_tables(spark, awkward, "receivals", "purchase_orders")
    with (
        mock.patch.object(
            series, "material_series", wraps=series.material_series
        ) as series_spy,
        mock.patch.object(
            boosted_trees, "bin_rows", wraps=boosting.bin_rows
        ) as bin_rows_spy,
    ):
        tuning.tune(
            *tables, [date(2014, 1, 1), date(2014, 7, 1)], str(tmp_path), candidates
        )
    assert (series_spy.call_count, bin_rows_spy.call_count) == (1, 2)


def test_shared_series_yields_same_training_rows_as_per_cutoff_series(spark, awkward):
    receivals, orders = series.nullify_implausible_weights(
        *read_tables(spark, awkward, "receivals", "purchase_orders")
    )
    daily_df = materialised(daily_totals(receivals))
    cutoffs = [date(2014, 3, 1), date(2014, 4, 1), date(2014, 7, 1)]
    for cutoff, shared_df in series.build_series_by_cutoff(
        daily_df, orders, cutoffs
    ).items():
        expected_df = series.material_series(daily_df, orders, cutoff)
        assert_same_rows(
            collect_sorted_rows(shared_df.drop("outcome")),
            collect_sorted_rows(expected_df.drop("outcome")),
        )
        assert_same_rows(
            *(
                collect_sorted_rows(boosted_trees.training_rows(df).drop("features"))
                for df in (shared_df, expected_df)
            )
        )
