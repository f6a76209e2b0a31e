"""Tests for training data partitioning."""

import pytest

from haulcast.models import series


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(25, 3), (250, 4), (850, 9)])
def test_partitions_grow_to_max_size_before_exceeding_target_count(
    spark, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(series, "_ENOUGH_TASKS", 4)
    examples_df = spark.range(n_rows).selectExpr("id % 7 AS origin", "id AS rm_id")
    partitioned_df, n_examples = series.prepare_training_data(
        examples_df, ["rm_id"], rows_per_task=10, most_rows_per_task=100
    )
    assert (
        partitioned_df.rdd.getNumPartitions(),
        partitioned_df.count(),
        n_examples,
    ) == (n_tasks, n_rows, n_rows)
