"""Tests that submission alignment scales by adding tasks while partition sizes stay bounded."""

from pyspark.sql import functions as F

from haulcast.evaluation.alignment import aligned_losses
from haulcast.operators import skew
from haulcast.session import session_settings
from tests.support import collect_sorted_rows


def test_alignment_respects_rows_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 2_000)
    solution = spark.range(12_000).selectExpr("id", "1D AS weight")
    submissions = solution.selectExpr(
        "explode(array('a', 'b')) AS submission_name", "id", "2D AS predicted_weight"
    )
    partition_sizes = collect_sorted_rows(
        aligned_losses(solution, submissions).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(n for (n,) in partition_sizes) == 24_000 and max(partition_sizes) <= (
        2_000,
    )


def test_hot_and_null_keys_aggregate_to_one_row_each(spark):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    with session_settings(spark, {skew.MAX_GROUP_ROWS: "100"}):
        key_counts = collect_sorted_rows(
            skew.aggregate_high_cardinality(df, ["key"], F.count("*"))
        )
    assert key_counts == [
        (None, 300),
        (-1, 300),
        *((key, 1) for key in range(1, 900, 3)),
    ]
