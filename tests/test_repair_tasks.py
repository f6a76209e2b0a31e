"""Tests that submission repair keeps partition sizes bounded as the tables grow."""

from collections import Counter

from pyspark.sql import functions as F

from haulcast.forecasting.ensembles import repair
from haulcast.operators import skew
from tests.support import collect_sorted_rows


def test_repair_bounds_partition_size_and_takes_max_across_identical_periods(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 500)
    mapping = spark.range(12_000).selectExpr(
        "id",
        "id DIV 4 AS rm_id",
        "DATE '2015-01-01' AS forecast_start_date",
        "date_add(DATE '2015-01-30', int(id % 4 DIV 2)) AS forecast_end_date",
    )
    submissions = mapping.selectExpr(
        "'a' AS submission_name",
        "id",
        "array(1D, 3D, 2D, 5D)[int(id % 4)] AS predicted_weight",
    )
    repaired = collect_sorted_rows(
        repair(mapping, submissions).select(
            "id", "predicted_weight", F.spark_partition_id()
        )
    )
    assert [weight for _, weight, _ in repaired] == [3, 3, 5, 5] * 3_000
    assert (
        max(Counter(partition_id for _, _, partition_id in repaired).values()) <= 1_000
    )
