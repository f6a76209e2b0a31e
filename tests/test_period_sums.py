"""Tests that period sums keep partition sizes bounded as the prediction mapping grows."""

from collections import Counter

from pyspark.sql import functions as F

from haulcast.forecasting.periods import with_period_sums
from haulcast.operators import skew
from haulcast.session import materialised
from tests.support import get_executed_plan, collect_sorted_rows


def test_period_sums_avoid_sort_merge_join_and_bound_partition_size(
    spark, monkeypatch, cluster_sized_joins
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 400)
    mapping = spark.range(3_000).selectExpr(
        "id",
        "id AS rm_id",
        "DATE '2015-01-01' AS forecast_start_date",
        "DATE '2015-04-30' AS forecast_end_date",
    )
    # Materialise the mapping so that constant folding does not remove the dates from the join keys.
    mapping = materialised(mapping)
    days_expr = "explode(array(DATE '2014-12-31', DATE '2015-01-01', DATE '2015-04-30', DATE '2015-05-01')) AS day"
    period_sums = with_period_sums(
        mapping,
        spark.range(3_000).selectExpr("id AS rm_id", "id AS kg", days_expr),
        "day",
        ["kg"],
    )
    assert "SortMergeJoin" not in get_executed_plan(period_sums)
    rows = collect_sorted_rows(period_sums.select("id", "kg", F.spark_partition_id()))
    assert [kg for _, kg, _ in rows] == list(range(0, 6_000, 2))
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) <= 400
