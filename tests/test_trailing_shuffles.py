"""Tests that trailing sums shuffle non-skewed keys once and split hot keys across partitions."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from haulcast.deliveries.cumulative import rolling_weight
from haulcast.operators import skew
from haulcast.operators.trailing import trailing_sums
from haulcast.session import session_settings, create_small_dataframe
from tests.support import (
    INF,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    stages_run,
)

N_ROWS, START = 20_000, datetime(2014, 1, 1)


def make_receivals_df(spark, rm_id, minute="id * 17"):
    arrival_expr = f"TIMESTAMP_NTZ '{START}' + make_dt_interval(0, 0, int({minute})) AS date_arrival"
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id AS row_no", f"{rm_id} AS rm_id", arrival_expr, "1D AS net_weight"
    )


def test_non_skewed_keys_are_shuffled_once_into_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 2_000)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ), stages_run(spark) as stages:
        result = (
            rolling_weight(make_receivals_df(spark, "id % 1000"))
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert len(result) == N_ROWS
    assert sum(stage.rows_to_shuffle for stage in stages) < 1.1 * N_ROWS
    assert max(Counter(result["task"].to_pylist()).values()) < N_ROWS / 16


def test_skewed_key_below_group_limit_is_split_across_partitions(spark):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "4k",
        },
    ):
        result_df = rolling_weight(
            make_receivals_df(spark, "if(id % 2 = 0, 0, id)")
        ).withColumn("task", F.spark_partition_id())
        assert (
            max(Counter(collect_sorted_rows(result_df, "task")).values()) < N_ROWS / 3
        )


def test_hot_key_with_identical_timestamps_uses_skew_join(spark, cluster_sized_joins):
    skewed_df = make_receivals_df(
        spark, "if(id % 2 = 0, 0, id)", minute="if(id % 2 = 0, 0, id)"
    )
    with session_settings(spark, {skew.MAX_GROUP_ROWS: "1000"}):
        plan = get_executed_plan(rolling_weight(skewed_df))
    assert any(
        "skew=true" in line and "arrival_utc" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "max_group_rows", [2, 100, 10_000], ids=["all_hot", "one_hot", "none_hot"]
)
def test_sums_handle_ties_duplicates_nulls_and_window_bounds_regardless_of_skew(
    spark, max_group_rows
):
    boundary_times = [
        START + timedelta(days=day, microseconds=offset_us)
        for day in (0, 1, 7, 8, 30)
        for offset_us in (-1, 0, 0, 1)
    ]
    rows = [
        (key, time, 2.0**n)
        for key in (1, 1, 2)
        for n, time in enumerate(boundary_times)
    ]
    rows += [
        (2, START, None),
        (2, START, -3.0),
        (3, START, None),
        (4, START, INF),
        (4, boundary_times[9], 1.0),
    ]
    rows += [(None, START, 1.0), (1, None, 1.0), (3, None, 1.0)]
    window_days = {"day": 1, "week": 7, "month": 30}
    df = create_small_dataframe(
        spark, rows, "key int, time timestamp_ntz, value double"
    )
    with session_settings(spark, {skew.MAX_GROUP_ROWS: str(max_group_rows)}):
        result = collect_sorted_rows(
            trailing_sums(df, "key", "time", "value", window_days)
        )

    def compute_expected_sum(key, time, n_days):
        if key is None or time is None:
            return None
        return float(
            sum(
                v or 0
                for k, t, v in rows
                if k == key and t and time - timedelta(days=n_days) < t <= time
            )
        )

    assert_same_rows(
        result,
        [
            (
                k,
                t,
                v,
                *(
                    compute_expected_sum(k, t, n_days)
                    for n_days in window_days.values()
                ),
            )
            for k, t, v in rows
        ],
    )
