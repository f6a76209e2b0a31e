"""Sums over trailing time windows, with runtime linear in the number of rows.

Spark recomputes a sliding window frame for every row, in one task per key. Here, a window of whole
days is split into three parts: the current day up to the row's timestamp, the preceding full days, and
the remainder of the day on which the window starts. The first and last need only an intraday window,
and the middle only daily totals. Nothing is subtracted, so an infinite or very large value affects only
the windows that contain it.

A key that fits in one task is shuffled once, and all three parts are computed in that task. Only hot
keys are partitioned by day, which requires a shuffle at every step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.numbers import total
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import Frame, accumulate, sum_of
from haulcast.operators.skew import (
    GroupSizes,
    estimate_group_sizes,
    max_group_rows,
    estimate_rows_per_group,
    estimate_num_partitions,
)
from haulcast.session import materialised


def trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    window_days: Mapping[str, int],
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a column per entry of ``window_days`` with the per-key sum of ``value_col`` over ``(time - days, time]``.

    ``time_col`` is a timestamp without time zone. Null values are ignored; rows with a null key or time get null sums.
    Pass ``row_counts``, from :func:`estimate_rows_per_group` on ``key``, if upper bounds are cheaper to get upstream.
    """
    if min(window_days.values()) < 1:
        raise ValueError("A trailing range must be at least one day long.")
    spark = df.sparkSession
    row_counts = (
        estimate_rows_per_group(df, [key]) if row_counts is None else row_counts
    )
    events_per_key = len(_shifts(window_days)) * F.col("n_rows")
    (n_events,) = row_counts.agg(total(events_per_key)).first()

    # A key is hot if it is too large for one task or exceeds the average shuffle partition size.
    skew_threshold = min(
        max_group_rows(spark),
        n_events // int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_keys = materialised(
        row_counts.filter(events_per_key > skew_threshold).select(key)
    )
    hot_df, non_hot_df = (
        join_dimension(df, hot_keys, [key], how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    )

    partitioned_df = non_hot_df.repartition(
        estimate_num_partitions(spark, n_events), key
    )
    non_hot_sums = _trailing_sums_by_key(
        partitioned_df,
        key,
        time_col,
        value_col,
        window_days,
        GroupSizes(n_events, skew_threshold),
    )
    return non_hot_sums.unionByName(
        _trailing_sums_by_day(
            materialised(hot_df), key, time_col, value_col, window_days
        )
    )


def _trailing_sums_by_key(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    window_days: Mapping[str, int],
    group_sizes: GroupSizes,
) -> DataFrame:
    """Compute trailing sums for ``df`` partitioned by ``key``. No window spans keys, so no shuffle is needed."""
    start_day_measures = {
        name: sum_of(F.when(F.col("_shift") == length, F.col(value_col)), Frame.AFTER)
        for name, length in window_days.items()
    }
    start_day_sums = accumulate(
        _build_window_events(df, time_col, window_days),
        [key, "_day"],
        [time_col, F.expr("-_shift")],
        start_day_measures,
        group_sizes,
    )
    partial_sums = (
        start_day_sums.filter("_shift = 0")
        .withColumn(
            "_today",
            F.sum(value_col).over(Window.partitionBy(key, "_day").orderBy(time_col)),
        )
        .withColumns(_full_day_sums(key, value_col, window_days))
    )
    has_key_and_time = F.isnotnull(key) & F.isnotnull(time_col)
    sum_cols = {
        name: F.when(
            has_key_and_time,
            F.expr(f"nvl(_full_{name}, 0) + nvl({name}, 0) + nvl(_today, 0)"),
        )
        for name in window_days
    }
    return partial_sums.withColumns(sum_cols).select(*df.columns, *window_days)


def _trailing_sums_by_day(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    window_days: Mapping[str, int],
) -> DataFrame:
    """Compute trailing sums for keys of any size, even if most of their rows share a day or timestamp."""
    timestamp_totals = materialised(
        df.groupBy(key, time_col).agg(F.sum(value_col).alias("_value"))
    )
    timestamp_totals = timestamp_totals.withColumn("_day", _day_number(time_col))
    shifts = _shifts(window_days)
    daily_group_sizes = estimate_group_sizes(timestamp_totals, [key, "_day"])
    event_group_sizes = GroupSizes(
        len(shifts) * daily_group_sizes.total, len(shifts) * daily_group_sizes.largest
    )

    events = _build_window_events(timestamp_totals, time_col, window_days).unionByName(
        _aggregate_full_days(timestamp_totals, key, time_col, window_days),
        allowMissingColumns=True,
    )
    prior_days_measures = {
        name: sum_of(
            F.expr(f"if(_shift = {length:d}, _value, _full_{name})"), Frame.AFTER
        )
        for name, length in window_days.items()
    }
    prior_days_sums = accumulate(
        events,
        [key, "_day"],
        [time_col, F.expr("-_shift")],
        prior_days_measures,
        event_group_sizes,
    )
    entry_events = prior_days_sums.filter("_shift = 0").select(
        key, "_day", time_col, "_value", *window_days
    )
    sums_df = accumulate(
        entry_events,
        [key, "_day"],
        [time_col],
        {"_today": sum_of("_value")},
        daily_group_sizes,
    ).select(
        key,
        time_col,
        *[F.expr(f"nvl({name}, 0) + nvl(_today, 0) AS {name}") for name in window_days],
    )
    return join_dimension(df, sums_df, [key, time_col])


def _build_window_events(
    df: DataFrame, time_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Explode each row into an entry event on its ``_day`` and an expiry event per window, ``_shift`` days later.

    A window's contribution from its start day is then the sum of the values that expire later on the current day.
    """
    return (
        df.withColumn("_shift", F.explode(F.lit(_shifts(window_days))))
        .withColumn(time_col, F.col(time_col) + F.make_dt_interval("_shift"))
        .withColumn("_day", _day_number(time_col))
    )


def _aggregate_full_days(
    timestamp_totals: DataFrame, key: str, time_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Compute :func:`_full_day_sums` per key and day, timestamped at the end of the day."""
    daily_totals = timestamp_totals.groupBy(key, "_day").agg(
        F.sum("_value").alias("_value")
    )
    day_end = F.expr("cast(date_from_unix_date(_day + 1) AS timestamp_ntz)")
    return daily_totals.withColumns(
        {**_full_day_sums(key, "_value", window_days), time_col: day_end}
    ).drop("_value")


def _full_day_sums(
    key: str, value_col: str, window_days: Mapping[str, int]
) -> dict[str, Column]:
    """Build the sum over the full days inside each trailing window. Spark evaluates these frames once per day."""
    day_window = Window.partitionBy(key).orderBy("_day")
    return {
        f"_full_{name}": (
            F.sum(value_col).over(day_window.rangeBetween(1 - length, -1))
            if length > 1
            else F.lit(0.0)
        )
        for name, length in window_days.items()
    }


def _shifts(window_days: Mapping[str, int]) -> list[int]:
    return sorted({0, *window_days.values()})


def _day_number(time_col: str) -> Column:
    return F.unix_date(F.to_date(time_col))
