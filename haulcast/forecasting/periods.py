"""Prediction mappings and aggregations over their forecast periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals, filter_deliveries
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, position
from haulcast.operators.skew import (
    aggregate_high_cardinality,
    estimate_group_sizes,
    max_group_rows,
    estimate_num_partitions,
)

START_KEY = ["rm_id", "forecast_start_date"]
PERIOD_KEY = [*START_KEY, "forecast_end_date"]
PERIOD_DAYS = "(datediff(forecast_end_date, forecast_start_date) + 1)"

_RANGE_BUCKET_BITS = 6


def forecast_cutoff(mapping: DataFrame) -> date | None:
    """Return the earliest forecast start date. Forecasts may use only data available before it."""
    return mapping.agg(F.min("forecast_start_date")).first()[0]


def build_mapping(
    receivals: DataFrame, start: date, lengths: Sequence[int], active_days: int
) -> DataFrame:
    """Build a mapping with a period of each length from ``start``, per material delivered in the prior ``active_days``.

    Ids are assigned from 1, ordered by material and then length, so the same materials always get the same ids.
    """
    lengths = sorted(set(lengths))
    if not lengths or lengths[0] < 1:
        raise ValueError(
            "There must be at least one period, and each must be at least one day long."
        )
    active_materials = (
        filter_deliveries(receivals, start - timedelta(days=active_days), start)
        .select("rm_id")
        .distinct()
    )
    numbered = accumulate(
        active_materials.withColumn("start", F.lit(start)),
        ["start"],
        ["rm_id"],
        {"number": position()},
    )
    return numbered.select(
        "*", F.posexplode(F.lit(lengths)).alias("length_no", "days")
    ).selectExpr(
        f"(number - 1) * {len(lengths)} + length_no + 1 AS id",
        "rm_id",
        "start AS forecast_start_date",
        "date_add(start, days - 1) AS forecast_end_date",
    )


def shift_back_years(mapping: DataFrame, years: Column) -> DataFrame:
    """Shift the mapping's periods back by calendar years; February 29 becomes February 28 in non-leap years."""
    return mapping.withColumns(
        {bound: F.add_months(bound, years * -12) for bound in PERIOD_KEY[1:]}
    )


def daily_totals_within(mapping: DataFrame, receivals: DataFrame) -> DataFrame:
    """Return daily totals from the earliest period start to the latest end. Both bounds are pushed down to the scan."""
    start, end = mapping.selectExpr(
        f"greatest(min(forecast_start_date), DATE '{date.min}')",
        f"greatest(max(forecast_end_date), DATE '{date.min}')",
    ).first()
    return daily_totals(
        receivals, start, end + timedelta(days=1) if end < date.max else None
    )


def with_period_sums(
    mapping: DataFrame, daily: DataFrame, date_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Add the sums of ``value_columns`` over each mapping row's period, defaulting to zero if no days match.

    ``daily`` has one row per ``date_column`` and ``rm_id``, and also per ``forecast_start_date`` for point-in-time
    values. Each distinct period is summed once, however many ids share it. A bucketed range join matches it
    only against the days in the date buckets it overlaps. Each task builds a hash table from a bounded share
    of the periods, and the daily rows are the streamed side.
    """
    spark = mapping.sparkSession
    join_keys = ["stretch", *(key for key in START_KEY if key in daily.columns)]
    start_bucket, end_bucket, day_bucket = (
        F.shiftright(F.unix_date(name), _RANGE_BUCKET_BITS)
        for name in (*PERIOD_KEY[1:], date_column)
    )
    (n_period_buckets,) = mapping.agg(
        F.sum(F.greatest(start_bucket, end_bucket) - start_bucket + 1)
    ).first()
    n_partitions = estimate_num_partitions(spark, n_period_buckets or 0)
    sum_exprs = [F.sum(name).alias(name) for name in value_columns]
    period_sums = (
        aggregate_high_cardinality(
            mapping.select(*PERIOD_KEY), PERIOD_KEY, F.count("*")
        )
        .select(
            *PERIOD_KEY,
            F.explode(
                F.sequence(start_bucket, F.greatest(start_bucket, end_bucket))
            ).alias("stretch"),
        )
        .repartition(n_partitions, *join_keys)
        .hint("shuffle_hash")
        .join(
            daily.withColumn("stretch", day_bucket).repartition(
                n_partitions, *join_keys
            ),
            join_keys,
        )
        .filter(f"{date_column} BETWEEN forecast_start_date AND forecast_end_date")
        .groupBy(*PERIOD_KEY, "stretch")
        .agg(*sum_exprs)
        .repartition(n_partitions, *PERIOD_KEY)
        .groupBy(*PERIOD_KEY)
        .agg(*sum_exprs)
    )
    if estimate_group_sizes(mapping, PERIOD_KEY).largest > max_group_rows(spark):
        joined = join_dimension(mapping, period_sums, PERIOD_KEY)
    else:
        joined = mapping.repartition(n_partitions, *PERIOD_KEY).join(
            period_sums.hint("shuffle_hash"), PERIOD_KEY, "left"
        )
    return joined.select(
        *(f"`{name}`" for name in mapping.columns),
        *(F.zeroifnull(c).alias(c) for c in value_columns),
    )
