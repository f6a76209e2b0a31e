"""Skew detection for groups too large for one task. Sampling affects only the query plan, never the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.operators.joins import join_dimension
from haulcast.session import materialised, get_parallelism

# Session config key for the maximum number of rows of one group that a single task may process.
MAX_GROUP_ROWS = "spark.haulcast.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000
_SAMPLED_ROWS_AT_LIMIT = 1000
_ROWS_PER_TASK = 400_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as a hot key."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def sampling_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to estimate a hot key's row count to within a few percent."""
    return min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_group_rows(spark))


@dataclass(frozen=True)
class GroupSizes:
    """Estimated row counts, or upper bounds, for a table and its largest group."""

    total: int
    largest: int


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Estimate the size of the table and of its largest group by sampling the key columns."""
    fraction = sampling_fraction(df.sparkSession)
    total, largest = (
        _sampled_counts(df, keys).selectExpr("sum(count)", "max(count)").first()
    )
    return GroupSizes(int((total or 0) / fraction), int((largest or 0) / fraction))


def estimate_rows_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate and materialise ``n_rows`` per group by sampling the key columns. Small groups may be absent."""
    n_rows = (F.col("count") / sampling_fraction(df.sparkSession)).cast("bigint")
    return materialised(_sampled_counts(df, keys).select(*keys, n_rows.alias("n_rows")))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count needed to sort or group ``n_rows`` narrow rows with little memory per task."""
    return max(get_parallelism(spark), n_rows // _ROWS_PER_TASK + 1)


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, keeping task size bounded as the table grows.

    Map-side aggregation saves nothing for such keys and makes a task hold every key of its input split, so rows are
    shuffled unaggregated. Only hot keys are pre-aggregated, which keeps them from overloading a task.
    """
    spark = df.sparkSession
    group_sizes = estimate_group_sizes(df, keys)

    def repartition_and_aggregate(input_df: DataFrame) -> DataFrame:
        return (
            input_df.repartition(
                estimate_num_partitions(spark, group_sizes.total), *keys
            )
            .groupBy(*keys)
            .agg(*aggregates)
        )

    if group_sizes.largest <= max_group_rows(spark):
        return repartition_and_aggregate(df)
    is_hot = F.col("count") > max_group_rows(spark) * sampling_fraction(spark)
    hot_keys = F.broadcast(
        materialised(_sampled_counts(df, keys).filter(is_hot).select(*keys))
    )
    hot_df, non_hot_df = (
        join_dimension(df, hot_keys, keys, how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    )
    return repartition_and_aggregate(non_hot_df).unionByName(
        hot_df.groupBy(*keys).agg(*aggregates)
    )


def _sampled_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.select(*keys)
        .sample(sampling_fraction(df.sparkSession), seed=0)
        .groupBy(*keys)
        .count()
    )
