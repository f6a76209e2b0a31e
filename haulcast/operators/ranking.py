"""Top-k and latest rows per group, reduced map-side so that large groups do not overload a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full latest row per key by ``order_by`` (nulls sort first), plus any ``aggregates``."""
    payload_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *payload_cols)).alias("_latest"), *aggregates
    )
    return aggregated_df.select(
        *keys, "_latest.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit in each map task, so at most ``k`` rows per task and group are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"`{rank_col}` <= {k:d}")


def weight_desc_sort_keys(weight_col: str, key: str = "rm_id") -> list[Column | str]:
    """Return ascending sort keys that order by descending weight, with NaN last and ties broken by the smaller key."""
    return [F.expr(f"0D - `{weight_col}`"), key]
