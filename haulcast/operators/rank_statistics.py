"""Exact rank-based statistics for groups of any size.

Both statistics pre-aggregate to counts per distinct value, so ties collapse to a single row before sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import Frame, accumulate, sum_of
from haulcast.session import materialised


def rank_correlation(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute Spearman's ``correlation`` per group over rows with both values non-null. Ties get their average rank.

    The result is null if either column is constant, as with a single row. Groups with no complete pairs are omitted.
    """
    values_df = df.select(
        *keys,
        F.col(x_col).cast("double").alias("x"),
        F.col(y_col).cast("double").alias("y"),
    )
    pair_counts = materialised(
        values_df.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*keys, "x", "y")
        .count()
    )
    unpivoted_df = pair_counts.unpivot([*keys, "count"], ["x", "y"], "side", "value")
    value_counts = unpivoted_df.groupBy(*keys, "side", "value").agg(
        F.sum("count").alias("n")
    )
    cumulative_counts = accumulate(
        value_counts,
        [*keys, "side"],
        ["value"],
        {"through": sum_of("n"), "total": sum_of("n", Frame.WHOLE)},
    )
    # Twice the offset from the mean rank is an integer and is already centred, so no mean is subtracted later.
    ranks = materialised(
        cumulative_counts.select(
            *keys, "side", "value", F.expr("double(2 * through - n - total) AS rank")
        )
    )
    for side in ("x", "y"):
        side_ranks = ranks.filter(F.col("side") == side).selectExpr(
            *keys, f"value AS {side}", f"rank AS {side}_rank"
        )
        pair_counts = join_dimension(
            pair_counts, side_ranks, [*keys, side], "inner", nulls_match=True
        )
    denominator = "sqrt(sum(count * x_rank * x_rank) * sum(count * y_rank * y_rank))"
    return pair_counts.groupBy(*keys).agg(
        F.expr(
            f"try_divide(sum(count * x_rank * y_rank), {denominator}) AS correlation"
        )
    )


def ks_distance(
    first_df: DataFrame, second_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` per group: the maximum difference between the two empirical CDFs.

    Null values are ignored. The distance is null for a group that has values in only one of the tables.
    """
    combined_df = first_df.select(
        *keys, value_col, F.lit(True).alias("is_first")
    ).union(second_df.select(*keys, value_col, F.lit(False)))
    value_counts = (
        combined_df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.expr("count_if(is_first) AS a"), F.expr("count_if(NOT is_first) AS b"))
    )
    measures = {
        f"{side}_{frame.name}": sum_of(side, frame)
        for side in "ab"
        for frame in (Frame.THROUGH, Frame.WHOLE)
    }
    cdf_diff = "abs(try_divide(a_THROUGH, a_WHOLE) - try_divide(b_THROUGH, b_WHOLE))"
    return (
        accumulate(value_counts, keys, [value_col], measures)
        .groupBy(*keys)
        .agg(F.expr(f"max({cdf_diff}) AS distance"))
    )
