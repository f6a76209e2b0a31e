"""Feature screening by target correlation and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.numbers import is_finite
from haulcast.operators.rank_statistics import ks_distance, rank_correlation
from haulcast.session import run_in_parallel, materialised

FEATURES = ("weight_30d", "weight_90d", "weight_365d", "days_idle", "ordered_weight")

# Round so that floating-point sums that differ only by summation order count as ties.
_DECIMALS = 3
_KEYS = ["origin", "feature"]


def screen_features(
    feature_table: DataFrame, features: Sequence[str] = FEATURES, months_back: int = 12
) -> DataFrame:
    """Compute ``n_materials``, ``target_correlation`` and ``drift`` per ``origin`` and ``feature``.

    Only finite values are used, rounded to three decimals (grams). The correlation is Spearman's, against
    ``target_weight``. Drift is the Kolmogorov-Smirnov distance (0 to 1) to the values ``months_back`` months
    earlier. Both are exact where defined, and null otherwise.
    """
    rounded = materialised(
        feature_table.select(
            "origin", *map(_round_if_finite, (*features, "target_weight"))
        )
    )
    values = rounded.unpivot(
        ["origin", "target_weight"], list(features), "feature", "value"
    )
    lagged_values = values.withColumn("origin", F.add_months("origin", months_back))
    statistic_fns = (
        lambda: rank_correlation(values, _KEYS, "value", "target_weight"),
        lambda: ks_distance(values, lagged_values, _KEYS, "value"),
    )
    correlations, distances = run_in_parallel(
        feature_table.sparkSession, lambda compute: compute(), statistic_fns
    )
    return (
        values.groupBy(*_KEYS)
        .agg(F.count("value").alias("n_materials"))
        .join(correlations, _KEYS, "left")
        .join(distances, _KEYS, "left")
        .withColumnsRenamed({"correlation": "target_correlation", "distance": "drift"})
    )


def _round_if_finite(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(is_finite(value), F.round(value, _DECIMALS)).alias(name)
