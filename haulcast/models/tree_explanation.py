"""Explain the tree model's forecasts with exact Shapley values, in kilograms.

A leaf's contribution to the Shapley values depends only on which of the few conditions on its path a row satisfies.
Each leaf therefore gets a small lookup table indexed by that bitmask, which tasks apply to whole batches of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.models.boosted_trees import TreeModel, read_trees
from haulcast.models.series import (
    count_future_steps,
    sum_over_period,
    period_shares,
    step_increments,
)
from haulcast.models.tabular import FEATURES, horizon_rows
from haulcast.operators.boosting import Node, Tree
from haulcast.operators.joins import join_dimension
from haulcast.operators.vectors import as_array_column, as_matrix
from haulcast.session import materialised


@dataclass(frozen=True)
class Condition:
    """A path's constraint ``above < value <= up_to`` on one feature, and the share of training rows satisfying it."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """A leaf's output value and the conditions on its decision path, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]

    @property
    def expected_value(self) -> float:
        """The leaf's contribution to the mean output over the training rows."""
        return self.value * math.prod(
            condition.share for condition in self.conditions.values()
        )

    def shapley_table(self) -> np.ndarray:
        """Return the Shapley value of each condition's feature, indexed by the bitmask of satisfied conditions.

        The value is an integral over the probability that each other feature is known. Its integrand is a
        polynomial, which Gaussian quadrature integrates exactly.
        """
        shares = np.array([condition.share for condition in self.conditions.values()])
        satisfied = (np.arange(2 ** len(shares))[:, None] >> np.arange(len(shares))) & 1
        nodes, weights = np.polynomial.legendre.leggauss(len(shares))
        factors = shares + (satisfied - shares) * ((nodes + 1) / 2)[:, None, None]
        leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
        return (
            self.value
            * (satisfied - shares)
            * np.tensordot(weights / 2, leave_one_out_products, 1)
        )


def explain(
    model: TreeModel,
    model_path: str,
    series: DataFrame,
    mapping: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return one row per id and feature, with the feature's ``contribution`` and rank by mean absolute contribution.

    For every id, ``baseline`` plus all contributions plus ``adjustment`` equals ``predicted_weight``. The
    baseline is the forecast for an average row of the same scale. The adjustment is the correction that keeps
    forecasts non-negative and non-decreasing over the horizon.
    """
    leaves = read_leaves(series.sparkSession, model, model_path)
    contributions = _compute_step_contributions(
        leaves, model.intercept, series.filter(F.col("origin") == cutoff)
    )
    shares = F.col("covered")
    per_id = materialised(
        join_dimension(
            mapping,
            contributions.join(model.per_step(series, cutoff), "rm_id"),
            ["rm_id"],
        )
        .withColumn("covered", period_shares(cutoff))
        .select(
            "id",
            sum_over_period(F.col("per_step"), shares).alias("predicted_weight"),
            F.transform(
                "parts_per_step", lambda per_step: sum_over_period(per_step, shares)
            ).alias("parts"),
        )
    )
    contribution_map = F.map_from_arrays(
        F.lit(list(FEATURES)), F.slice("parts", 1, len(FEATURES))
    )
    return _with_feature_ranks(
        per_id.withColumn(
            "adjustment",
            F.expr("aggregate(parts, predicted_weight, (rest, x) -> rest - x)"),
        ).select(
            "id",
            F.explode(contribution_map).alias("feature", "contribution"),
            F.element_at("parts", -1).alias("baseline"),
            "adjustment",
            "predicted_weight",
        )
    )


def compute_shapley_values(leaves: list[Leaf], inputs: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution to the deviation from the mean output, for every row of ``inputs``."""
    features = np.ascontiguousarray(inputs.T)
    values = np.zeros(features.shape)
    for leaf in leaves:
        if leaf.conditions:
            bitmask = sum(
                (
                    (condition.above < features[feature])
                    & (features[feature] <= condition.up_to)
                )
                * (1 << bit)
                for bit, (feature, condition) in enumerate(leaf.conditions.items())
            )
            for feature, lookup in zip(leaf.conditions, leaf.shapley_table().T):
                values[feature] += lookup[bitmask]
    return values.T


def read_leaves(spark: SparkSession, model: TreeModel, model_path: str) -> list[Leaf]:
    """Load the leaves of a saved model, scaled by its calibration slope."""
    return [
        leaf
        for tree in read_trees(spark, model_path)
        for leaf in _iter_subtree_leaves(tree, tree[0], model.slope, {})
    ]


def _compute_step_contributions(
    leaves: list[Leaf], intercept: float, series: DataFrame
) -> DataFrame:
    """Compute each feature's contribution per material and future step, with the baseline as the last element."""
    base_value = intercept + sum(leaf.expected_value for leaf in leaves)

    @F.arrow_udf("array<double>")
    def shapley(inputs: pa.Array) -> pa.Array:
        return as_array_column(compute_shapley_values(leaves, as_matrix(inputs)))

    return (
        horizon_rows(series)
        .withColumn("shares", F.array_append(shapley("inputs"), base_value))
        .selectExpr(
            "rm_id", "horizon", "scale", "posexplode(shares) AS (part_no, share)"
        )
        .groupBy("rm_id", "part_no")
        .agg(
            step_increments(
                "share * scale", count_future_steps(series), never_falling=False
            ).alias("part_per_step")
        )
        .groupBy("rm_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(part_no, part_per_step))).part_per_step AS parts_per_step"
            )
        )
    )


def _with_feature_ranks(contributions: DataFrame) -> DataFrame:
    feature_ranks = (
        contributions.groupBy("feature")
        .agg(F.expr("avg(abs(contribution)) AS size"))
        .selectExpr(
            "posexplode(sort_array(collect_list(struct(-size, feature, size))))"
        )
        .selectExpr(
            "col.feature",
            "col.size AS mean_abs_contribution",
            "pos + 1 AS feature_rank",
        )
    )
    ranked = contributions.join(F.broadcast(feature_ranks), "feature")
    return ranked.select(
        *contributions.columns, "mean_abs_contribution", "feature_rank"
    )


def _iter_subtree_leaves(
    nodes: Tree, node: Node, weight: float, conditions: dict[int, Condition]
) -> Iterator[Leaf]:
    if not node.left:
        yield Leaf(weight * node.value, conditions)
        return
    feature, threshold = node.feature, node.threshold
    condition = conditions.get(feature, Condition())
    child_bounds = {
        node.left: (condition.above, min(condition.up_to, threshold)),
        node.left + 1: (max(condition.above, threshold), condition.up_to),
    }
    for child, bounds in child_bounds.items():
        child_condition = Condition(
            *bounds, condition.share * nodes[child].n_rows / node.n_rows
        )
        yield from _iter_subtree_leaves(
            nodes, nodes[child], weight, {**conditions, feature: child_condition}
        )
