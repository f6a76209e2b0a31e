"""Submission repair and ensembling by median, weighted blend or greedy selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.evaluation.alignment import (
    align_to_required_ids,
    join_valid_pairs,
    get_valid_targets,
    get_valid_predictions,
)
from haulcast.forecasting.periods import PERIOD_KEY, START_KEY
from haulcast.functions.loss import SCORE_QUANTILE, pinball_loss
from haulcast.functions.numbers import is_finite
from haulcast.operators.ordered import accumulate, max_of
from haulcast.operators.quantile_regression import QuantileFit, fit_quantile
from haulcast.operators.skew import (
    estimate_group_sizes,
    max_group_rows,
    estimate_num_partitions,
)
from haulcast.session import reliable_checkpoint, materialised

# Each submission adds a dimension to the blend's Hessian, which has to fit in memory.
_MAX_BLEND_MEMBERS = 1000
_RELATIVE_TIE_TOLERANCE = 1e-9


def median_ensemble(mapping: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the median, minimum and maximum valid prediction per id, counting each submission at most once."""
    return (
        mapping.select("id")
        .join(get_valid_predictions(submissions), "id", "left")
        .groupBy("id")
        .agg(
            F.expr("int(count(predicted_weight)) AS n_votes"),
            F.expr("nvl(median(predicted_weight), 0) AS predicted_weight"),
            F.expr("min(predicted_weight) AS lowest"),
            F.expr("max(predicted_weight) AS highest"),
        )
    )


def repair(mapping: DataFrame, submissions: DataFrame) -> DataFrame:
    """Ensure every submission has exactly one valid prediction per id, non-decreasing in period length.

    Each id takes its smallest finite prediction, or zero if that is missing or negative. A running maximum
    is then applied per material and start date, ordered by end date.
    """
    min_finite = F.min(F.when(is_finite("predicted_weight"), F.col("predicted_weight")))
    aligned = materialised(
        align_to_required_ids(
            mapping.select("id", *PERIOD_KEY), submissions, min_finite
        )
    )
    spark = aligned.sparkSession
    partition_keys = ["submission_name", *START_KEY]
    group_sizes = estimate_group_sizes(aligned, partition_keys)
    if group_sizes.largest <= max_group_rows(spark):
        aligned = aligned.repartition(
            estimate_num_partitions(spark, group_sizes.total), *partition_keys
        )
    # Sort identical periods by descending value so that they all get the same running maximum.
    clipped = F.expr("greatest(0, predicted_weight)")
    monotonic = accumulate(
        aligned,
        partition_keys,
        ["forecast_end_date", -clipped, "id"],
        {"repaired": max_of(clipped)},
        group_sizes,
    )
    has_period = " AND ".join(f"{key} IS NOT NULL" for key in PERIOD_KEY)
    return monotonic.withColumn(
        "repaired", F.expr(f"if({has_period}, repaired, NULL)")
    ).select(
        "submission_name",
        "id",
        F.col("repaired").alias("predicted_weight"),
        F.expr("NOT (n_predictions = 1 AND predicted_weight <=> repaired) AS changed"),
    )


@dataclass(frozen=True)
class EnsembleMembers:
    """Complete submissions (those with a valid prediction for every target), sorted by name.

    ``table`` has one row per target: ``id``, the actual weight as ``label``, and the members'
    predictions as the array ``features``.
    """

    names: list[str]
    scores: list[float]
    table: DataFrame

    def blend(self, weights: Sequence[float]) -> DataFrame:
        """Return the weighted sum of the members' predictions as a submission."""
        return self.table.selectExpr(
            "id", f"{_weighted_sum_sql(weights)} AS predicted_weight"
        )


@dataclass(frozen=True)
class GreedyPick:
    """One greedy selection step: the submission added, and the resulting ensemble score and member weights."""

    name: str
    score: float
    weights: np.ndarray


def find_complete_members(
    solution: DataFrame, submissions: DataFrame
) -> EnsembleMembers:
    """Find the complete submissions and pivot their predictions into one feature array per id."""
    scored = materialised(join_valid_pairs(solution, submissions).drop("residual"))
    complete_submissions = (
        scored.groupBy("submission_name")
        .agg(F.count("*").alias("n_pairs"), F.avg("loss").alias("score"))
        .filter(
            F.col("n_pairs")
            == get_valid_targets(solution).selectExpr("count(*)").scalar()
        )
        .orderBy("submission_name")
        .collect()
    )
    names = [row.submission_name for row in complete_submissions]
    feature_table = (
        scored.filter(F.col("submission_name").isin(names))
        .groupBy("id", F.col("weight").alias("label"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(submission_name, predicted_weight))).predicted_weight AS features"
            )
        )
    )
    return EnsembleMembers(
        names,
        [row.score for row in complete_submissions],
        reliable_checkpoint(feature_table),
    )


def fit_blend(members: EnsembleMembers) -> QuantileFit:
    """Fit non-negative blend weights that minimise pinball loss, starting from the best single member."""
    if len(members.names) > _MAX_BLEND_MEMBERS:
        raise InputError(
            f"More than {_MAX_BLEND_MEMBERS} submissions are complete; choose some, or select greedily."
        )
    best_index = int(np.argmin(members.scores))
    initial_fit = QuantileFit(
        np.eye(len(members.names))[best_index], members.scores[best_index]
    )
    return fit_quantile(
        members.table.drop("id"),
        SCORE_QUANTILE,
        initial_fit,
        non_negative=True,
        tolerance=0.005,
    )


def select_members_greedily(
    members: EnsembleMembers, n_picks: int = 10
) -> list[GreedyPick]:
    """Build an averaging ensemble by greedy forward selection with replacement. Each step scans the ids once."""
    counts = np.zeros(len(members.names))
    picks = []
    for size in range(1, n_picks + 1 if members.names else 0):
        candidates = members.table.withColumn(
            "so_far", F.expr(_weighted_sum_sql(counts))
        ).select(
            "label", "so_far", F.posexplode("features").alias("member", "prediction")
        )
        loss = pinball_loss("label", F.expr(f"(so_far + prediction) / {size}"))
        scores = dict(candidates.groupBy("member").agg(F.avg(loss)).collect())
        tie_threshold = min(scores.values()) * (1 + _RELATIVE_TIE_TOLERANCE)
        best_index = min(
            member for member, score in scores.items() if score <= tie_threshold
        )
        counts[best_index] += 1
        picks.append(
            GreedyPick(members.names[best_index], scores[best_index], counts / size)
        )
    return picks


def _weighted_sum_sql(weights: Sequence[float]) -> str:
    terms = [
        f"{float(weight)!r}D * features[{i}]"
        for i, weight in enumerate(weights)
        if weight
    ]
    return " + ".join(terms) or "0D"
