"""Alignment of predictions with actual weights.

Both sides are aggregated to one row per id before they are joined, so duplicate ids cause neither
join fan-out nor task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.loss import SCORE_QUANTILE, pinball_loss, residual
from haulcast.functions.numbers import is_valid_weight, nan_to_null
from haulcast.operators.joins import build_required_rows
from haulcast.operators.skew import aggregate_high_cardinality


def actuals_by_id(solution: DataFrame) -> DataFrame:
    """Return one row per solution id, including null, with ``n_actuals`` and ``weight``. NaN becomes null."""
    return solution.groupBy("id").agg(
        F.count("*").alias("n_actuals"), F.max(nan_to_null("weight")).alias("weight")
    )


def align_to_required_ids(
    required_ids: DataFrame, submissions: DataFrame, prediction_agg: Column
) -> DataFrame:
    """Return exactly one row per submission and ``id`` in ``required_ids``, treating null as a regular id.

    Each row has the columns of ``required_ids``, ``n_predictions``, and ``prediction_agg`` as
    ``predicted_weight``. Both sides are unioned and aggregated together, so neither is shuffled twice.
    """
    expected = build_required_rows(
        submissions.select("submission_name").distinct(), required_ids, "id"
    )
    submitted = submissions.selectExpr(
        "submission_name", "id", "predicted_weight", "true AS is_given"
    )
    aligned = aggregate_high_cardinality(
        expected.unionByName(submitted, allowMissingColumns=True),
        ["submission_name", "id"],
        *[F.max(name).alias(name) for name in required_ids.columns if name != "id"],
        F.count("is_given").alias("n_predictions"),
        prediction_agg.alias("predicted_weight"),
        F.expr("any(is_given IS NULL) AS is_required"),
    )
    return aligned.filter("is_required").drop("is_required")


def aligned_losses(
    solution: DataFrame, submissions: DataFrame, q: float = SCORE_QUANTILE
) -> DataFrame:
    """Compute residual and loss per submission and solution id. They are null unless both weights are valid."""
    is_scorable = is_valid_weight("weight") & is_valid_weight("predicted_weight")
    return (
        align_to_required_ids(
            actuals_by_id(solution), submissions, F.max(nan_to_null("predicted_weight"))
        )
        .selectExpr(
            "submission_name",
            "id",
            "if(n_actuals = 1, weight, NULL) AS weight",
            "n_predictions",
            "if(n_predictions = 1, predicted_weight, NULL) AS predicted_weight",
        )
        .withColumns(
            {
                "residual": F.when(is_scorable, residual("weight", "predicted_weight")),
                "loss": F.when(
                    is_scorable, pinball_loss("weight", "predicted_weight", q)
                ),
            }
        )
    )


def get_valid_targets(solution: DataFrame) -> DataFrame:
    """Return the solution rows with a unique, non-null id and a valid weight."""
    return _filter_unique_valid(solution, ["id"], "weight")


def get_valid_predictions(submissions: DataFrame) -> DataFrame:
    """Return the valid predictions whose id is non-null and unique within their submission."""
    return _filter_unique_valid(
        submissions, ["submission_name", "id"], "predicted_weight"
    )


def join_valid_pairs(
    solution: DataFrame, submissions: DataFrame, q: float = SCORE_QUANTILE
) -> DataFrame:
    """Join valid predictions to valid targets and add ``residual`` and ``loss``.

    Scorable rows are included even if their submission is invalid as a whole.
    """
    return (
        get_valid_predictions(submissions)
        .join(get_valid_targets(solution), "id")
        .withColumns(
            {
                "residual": residual("weight", "predicted_weight"),
                "loss": pinball_loss("weight", "predicted_weight", q),
            }
        )
    )


def _filter_unique_valid(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    grouped = (
        df.filter("id IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.max(column).alias(column))
    )
    return grouped.filter("n = 1").filter(is_valid_weight(column)).drop("n")
