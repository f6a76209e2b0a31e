"""Forecast validation and scoring by mean pinball loss.

Checks run in a fixed order and the first failure determines the status: the schema checks ``missing_column``,
``non_numeric`` and ``id_type_mismatch``, then the row-level checks ``duplicate_id``, ``missing_prediction``,
``negative_value`` and ``non_finite``. Predictions for unknown ids are ignored throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from haulcast.errors import ValidationError
from haulcast.evaluation.alignment import actuals_by_id
from haulcast.functions.loss import SCORE_QUANTILE, pinball_loss
from haulcast.functions.numbers import is_finite, nan_to_null
from haulcast.operators.gaps import find_first_missing_items
from haulcast.operators.joins import join_dimension
from haulcast.session import materialised
from haulcast.sources.schemas import ID_HEADER

PREVIEW_IDS = 5

# Error message template for each failed check. The placeholder takes the offending column or ids.
REASONS = {
    "missing_column": "A required column is absent: %s",
    "non_numeric": "A column must hold numbers but does not: %s",
    "id_type_mismatch": "The ids of the solution and the submission are of different types: %s",
    "duplicate_id": "An id occurs more than once in the solution or among the predictions.",
    "missing_prediction": "Required ids have no prediction: %s",
    "negative_value": "A weight or a prediction is below zero.",
    "non_finite": "There is no finite score: the solution is empty, lacks a weight, or a value is infinite.",
}


def score(
    solution: DataFrame,
    submission: DataFrame,
    id_column: str = ID_HEADER,
    q: float = SCORE_QUANTILE,
) -> float:
    """Score one submission, raising :class:`ValidationError` for the first check that fails.

    ``solution`` must contain ``id_column`` and ``weight``, and ``submission`` must contain ``id_column`` and
    ``predicted_weight``. Ids may be of any orderable type, and extra columns are ignored.
    """
    predictions = _select_id_and_value(
        submission, "submission", id_column, "predicted_weight"
    )
    actuals = _select_id_and_value(solution, "solution", id_column, "weight")
    id_types = [df.schema["id"].dataType for df in (actuals, predictions)]
    if id_types[0] != id_types[1] and not all(
        isinstance(id_type, NumericType) for id_type in id_types
    ):
        raise _make_validation_error(
            "id_type_mismatch",
            " and ".join(id_type.simpleString() for id_type in id_types),
        )

    submission_names = solution.sparkSession.sql("SELECT '' AS submission_name")
    predictions = predictions.withColumn("submission_name", F.lit(""))
    (result,) = evaluate_submissions(
        actuals, predictions, submission_names, q
    ).collect()
    if result.status == "missing_prediction":
        raise _make_validation_error(
            result.status,
            missing_ids(actuals, predictions, submission_names).first().missing_ids,
        )
    if result.status != "ok":
        raise _make_validation_error(result.status)
    return result.score


def validate(forecast: DataFrame, mapping: DataFrame) -> None:
    """Validate a forecast against the mapping's ids, raising the scorer's errors without needing a solution."""
    checks = {
        "duplicate_id": "n_rows > 1",
        "missing_prediction": "value IS NULL",
        "negative_value": "value < 0",
        "non_finite": "value = double('inf')",
    }
    value = F.max(nan_to_null("predicted_weight"))
    predictions = forecast.groupBy("id").agg(
        F.count("*").alias("n_rows"), value.alias("value")
    )
    invalid_ids = mapping.join(predictions, "id", "left").selectExpr(
        *[f"min(id) FILTER (WHERE {c})" for c in checks.values()]
    )
    for code, invalid_id in zip(checks, invalid_ids.first()):
        if invalid_id is not None:
            raise _make_validation_error(code, f"the first is {invalid_id}")


def mean_pinball_loss(
    df: DataFrame, actual: str, predicted: str, q: float = SCORE_QUANTILE
) -> float:
    """Return the mean pinball loss of two aligned columns, or NaN if a value is missing or the input is empty."""
    min_value = F.least(F.col(actual).cast("double"), F.col(predicted).cast("double"))
    loss = F.coalesce(pinball_loss(actual, predicted, q), F.lit(math.nan))
    n_negative, mean = df.agg(F.count_if(min_value < 0), F.avg(loss)).first()
    if n_negative:
        raise _make_validation_error("negative_value")
    return math.nan if mean is None else mean


def evaluate_submissions(
    solution: DataFrame,
    submissions: DataFrame,
    submission_names: DataFrame | None = None,
    q: float = SCORE_QUANTILE,
) -> DataFrame:
    """Return each submission's ``status``, and its ``score`` if ``ok``. Invalid submissions do not block the rest.

    ``submission_names`` lists all submissions, and is needed only if some may have no rows.
    """
    status = (
        F.when(F.expr("solution.n_repeated + n_repeated > 0"), "duplicate_id")
        .when(F.expr("n_predicted < solution.n_ids"), "missing_prediction")
        .when(F.expr("solution.n_negative + n_negative > 0"), "negative_value")
        .when(F.expr("solution.n_unweighed = 0") & is_finite("mean_loss"), "ok")
        .otherwise("non_finite")
    )
    return (
        _aggregate_submission_stats(solution, submissions, submission_names, q)
        .withColumn("status", status)
        .selectExpr(
            "submission_name", "status", "if(status = 'ok', mean_loss, NULL) AS score"
        )
    )


def with_missing_ids(
    scored: DataFrame, solution: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Add ``missing_ids`` to the evaluation results whose status is ``missing_prediction``."""
    scored = materialised(scored)
    incomplete = scored.filter("status = 'missing_prediction'").select(
        "submission_name"
    )
    return scored.join(
        missing_ids(solution, submissions, incomplete), "submission_name", "left"
    )


def find_missing_predictions(solution: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count the required ids with no row or no value per submission, with a preview of the smallest ids."""
    counts = materialised(
        _aggregate_submission_stats(
            solution, submissions, None, SCORE_QUANTILE
        ).selectExpr(
            "submission_name",
            "solution.n_ids - n_listed AS n_absent",
            "n_listed - n_predicted AS n_empty",
            "solution.n_ids - n_predicted AS n_missing",
        )
    )
    previews = missing_ids(
        solution, submissions, counts.filter("n_missing > 0").select("submission_name")
    )
    return counts.join(previews, "submission_name", "left").selectExpr(
        *counts.columns, "nvl(missing_ids, '') AS preview"
    )


def missing_ids(
    solution: DataFrame, submissions: DataFrame, incomplete_names: DataFrame
) -> DataFrame:
    """List the smallest missing ids of each incomplete submission, formatted as ``2, 9, 10, 31, 40...``.

    Callers identify ``incomplete_names`` from counts, so only those submissions' predictions are searched.
    """
    predictions = submissions.filter(nan_to_null("predicted_weight").isNotNull()).join(
        incomplete_names, "submission_name", "semi"
    )
    preview_sql = f"array_join(transform(slice(gaps, 1, {PREVIEW_IDS}), gap -> nvl(string(gap.id), 'null')), ', ')"
    return (
        find_first_missing_items(
            incomplete_names,
            solution,
            predictions,
            "submission_name",
            "id",
            PREVIEW_IDS + 1,
        )
        .groupBy("submission_name")
        .agg(F.expr("sort_array(collect_list(struct(place, id))) AS gaps"))
        .selectExpr(
            "submission_name",
            f"{preview_sql} || if(size(gaps) > {PREVIEW_IDS}, '...', '') AS missing_ids",
        )
    )


def reason(status_column: str, detail: Column) -> Column:
    """Return the error message for the status in ``status_column``, or null if it is ``ok``."""
    templates = F.map_from_arrays(F.lit(list(REASONS)), F.lit(list(REASONS.values())))
    return F.printf(F.try_element_at(templates, status_column), detail)


def _aggregate_submission_stats(
    solution: DataFrame,
    submissions: DataFrame,
    submission_names: DataFrame | None,
    q: float,
) -> DataFrame:
    """Aggregate each submission's counts and mean loss over known ids, and add the solution's counts as a struct."""
    actuals = actuals_by_id(solution)
    solution_counts = F.struct(
        F.expr("count(*) AS n_ids"),
        F.expr("count_if(n_actuals > 1) AS n_repeated"),
        F.expr("count_if(weight < 0) AS n_negative"),
        F.expr("count_if(weight IS NULL) AS n_unweighed"),
    )
    predictions = submissions.groupBy("submission_name", "id").agg(
        F.count("*").alias("n_predictions"),
        F.max(nan_to_null("predicted_weight")).alias("predicted_weight"),
    )
    matched = join_dimension(predictions, actuals, ["id"], "inner", nulls_match=True)
    submission_names = (
        submissions.select("submission_name")
        if submission_names is None
        else submission_names
    )
    return (
        matched.unionByName(submission_names, allowMissingColumns=True)
        .groupBy("submission_name")
        .agg(
            F.expr("count(n_predictions) AS n_listed"),
            F.expr("count(predicted_weight) AS n_predicted"),
            F.expr("count_if(n_predictions > 1) AS n_repeated"),
            F.expr("count_if(predicted_weight < 0) AS n_negative"),
            F.avg(pinball_loss("weight", "predicted_weight", q)).alias("mean_loss"),
        )
        .withColumn("solution", actuals.agg(solution_counts).scalar())
    )


def _select_id_and_value(
    df: DataFrame, table_name: str, id_column: str, value_column: str
) -> DataFrame:
    """Validate the schema without running a job, then select ``id`` and ``value_column`` cast to double."""
    for name in (id_column, value_column):
        if name not in df.columns:
            raise _make_validation_error(
                "missing_column", f"{name} in the {table_name}"
            )
    if not isinstance(df.schema[value_column].dataType, (NumericType, BooleanType)):
        raise _make_validation_error(
            "non_numeric", f"{value_column} in the {table_name}"
        )
    # Select by position, because Spark resolves column names case-insensitively.
    by_position = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    key, value = (
        F.col(f"_{df.columns.index(name)}") for name in (id_column, value_column)
    )
    if isinstance(df.schema[id_column].dataType, (FloatType, DoubleType)):
        key = nan_to_null(key)
    return by_position.select(key.alias("id"), value.cast("double").alias(value_column))


def _make_validation_error(code: str, detail: str = "") -> ValidationError:
    return ValidationError(code, REASONS[code].replace("%s", detail))
