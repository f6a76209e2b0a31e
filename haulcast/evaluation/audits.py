"""Audits that report all issues in a submission, whereas the scorer stops at the first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.numbers import nan_to_null
from haulcast.operators.joins import join_dimension

_VALUE_CLASSES = {
    "n_null": "value IS NULL",
    "n_negative": "value < 0",
    "n_infinite": "value = double('inf')",
    "n_zero": "value = 0",
    "n_positive": "value > 0 AND value < double('inf')",
}


def filter_known_ids(solution: DataFrame, df: DataFrame) -> DataFrame:
    """Keep the rows whose id is in the solution, using a null-safe semi join."""
    return join_dimension(
        df, solution.select("id").distinct(), ["id"], "semi", nulls_match=True
    )


def duplicate_ids(solution: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return solution ids duplicated in the solution or a submission, with row and distinct value counts."""
    actuals = solution.selectExpr(
        "'solution' AS side", "string(NULL) AS submission_name", "id", "weight AS value"
    )
    predictions = submissions.selectExpr(
        "'submission' AS side", "submission_name", "id", "predicted_weight AS value"
    )
    duplicates = (
        actuals.unionByName(predictions)
        .groupBy("side", "submission_name", "id", nan_to_null("value"))
        .count()
        .groupBy("side", "submission_name", "id")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_values"))
        .filter("n_rows > 1")
    )
    return filter_known_ids(solution, duplicates)


def audit_values(solution: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count each submission's rows with unknown ids, and its remaining rows by value class."""
    known_ids = solution.selectExpr("id", "true AS is_known").distinct()
    return (
        join_dimension(submissions, known_ids, ["id"], nulls_match=True)
        .withColumn("value", nan_to_null("predicted_weight"))
        .groupBy("submission_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(is_known IS NULL) AS n_unknown"),
            *[
                F.expr(f"count_if(is_known AND {condition}) AS {name}")
                for name, condition in _VALUE_CLASSES.items()
            ],
        )
        .withColumn("values_ok", F.expr("n_null + n_negative + n_infinite = 0"))
    )
