"""Estimate the probability that a material has any delivery in a period, to identify where zero is a safe forecast."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.evaluation.alignment import get_valid_targets
from haulcast.models.series import (
    prepare_training_data,
    count_future_steps,
    compute_amounts_per_id,
    step_increments,
)
from haulcast.models.tabular import horizon_rows
from haulcast.operators.ordered import accumulate, sum_of
from haulcast.sources import files

FOREST_SETTINGS = {
    "numTrees": 12,
    "maxDepth": 7,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.4",
    "seed": 0,
}
_ROWS_PER_TASK = 20_000
# Each task shuffles a histogram for every node of the forest, regardless of its row count.
_MAX_ROWS_PER_TASK = 300_000
_MAX_PROBABILITY = 0.9999


def predict_delivery_probabilities(
    series: DataFrame, mapping: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train and save a random forest, and return each id's ``delivery_probability`` (0.5 without training data).

    The forest predicts a probability per horizon. These are converted to hazards, which are additive over
    time and so can be applied to periods of any start and length.
    """
    observed = horizon_rows(series).filter("is_known")
    labelled = observed.selectExpr(
        "origin", "rm_id", "horizon", "features", "double(actual > 0) AS label"
    )
    examples, n_examples = prepare_training_data(
        labelled, ["origin", "rm_id", "horizon"], _ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    if not n_examples:
        return mapping.selectExpr("id", "0.5D AS delivery_probability")
    forest = RandomForestRegressor(**FOREST_SETTINGS).fit(examples)
    with files.publishing(series.sparkSession, model_path) as staging_path:
        forest.save(staging_path)
    hazards = (
        forest.transform(horizon_rows(series.filter(F.col("origin") == cutoff)))
        .withColumn(
            "hazard", F.expr(f"-ln(1 - least(prediction, {_MAX_PROBABILITY}D))")
        )
        .groupBy("rm_id")
        .agg(step_increments("hazard", count_future_steps(series)).alias("per_step"))
    )
    return compute_amounts_per_id(mapping, hazards, cutoff, "hazard").selectExpr(
        "id", "1 - exp(-hazard) AS delivery_probability"
    )


def evaluate_probabilities(
    probabilities: DataFrame, solution: DataFrame
) -> dict[str, float | None]:
    """Return the exact ROC AUC, the mean squared error (MSE), and the MSE of the best constant baseline."""
    outcome_counts = (
        probabilities.join(get_valid_targets(solution), "id")
        .groupBy(F.col("delivery_probability").alias("p"))
        .agg(
            F.expr("double(count_if(weight > 0)) AS hits"),
            F.expr("double(count_if(weight = 0)) AS misses"),
        )
        .withColumn("scope", F.lit("all ids"))
    )
    cumulative_counts = accumulate(
        outcome_counts, ["scope"], ["p"], {"misses_through": sum_of("misses")}
    )
    metrics = cumulative_counts.selectExpr(
        "try_divide(sum(hits * (misses_through - misses / 2)), sum(hits) * sum(misses)) AS roc_area",
        "sum(hits * pow(1 - p, 2) + misses * pow(p, 2)) / sum(hits + misses) AS mean_squared_error",
        "sum(hits) * sum(misses) / pow(sum(hits + misses), 2) AS constant_mean_squared_error",
    )
    return metrics.first().asDict()
