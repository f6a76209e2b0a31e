"""Gradient-boosted trees that forecast a low quantile of future delivered weight.

Boosting minimises squared error, so the label is the ratio of actual weight to the row's scale, capped
to focus the trees on the downside. A linear calibration, fitted to minimise pinball loss on the
history, then converts their output into the forecast.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.loss import SCORE_QUANTILE
from haulcast.models.records import save_record, load_record
from haulcast.models.series import count_future_steps, step_increments
from haulcast.models.tabular import horizon_rows
from haulcast.operators.boosting import (
    BinnedRows,
    Node,
    Tree,
    bin_rows,
    fit_boosted_trees,
    fitted,
    predict_ensemble,
)
from haulcast.sources import files

_BINS_PER_UNIT = 40


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the boosted trees.

    A low quantile depends on how many outcomes exceed it, not by how much. Outcomes, as multiples of a row's scale, are
    therefore clipped to ``largest_label`` for the trees and to ``largest_ratio`` for calibration. No rows are dropped.
    """

    n_trees: int = 8
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 30
    largest_label: float = 1.0
    largest_ratio: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class TreeModel:
    """A calibrated ensemble predicting ``scale * max(0, intercept + slope * trees)``. It has no trees without history."""

    trees: list[Tree] | None = None
    intercept: float = 0.0
    slope: float = 0.0

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, the weight within the horizon, to rows from :func:`horizon_rows`."""
        scored = df.withColumn(
            "prediction",
            predict_ensemble(self.trees, "inputs") if self.trees else F.lit(0.0),
        )
        calibrated_ratio = F.greatest(
            F.col("prediction") * self.slope + self.intercept, F.lit(0.0)
        )
        return scored.withColumn("predicted", calibrated_ratio * F.col("scale"))

    def per_step(self, series: DataFrame, cutoff: date) -> DataFrame:
        """Return a ``per_step`` array for each ``rm_id`` with the predicted weight in each step after ``cutoff``."""
        predictions = self.predict(
            horizon_rows(series.filter(F.col("origin") == cutoff))
        )
        return predictions.groupBy("rm_id").agg(
            step_increments("predicted", count_future_steps(series)).alias("per_step")
        )


def training_rows(series: DataFrame) -> DataFrame:
    """Return the rows with a known outcome, adding the actual-to-scale ``ratio`` and a sample ``weight``."""
    observed = horizon_rows(series).filter("is_known AND scale > 1")
    # The score is in kilograms, so high-volume materials matter more; the square root keeps any one from dominating.
    return observed.selectExpr("*", "actual / scale AS ratio", "sqrt(scale) AS weight")


def build_binned_rows(series: DataFrame, seed: int) -> BinnedRows | None:
    """Bin and store :func:`training_rows` for reuse across settings with this ``seed``. Return None if empty."""
    return bin_rows(
        training_rows(series).withColumnRenamed("ratio", "label"),
        ["origin", "rm_id"],
        "horizon",
        seed,
    )


def train(binned_rows: BinnedRows | None, settings: TreeSettings) -> TreeModel:
    """Fit and calibrate the trees on the output of :func:`build_binned_rows`."""
    if binned_rows is None:
        return TreeModel()
    trees = fit_boosted_trees(
        binned_rows,
        settings.n_trees,
        settings.depth,
        settings.learning_rate,
        settings.min_leaf_rows,
        settings.largest_label,
    )
    return TreeModel(
        trees,
        *_calibrate(
            fitted(binned_rows, trees).withColumnRenamed("label", "ratio"), settings
        ),
    )


def load_or_train(
    series: DataFrame,
    cutoff: date,
    settings: TreeSettings,
    path: str,
    history: str = "",
) -> TreeModel:
    """Load the model at ``path`` if its cutoff, settings and ``history`` checksum match; otherwise train and save one."""
    spark = series.sparkSession
    training_config = _build_training_config(
        cutoff, count_future_steps(series), settings, history
    )
    if saved := load_record(spark, f"{path}/model.json", training_config):
        return TreeModel(read_trees(spark, path), saved["intercept"], saved["slope"])
    model = train(build_binned_rows(series, settings.seed), settings)
    with files.publishing(spark, path) as staging_path:
        files.write_json(
            spark, f"{staging_path}/trees.json", {"trees": model.trees or []}
        )
        save_record(
            spark,
            f"{staging_path}/model.json",
            training_config,
            intercept=model.intercept,
            slope=model.slope,
        )
    return model


def is_trained(
    spark: SparkSession,
    cutoff: date,
    n_steps: int,
    settings: TreeSettings,
    path: str,
    history: str,
) -> bool:
    """Return whether :func:`load_or_train` would reuse a saved model."""
    return bool(
        load_record(
            spark,
            f"{path}/model.json",
            _build_training_config(cutoff, n_steps, settings, history),
        )
    )


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Load the trees of a saved model."""
    return [
        [Node(*node) for node in tree]
        for tree in files.read_json(spark, f"{model_path}/trees.json")["trees"]
    ]


def _build_training_config(
    cutoff: date, n_steps: int, settings: TreeSettings, history: str
) -> dict:
    """Build the config that identifies a saved model. It includes the node fields, so a schema change forces retraining."""
    data_config = {"cutoff": str(cutoff), "history": history, "n_steps": n_steps}
    return {**data_config, **asdict(settings), "node_fields": list(Node._fields)}


def _calibrate(scored: DataFrame, settings: TreeSettings) -> tuple[float, float]:
    """Return the intercept and slope that minimise pinball loss on a fixed-size histogram of predictions vs. actuals."""

    def bin_column(column: str, max_value: float) -> Column:
        return F.expr(
            f"rint(greatest(0, least({column}, {max_value}D)) * {_BINS_PER_UNIT}) / {_BINS_PER_UNIT}"
        )

    bins = scored.groupBy(
        bin_column("prediction", settings.largest_label),
        bin_column("ratio", settings.largest_ratio),
    )
    predictions, actuals, weights = np.array(sorted(bins.sum("weight").collect())).T

    def compute_loss(coefficients: tuple[float, float]) -> float:
        residuals = actuals - np.maximum(
            coefficients[0] + coefficients[1] * predictions, 0
        )
        return weights @ (residuals * (SCORE_QUANTILE - (residuals < 0)))

    def fit_line(threshold: float) -> tuple[float, float]:
        # For a fixed x-intercept, the optimal slope is a weighted quantile of the per-bin slopes.
        above_threshold = predictions > threshold
        margins = predictions[above_threshold] - threshold
        slopes = actuals[above_threshold] / margins
        order = np.argsort(slopes)
        cumulative_weights = np.cumsum((weights[above_threshold] * margins)[order])
        slope = float(
            slopes[order][
                np.searchsorted(
                    cumulative_weights, SCORE_QUANTILE * cumulative_weights[-1]
                )
            ]
        )
        return -threshold * slope, slope

    thresholds = np.arange(round(predictions.max() * _BINS_PER_UNIT)) / _BINS_PER_UNIT
    return min([(0.0, 0.0), *map(fit_line, thresholds.tolist())], key=compute_loss)
