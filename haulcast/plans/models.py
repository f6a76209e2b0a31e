"""Jobs that train models on historical data.

Under ``output_dir``, models are written to ``models/``, submissions to ``submissions/``, and settings and scores
to ``experiments/`` and the score log. The solution is optional, and is read only to score a finished forecast.
The forecast models treat any single weight or quantity of ``max_weight`` kilograms or more as a data error and ignore it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals
from haulcast.errors import ValidationError
from haulcast.evaluation import score_log, scoring
from haulcast.models import (
    boosted_trees,
    linear_quantile,
    occurrence,
    order_delay,
    seasonality,
    sequence,
    tree_explanation,
    tuning,
)
from haulcast.models.boosted_trees import TreeModel, TreeSettings
from haulcast.models.sequence import SequenceSettings
from haulcast.models.series import (
    MAX_PLAUSIBLE_KG,
    history_checksum,
    material_series,
    compute_amounts_per_id,
    steps_to_cover,
    nullify_implausible_weights,
)
from haulcast.operators.origins import Origins
from haulcast.orders.lines import LINE_KEY
from haulcast.plans.calendar import (
    FIRST_ORIGIN,
    HISTORY_END,
    LAST_COMPLETE_ORIGIN,
    VALIDATION_ORIGINS,
)
from haulcast.session import materialised
from haulcast.sources import files
from haulcast.sources.dataset import Dataset, Source, open_dataset, read_tables
from haulcast.sources.sinks import (
    validate_file_name,
    resolve_output_folder,
    write_submission,
    write_table,
)


def boosted_tree_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "boosted_trees",
    settings: TreeSettings = TreeSettings(),
    max_weight: float = MAX_PLAUSIBLE_KG,
) -> DataFrame:
    """Train gradient-boosted trees on the delivery history and order book, then write and score a submission.

    A rerun with the same ``output_dir``, ``name``, data and settings reuses the saved model.
    """
    folder = resolve_output_folder(spark, output_dir)
    known = _PointInTimeData(spark, data, max_weight)
    model, series = _prepare_tree_model(
        spark, known, settings, _model_path(folder, name)
    )
    forecast = compute_amounts_per_id(
        known.mapping, model.per_step(series, known.cutoff), known.cutoff
    )
    return _publish_submission(
        forecast,
        known.mapping,
        data,
        folder,
        name,
        {"cutoff": known.cutoff, **asdict(settings)},
    )


def explain_tree_forecast(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "boosted_trees",
    settings: TreeSettings = TreeSettings(),
    max_weight: float = MAX_PLAUSIBLE_KG,
) -> DataFrame:
    """Decompose each tree forecast into additive feature contributions, and rank the features by contribution.

    Uses the model saved by :func:`boosted_tree_submission`, training it first if it does not exist.
    """
    path = _model_path(resolve_output_folder(spark, output_dir), name)
    known = _PointInTimeData(spark, data, max_weight)
    model, series = _prepare_tree_model(spark, known, settings, path)
    return tree_explanation.explain(model, path, series, known.mapping, known.cutoff)


def tune_boosted_trees(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    origins: Sequence[date] = VALIDATION_ORIGINS,
    max_weight: float = MAX_PLAUSIBLE_KG,
) -> DataFrame:
    """Select among four tree hyperparameter sets by out-of-time validation; a rerun skips completed candidates."""
    tables = read_tables(spark, data, "receivals", "purchase_orders")
    folder = f"{resolve_output_folder(spark, output_dir)}/experiments/tree_tuning"
    return tuning.tune(*tables, origins, folder, max_weight=max_weight)


def sequence_model_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "recurrent_network",
    settings: SequenceSettings = SequenceSettings(),
    max_weight: float = MAX_PLAUSIBLE_KG,
) -> DataFrame:
    """Train an LSTM on the per-material series of delivered and ordered weight, then write and score a submission.

    A rerun with the same ``output_dir``, ``name`` and data resumes after the last saved epoch.
    """
    folder = resolve_output_folder(spark, output_dir)
    known = _PointInTimeData(spark, data, max_weight)
    cutoff = known.cutoff
    path = _model_path(folder, name)
    series = known.series(
        only_cutoff=sequence.is_trained(
            spark, cutoff, known.n_steps, settings, path, known.history
        )
    )
    weights = sequence.train(series, cutoff, settings, path, known.history)
    forecast = compute_amounts_per_id(
        known.mapping, sequence.per_step(series, cutoff, settings, weights), cutoff
    )
    return _publish_submission(
        forecast,
        known.mapping,
        data,
        folder,
        name,
        {"cutoff": known.cutoff, **asdict(settings)},
    )


def delivery_occurrence_model(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "delivery_occurrence",
    max_weight: float = MAX_PLAUSIBLE_KG,
) -> DataFrame:
    """Model the probability that a material has any delivery in a forecast period, and log the evaluation metrics."""
    folder = resolve_output_folder(spark, output_dir)
    known = _PointInTimeData(spark, data, max_weight)
    cutoff = known.cutoff
    path = _model_path(folder, name)
    probabilities = materialised(
        occurrence.predict_delivery_probabilities(
            known.series(), known.mapping, cutoff, path
        )
    )
    metrics = occurrence.evaluate_probabilities(
        probabilities, open_dataset(spark, data).optional("solution")
    )
    _log_experiment(
        spark,
        folder,
        name,
        {"settings": {"cutoff": cutoff, **occurrence.FOREST_SETTINGS}, **metrics},
    )
    return probabilities


def order_delay_model(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    cutoff: date = VALIDATION_ORIGINS[0],
) -> DataFrame:
    """Fit first-delivery delays on data before ``cutoff``, and predict them for the lines due on or after it."""
    delays = materialised(
        order_delay.compute_first_arrival_delays(
            *read_tables(spark, data, "purchase_orders", "receivals")
        )
    )
    path = _model_path(resolve_output_folder(spark, output_dir), "order_delay")
    model = write_table(order_delay.fit_delays(delays, cutoff), path)
    predictions = order_delay.predict_delays(
        delays.filter(F.col("delivery_date") >= cutoff), model
    )
    return predictions.select(*LINE_KEY, "actual_delay", "predicted_delay")


def linear_quantile_fit(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    first: date = FIRST_ORIGIN,
    last: date = LAST_COMPLETE_ORIGIN,
) -> DataFrame:
    """Fit and save a linear low-quantile regression of the next 150 days' weight on recent and prior-year deliveries."""
    model = linear_quantile.fit_linear_model(
        *read_tables(spark, data, "receivals"), Origins.monthly(first, last)
    )
    return write_table(
        model, _model_path(resolve_output_folder(spark, output_dir), "linear_quantile")
    )


def fit_seasonal_factors(spark: SparkSession, data: Source) -> DataFrame:
    """Decompose monthly deliveries into a level per material and calendar-month factors shared by all materials."""
    return seasonality.compute_seasonal_factors(*read_tables(spark, data, "receivals"))


def cluster_material_seasons(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    k: int = seasonality.N_CLUSTERS,
) -> DataFrame:
    """Cluster materials by seasonality so that sparse ones can share a seasonal profile, and save the centroids."""
    assignments, centroids = seasonality.cluster_seasons(
        *read_tables(spark, data, "receivals"), k
    )
    write_table(
        centroids,
        _model_path(resolve_output_folder(spark, output_dir), "season_centres"),
    )
    return assignments


class _PointInTimeData:
    """The prediction mapping, its cutoff (the earliest forecast start date), and the model inputs as of that cutoff."""

    def __init__(self, spark: SparkSession, data: Source, max_weight: float):
        self.mapping, *self._tables = read_tables(
            spark, data, "prediction_mapping", "receivals", "purchase_orders"
        )
        first_day, last_day = self.mapping.agg(
            F.min("forecast_start_date"), F.max("forecast_end_date")
        ).first()
        self.cutoff = first_day or HISTORY_END
        self._max_weight = max_weight
        self.n_steps = steps_to_cover(self.cutoff, last_day, self._tables[1])

    @cached_property
    def history(self) -> str:
        return history_checksum(*self._tables, self._max_weight)

    def series(self, only_cutoff: bool = False) -> DataFrame:
        receivals, orders = nullify_implausible_weights(*self._tables, self._max_weight)
        daily = daily_totals(receivals)
        return material_series(
            daily,
            orders,
            self.cutoff,
            self.mapping,
            self.n_steps,
            only_cutoff=only_cutoff,
        )


def _prepare_tree_model(
    spark: SparkSession, known: _PointInTimeData, settings: TreeSettings, path: str
) -> tuple[TreeModel, DataFrame]:
    """Load or train the model and return it with its series, which includes earlier origins only when training."""
    is_trained = boosted_trees.is_trained(
        spark, known.cutoff, known.n_steps, settings, path, known.history
    )
    series = known.series(only_cutoff=is_trained)
    return (
        boosted_trees.load_or_train(
            series, known.cutoff, settings, path, known.history
        ),
        series,
    )


def _model_path(folder: str, name: str) -> str:
    return f"{folder}/models/{validate_file_name(name)}"


def _publish_submission(
    forecast: DataFrame,
    mapping: DataFrame,
    data: Source,
    folder: str,
    name: str,
    settings: dict,
) -> DataFrame:
    """Validate a forecast, write it as a submission, and log its settings with its score or the reason it is unscored."""
    spark = forecast.sparkSession
    forecast = materialised(forecast)
    scoring.validate(forecast, mapping)
    write_submission(forecast, f"{folder}/submissions", name)
    result = _score_forecast(forecast, open_dataset(spark, data))
    _log_experiment(spark, folder, name, {"settings": settings, **result})
    note = json.dumps(settings, default=str)
    score_log.record_score(
        score_log.open_log(spark, folder),
        spark,
        name,
        note,
        result["status"],
        result["score"],
    )
    return forecast


def _score_forecast(forecast: DataFrame, dataset: Dataset) -> dict:
    if not dataset.find("solution"):
        return {
            "status": "unscored",
            "score": None,
            "reason": "There is no solution to score against.",
        }
    try:
        return {
            "status": "ok",
            "score": scoring.score(dataset.table("solution"), forecast, "id"),
        }
    except ValidationError as error:
        return {"status": error.code, "score": None, "reason": str(error)}


def _log_experiment(spark: SparkSession, folder: str, name: str, record: dict) -> None:
    files.write_json(spark, f"{folder}/experiments/{name}.json", record)
