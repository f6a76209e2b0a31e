"""Hyperparameter tuning for the tree model, using rolling-origin validation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals
from haulcast.functions.loss import pinball_loss
from haulcast.models import boosted_trees
from haulcast.models.boosted_trees import TreeSettings
from haulcast.models.records import save_record, load_record
from haulcast.models.series import (
    MAX_PLAUSIBLE_KG,
    SEASON_STEPS,
    STEP_DAYS,
    history_checksum,
    build_series_by_cutoff,
    nullify_implausible_weights,
)
from haulcast.operators.boosting import BinnedRows
from haulcast.session import run_in_parallel, materialised
from haulcast.sources import files

CANDIDATES = (
    TreeSettings(),
    TreeSettings(n_trees=10, depth=2, learning_rate=0.4),
    TreeSettings(n_trees=6, depth=4, learning_rate=0.3),
    TreeSettings(n_trees=4, depth=5, learning_rate=0.2),
)

_SCHEMA = "candidate_no int, origin date, rm_id bigint, settings string, actual_weight double, predicted_weight double"


@dataclass(frozen=True)
class _Fold:
    """The training data and actuals for one validation origin, shared by all candidates."""

    origin: date
    series: DataFrame
    rows_by_seed: dict[int, BinnedRows | None]
    actuals: DataFrame

    def validate(self, settings: TreeSettings) -> DataFrame:
        per_step = boosted_trees.train(
            self.rows_by_seed[settings.seed], settings
        ).per_step(self.series, self.origin)
        return self.actuals.join(per_step, "rm_id").selectExpr(
            f"DATE '{self.origin}' AS origin",
            "rm_id",
            "actual_weight",
            "aggregate(per_step, 0D, (total, weight) -> total + weight) AS predicted_weight",
        )


@dataclass(frozen=True)
class _Candidate:
    """A set of hyperparameters to evaluate, with its validation origins and output path."""

    spark: SparkSession
    number: int
    settings: TreeSettings
    origins: Sequence[date]
    history: str
    path: str

    @property
    def recipe(self) -> dict:
        return {
            "origins": [str(origin) for origin in self.origins],
            "history": self.history,
            **asdict(self.settings),
        }

    def record(self) -> dict | None:
        return load_record(self.spark, f"{self.path}/record.json", self.recipe)

    def try_out(self, folds: Sequence[_Fold]) -> None:
        fold_results = run_in_parallel(
            self.spark, lambda fold: fold.validate(self.settings), folds
        )
        metadata = {
            "candidate_no": F.lit(self.number),
            "settings": F.lit(json.dumps(asdict(self.settings))),
        }
        with files.publishing(self.spark, self.path) as staging_dir:
            reduce(DataFrame.unionByName, fold_results).withColumns(
                metadata
            ).write.parquet(f"{staging_dir}/predictions")
            predictions = self.spark.read.schema(_SCHEMA).parquet(
                f"{staging_dir}/predictions"
            )
            (score,) = predictions.agg(
                F.avg(pinball_loss("actual_weight", "predicted_weight"))
            ).first()
            save_record(
                self.spark, f"{staging_dir}/record.json", self.recipe, score=score
            )


def tune(
    receivals: DataFrame,
    purchase_orders: DataFrame,
    origins: Sequence[date],
    folder: str,
    candidates: Sequence[TreeSettings] = CANDIDATES,
    max_weight: float = MAX_PLAUSIBLE_KG,
) -> DataFrame:
    """Return predictions per candidate, origin and known material, with the best candidate flagged as ``chosen``.

    Each candidate writes its predictions, settings and score to its own folder. A rerun on the same data
    skips candidates whose results are already saved.
    """
    spark = receivals.sparkSession
    data_checksum = history_checksum(receivals, purchase_orders, max_weight)
    trials = [
        _Candidate(
            spark,
            number,
            settings,
            origins,
            data_checksum,
            f"{folder}/candidate_{number}",
        )
        for number, settings in enumerate(candidates, start=1)
    ]
    if pending := [trial for trial in trials if trial.record() is None]:
        clean_receivals, clean_orders = nullify_implausible_weights(
            receivals, purchase_orders, max_weight
        )
        raw_daily = materialised(daily_totals(receivals))
        clean_daily = (
            raw_daily
            if clean_receivals is receivals
            else materialised(daily_totals(clean_receivals))
        )
        series = build_series_by_cutoff(clean_daily, clean_orders, origins)
        seeds = {trial.settings.seed for trial in pending}
        folds = run_in_parallel(
            spark, lambda day: _build_fold(raw_daily, series[day], day, seeds), origins
        )
        run_in_parallel(spark, lambda trial: trial.try_out(folds), pending)

    best_trial = min(trials, key=lambda trial: trial.record()["score"] or 0.0)
    predictions = spark.read.schema(_SCHEMA).parquet(
        *[f"{trial.path}/predictions" for trial in trials]
    )
    return predictions.withColumn("chosen", F.col("candidate_no") == best_trial.number)


def _build_fold(
    daily: DataFrame, series: DataFrame, origin: date, seeds: set[int]
) -> _Fold:
    in_horizon = f"datediff(arrival_day, DATE '{origin}') BETWEEN 0 AND {SEASON_STEPS * STEP_DAYS - 1}"
    actuals = daily.groupBy("rm_id").agg(
        F.expr(f"min(arrival_day) < DATE '{origin}' AS is_known"),
        F.expr(
            f"greatest(sum(day_weight) FILTER (WHERE {in_horizon}), 0) AS actual_weight"
        ),
    )
    rows_by_seed = {
        seed: boosted_trees.build_binned_rows(series, seed) for seed in seeds
    }
    return _Fold(origin, series, rows_by_seed, materialised(actuals.filter("is_known")))
