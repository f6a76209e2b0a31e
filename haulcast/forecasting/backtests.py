"""Backtests that score forecasts against historical deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals
from haulcast.evaluation.alignment import get_valid_targets
from haulcast.forecasting.baselines import prior_year_forecast
from haulcast.forecasting.features import sum_weights_by_window
from haulcast.forecasting.periods import (
    daily_totals_within,
    with_period_sums,
    shift_back_years,
)
from haulcast.functions.loss import pinball_loss
from haulcast.operators.origins import Origins

YEARS_BACK = (1, 2, 3)
HORIZONS = (30, 90, 150)
_RECENT_DAYS = 90


def past_solutions(
    mapping: DataFrame, receivals: DataFrame, years_back: Sequence[int] = YEARS_BACK
) -> DataFrame:
    """Compute the actual weights for the mapping's periods, shifted back by each offset in ``years_back``."""
    mapping_by_year = mapping.withColumn(
        "years_back", F.explode(F.lit(list(years_back)))
    )
    periods = shift_back_years(mapping_by_year, F.col("years_back"))
    daily = daily_totals_within(periods, receivals)
    return with_period_sums(
        periods, daily, "arrival_day", ["n_deliveries", "day_weight"]
    ).selectExpr(
        "id",
        "years_back",
        "forecast_start_date AS period_start",
        "forecast_end_date AS period_end",
        "n_deliveries",
        "greatest(day_weight, 0) AS weight",
    )


def baseline_scores(
    mapping: DataFrame, receivals: DataFrame, solution: DataFrame
) -> DataFrame:
    """Score the all-zero and prior-year baselines, which any model should beat."""
    predictions = {"zero": F.lit(0.0), "prior_year": F.col("predicted_weight")}
    return (
        prior_year_forecast(mapping, receivals)
        .join(get_valid_targets(solution), "id")
        .agg(
            F.count("*").alias("n_ids"),
            *[
                F.avg(pinball_loss("weight", predicted)).alias(name)
                for name, predicted in predictions.items()
            ],
        )
        .unpivot("n_ids", list(predictions), "forecast_name", "score")
        .select("forecast_name", "n_ids", "score")
    )


def rolling_origin_scores(
    receivals: DataFrame, origins: Origins, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Score three baseline methods for every origin and horizon in a single pass over the history."""
    windows = {"recent": range(-_RECENT_DAYS, 0)}
    score_structs = []
    for days in horizons:
        windows |= {
            f"actual_{days}": range(days),
            f"prior_{days}": range(-365, days - 365),
        }
        predictions = {
            "zero": "0",
            "prior_year": f"prior_{days}",
            "recent_rate": f"{days} / {_RECENT_DAYS} * recent",
        }
        for method, predicted in predictions.items():
            loss = pinball_loss(
                F.expr(f"greatest(actual_{days}, 0)"),
                F.expr(f"greatest({predicted}, 0)"),
            )
            labels = (
                F.expr(f"{days} AS horizon_days"),
                F.expr(f"'{method}' AS method"),
            )
            score_structs.append(
                F.struct(
                    *labels,
                    F.expr("count(*) AS n_materials"),
                    F.avg(loss).alias("score"),
                )
            )
    return (
        sum_weights_by_window(daily_totals(receivals), origins, windows)
        .groupBy("origin")
        .agg(F.array(*score_structs).alias("results"))
        .select("origin", F.inline("results"))
    )
