"""Model selection: forecast each id with the baseline method that has the best backtest score for its material."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from haulcast.forecasting.baselines import HISTORY_DAYS, get_lookback_totals
from haulcast.forecasting.periods import PERIOD_DAYS, PERIOD_KEY, START_KEY
from haulcast.functions.loss import SCORE_QUANTILE
from haulcast.operators.joins import join_dimension

METHODS = ("zero", "prior_year", "recent_rate")

_RECENT_DAYS, _DAYS_BETWEEN_ORIGINS = 90, 7
# Scores within this tolerance of the minimum count as ties, which are broken by the order of METHODS.
_TIE_TOLERANCE = 0.000001
_SELECTION_TYPE = pa.struct(
    {"n_origins": pa.int32()}
    | {f"score_{method}": pa.float64() for method in METHODS}
    | {"method": pa.string(), "predicted_weight": pa.float64()}
)


def best_method_forecast(mapping: DataFrame, receivals: DataFrame) -> DataFrame:
    """Return each method's backtest score, the best method and its prediction for every id.

    Backtests use weekly origins and periods of the same length as the forecast. Each material's history is
    a single array, bounded by the number of calendar days, which avoids exploding to one row per origin.
    Falls back to ``zero`` if no backtest period starts after the material's first delivery.
    """

    @F.arrow_udf(from_arrow_type(_SELECTION_TYPE))
    def select_method_udf(
        days_before: pa.Array, weights: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        histories = (
            column.fill_null([]).to_numpy(zero_copy_only=False)
            for column in (days_before, weights)
        )
        with np.errstate(invalid="ignore", over="ignore"):
            return pa.array(
                map(_backtest, *histories, lengths.to_pylist()), _SELECTION_TYPE
            )

    histories = (
        get_lookback_totals(mapping, receivals)
        .groupBy(*START_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(days_before, day_weight))) AS history"
            )
        )
    )
    selection = select_method_udf(
        "history.days_before", "history.day_weight", F.expr(PERIOD_DAYS)
    )
    periods = join_dimension(
        mapping.select(*PERIOD_KEY).distinct(), histories, START_KEY
    )
    return join_dimension(
        mapping, periods.select(*PERIOD_KEY, selection.alias("choice")), PERIOD_KEY
    ).select("id", "choice.*")


def _backtest(days_before: np.ndarray, weights: np.ndarray, length: int) -> tuple:
    """Backtest each method and select the best. Days and origins count back from the forecast start (origin 0)."""
    backtest_origins = np.arange(
        length,
        days_before.max(initial=0) if length > 0 else length,
        _DAYS_BETWEEN_ORIGINS,
    )
    if not len(backtest_origins):
        return 0, *[None] * len(METHODS), METHODS[0], 0.0

    def sum_window_weights(window_starts: np.ndarray, n_days: int) -> np.ndarray:
        bounds = np.searchsorted(
            days_before, np.c_[window_starts - n_days, window_starts], side="right"
        )
        sums = np.add.reduceat(np.r_[weights, 0.0], bounds.ravel())[::2]
        return np.maximum(np.where(bounds[:, 0] < bounds[:, 1], sums, 0.0), 0.0)

    origins = np.r_[0, backtest_origins]
    prior_year = sum_window_weights(origins + HISTORY_DAYS, min(length, HISTORY_DAYS))
    recent_rate = sum_window_weights(origins + _RECENT_DAYS, _RECENT_DAYS) * (
        length / _RECENT_DAYS
    )
    predictions = np.array([np.zeros(len(origins)), prior_year, recent_rate])
    residuals = sum_window_weights(backtest_origins, length) - predictions[:, 1:]
    scores = np.maximum(
        SCORE_QUANTILE * residuals, (SCORE_QUANTILE - 1) * residuals
    ).mean(axis=1)
    best_index = np.argmax(scores <= np.fmin.reduce(scores) + _TIE_TOLERANCE)
    return (
        len(backtest_origins),
        *scores,
        METHODS[best_index],
        predictions[best_index, 0],
    )
