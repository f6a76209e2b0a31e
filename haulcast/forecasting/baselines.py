"""Rule-based forecasts. Each returns one row per mapping id and uses only data from before its period."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import filter_by_period
from haulcast.forecasting.periods import (
    PERIOD_DAYS,
    START_KEY,
    daily_totals_within,
    with_period_sums,
    shift_back_years,
)
from haulcast.functions.loss import SCORE_QUANTILE, check_quantile
from haulcast.functions.numbers import is_finite_positive
from haulcast.functions.times import utc_literal
from haulcast.operators.joins import join_dimension
from haulcast.orders.fulfilment import compute_supplier_delay_percentiles
from haulcast.orders.lines import (
    LINE_KEY,
    get_current_lines,
    get_latest_version_per_step,
    with_next_step,
)
from haulcast.session import materialised

HISTORY_DAYS = 365
SMOOTHING = 0.1


def constant_forecast(
    mapping: DataFrame, value: float = 0.0, id_column: str = "id"
) -> DataFrame:
    """Predict the same value for every id."""
    if not 0 <= value < math.inf:
        raise ValueError(f"A prediction must be finite and not negative, not {value}.")
    return mapping.select(
        F.col(id_column).alias("id"), F.lit(float(value)).alias("predicted_weight")
    )


def prior_year_forecast(mapping: DataFrame, receivals: DataFrame) -> DataFrame:
    """Use the material's delivered weight in the same period of the previous year as the prediction."""
    prior_periods = shift_back_years(mapping, F.lit(1))
    delivered = with_period_sums(
        prior_periods,
        daily_totals_within(prior_periods, receivals),
        "arrival_day",
        ["day_weight"],
    )
    return delivered.selectExpr("id", "greatest(day_weight, 0) AS predicted_weight")


def historical_quantile_forecast(
    mapping: DataFrame, receivals: DataFrame, q: float = SCORE_QUANTILE
) -> DataFrame:
    """Predict the ``q``-quantile of the material's past-year rolling sums, using the period length as the window."""
    check_quantile(q)
    exact_q = Fraction(str(q))

    @F.arrow_udf("double")
    def rolling_sum_quantile_udf(history: pa.Array, window_days: pa.Array) -> pa.Array:
        return pa.array(_rolling_sum_quantile(history, window_days.to_numpy(), exact_q))

    histories = (
        get_lookback_totals(mapping, receivals, HISTORY_DAYS)
        .groupBy(*START_KEY)
        .agg(F.expr("collect_list(struct(days_before, day_weight)) AS history"))
    )
    return join_dimension(mapping, histories, START_KEY).select(
        "id",
        F.expr(
            f"if({PERIOD_DAYS} BETWEEN 1 AND {HISTORY_DAYS}, {HISTORY_DAYS + 1} - {PERIOD_DAYS}, 0) AS n_periods"
        ),
        rolling_sum_quantile_udf("history", F.expr(PERIOD_DAYS)).alias(
            "predicted_weight"
        ),
    )


def intermittent_demand_forecast(
    mapping: DataFrame, receivals: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Forecast with Croston's method: smoothed delivery-day weight divided by the smoothed delivery interval."""

    def exp_smoothing_sql(values: str) -> str:
        return f"aggregate({values}, double(NULL), (level, x) -> nvl({1 - smoothing}D * level + {smoothing}D * x, x))"

    intervals = "transform(slice(days, 2, size(days)), (day, i) -> days[i].days_before - day.days_before)"
    levels = (
        get_lookback_totals(mapping, receivals)
        .filter("day_weight > 0 AND NOT isnan(day_weight)")
        .groupBy(*START_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(days_before, day_weight)), false) AS days"
            )
        )
        .selectExpr(
            *START_KEY,
            f"{exp_smoothing_sql('days.day_weight')} AS smoothed_size",
            f"{exp_smoothing_sql(intervals)} AS smoothed_interval",
        )
    )
    return join_dimension(mapping, levels, START_KEY).selectExpr(
        "id",
        "smoothed_size",
        "smoothed_interval",
        f"if({PERIOD_DAYS} > 0, nvl(smoothed_size / smoothed_interval * {PERIOD_DAYS}, 0), 0) AS predicted_weight",
    )


def order_book_forecast(
    mapping: DataFrame, purchase_orders: DataFrame, receivals: DataFrame
) -> DataFrame:
    """Predict the open order quantity due in the period, multiplied by the past year's fill rate."""
    # An order line's latest version on a given day is valid for forecast start dates in (step, next_step].
    order_book = materialised(
        join_dimension(
            with_next_step(
                get_latest_version_per_step(purchase_orders, F.to_date("modified_at"))
            ),
            mapping.select(*START_KEY).distinct(),
            ["rm_id"],
            "inner",
        )
        .filter(is_finite_positive("quantity"))
        .filter(
            "step < forecast_start_date AND nvl(next_step >= forecast_start_date, true)"
        )
        .filter(f"datediff(forecast_start_date, delivery_date) <= {HISTORY_DAYS}")
        .groupBy(*START_KEY, "delivery_date")
        .agg(
            F.expr("sum(quantity) AS due_weight"),
            F.expr("sum(if(status = 'open', quantity, 0)) AS open_weight"),
        )
    )
    delivered = get_lookback_totals(mapping, receivals, HISTORY_DAYS)
    fill_rates = (
        order_book.filter("delivery_date < forecast_start_date")
        .unionByName(delivered, allowMissingColumns=True)
        .groupBy(*START_KEY)
        .agg(F.expr("nvl(sum(day_weight), 0) / sum(due_weight) AS delivered_share"))
    )
    return (
        join_dimension(
            with_period_sums(mapping, order_book, "delivery_date", ["open_weight"]),
            fill_rates,
            START_KEY,
        )
        .selectExpr(
            "id",
            "open_weight",
            "greatest(0, least(1, nvl(delivered_share, 1))) AS fill_rate",
        )
        .withColumn("predicted_weight", F.expr("open_weight * fill_rate"))
    )


def delay_aware_forecast(
    mapping: DataFrame, purchase_orders: DataFrame, receivals: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast from the outstanding quantities of open orders as of ``cutoff``, adjusted for supplier delays.

    The expected delivery date is the due date plus the 80th percentile of the supplier's past delays, which
    matches the asymmetry of the loss. Suppliers with no history are assumed to be on time. An order expected
    before a period starts is excluded from it: it is overdue even after the adjustment, and may never arrive.
    """
    known_orders = purchase_orders.filter(F.col("modified_at") < utc_literal(cutoff))
    past_receivals = filter_by_period(receivals, end=cutoff)
    outstanding_lines = (
        get_current_lines(
            known_orders, "rm_id", "supplier_id", "quantity", "delivery_date", "status"
        )
        .filter(is_finite_positive("quantity"))
        .filter("status = 'open'")
        .join(
            past_receivals.groupBy(*LINE_KEY).agg(
                F.sum("net_weight").alias("received")
            ),
            LINE_KEY,
            "left",
        )
        .withColumn("owed", F.expr("greatest(0, least(quantity, quantity - received))"))
    )
    expected_deliveries = (
        join_dimension(
            outstanding_lines,
            compute_supplier_delay_percentiles(known_orders, past_receivals),
            ["supplier_id"],
        )
        .groupBy(
            "rm_id",
            F.expr("date_add(delivery_date, nvl(delay_p80, 0)) AS expected_day"),
        )
        .agg(F.sum("owed").alias("predicted_weight"))
    )
    return with_period_sums(
        mapping, expected_deliveries, "expected_day", ["predicted_weight"]
    ).select("id", "predicted_weight")


def get_lookback_totals(
    mapping: DataFrame, receivals: DataFrame, n_days: int = (date.max - date.min).days
) -> DataFrame:
    """Return daily totals per material for the ``n_days`` before each forecast start, with the lag as ``days_before``."""
    lookback_periods = mapping.selectExpr(
        f"date_sub(forecast_start_date, {n_days}) AS forecast_start_date",
        "date_sub(forecast_start_date, 1) AS forecast_end_date",
    )
    return (
        daily_totals_within(lookback_periods, receivals)
        .join(mapping.select(*START_KEY).distinct(), "rm_id")
        .selectExpr(
            *START_KEY,
            "datediff(forecast_start_date, arrival_day) AS days_before",
            "day_weight",
        )
        .filter(f"days_before BETWEEN 1 AND {n_days}")
    )


def _rolling_sum_quantile(
    history: pa.ListArray, window_days: np.ndarray, q: Fraction
) -> np.ndarray:
    """Return the ``q``-quantile of the rolling sums over ``window_days`` for each sparse year of daily weights."""
    days_before, day_weight = (
        field.to_numpy() for field in history.flatten().flatten()
    )
    dense_history = np.zeros((len(history), HISTORY_DAYS))
    dense_history[history.value_parent_indices().to_numpy(), days_before - 1] = (
        day_weight
    )
    quantiles = np.zeros(len(history))
    for length in np.unique(
        window_days[(window_days >= 1) & (window_days <= HISTORY_DAYS)]
    ):
        mask = window_days == length
        with np.errstate(invalid="ignore"):
            rolling_sums = sliding_window_view(dense_history[mask], length, axis=1).sum(
                axis=2
            )
        rank = max(math.ceil(q * rolling_sums.shape[1]), 1)
        quantiles[mask] = np.partition(rolling_sums, rank - 1, axis=1)[:, rank - 1]
    return np.maximum(quantiles, 0.0)
