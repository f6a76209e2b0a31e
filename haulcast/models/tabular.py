"""Flatten material series into feature rows for tree models, one per origin, material and horizon."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.models.series import PAST_STEPS, STEP_DAYS, count_future_steps

# Weights are normalised by the row's scale so that the model generalises across high- and low-volume materials.
FEATURES = {
    "horizon_days": f"horizon * {STEP_DAYS}",
    "origin_month": "month(origin)",
    "log_scale": "log1p(scale)",
    "days_idle": "days_idle",
    "delivery_days_last_year": "n_days_year",
    "delivery_days_last_quarter": "n_days_quarter",
    "delivery_days_expected": f"n_days_year * horizon / {PAST_STEPS}",
    "rate_last_month": "last_month * horizon / scale",
    "rate_last_quarter": "last_quarter * horizon / 3 / scale",
    "rate_last_year": f"last_year * horizon / {PAST_STEPS} / scale",
    "same_period_last_year": "year_before / scale",
    "open_orders": "open_due / scale",
    "open_orders_due_early": f"(open_due - open[{PAST_STEPS - 1} + horizon]) / scale",
    "open_orders_in_loads": "open_due * (n_days_year + 1) / (last_year + 1)",
    "overdue_orders": f"open[{PAST_STEPS - 1}] / scale",
    "fill_rate_last_year": "(last_year + 1) / (due_last_year + 1)",
}


def horizon_rows(series: DataFrame) -> DataFrame:
    """Explode each series into one row per ``horizon`` (in steps), with an ``inputs`` array and a ``features`` vector.

    ``scale`` is a rough estimate of the weight: the mean of last year's rate and the open orders.
    ``actual`` is the weight delivered within the horizon. It is only valid if ``is_known``, meaning that the
    horizon ends by the cutoff.
    """
    n_steps = count_future_steps(series)

    def sum_over_steps(column: str, steps: range) -> str:
        return " + ".join(f"{column}[{step}]" for step in steps)

    def sum_within_horizon(column: str, offset: int, cycle: int = n_steps) -> str:
        return " + ".join(
            f"if(horizon > {step}, {column}[{offset + step % cycle}], 0)"
            for step in range(n_steps)
        )

    with_totals = series.selectExpr(
        "*",
        f"delivered[{PAST_STEPS - 1}] AS last_month",
        f"{sum_over_steps('delivered', range(PAST_STEPS - 3, PAST_STEPS))} AS last_quarter",
        f"{sum_over_steps('delivered', range(PAST_STEPS))} AS last_year",
        f"{sum_over_steps('due', range(PAST_STEPS))} AS due_last_year",
    )
    by_horizon = with_totals.withColumn(
        "horizon", F.expr(f"explode(sequence(1, {n_steps}))")
    ).selectExpr(
        "*",
        f"{sum_within_horizon('delivered', 0, PAST_STEPS)} AS year_before",
        f"{sum_within_horizon('open', PAST_STEPS)} AS open_due",
        f"{sum_within_horizon('outcome', 0)} AS actual",
    )
    feature_exprs = ", ".join(
        f"double({expression})" for expression in FEATURES.values()
    )
    return (
        by_horizon.withColumn(
            "scale", F.expr(f"1 + (last_year * horizon / {PAST_STEPS} + open_due) / 2")
        )
        .withColumns(
            {
                "is_known": F.expr("horizon <= n_known"),
                "inputs": F.expr(f"array({feature_exprs})"),
            }
        )
        .select("origin", "rm_id", "horizon", "scale", "is_known", "actual", "inputs")
        .withColumn("features", array_to_vector("inputs"))
    )
