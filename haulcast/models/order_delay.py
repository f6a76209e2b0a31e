"""Predict the delay in days between an order line's due date and its first delivery.

Delay depends on the supplier, so the model uses each supplier's median delay, shrunk towards the
overall median for suppliers with few lines. Medians are used because they minimise absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import filter_by_period
from haulcast.operators.joins import join_dimension
from haulcast.orders.lines import LINE_KEY, get_current_lines

# Weight of the overall median, as a pseudo-count of order lines.
_PRIOR_LINES = 1


def compute_first_arrival_delays(
    purchase_orders: DataFrame, receivals: DataFrame
) -> DataFrame:
    """Return the order lines that have a due date and an arrival, with ``first_arrival`` and ``actual_delay``."""
    first_arrivals = (
        filter_by_period(receivals)
        .groupBy(*LINE_KEY)
        .agg(F.expr("date(min(arrival_utc)) AS first_arrival"))
    )
    return (
        get_current_lines(purchase_orders, "supplier_id", "delivery_date")
        .filter("delivery_date IS NOT NULL")
        .join(first_arrivals, LINE_KEY)
        .withColumn("actual_delay", F.datediff("first_arrival", "delivery_date"))
    )


def fit_delays(delays: DataFrame, cutoff: date) -> DataFrame:
    """Estimate ``expected_delay`` per supplier from the lines that were due and had arrived before ``cutoff``.

    The row with a null supplier holds the overall median, which is the fallback for unseen suppliers.
    """
    histogram = (
        delays.filter(F.greatest("delivery_date", "first_arrival") < cutoff)
        .selectExpr(
            "explode(array_distinct(array(supplier_id, NULL))) AS supplier_id",
            "actual_delay",
        )
        .groupBy("supplier_id", "actual_delay")
        .agg(F.count("*").alias("n"))
    )
    medians = histogram.groupBy("supplier_id").agg(
        F.expr("sum(n) AS n_lines"),
        F.expr("percentile(actual_delay, 0.5, n) AS median_delay"),
    )
    smoothed_delay = (
        F.expr("n_lines * median_delay")
        + _get_overall_value(medians, "median_delay") * _PRIOR_LINES
    ) / (F.col("n_lines") + _PRIOR_LINES)
    return medians.withColumn("expected_delay", smoothed_delay)


def predict_delays(order_lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_delay`` to order lines, using only the supplier as a feature."""
    predicted_delay = F.coalesce(
        "expected_delay", _get_overall_value(model, "expected_delay"), F.lit(0.0)
    )
    return join_dimension(
        order_lines, model.select("supplier_id", "expected_delay"), ["supplier_id"]
    ).select(*order_lines.columns, predicted_delay.alias("predicted_delay"))


def _get_overall_value(supplier_stats: DataFrame, column: str) -> Column:
    return supplier_stats.filter("supplier_id IS NULL").select(column).scalar()
