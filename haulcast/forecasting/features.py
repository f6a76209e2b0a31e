"""Point-in-time features and targets for each material at historical forecast origins."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals
from haulcast.functions.numbers import is_finite_positive
from haulcast.operators.origins import Origins
from haulcast.orders.lines import get_lines_due_near_origins
from haulcast.session import get_parallelism

HORIZON_DAYS = 150
_LOOKBACK_DAYS = (30, 90, 365)


def sum_weights_by_window(
    daily: DataFrame,
    origins: Origins,
    windows: Mapping[str, range],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``days_idle`` and the total weight per window for each ``origin`` and previously delivered material.

    A window is a range of day offsets from the origin, so ``range(-30, 0)`` is the 30 days before it.
    ``extra_aggs`` are additional aggregates over the origin's daily totals, whose relative day is in ``offset``.

    Each daily total is exploded to the origins whose windows may contain it, and to those for which it is the
    latest delivery. The explode runs after the only shuffle, and sums are computed directly rather than by
    subtracting cumulative sums.
    """
    days_back = max(0, *(-window.start for window in windows.values()))
    days_ahead = max(0, *(window.stop for window in windows.values()))
    next_arrival_day = F.lead("arrival_day").over(
        Window.partitionBy("rm_id").orderBy("arrival_day")
    )
    max_origin_date = F.greatest(
        F.date_add("arrival_day", days_back),
        F.coalesce(next_arrival_day, F.lit(origins.days[-1])),
    )
    window_sums = [
        F.expr(
            f"sum(if(offset >= {window.start} AND offset < {window.stop}, day_weight, 0)) AS {name}"
        )
        for name, window in windows.items()
    ]
    return (
        daily.repartition(get_parallelism(daily.sparkSession), "rm_id")
        .withColumns(
            {
                "matters_after": F.date_sub("arrival_day", days_ahead),
                "matters_until": max_origin_date,
            }
        )
        .withColumns(
            {
                "first": origins.passed("matters_after"),
                "stop": origins.passed("matters_until"),
            }
        )
        .withColumn("origin", F.explode(origins.between("first", "stop")))
        .withColumn("offset", F.datediff("arrival_day", "origin"))
        .groupBy("origin", "rm_id")
        .agg(
            F.expr("min(-offset) FILTER (WHERE offset < 0) AS days_idle"),
            *window_sums,
            *extra_aggs,
        )
        .filter("days_idle IS NOT NULL")
    )


def build_feature_table(
    receivals: DataFrame,
    purchase_orders: DataFrame,
    origins: Origins,
    history_end: date,
) -> DataFrame:
    """Build history and order-book features per origin and material, with the next 150 days' weight as the target.

    Only ``target_weight`` uses data from the origin onwards. It is null where the horizon reaches ``history_end``,
    the first day that the receivals no longer cover.
    """
    lookbacks = {f"weight_{days}d": range(-days, 0) for days in _LOOKBACK_DAYS}
    history = sum_weights_by_window(
        daily_totals(receivals),
        origins,
        {**lookbacks, "target_weight": range(HORIZON_DAYS)},
    )
    open_order_totals = (
        get_lines_due_near_origins(purchase_orders, origins, 0, HORIZON_DAYS)
        .filter(is_finite_positive("quantity"))
        .filter("status = 'open'")
        .groupBy("origin", "rm_id")
        .agg(F.sum("quantity").alias("ordered_weight"))
    )
    last_complete_origin = history_end - timedelta(days=HORIZON_DAYS)
    return history.join(open_order_totals, ["origin", "rm_id"], "left").selectExpr(
        "origin",
        "rm_id",
        *lookbacks,
        "days_idle",
        "nvl(ordered_weight, 0) AS ordered_weight",
        f"if(origin <= DATE '{last_complete_origin}', target_weight, NULL) AS target_weight",
    )
