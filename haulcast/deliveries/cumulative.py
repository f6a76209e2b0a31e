"""Cumulative and rolling sums of delivered weight, and the chart data derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import (
    TimeLike,
    daily_totals,
    filter_deliveries,
    with_arrival_utc,
)
from haulcast.deliveries.rankings import (
    SEASON_DAYS,
    TOP_K,
    top_k_by_weight,
    material_totals,
)
from haulcast.functions.numbers import is_finite, total
from haulcast.functions.text import series_label
from haulcast.functions.times import day_label
from haulcast.operators.ordered import Frame, accumulate, max_of, position, sum_of
from haulcast.operators.skew import (
    GroupSizes,
    estimate_group_sizes,
    estimate_rows_per_group,
)
from haulcast.operators.trailing import trailing_sums

TRAILING_DAYS = (7, 30, 150)


def with_cumulative_weight(
    receivals: DataFrame,
    tiebreak: Sequence[str] = ("row_no",),
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute the row number ``seq`` and running total ``cumsum_weight`` per material, ordered by arrival time.

    Ties accumulate row by row in ``tiebreak`` order, and null times sort last. A row with a null
    weight gets a null running total; the sum resumes after it.
    """
    receivals = receivals.filter("rm_id IS NOT NULL")
    running_totals = accumulate(
        with_arrival_utc(receivals).select(
            *tiebreak, "rm_id", "arrival_utc", "net_weight"
        ),
        ["rm_id"],
        [F.isnull("arrival_utc"), "arrival_utc", *tiebreak],
        {"seq": position(), "cumsum_weight": sum_of("net_weight")},
        group_sizes or estimate_group_sizes(receivals, ["rm_id"]),
    )
    cumsum_weight = F.expr(
        "if(net_weight IS NULL, NULL, cumsum_weight) AS cumsum_weight"
    )
    return running_totals.select(
        *tiebreak, "rm_id", "seq", "arrival_utc", "net_weight", cumsum_weight
    )


def top_cumulative_weight(
    receivals: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    k: int = TOP_K,
    tiebreak: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Return labelled running totals since ``start`` for the top ``k`` materials by weight in ``[start, end)``.

    The top ``k`` are collected to the driver first, so the second scan can skip all other materials.
    """
    totals = material_totals(receivals, start, end).select(
        "rm_id", "total_weight", "n_deliveries"
    )
    delivery_counts = {
        row.rm_id: row.n_deliveries for row in top_k_by_weight(totals, k).collect()
    }
    top_deliveries = filter_deliveries(
        receivals.filter(F.col("rm_id").isin(*delivery_counts)), start, end
    )
    group_sizes = GroupSizes(
        sum(delivery_counts.values()), max(delivery_counts.values(), default=0)
    )
    return with_cumulative_weight(top_deliveries, tiebreak, group_sizes).select(
        *tiebreak,
        "rm_id",
        series_label("rm_id").alias("series_label"),
        "seq",
        "arrival_utc",
        day_label(F.to_date("arrival_utc")).alias("date_label"),
        "net_weight",
        "cumsum_weight",
    )


def top_daily_curves(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute cumulative weight per delivery day from daily totals, for the top ``k`` materials by weight."""
    top_materials = top_k_by_weight(
        daily.groupBy("rm_id").agg(F.sum("day_weight").alias("total_weight")), k
    )
    running_total = F.sum("day_weight").over(
        Window.partitionBy("rm_id").orderBy("arrival_day")
    )
    return daily.join(F.broadcast(top_materials), "rm_id").select(
        "rm_id", "arrival_day", "weight_rank", running_total.alias("cumsum_weight")
    )


def build_chart_series(
    receivals: DataFrame, start: TimeLike, end: TimeLike, k: int = TOP_K
) -> DataFrame:
    """Return one labelled row per top material, with its curve as an array of at most one point per day."""
    point = F.struct(
        "arrival_day", day_label("arrival_day").alias("date_label"), "cumsum_weight"
    )
    return (
        top_daily_curves(daily_totals(receivals, start, end), k)
        .groupBy("rm_id", "weight_rank")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select(
            "rm_id",
            "weight_rank",
            series_label("rm_id").alias("series_label"),
            F.expr("element_at(points, -1).cumsum_weight AS total_weight"),
            "points",
        )
    )


def build_daily_grid(
    receivals: DataFrame, year: int, n_days: int = SEASON_DAYS
) -> DataFrame:
    """Build dense daily cumulative curves for the first ``n_days`` of ``year``, alongside the prior year's."""
    if not 1 <= n_days <= 365:
        raise ValueError(f"The grid must be 1 to 365 days long, not {n_days}.")
    year_start = date(year, 1, 1)
    daily_weights = (
        filter_deliveries(
            receivals, date(year - 1, 1, 1), year_start + timedelta(days=n_days)
        )
        .withColumn("day_no", F.dayofyear("arrival_day"))
        .filter(F.col("day_no") <= n_days)
        .groupBy("rm_id", "day_no")
        .agg(
            F.expr(
                f"sum(net_weight) FILTER (WHERE arrival_day >= DATE '{year_start}') AS this_year"
            ),
            F.expr(
                f"sum(net_weight) FILTER (WHERE arrival_day < DATE '{year_start}') AS prior_year"
            ),
        )
    )
    # Generate the missing days after the last shuffle to avoid shuffling the extra rows.
    grid = (
        daily_weights.groupBy("rm_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(day_no, struct(this_year, prior_year)))) AS days"
            )
        )
        .selectExpr("rm_id", "days", f"explode(sequence(1, {n_days})) AS day_no")
        .selectExpr(
            "rm_id",
            "day_no",
            f"date_add(DATE '{year_start}', day_no - 1) AS arrival_day",
            "nvl(try_element_at(days, day_no).this_year, 0) AS day_weight",
            "nvl(try_element_at(days, day_no).prior_year, 0) AS prior_weight",
        )
    )
    ytd_window = (
        Window.partitionBy("rm_id")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return grid.withColumns(
        {
            "cumulative_weight": F.sum("day_weight").over(ytd_window),
            "prior_cumulative_weight": F.sum("prior_weight").over(ytd_window),
        }
    ).drop("prior_weight")


def rolling_weight(
    receivals: DataFrame, days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """For each delivery, sum its material's weight over each trailing window, as ``weight_<days>d``."""
    deliveries = filter_deliveries(receivals).select(
        "row_no", "rm_id", "arrival_utc", "net_weight"
    )
    window_days = {f"weight_{n_days}d": n_days for n_days in days}
    group_sizes = estimate_rows_per_group(receivals, ["rm_id"])
    return trailing_sums(
        deliveries, "rm_id", "arrival_utc", "net_weight", window_days, group_sizes
    ).drop("net_weight")


def downsample_curves(receivals: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Downsample each material's cumulative curve to about ``1 / tolerance`` points, including both endpoints.

    The curve's total variation (the sum of absolute changes) is split into equal-width buckets, and the first point of
    each bucket is kept. A dropped point is within ``tolerance`` times the total variation of the previous kept point.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be above zero.")
    totals_by_time = (
        filter_deliveries(receivals)
        .groupBy("rm_id", "arrival_utc")
        .agg(
            total("net_weight").alias("weight"),
            total(F.when(is_finite("net_weight"), F.abs("net_weight"))).alias("step"),
        )
    )
    measures = {
        "cumsum_weight": sum_of("weight"),
        "travelled": sum_of("step"),
        "distance": sum_of("step", Frame.WHOLE),
        "last_arrival": max_of("arrival_utc", Frame.WHOLE),
    }
    curves = accumulate(
        totals_by_time,
        ["rm_id"],
        ["arrival_utc"],
        measures,
        estimate_group_sizes(receivals, ["rm_id"]),
    )
    bucket = F.floor(
        F.try_divide("travelled", "distance") * (math.ceil(1 / tolerance) + 1)
    )
    # Also keep the point at which a curve becomes infinite or NaN.
    non_finite_key = F.when(~is_finite("cumsum_weight"), F.isnan("cumsum_weight"))
    return (
        curves.groupBy(
            "rm_id", bucket, non_finite_key, F.expr("arrival_utc = last_arrival")
        )
        .agg(
            F.min("arrival_utc").alias("arrival_utc"),
            F.min_by("cumsum_weight", "arrival_utc").alias("cumsum_weight"),
        )
        .select("rm_id", "arrival_utc", "cumsum_weight")
    )
