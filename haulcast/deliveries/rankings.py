"""Material rankings by delivered weight: for a period, per year, per month and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import (
    TimeLike,
    filter_deliveries,
    filter_inbound_deliveries,
)
from haulcast.functions.numbers import nan_to_null, total
from haulcast.operators.ordered import Frame, accumulate, position, sum_of
from haulcast.operators.ranking import weight_desc_sort_keys, top_k_per_group

TOP_K = 5
SEASON_DAYS = 150

# The top-k rows are broadcast or collected, which is safe only for small k.
_MAX_TOP_K = 10_000


def material_totals(
    receivals: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Compute each material's delivery counts, total weight, and first and last arrival in ``[start, end)``."""
    return (
        filter_deliveries(receivals, start, end)
        .groupBy("rm_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count("net_weight").alias("n_weighed"),
            total("net_weight").alias("total_weight"),
            F.min("arrival_utc").alias("first_arrival"),
            F.max("arrival_utc").alias("last_arrival"),
        )
    )


def top_k_by_weight(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows by ``total_weight``, with their rank in ``weight_rank``."""
    if not 0 <= k <= _MAX_TOP_K:
        raise ValueError(
            f"The number of top materials must lie between 0 and {_MAX_TOP_K}, not {k}."
        )
    sort_keys = weight_desc_sort_keys("total_weight")
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct("*").alias("material")))
    )
    return (
        totals.orderBy(*sort_keys)
        .limit(k)
        .select(F.posexplode(sorted_rows))
        .selectExpr("col.material.*", "pos + 1 AS weight_rank")
    )


def top_material_deliveries(
    receivals: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Return the deliveries in ``[start, end)`` of that period's top ``k`` materials by weight, with their rank."""
    top_k = top_k_by_weight(
        material_totals(receivals, start, end).select("rm_id", "total_weight"), k
    )
    return filter_deliveries(receivals, start, end).join(
        F.broadcast(top_k.select("rm_id", "weight_rank")), "rm_id"
    )


def yearly_top_materials(
    receivals: DataFrame, k: int = TOP_K, n_days: int = SEASON_DAYS
) -> DataFrame:
    """Return the top ``k`` materials by weight in each year's first ``n_days``, with prior-year weight and rank."""
    totals = (
        filter_deliveries(receivals)
        .filter(F.dayofyear("arrival_day") <= n_days)
        .groupBy(F.year("arrival_day").alias("arrival_year"), "rm_id")
        .agg(total("net_weight").alias("total_weight"))
    )
    measures = {"place": position(), "year_weight": sum_of("total_weight", Frame.WHOLE)}
    ranked = accumulate(
        totals, ["arrival_year"], weight_desc_sort_keys("total_weight"), measures
    )
    prior_year = ranked.selectExpr(
        "arrival_year + 1 AS arrival_year",
        "rm_id",
        "total_weight AS prior_weight",
        "place AS prior_rank",
    )
    return (
        ranked.filter(F.col("place") <= k)
        .join(prior_year, ["arrival_year", "rm_id"], "left")
        .selectExpr(
            "arrival_year",
            "rm_id",
            "int(place) AS weight_rank",
            "total_weight",
            "try_divide(total_weight, year_weight) AS weight_share",
            "prior_weight",
            "prior_rank",
        )
    )


def weight_concentration(receivals: DataFrame) -> DataFrame:
    """Rank all materials by total weight, with their individual and cumulative shares of the grand total."""
    totals = (
        receivals.filter("rm_id IS NOT NULL")
        .groupBy("rm_id")
        .agg(total(nan_to_null("net_weight")).alias("total_weight"))
        .withColumn("scope", F.lit("all materials"))
    )
    measures = {
        "weight_rank": position(),
        "weight_so_far": sum_of("total_weight"),
        "all_weight": sum_of("total_weight", Frame.WHOLE),
    }
    return accumulate(
        totals, ["scope"], weight_desc_sort_keys("total_weight"), measures
    ).selectExpr(
        "rm_id",
        "total_weight",
        "weight_rank",
        "try_divide(total_weight, all_weight) AS weight_share",
        "try_divide(weight_so_far, all_weight) AS cumulative_share",
    )


def monthly_top_materials(receivals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each month's top ``k`` materials by inbound weight, with the monthly total.

    Map-side aggregation already reduces the shuffle to one row per month and material, so
    ``estimated_weight`` is exact and no sketch is needed.
    """
    totals = (
        filter_inbound_deliveries(receivals)
        .groupBy(F.trunc("arrival_day", "month").alias("month_start"), "rm_id")
        .agg(F.sum("net_weight").alias("estimated_weight"))
    )
    monthly_totals = totals.groupBy("month_start").agg(
        F.sum("estimated_weight").alias("month_weight")
    )
    top_k = top_k_per_group(
        totals,
        ["month_start"],
        weight_desc_sort_keys("estimated_weight"),
        k,
        "weight_rank",
    )
    return top_k.drop("weight_rank").join(monthly_totals, "month_start")
