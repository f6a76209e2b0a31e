"""Per-material delivery profiles: frequency, seasonality and weight distribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import (
    filter_deliveries,
    filter_by_period,
    filter_inbound_deliveries,
)
from haulcast.functions.arrays import pivot_sums
from haulcast.functions.numbers import is_finite
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import Frame, accumulate, sum_of
from haulcast.operators.skew import estimate_group_sizes

LOAD_QUANTILES = {"p20": 0.2, "p50": 0.5, "p80": 0.8, "p99": 0.99}
_COUNTED_IDS = {
    "n_materials": "rm_id",
    "n_suppliers": "supplier_id",
    "n_orders": "purchase_order_id",
}


def delivery_gaps(receivals: DataFrame, as_of: date) -> DataFrame:
    """Summarise each material's gaps between delivery days before ``as_of`` and the days since its last delivery."""
    delivery_days = (
        filter_deliveries(receivals, end=as_of)
        .select("rm_id", "arrival_day")
        .distinct()
    )
    previous_day = F.lag("arrival_day").over(
        Window.partitionBy("rm_id").orderBy("arrival_day")
    )
    return (
        delivery_days.withColumn("gap", F.datediff("arrival_day", previous_day))
        .groupBy("rm_id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("arrival_day").alias("first_day"),
            F.max("arrival_day").alias("last_day"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
        .withColumn("days_idle", F.expr(f"datediff(DATE '{as_of}', last_day)"))
        .withColumn("unusually_idle", F.expr("days_idle > max_gap"))
    )


def seasonality_profiles(receivals: DataFrame) -> DataFrame:
    """Compute the shares of each material's inbound weight by calendar month and by weekday (Monday first)."""
    return (
        filter_inbound_deliveries(receivals)
        .selectExpr(
            "rm_id",
            "net_weight",
            "month(arrival_day) AS month_no",
            "weekday(arrival_day) AS weekday_no",
        )
        .groupBy("rm_id")
        .agg(
            F.sum("net_weight").alias("total_weight"),
            pivot_sums("month_no", range(1, 13), "net_weight").alias("by_month"),
            pivot_sums("weekday_no", range(7), "net_weight").alias("by_weekday"),
        )
        .selectExpr(
            "rm_id",
            "total_weight",
            "transform(by_month, weight -> weight / total_weight) AS month_shares",
            "transform(by_weekday, weight -> weight / total_weight) AS weekday_shares",
            "int(array_position(by_month, array_max(by_month))) AS peak_month",
        )
    )


def weight_quartiles(receivals: DataFrame) -> DataFrame:
    """Compute the exact, linearly interpolated quartiles ``q1`` and ``q3`` of each material's finite weights.

    Spark's exact percentile holds a group's distinct values in one aggregation buffer. A cumulative
    count over those values gives the same result without the memory cost.
    """
    finite_weights = _filter_finite_weights(receivals)
    histogram = finite_weights.groupBy("rm_id", "net_weight").agg(
        F.count("*").alias("n")
    )
    measures = {"n_through": sum_of("n"), "n_all": sum_of("n", Frame.WHOLE)}
    cumulative = accumulate(
        histogram,
        ["rm_id"],
        ["net_weight"],
        measures,
        estimate_group_sizes(finite_weights, ["rm_id"]),
    )

    def quantile_sql(q: float) -> str:
        index = f"{q}D * (n_all - 1)"
        lower, upper = (
            f"min(net_weight) FILTER (WHERE n_through > {func}({index}))"
            for func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({index} % 1)"

    return cumulative.groupBy("rm_id").agg(
        F.expr(quantile_sql(0.25)).alias("q1"), F.expr(quantile_sql(0.75)).alias("q3")
    )


def weight_outliers(receivals: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return receivals whose weight is more than ``iqr_multiplier`` interquartile ranges outside the quartiles."""
    margin = F.expr("q3 - q1") * iqr_multiplier
    weight = F.col("net_weight")
    outlier_side = F.when(weight < F.col("q1") - margin, "low").when(
        weight > F.col("q3") + margin, "high"
    )
    finite_weights = _filter_finite_weights(receivals).select(
        "row_no", "rm_id", "net_weight"
    )
    with_quartiles = join_dimension(
        finite_weights, weight_quartiles(receivals), ["rm_id"], "inner"
    )
    return with_quartiles.withColumn("side", outlier_side).filter("side IS NOT NULL")


def approx_weight_quantiles(
    receivals: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate weight quantiles per material, plus an overall row with a null ``rm_id``."""
    quantiles = F.percentile_approx(
        "net_weight", list(LOAD_QUANTILES.values()), round(1 / rank_error)
    )
    aggregations = (F.count("*").alias("n_weights"), quantiles.alias("quantiles"))
    finite_weights = _filter_finite_weights(receivals)
    overall = finite_weights.agg(*aggregations).filter("n_weights > 0")
    return (
        finite_weights.groupBy("rm_id")
        .agg(*aggregations)
        .unionByName(overall, allowMissingColumns=True)
        .selectExpr(
            "rm_id",
            "n_weights",
            *[f"quantiles[{i}] AS {name}" for i, name in enumerate(LOAD_QUANTILES)],
        )
    )


def approx_distinct_activity(
    receivals: DataFrame, hll_precision: int = 14
) -> DataFrame:
    """Estimate distinct counts of active materials, suppliers and orders per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for longer periods. The standard error
    is about ``2 ** (-hll_precision / 2)``.
    """
    monthly_sketches = (
        filter_by_period(receivals)
        .groupBy(F.trunc(F.to_date("arrival_utc"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.hll_sketch_agg(column, hll_precision).alias(name)
                for name, column in _COUNTED_IDS.items()
            ],
        )
    )
    return (
        monthly_sketches.withColumn("year_start", F.trunc("month_start", "year"))
        .rollup("year_start", "month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _COUNTED_IDS
            ],
        )
        .selectExpr(
            "nvl2(month_start, 'month', nvl2(year_start, 'year', 'all')) AS period_kind",
            "nvl(month_start, year_start) AS period_start",
            "n_rows",
            *_COUNTED_IDS,
        )
    )


def _filter_finite_weights(receivals: DataFrame) -> DataFrame:
    return receivals.filter("rm_id IS NOT NULL").filter(is_finite("net_weight"))
