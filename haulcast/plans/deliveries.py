"""Descriptive analytics jobs for deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulcast.deliveries import arrivals, cumulative, materials, profiles, rankings
from haulcast.deliveries.arrivals import TimeLike
from haulcast.deliveries.rankings import SEASON_DAYS, TOP_K
from haulcast.plans.calendar import HISTORY_END, SEASON_END, SEASON_START
from haulcast.sources.dataset import Source, open_dataset, read_tables
from haulcast.sources.sinks import resolve_output_folder, write_table

_DELIVERY_COLUMNS = ("row_no", "rm_id", "arrival_utc", "net_weight")


def top_materials_cumulative_weight(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    start: TimeLike = SEASON_START,
    end: TimeLike = SEASON_END,
    k: int = TOP_K,
    strict: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Build chart data with the cumulative delivered weight of a period's top ``k`` materials by weight.

    Writes ``top_cumulative_weight``, ordered by material and time. Rows with an unparseable timestamp are
    excluded and written to ``malformed_times``. With ``strict``, any such row fails the job.
    ``time_format`` is a Spark datetime pattern for non-ISO timestamps.
    """
    receivals = open_dataset(spark, data).for_rereading(
        "receivals", arrivals.DELIVERY_INPUT_COLUMNS
    )
    if time_format:
        receivals = arrivals.with_arrival_utc(receivals, time_format)
    folder = resolve_output_folder(spark, output_dir)
    malformed = write_table(
        arrivals.malformed_times(receivals), f"{folder}/malformed_times"
    )
    arrivals.report_malformed(malformed, strict=strict)
    chart_data = cumulative.top_cumulative_weight(receivals, start, end, k)
    return write_table(
        chart_data.orderBy("rm_id", "seq"), f"{folder}/top_cumulative_weight"
    )


def receivals_in_period(
    spark: SparkSession,
    data: Source,
    *,
    start: TimeLike = SEASON_START,
    end: TimeLike = SEASON_END,
) -> DataFrame:
    """Return the receivals that arrived in the UTC range ``[start, end)``, including those without a material."""
    return arrivals.filter_by_period(
        *read_tables(spark, data, "receivals"), start, end
    ).select(*_DELIVERY_COLUMNS)


def material_totals_in_period(
    spark: SparkSession,
    data: Source,
    *,
    start: TimeLike = SEASON_START,
    end: TimeLike = SEASON_END,
) -> DataFrame:
    """Return the delivery count and total weight per material in the UTC range ``[start, end)``."""
    return rankings.material_totals(*read_tables(spark, data, "receivals"), start, end)


def top_materials(
    spark: SparkSession,
    data: Source,
    *,
    start: TimeLike = SEASON_START,
    end: TimeLike = SEASON_END,
    k: int = TOP_K,
) -> DataFrame:
    """Return a period's top ``k`` materials by delivered weight, with their totals and rank."""
    return rankings.top_k_by_weight(
        material_totals_in_period(spark, data, start=start, end=end), k
    )


def top_material_deliveries(
    spark: SparkSession,
    data: Source,
    *,
    start: TimeLike = SEASON_START,
    end: TimeLike = SEASON_END,
    k: int = TOP_K,
) -> DataFrame:
    """Return the individual deliveries of a period's top ``k`` materials by weight."""
    top_deliveries = rankings.top_material_deliveries(
        *read_tables(spark, data, "receivals"), start, end, k
    )
    return top_deliveries.select(*_DELIVERY_COLUMNS, "supplier_id", "weight_rank")


def top_material_chart_series(
    spark: SparkSession,
    data: Source,
    *,
    start: TimeLike = SEASON_START,
    end: TimeLike = SEASON_END,
    k: int = TOP_K,
) -> DataFrame:
    """Build a labelled daily series per top material, small enough to plot regardless of the delivery count."""
    return cumulative.build_chart_series(
        *read_tables(spark, data, "receivals"), start, end, k
    )


def running_weight_all_materials(spark: SparkSession, data: Source) -> DataFrame:
    """Compute each material's cumulative weight at every receival over the full history."""
    return cumulative.with_cumulative_weight(*read_tables(spark, data, "receivals"))


def rolling_delivery_weight(
    spark: SparkSession, data: Source, *, days: Sequence[int] = cumulative.TRAILING_DAYS
) -> DataFrame:
    """Compute each material's rolling weight as of every delivery, by default over the trailing 7, 30 and 150 days."""
    return cumulative.rolling_weight(*read_tables(spark, data, "receivals"), days)


def daily_cumulative_grid(
    spark: SparkSession,
    data: Source,
    *,
    year: int = SEASON_START.year,
    n_days: int = SEASON_DAYS,
) -> DataFrame:
    """Build gap-filled daily cumulative curves per material for a year's first ``n_days``, with prior-year values."""
    return cumulative.build_daily_grid(
        *read_tables(spark, data, "receivals"), year, n_days
    )


def thin_cumulative_curves(
    spark: SparkSession, data: Source, *, tolerance: float = 0.01
) -> DataFrame:
    """Downsample each material's cumulative curve, by default to about 100 points, while preserving its shape."""
    return cumulative.downsample_curves(
        *read_tables(spark, data, "receivals"), tolerance
    )


def yearly_top_materials(
    spark: SparkSession, data: Source, *, k: int = TOP_K, n_days: int = SEASON_DAYS
) -> DataFrame:
    """Return the top ``k`` materials by weight in the first ``n_days`` of each year, with their prior-year ranking."""
    return rankings.yearly_top_materials(
        *read_tables(spark, data, "receivals"), k, n_days
    )


def approx_heavy_materials(
    spark: SparkSession, data: Source, *, k: int = TOP_K
) -> DataFrame:
    """Return each month's top ``k`` materials by weight, with the monthly total."""
    return rankings.monthly_top_materials(*read_tables(spark, data, "receivals"), k)


def material_weight_concentration(spark: SparkSession, data: Source) -> DataFrame:
    """Rank all materials by weight with cumulative shares, to show how few of them dominate the score."""
    return rankings.weight_concentration(*read_tables(spark, data, "receivals"))


def alloy_format_totals(spark: SparkSession, data: Source) -> DataFrame:
    """Aggregate delivered weight by year, alloy and physical format, with subtotals."""
    dataset = open_dataset(spark, data)
    return materials.alloy_format_totals(
        dataset.table("receivals"), dataset.optional("materials")
    )


def delivery_gaps(
    spark: SparkSession, data: Source, *, as_of: date = HISTORY_END
) -> DataFrame:
    """Measure each material's delivery regularity and recency, to identify those best forecast as zero."""
    return profiles.delivery_gaps(*read_tables(spark, data, "receivals"), as_of)


def material_season_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the distribution of each material's weight over calendar months and weekdays."""
    return profiles.seasonality_profiles(*read_tables(spark, data, "receivals"))


def weight_outliers(
    spark: SparkSession, data: Source, *, fence: float = 3.0
) -> DataFrame:
    """Find the receivals whose weight is an outlier for their material."""
    return profiles.weight_outliers(*read_tables(spark, data, "receivals"), fence)


def approx_weight_quantiles(
    spark: SparkSession, data: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate central and tail quantiles of delivery weight per material and overall, using quantile sketches."""
    return profiles.approx_weight_quantiles(
        *read_tables(spark, data, "receivals"), rank_error
    )


def approx_distinct_activity(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate distinct counts of active materials, suppliers and orders per month, per year and overall."""
    return profiles.approx_distinct_activity(*read_tables(spark, data, "receivals"))
