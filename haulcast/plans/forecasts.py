"""Jobs that build and backtest rule-based and ensemble submissions.

Submissions are written to ``<output_dir>/submissions/<name>.csv``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulcast.forecasting import (
    backtests,
    baselines,
    ensembles,
    features,
    periods,
    screening,
    selection,
)
from haulcast.operators.origins import Origins
from haulcast.plans.calendar import FIRST_ORIGIN, HISTORY_END, LAST_COMPLETE_ORIGIN
from haulcast.session import materialised, create_small_dataframe
from haulcast.sources.dataset import Source, read_tables
from haulcast.sources.sinks import (
    resolve_output_folder,
    read_written_submission,
    write_csv_per_group,
    write_submission,
    write_table,
)


def build_prediction_mapping(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    start: date = HISTORY_END,
    lengths: Sequence[int] = (30, 60, 90, 120, 150),
    active_days: int = 730,
) -> DataFrame:
    """Write the forecast ids for a new season: one per recently delivered material and forecast horizon."""
    mapping = periods.build_mapping(
        *read_tables(spark, data, "receivals"), start, lengths, active_days
    )
    return write_table(
        mapping,
        f"{resolve_output_folder(spark, output_dir)}/new_prediction_mapping.parquet",
    )


def export_zero_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "sample_submission",
    value: float = 0.0,
    single_file: bool = False,
) -> DataFrame:
    """Write the sample submission, which predicts a constant for every id, then read it back and return it."""
    forecast = baselines.constant_forecast(
        *read_tables(spark, data, "prediction_mapping"), value
    )
    path = write_submission(
        forecast,
        f"{resolve_output_folder(spark, output_dir)}/submissions",
        name,
        single_file=single_file,
    )
    return read_written_submission(spark, path)


def historical_quantile_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "historical_quantile",
) -> DataFrame:
    """Forecast each id as a low quantile of its material's delivered weight in past periods of the same length."""
    tables = read_tables(spark, data, "prediction_mapping", "receivals")
    return _publish_submission(
        baselines.historical_quantile_forecast(*tables), output_dir, name
    )


def order_book_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "order_book",
) -> DataFrame:
    """Forecast each id from its material's open orders, discounted by the historical fill rate."""
    tables = read_tables(
        spark, data, "prediction_mapping", "purchase_orders", "receivals"
    )
    return _publish_submission(baselines.order_book_forecast(*tables), output_dir, name)


def delay_aware_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "delay_aware",
) -> DataFrame:
    """Forecast each id from outstanding order quantities, shifted by each supplier's typical delay."""
    mapping, purchase_orders, receivals = read_tables(
        spark, data, "prediction_mapping", "purchase_orders", "receivals"
    )
    cutoff = periods.forecast_cutoff(mapping) or HISTORY_END
    return _publish_submission(
        baselines.delay_aware_forecast(mapping, purchase_orders, receivals, cutoff),
        output_dir,
        name,
    )


def intermittent_demand_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "intermittent_demand",
) -> DataFrame:
    """Forecast intermittently delivered materials from smoothed delivery sizes and intervals."""
    tables = read_tables(spark, data, "prediction_mapping", "receivals")
    return _publish_submission(
        baselines.intermittent_demand_forecast(*tables), output_dir, name
    )


def best_method_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "best_method",
) -> DataFrame:
    """Forecast each id with the best method in its material's backtests: zero, prior year or recent rate."""
    tables = read_tables(spark, data, "prediction_mapping", "receivals")
    return _publish_submission(
        selection.best_method_forecast(*tables), output_dir, name
    )


def median_ensemble_submission(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "median_ensemble",
) -> DataFrame:
    """Combine all submissions by the median prediction per id, and report the spread of their predictions."""
    tables = read_tables(spark, data, "prediction_mapping", "submissions")
    return _publish_submission(ensembles.median_ensemble(*tables), output_dir, name)


def repair_submissions(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of every submission, repaired to pass validation and be non-decreasing over the horizon."""
    repaired = materialised(
        ensembles.repair(*read_tables(spark, data, "prediction_mapping", "submissions"))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/repaired_submissions"
    write_csv_per_group(repaired, path, "submission_name", "predicted_weight")
    return repaired


def fit_blend_weights(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "blend",
) -> DataFrame:
    """Fit optimal non-negative blend weights for the complete submissions, and write the blend as a submission."""
    members = ensembles.find_complete_members(
        *read_tables(spark, data, "solution", "submissions")
    )
    rows = []
    if members.names:
        fit = ensembles.fit_blend(members)
        write_submission(
            members.blend(fit.coefficients),
            f"{resolve_output_folder(spark, output_dir)}/submissions",
            name,
        )
        rows = [
            (*member, fit.mean_loss)
            for member in zip(members.names, members.scores, fit.coefficients)
        ]
    return create_small_dataframe(
        spark,
        rows,
        "submission_name string, own_score double, blend_weight double, blend_score double",
    )


def greedy_ensemble_selection(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    name: str = "greedy_ensemble",
    n_picks: int = 10,
) -> DataFrame:
    """Build an averaging ensemble by greedy forward selection, and write the best round's blend as a submission."""
    members = ensembles.find_complete_members(
        *read_tables(spark, data, "solution", "submissions")
    )
    steps = ensembles.select_members_greedily(members, n_picks)
    if steps:
        best_step = min(steps, key=lambda step: step.score)
        write_submission(
            members.blend(best_step.weights),
            f"{resolve_output_folder(spark, output_dir)}/submissions",
            name,
        )
    rows = [
        (round_no, step.name, step.score)
        for round_no, step in enumerate(steps, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "round_no int, submission_name string, score double"
    )


def backtest_solutions(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    years_back: Sequence[int] = backtests.YEARS_BACK,
) -> DataFrame:
    """Write solutions for earlier years from the delivery history, so that forecasts can be scored locally."""
    tables = read_tables(spark, data, "prediction_mapping", "receivals")
    solutions = materialised(backtests.past_solutions(*tables, years_back))
    write_csv_per_group(
        solutions,
        f"{resolve_output_folder(spark, output_dir)}/past_solutions",
        "years_back",
        "weight",
    )
    return solutions


def forecast_features(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    first: date = FIRST_ORIGIN,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Write history and order features per material and monthly origin, with the next 150 days' weight as target."""
    tables = read_tables(spark, data, "receivals", "purchase_orders")
    feature_table = features.build_feature_table(
        *tables, Origins.monthly(first, history_end), history_end
    )
    return write_table(
        feature_table,
        f"{resolve_output_folder(spark, output_dir)}/forecast_features",
        ["origin"],
    )


def screen_forecast_features(
    spark: SparkSession,
    data: Source,
    *,
    first: date = FIRST_ORIGIN,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Measure each feature's rank correlation with the target and its year-over-year drift, per origin."""
    tables = read_tables(spark, data, "receivals", "purchase_orders")
    return screening.screen_features(
        features.build_feature_table(
            *tables, Origins.monthly(first, history_end), history_end
        )
    )


def compare_baseline_forecasts(spark: SparkSession, data: Source) -> DataFrame:
    """Score the all-zero and prior-year baselines, which any model should outperform."""
    return backtests.baseline_scores(
        *read_tables(spark, data, "prediction_mapping", "receivals", "solution")
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data: Source,
    *,
    first: date = FIRST_ORIGIN,
    last: date = LAST_COMPLETE_ORIGIN,
) -> DataFrame:
    """Backtest simple forecasts from the start of every month, to compare them across origins and horizons."""
    return backtests.rolling_origin_scores(
        *read_tables(spark, data, "receivals"), Origins.monthly(first, last)
    )


def _publish_submission(
    forecast: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Write a forecast as a submission, and return it with all its columns, materialised to avoid recomputation."""
    forecast = materialised(forecast)
    write_submission(
        forecast,
        f"{resolve_output_folder(forecast.sparkSession, output_dir)}/submissions",
        name,
    )
    return forecast
