"""Streaming jobs.

Each job reads its input as a stream, stores its checkpoint and tables in a dedicated folder under
``output_dir``, and returns the stored results once all available input is processed. Rerunning with the same
``output_dir`` processes only new files. With ``watch_seconds``, the job runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcast.deliveries.arrivals import TimeLike
from haulcast.deliveries.rankings import TOP_K
from haulcast.orders.lines import LINE_KEY
from haulcast.plans.calendar import SEASON_END, SEASON_START
from haulcast.sources import files
from haulcast.sources.dataset import Source, open_dataset
from haulcast.sources.sinks import resolve_output_folder
from haulcast.streaming import completions, receivals, scores, weighings
from haulcast.streaming.runner import StreamRun

_DELIVERY_COLUMNS = ("rm_id", "date_arrival", "net_weight")
_BOOKING_COLUMNS = ("row_no", "ticket_no", *_DELIVERY_COLUMNS)
_WEIGHING_COLUMNS = (
    "ticket_no",
    "weighed_at",
    "gross_weight",
    "tare_weight",
    "packaging_weight",
)


def stream_receival_ingest(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    watch_seconds: float | None = None,
) -> DataFrame:
    """Continuously append incoming receivals to a typed table with UTC timestamps, quarantining malformed records.

    A folder whose name does not end in ``.parquet`` may receive raw CSV files from the gates, each with its own header.
    """
    dataset = open_dataset(spark, data)
    run = _run(spark, output_dir, "receival_ingest", watch_seconds)
    path = dataset.path("receivals")
    if files.is_folder(spark, path) and not path.endswith(".parquet"):
        ingested = receivals.ingest_files(path, run)
    else:
        ingested = receivals.ingest(run.source(dataset, "receivals"), run).selectExpr(
            "*", "string(NULL) AS raw_line"
        )
    return ingested.selectExpr(
        "row_no",
        "destination",
        "rm_id",
        "arrival_utc",
        "net_weight",
        "if(time_status = 'malformed', date_arrival, raw_line) AS bad_text",
    )


def stream_weekly_material_totals(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    watch_seconds: float | None = None,
) -> DataFrame:
    """Incrementally aggregate delivered weight per material and week as deliveries are booked."""
    run = _run(spark, output_dir, "weekly_totals", watch_seconds)
    return receivals.maintain_weekly_totals(
        run.source(open_dataset(spark, data), "receivals", _DELIVERY_COLUMNS), run
    )


def stream_top_materials_cumulative(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    start: TimeLike = SEASON_START,
    end: TimeLike = SEASON_END,
    k: int = TOP_K,
    watch_seconds: float | None = None,
) -> DataFrame:
    """Update daily cumulative totals for the top materials by weight as new and late deliveries arrive."""
    run = _run(spark, output_dir, "top_curves", watch_seconds)
    return receivals.maintain_top_curves(
        run.source(open_dataset(spark, data), "receivals", _DELIVERY_COLUMNS),
        run,
        start,
        end,
        k,
    )


def stream_drop_resent_receivals(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    watch_seconds: float | None = None,
) -> DataFrame:
    """Deduplicate ticketed bookings, regardless of how often or how late the gates resend them."""
    run = _run(spark, output_dir, "first_bookings", watch_seconds)
    return receivals.deduplicate_bookings(
        run.source(open_dataset(spark, data), "receivals", _BOOKING_COLUMNS), run
    )


def stream_match_weighings(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    watch_seconds: float | None = None,
) -> DataFrame:
    """Join the receival and truck weighing streams, regardless of which side arrives first."""
    dataset = open_dataset(spark, data)
    run = _run(spark, output_dir, "matched_weighings", watch_seconds)
    receival_stream = run.source(dataset, "receivals", _BOOKING_COLUMNS)
    weighing_stream = run.source(dataset, "transportation", _WEIGHING_COLUMNS)
    return weighings.match_weighings(receival_stream, weighing_stream, run)


def stream_order_completion(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    watch_seconds: float | None = None,
) -> DataFrame:
    """Use the delivery stream to track when each order line reaches its ordered quantity."""
    dataset = open_dataset(spark, data)
    run = _run(spark, output_dir, "order_completion", watch_seconds)
    receival_stream = run.source(
        dataset, "receivals", ("row_no", *LINE_KEY, "date_arrival", "net_weight")
    )
    return completions.track_completions(
        receival_stream, dataset.table("purchase_orders"), run
    )


def stream_submission_scores(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    watch_seconds: float | None = None,
) -> DataFrame:
    """Update each submission's provisional score and progress as its predictions arrive."""
    dataset = open_dataset(spark, data)
    run = _run(spark, output_dir, "provisional_scores", watch_seconds)
    return scores.track_scores(
        run.source(dataset, "submissions"), dataset.table("solution"), run
    )


def _run(
    spark: SparkSession, output_dir: str | None, name: str, watch_seconds: float | None
) -> StreamRun:
    return StreamRun(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/streams/{name}",
        watch_seconds=watch_seconds,
    )
