"""Jobs that load, validate and maintain the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcast.deliveries import (
    arrivals,
    enrichment,
    history,
    incremental,
    ingest,
    quality,
    transport,
)
from haulcast.operators.checksums import checksum
from haulcast.operators.profiling import profile_columns, small_row_groups
from haulcast.session import CODEGEN_METHOD_LIMIT_SETTINGS, session_settings
from haulcast.sources import csv_lines
from haulcast.sources.dataset import Source, open_dataset, read_tables
from haulcast.sources.exports import iter_pending_batches
from haulcast.sources.sinks import resolve_output_folder, write_table, write_tables


def load_dataset_folder(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of CSV tables into typed Parquet tables, and profile every loaded column.

    Materials and transportation are optional. If any table cannot be read, none is overwritten. The output folder can
    be passed as ``data`` to other jobs.
    """
    dataset = open_dataset(spark, data)
    with session_settings(spark, CODEGEN_METHOD_LIMIT_SETTINGS | small_row_groups()):
        tables = write_tables(
            spark,
            dataset.table,
            dataset.names(),
            resolve_output_folder(spark, output_dir),
        )
    return profile_columns(tables)


def ingest_receival_files(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse raw gate CSV files into typed records, quarantining malformed rows and skipping already ingested files.

    ``data`` is a folder that contains either CSV files or the ``receival_lines`` table.
    """
    lines = open_dataset(spark, data).lines("receival_lines")
    return ingest.ingest_new_files(
        lines, f"{resolve_output_folder(spark, output_dir)}/gate_receivals"
    ).drop("raw_line")


def normalise_receivals(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Convert arrival times to UTC once, and partition receivals by month so downstream jobs can prune by range.

    Rows with a malformed timestamp are quarantined. With ``strict``, they fail the job before it writes.
    ``time_format`` is a Spark datetime pattern for non-ISO timestamps.
    """
    receivals = arrivals.with_arrival_utc(
        *read_tables(spark, data, "receivals"), time_format
    )
    path = f"{resolve_output_folder(spark, output_dir)}/normalised_receivals.parquet"
    normalised = ingest.store_normalised(receivals, path, strict=strict)
    return normalised.select(
        "row_no", "rm_id", "arrival_utc", "arrival_month", "net_weight", "time_status"
    )


def upsert_receivals_by_ticket(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert batches of new, resent and corrected deliveries, keeping one row per weighbridge ticket."""
    receivals = open_dataset(spark, data).for_rereading(
        "receivals", [*arrivals.DELIVERY_INPUT_COLUMNS, "ticket_no"]
    )
    table = incremental.open_ticket_table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/tickets",
        checksum(receivals),
    )
    for batch, position in iter_pending_batches(receivals, table, n_batches):
        incremental.upsert_tickets(table, batch, position)
    return table.read().drop("booking_no")


def refresh_daily_cumulative(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Incrementally update daily and year-to-date weights per material with new and late-arriving deliveries.

    Exports may be out of order, duplicated, extended or overlapping. An export that conflicts with an earlier one is rejected.
    """
    receivals = open_dataset(spark, data).for_rereading(
        "receivals", arrivals.DELIVERY_INPUT_COLUMNS
    )
    table = incremental.open_daily_table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/daily_weights",
        checksum(receivals),
    )
    for batch, position in iter_pending_batches(receivals, table, n_batches):
        incremental.add_to_daily_table(table, batch, position)
    return table.read().drop("year")


def consolidate_delivery_history(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    gate_files: str | None = None,
) -> DataFrame:
    """Merge receivals and raw gate files, deduplicate by ticket, and fill missing values from orders and weighings.

    ``gate_files`` is a folder of CSV files; if omitted, the ``receival_lines`` table is read. Transportation is
    optional. The output ``delivery_history`` is a data folder for the chart and forecast jobs, and includes a quarantine.
    """
    dataset = open_dataset(spark, data)
    path = gate_files or dataset.path("receival_lines")
    is_parquet = path.endswith(".parquet")
    lines = (
        spark.read.parquet(path)
        if is_parquet
        else csv_lines.renumber_across_files(csv_lines.read_lines(spark, path))
    )
    merged = history.consolidate_bookings(
        dataset.table("receivals"),
        lines,
        dataset.table("purchase_orders"),
        dataset.optional("transportation"),
        folder=f"{resolve_output_folder(spark, output_dir)}/delivery_history",
    )
    return merged.select(
        "source",
        "row_no",
        "ticket_no",
        "rm_id",
        "arrival_utc",
        "net_weight",
        "n_bookings",
        "status",
    )


def enriched_receivals(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalised table of receivals with order data and, where available, material and transport data."""
    dataset = open_dataset(spark, data)
    enriched = enrichment.enrich_receivals(
        dataset.table("receivals"),
        dataset.table("purchase_orders"),
        dataset.optional("materials"),
        dataset.optional("transportation"),
    )
    return write_table(
        enriched, f"{resolve_output_folder(spark, output_dir)}/enriched_receivals"
    )


def receival_quality_report(spark: SparkSession, data: Source) -> DataFrame:
    """Count the receivals per supplier that jobs would drop, treat as zero or double-count."""
    return quality.count_quality_issues(*read_tables(spark, data, "receivals"))


def key_integrity_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Check referential integrity, reporting null and orphaned keys for each foreign key relationship."""
    dataset = open_dataset(spark, data)
    required = {
        name: dataset.table(name)
        for name in ("receivals", "purchase_orders", "prediction_mapping")
    }
    optional = {
        name: dataset.optional(name)
        for name in ("materials", "transportation", "solution")
    }
    return quality.check_referential_integrity(required | optional)


def transport_weight_reconciliation(
    spark: SparkSession, data: Source, *, tolerance: float = transport.TOLERANCE_KG
) -> DataFrame:
    """Reconcile booked delivery weights with the truck weighings for each ticket."""
    return transport.reconcile_weights(
        *read_tables(spark, data, "transportation", "receivals"), tolerance
    )
