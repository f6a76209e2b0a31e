"""Purchase order jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators.checksums import checksum
from haulcast.operators.origins import Origins
from haulcast.orders import fulfilment, lines
from haulcast.plans.calendar import FIRST_ORIGIN, HISTORY_END
from haulcast.sources.dataset import Source, open_dataset, read_tables
from haulcast.sources.exports import iter_pending_batches
from haulcast.sources.schemas import TABLES
from haulcast.sources.sinks import resolve_output_folder, write_table

_ORDERS_AND_RECEIVALS = ("purchase_orders", "receivals")


def upsert_purchase_orders(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the latest state of each order line, handling late, duplicate and out-of-order versions."""
    versions = open_dataset(spark, data).for_rereading(
        "purchase_orders", TABLES["purchase_orders"].column_types
    )
    folder = resolve_output_folder(spark, output_dir)
    feed_checksum = checksum(versions)
    table = lines.order_table(spark, f"{folder}/order_lines", feed_checksum)
    quarantine = lines.order_quarantine(
        spark, f"{folder}/order_quarantine", feed_checksum
    )
    for batch, position in iter_pending_batches(versions, table, n_batches):
        lines.upsert_orders(table, quarantine, batch, position)
    return table.read()


def purchase_order_history(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Write order versions with validity intervals (SCD Type 2) for point-in-time queries."""
    history = lines.build_order_history(*read_tables(spark, data, "purchase_orders"))
    return write_table(
        history, f"{resolve_output_folder(spark, output_dir)}/order_history"
    )


def order_line_fulfilment(spark: SparkSession, data: Source) -> DataFrame:
    """Compare ordered and delivered quantities for each order line."""
    return fulfilment.compute_line_fulfilment(
        *read_tables(spark, data, *_ORDERS_AND_RECEIVALS)
    )


def open_order_backlog(
    spark: SparkSession,
    data: Source,
    *,
    first: date = FIRST_ORIGIN,
    last: date = HISTORY_END,
) -> DataFrame:
    """Compute the open order weight per material at the start of each month, using only data known at that time."""
    return fulfilment.compute_open_backlog(
        *read_tables(spark, data, *_ORDERS_AND_RECEIVALS), Origins.monthly(first, last)
    )


def ordered_vs_received_monthly(spark: SparkSession, data: Source) -> DataFrame:
    """Compare ordered and received weight per material and month, including the cumulative shortfall."""
    return fulfilment.compare_ordered_and_received(
        *read_tables(spark, data, *_ORDERS_AND_RECEIVALS)
    )


def supplier_delay_percentiles(spark: SparkSession, data: Source) -> DataFrame:
    """Compute each supplier's delivery delay percentiles relative to order due dates."""
    return fulfilment.compute_supplier_delay_percentiles(
        *read_tables(spark, data, *_ORDERS_AND_RECEIVALS)
    )


def match_unreferenced_receivals(
    spark: SparkSession, data: Source, *, max_days: int = fulfilment.MATCH_DAYS
) -> DataFrame:
    """Suggest the most likely order line for each receival with a missing or unknown order reference."""
    return fulfilment.suggest_order_lines(
        *read_tables(spark, data, *_ORDERS_AND_RECEIVALS), max_days
    )
