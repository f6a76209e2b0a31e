"""Incrementally update stored delivery tables from batches of new, duplicate, corrected and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals, with_arrival_utc
from haulcast.session import materialised
from haulcast.sources.stored_table import StoredTable, shard_by_id_range

_BOOKING_COLUMNS = ("rm_id", "arrival_utc", "net_weight")
# A booking is keyed by its ticket number, or by its row number if it has no ticket.
_BOOKING_KEY = ["booking_no", "ticket_no"]


def open_ticket_table(spark: SparkSession, path: str, feed: str = "") -> StoredTable:
    """Open the table that holds the current booking for each weighbridge ticket."""
    return StoredTable(spark, path, shard_by_id_range("booking_no"), feed)


def upsert_tickets(
    table: StoredTable, receivals: DataFrame, position: int | None = None
) -> None:
    """Upsert receivals, keeping the entire row with the highest ``row_no`` per ticket and all rows without a ticket.

    The upsert is idempotent and independent of batch order.
    """
    bookings = with_arrival_utc(receivals).selectExpr(
        "row_no",
        "ticket_no",
        *_BOOKING_COLUMNS,
        "row_no AS first_row_no",
        "nvl(ticket_no, row_no) AS booking_no",
    )
    table.merge(materialised(bookings), _BOOKING_KEY, _deduplicate_tickets, position)


def _deduplicate_tickets(bookings: DataFrame) -> DataFrame:
    return (
        bookings.groupBy(*_BOOKING_KEY)
        .agg(
            F.max("row_no").alias("row_no"),
            *[F.max_by(name, "row_no").alias(name) for name in _BOOKING_COLUMNS],
            F.min("first_row_no").alias("first_row_no"),
        )
        .select(*bookings.columns)
    )


def open_daily_table(spark: SparkSession, path: str, feed: str = "") -> StoredTable:
    """Open the table of daily and year-to-date weights per material."""
    return StoredTable(spark, path, F.col("year"), feed)


def add_to_daily_table(
    table: StoredTable, receivals: DataFrame, position: int | None
) -> None:
    """Merge a batch into the daily totals of the affected materials and years. ``position`` makes this idempotent."""
    days = daily_totals(receivals)
    changes = days.selectExpr(
        "*", "double(NULL) AS year_to_date_weight", "year(arrival_day) AS year"
    )
    table.merge(
        materialised(changes),
        ["rm_id", "arrival_day"],
        _with_year_to_date,
        position,
        ["rm_id", "year"],
    )


def _with_year_to_date(days: DataFrame) -> DataFrame:
    ytd_window = Window.partitionBy("rm_id", "year").orderBy("arrival_day")
    return (
        days.repartition("rm_id")
        .groupBy("rm_id", "arrival_day", "year")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.sum("day_weight").alias("day_weight"),
        )
        .withColumn("year_to_date_weight", F.sum("day_weight").over(ytd_window))
    )
