"""Resolve order lines from version records, which may arrive late, duplicated or out of order.

A line's current version is the one with the latest ``modified_at``, with ties broken by the highest ``row_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.numbers import nan_to_null
from haulcast.functions.text import normalise_status
from haulcast.operators.ordered import Frame, accumulate, max_of, min_of, position
from haulcast.operators.origins import Origins
from haulcast.operators.ranking import get_latest_per_key
from haulcast.operators.skew import estimate_group_sizes
from haulcast.sources.stored_table import StoredTable, shard_by_id_range

LINE_KEY = ["purchase_order_id", "item_no"]
HAS_LINE_KEY = "purchase_order_id IS NOT NULL AND item_no IS NOT NULL"
NOT_CANCELLED = "status IS DISTINCT FROM 'cancelled'"

_VERSION_ORDER = ("modified_at", "row_no")
_TERMS = ("rm_id", "quantity", "delivery_date", "status")
_STORED_COLUMNS = (
    "row_no",
    "rm_id",
    "supplier_id",
    "quantity",
    "delivery_date",
    "status",
    "modified_at",
)


def get_line_versions(purchase_orders: DataFrame, *columns: str) -> DataFrame:
    """Select the key, version columns and ``columns`` of rows with a complete key, normalising status and quantity."""
    normalised = purchase_orders.withColumns(
        {"quantity": nan_to_null("quantity"), "status": normalise_status("status")}
    )
    return normalised.filter(HAS_LINE_KEY).select(
        *dict.fromkeys([*LINE_KEY, *_VERSION_ORDER, *columns])
    )


def get_current_lines(purchase_orders: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of each order line's current version."""
    return get_latest_per_key(
        get_line_versions(purchase_orders, *columns), LINE_KEY, _VERSION_ORDER
    ).select(*LINE_KEY, *columns)


def get_latest_version_per_step(purchase_orders: DataFrame, step: Column) -> DataFrame:
    """Return each line's latest terms per ``step``, an expression that increases with ``modified_at``.

    Versions are deduplicated to at most one row per line and step. Versions with a null ``modified_at``
    cannot be assigned to a step and are dropped.
    """
    dated_versions = (
        get_line_versions(purchase_orders, *_TERMS)
        .filter("modified_at IS NOT NULL")
        .withColumn("step", step)
    )
    return get_latest_per_key(dated_versions, [*LINE_KEY, "step"], _VERSION_ORDER).drop(
        *_VERSION_ORDER
    )


def with_next_step(versions: DataFrame) -> DataFrame:
    """Add ``next_step``: the step of the line's next version, or null for its last version."""
    return versions.withColumn(
        "next_step", F.lead("step").over(Window.partitionBy(*LINE_KEY).orderBy("step"))
    )


def get_lines_due_near_origins(
    purchase_orders: DataFrame, origins: Origins, days_back: int, days_ahead: int
) -> DataFrame:
    """Return a point-in-time snapshot of the lines due near each ``origin``.

    ``due_in``, the number of days from the origin to the due date, lies in ``[-days_back, days_ahead)``.
    """
    return (
        get_line_spans(purchase_orders, origins, days_back, days_ahead)
        .withColumn("origin", F.explode(origins.between("first", "stop")))
        .select(
            "origin",
            *LINE_KEY,
            *_TERMS,
            F.datediff("delivery_date", "origin").alias("due_in"),
        )
    )


def get_line_spans(
    purchase_orders: DataFrame, origins: Origins, days_back: int, days_ahead: int
) -> DataFrame:
    """Like :func:`get_lines_due_near_origins`, but with one row per version, covering origins ``[first, stop)``."""
    versions = with_next_step(
        get_latest_version_per_step(
            purchase_orders, origins.passed(F.to_date("modified_at"))
        )
    )
    first = F.greatest("step", origins.passed(F.date_sub("delivery_date", days_ahead)))
    stop = F.least("next_step", origins.passed(F.date_add("delivery_date", days_back)))
    return versions.filter("delivery_date IS NOT NULL").select(
        *LINE_KEY, *_TERMS, first.alias("first"), stop.alias("stop")
    )


def build_order_history(purchase_orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line's terms as numbered, contiguous ``[valid_from, valid_to)`` intervals."""
    dated_versions = get_line_versions(purchase_orders, *_TERMS).filter(
        "modified_at IS NOT NULL"
    )
    group_sizes = estimate_group_sizes(dated_versions, LINE_KEY)
    deduplicated = get_latest_per_key(
        dated_versions, [*LINE_KEY, "modified_at"], ["row_no"]
    ).select(*LINE_KEY, "modified_at", F.struct(*_TERMS).alias("terms"))
    previous_agg = {"previous": max_of(F.struct("modified_at", "terms"), Frame.BEFORE)}
    changes = accumulate(
        deduplicated, LINE_KEY, ["modified_at"], previous_agg, group_sizes
    ).filter("NOT terms <=> previous.terms")
    version_aggs = {
        "version_no": position(),
        "valid_to": min_of("modified_at", Frame.AFTER),
    }
    return accumulate(
        changes.drop("previous"), LINE_KEY, ["modified_at"], version_aggs, group_sizes
    ).selectExpr(
        *LINE_KEY,
        "int(version_no) AS version_no",
        "terms.*",
        "modified_at AS valid_from",
        "valid_to",
    )


def order_table(spark: SparkSession, path: str, feed: str = "") -> StoredTable:
    """Open the table that holds the current version of every order line."""
    return StoredTable(spark, path, shard_by_id_range("purchase_order_id"), feed)


def order_quarantine(spark: SparkSession, path: str, feed: str = "") -> StoredTable:
    """Open the quarantine table for versions with an incomplete order line key."""
    return StoredTable(spark, path, shard_by_id_range("row_no"), feed)


def upsert_orders(
    table: StoredTable,
    quarantine: StoredTable,
    purchase_orders: DataFrame,
    batch_position: int | None = None,
) -> None:
    """Upsert a batch of versions. An older version never overwrites a newer one, regardless of arrival order.

    The quarantine is written first, so the batch is reapplied if the run fails between the two writes.
    """
    quarantine.upsert(
        purchase_orders.filter(f"NOT ({HAS_LINE_KEY})"), ["row_no"], batch_position
    )
    changes = get_line_versions(purchase_orders, *_STORED_COLUMNS)
    table.merge(
        changes,
        LINE_KEY,
        lambda df: get_current_lines(df, *_STORED_COLUMNS),
        batch_position,
    )
