"""Denormalise receivals into a wide table with order, material and transport attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulcast.deliveries.arrivals import with_arrival_utc
from haulcast.deliveries.materials import get_current_materials
from haulcast.deliveries.transport import get_latest_transporters
from haulcast.operators.joins import join_dimension
from haulcast.orders.lines import LINE_KEY, get_current_lines


def enrich_receivals(
    receivals: DataFrame,
    purchase_orders: DataFrame,
    materials: DataFrame,
    transportation: DataFrame,
) -> DataFrame:
    """Left join each dimension, deduplicated on its join key, returning exactly one row per receival."""
    enriched = with_arrival_utc(receivals).select(
        "row_no", "rm_id", "ticket_no", *LINE_KEY, "arrival_utc", "net_weight"
    )
    enriched = join_dimension(
        enriched,
        get_current_lines(purchase_orders, "quantity", "delivery_date"),
        LINE_KEY,
    )
    enriched = join_dimension(
        enriched, get_latest_transporters(transportation), ["ticket_no"]
    )
    enriched = join_dimension(enriched, get_current_materials(materials), ["rm_id"])
    return enriched.selectExpr(
        "row_no",
        "rm_id",
        "arrival_utc",
        "net_weight",
        "quantity",
        "delivery_date",
        "datediff(date(arrival_utc), delivery_date) AS days_late",
        "alloy",
        "format_type",
        "transporter_name",
    )
