"""Enrich and aggregate deliveries using attributes from the materials table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import filter_deliveries
from haulcast.functions.numbers import total
from haulcast.operators.ranking import get_latest_per_key

_LABEL_COLUMNS = ("alloy", "format_type")


def get_current_materials(materials: DataFrame) -> DataFrame:
    """Return the alloy and format from each material's latest revision."""
    revisions = materials.filter("rm_id IS NOT NULL").select(
        "rm_id", "row_no", *_LABEL_COLUMNS
    )
    return get_latest_per_key(revisions, ["rm_id"], ["row_no"]).drop("row_no")


def with_normalised_labels(df: DataFrame, materials: DataFrame) -> DataFrame:
    """Add the upper-case alloy and format, defaulting to ``UNKNOWN``. Expects few rows per ``rm_id`` in ``df``."""
    label_exprs = {
        label: F.expr(f"nvl(nullif(upper(trim({label})), ''), 'UNKNOWN')")
        for label in _LABEL_COLUMNS
    }
    return df.join(get_current_materials(materials), "rm_id", "left").withColumns(
        label_exprs
    )


def alloy_format_totals(receivals: DataFrame, materials: DataFrame) -> DataFrame:
    """Roll up deliveries by year, alloy and format. ``detail_level`` is the number of active grouping columns."""
    yearly_totals = (
        filter_deliveries(receivals)
        .groupBy("rm_id", F.year("arrival_day").alias("arrival_year"))
        .agg(
            F.count("*").alias("n_deliveries"),
            total("net_weight").alias("total_weight"),
        )
    )
    return (
        with_normalised_labels(yearly_totals, materials)
        .rollup("arrival_year", *_LABEL_COLUMNS)
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS detail_level"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.count_distinct("rm_id").alias("n_materials"),
            F.sum("total_weight").alias("total_weight"),
        )
        .select(
            "detail_level",
            "arrival_year",
            *_LABEL_COLUMNS,
            "n_deliveries",
            "n_materials",
            "total_weight",
        )
    )
