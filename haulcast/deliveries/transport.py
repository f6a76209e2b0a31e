"""Truck scale readings and their reconciliation against booked weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.numbers import nan_to_null

TOLERANCE_KG = 50.0
_SCALE_READINGS = ("gross_weight", "tare_weight", "packaging_weight")


def net_scale_weight() -> Column:
    """Compute net weight as gross minus tare minus any packaging, or null if gross or tare is missing."""
    gross, tare, packaging = (nan_to_null(name) for name in _SCALE_READINGS)
    return nan_to_null(gross - tare - F.zeroifnull(packaging))


def latest_scale_weight() -> Column:
    """Aggregate to the latest non-null net weight as ``scale_weight``, breaking ties by the larger weight."""
    weight = net_scale_weight()
    return F.max(
        F.when(weight.isNotNull(), F.struct("weighed_at", weight.alias("load")))
    )["load"].alias("scale_weight")


def get_latest_transporters(transportation: DataFrame) -> DataFrame:
    """Return the transporter of each ticket's latest weighing, breaking ties by name ascending, nulls last."""
    newest_first = "weighed_at IS NULL, TIMESTAMP_NTZ '1970-01-01' - weighed_at"
    latest_record = (
        f"min(struct({newest_first}, transporter_name IS NULL, transporter_name))"
    )
    return transportation.groupBy("ticket_no").agg(
        F.expr(f"{latest_record}.transporter_name AS transporter_name")
    )


def reconcile_weights(
    transportation: DataFrame, receivals: DataFrame, tolerance: float = TOLERANCE_KG
) -> DataFrame:
    """Compare each weighed ticket's latest net scale weight with its latest booked weight."""
    scale_weights = (
        transportation.filter("ticket_no IS NOT NULL")
        .withColumns({name: nan_to_null(name) for name in _SCALE_READINGS})
        .distinct()
        .groupBy("ticket_no")
        .agg(F.count("*").alias("n_weighings"), latest_scale_weight())
    )
    booked_weights = receivals.groupBy("ticket_no").agg(
        nan_to_null(F.max_by("net_weight", "row_no")).alias("booked_weight"),
        F.lit(True).alias("is_booked"),
    )
    status = (
        F.when(F.isnull("is_booked"), "no_receival")
        .when(F.isnull("difference"), "no_weight")
        .when(F.abs("difference") > tolerance, "mismatch")
        .otherwise("ok")
    )
    return (
        scale_weights.join(booked_weights, "ticket_no", "left")
        .withColumn("difference", nan_to_null(F.expr("booked_weight - scale_weight")))
        .withColumn("status", status)
        .drop("is_booked")
    )
