"""Convert booked receivals to deliveries with a UTC arrival time.

A *receival* is any booked row. A *delivery* is a receival with a material id and a valid arrival time. Functions
in this module accept raw receivals or ones that already have ``arrival_utc``, such as the normalised table.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from haulcast.errors import InputError
from haulcast.functions.numbers import is_finite_positive, nan_to_null, total
from haulcast.functions.text import is_missing
from haulcast.functions.times import (
    as_utc_datetime,
    instant_to_utc,
    parse_utc,
    parse_utc_with_format,
    utc_literal,
)

TimeLike = str | date | datetime

# Input columns read by this module. The last two come from the normalised table.
DELIVERY_INPUT_COLUMNS = (
    "row_no",
    "rm_id",
    "date_arrival",
    "net_weight",
    "arrival_utc",
    "arrival_month",
)

_log = logging.getLogger(__name__)


def with_arrival_utc(receivals: DataFrame, time_format: str | None = None) -> DataFrame:
    """Add ``arrival_utc`` (null if ``date_arrival`` is missing or malformed) and replace NaN weights with null.

    ``date_arrival`` may be an ISO-style string, a string in ``time_format``, a timestamp or a date.
    """
    receivals = receivals.withColumn("net_weight", nan_to_null("net_weight"))
    if "arrival_utc" in receivals.columns:
        return receivals
    time_type = receivals.schema["date_arrival"].dataType
    if isinstance(time_type, TimestampType):
        return receivals.withColumn("arrival_utc", instant_to_utc("date_arrival"))
    if not isinstance(time_type, StringType):
        return receivals.withColumn(
            "arrival_utc", F.col("date_arrival").cast("timestamp_ntz")
        )
    parsed = (
        parse_utc_with_format("date_arrival", time_format)
        if time_format
        else parse_utc("date_arrival")
    )
    # Catalyst inlines a projected expression into every filter on it. A generator (explode) is evaluated only once.
    return receivals.withColumn("arrival_utc", F.explode(F.array(parsed)))


def time_status() -> Column:
    """Classify the arrival time as ``ok``, ``missing`` or ``malformed``. Apply :func:`with_arrival_utc` first."""
    failure_status = F.when(is_missing("date_arrival"), "missing").otherwise(
        "malformed"
    )
    return F.when(F.isnotnull("arrival_utc"), "ok").otherwise(failure_status)


def malformed_times(receivals: DataFrame) -> DataFrame:
    """Return ``row_no`` and ``date_arrival`` for rows whose arrival time is present but cannot be parsed."""
    return (
        with_arrival_utc(receivals)
        .filter(time_status() == "malformed")
        .select("row_no", "date_arrival")
    )


def report_malformed(malformed: DataFrame, *, strict: bool) -> None:
    """Log a warning if :func:`malformed_times` returned any rows. With ``strict``, raise ``InputError``."""
    count, first = malformed.selectExpr(
        "count(*)", "min(struct(row_no, date_arrival))"
    ).first()
    if count:
        message = f"Malformed arrival times: {count}, the first {first.date_arrival!r} in row {first.row_no}."
        if strict:
            raise InputError(message)
        _log.warning(message)


def filter_by_period(
    receivals: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Return receivals with a valid UTC arrival time in ``[start, end)``. Both bounds are optional."""
    start, end = (
        None if bound is None else as_utc_datetime(bound) for bound in (start, end)
    )
    filtered = with_arrival_utc(_apply_pushdown_filter(receivals, start, end)).filter(
        "arrival_utc IS NOT NULL"
    )
    if start is not None:
        filtered = filtered.filter(F.col("arrival_utc") >= utc_literal(start))
    if end is not None:
        filtered = filtered.filter(F.col("arrival_utc") < utc_literal(end))
    return filtered


def filter_deliveries(
    receivals: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Return receivals with a material id and an arrival time in ``[start, end)``, adding the UTC ``arrival_day``."""
    deliveries = filter_by_period(receivals.filter("rm_id IS NOT NULL"), start, end)
    return deliveries.withColumn("arrival_day", F.to_date("arrival_utc"))


def filter_inbound_deliveries(receivals: DataFrame) -> DataFrame:
    """Return deliveries with a finite, positive weight, for jobs that compute shares of a total."""
    return filter_deliveries(receivals.filter(is_finite_positive("net_weight")))


def daily_totals(
    receivals: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Aggregate deliveries to ``n_deliveries`` and ``day_weight`` per ``rm_id`` and ``arrival_day``.

    Each material has at most one row per day regardless of its delivery count, so per-material
    windows and arrays on the result stay bounded even when the input is skewed.
    """
    return (
        filter_deliveries(receivals, start, end)
        .groupBy("rm_id", "arrival_day")
        .agg(
            F.count("*").alias("n_deliveries"), total("net_weight").alias("day_weight")
        )
    )


def _apply_pushdown_filter(
    receivals: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Apply a coarse filter that can be pushed down to the scan to skip out-of-range files and row groups."""
    predicates = []
    if "arrival_month" in receivals.columns:
        if start is not None:
            predicates.append(f"arrival_month >= DATE '{start.date().replace(day=1)}'")
        if end is not None:
            predicates.append(f"arrival_month <= DATE '{end.date()}'")
    elif "arrival_utc" not in receivals.columns and isinstance(
        receivals.schema["date_arrival"].dataType, StringType
    ):
        # A valid timestamp string starts with its local date, which is at most one day from the UTC date.
        if start is not None and start.year > date.min.year:
            predicates.append(f"date_arrival >= '{start.date() - timedelta(days=1)}'")
        if end is not None and end.year < date.max.year:
            predicates.append(f"date_arrival < '{end.date() + timedelta(days=2)}'")
    return receivals.filter(" AND ".join(predicates)) if predicates else receivals
