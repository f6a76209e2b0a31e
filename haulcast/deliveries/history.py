"""Merge receivals and raw gate files into one delivery history, deduplicating tickets and filling missing values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import with_arrival_utc
from haulcast.deliveries.transport import latest_scale_weight
from haulcast.functions.numbers import is_finite, is_finite_positive
from haulcast.operators.joins import join_dimension
from haulcast.operators.ranking import get_latest_per_key
from haulcast.orders.lines import LINE_KEY, get_current_lines
from haulcast.session import run_in_parallel, materialised, scratch_path
from haulcast.sources import csv_lines, files
from haulcast.sources.csv_tables import PARSERS
from haulcast.sources.dataset import GENERATED_ROW_NO_BASE
from haulcast.sources.schemas import TABLES

_RECEIVAL_TYPES = TABLES["receivals"].column_types
_REQUIRED_COLUMNS = ("rm_id", "arrival_utc", "net_weight")
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)


def consolidate_bookings(
    receivals: DataFrame,
    gate_lines: DataFrame,
    purchase_orders: DataFrame,
    transportation: DataFrame,
    folder: str | None = None,
) -> DataFrame:
    """Deduplicate bookings by ticket, keeping all without one, and add ``source``, ``n_bookings`` and ``status``.

    One entire row is kept per ticket, preferring source ``table`` over ``gate`` and then the highest ``row_no``.
    Malformed and non-finite values become null, and only nulls are filled: a table booking's material from its order
    line, and time and weight from the ticket's weighings. ``status`` is ``ok``, ``filled`` or ``incomplete``, and
    ``lacks`` lists the required fields that are still missing.

    Deduplication uses map-side aggregation, and only incomplete bookings are joined to the lookup tables. The history
    is published to ``folder`` (a scratch path by default), then read back and returned.
    """
    bookings = _to_bookings(receivals, "table").unionByName(
        _to_bookings(_parse_gate_records(gate_lines), "gate")
    )
    keyed = bookings.withColumns(
        {
            "loner": F.expr("if(ticket_no IS NULL, struct(source, row_no), NULL)"),
            "is_booked": F.expr("source = 'table'"),
        }
    )
    deduped = get_latest_per_key(
        keyed,
        ["ticket_no", "loner"],
        ["is_booked", "row_no"],
        F.count("*").alias("n_bookings"),
    )
    return store_history(
        deduped.select(*bookings.columns, "n_bookings"),
        folder or scratch_path(receivals.sparkSession, "history"),
        lambda incomplete: _fill_missing_values(
            incomplete, purchase_orders, transportation
        ),
    )


def store_history(
    bookings: DataFrame, folder: str, fill_missing: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Publish complete rows to ``receivals``, partitioned by month, and the rest to ``quarantine`` under ``folder``.

    Both tables are published together, then read back and returned. The two sources number their rows independently,
    so gate rows are stored with ``row_no`` remapped to an unused range and the original in ``source_row_no``.

    A single pass over ``bookings`` writes complete rows to their final files and stages incomplete rows separately.
    Only the incomplete rows are re-read and passed to ``fill_missing``.
    """
    spark = bookings.sparkSession
    history = _to_storage_schema(bookings, "ok")
    with files.publishing(spark, folder) as staging_dir:
        split_path = f"{staging_dir}-split"
        receivals_path = f"{staging_dir}/receivals.parquet"
        flagged = _partition_by_month(history).withColumn(
            "is_whole", F.expr(_IS_COMPLETE)
        )
        flagged.write.partitionBy("is_whole", "arrival_month").parquet(split_path)
        if files.exists(spark, complete_path := f"{split_path}/is_whole=true"):
            files.move(spark, complete_path, receivals_path)

        incomplete = _read_stored_rows(history, split_path).select(*bookings.columns)
        # Filling may widen a column's type, so cast back to keep the schema consistent across the table's files.
        cast_columns = [
            F.col(name).try_cast(sql_type) for name, sql_type in bookings.dtypes
        ]
        imputed = materialised(
            _to_storage_schema(fill_missing(incomplete).select(*cast_columns), "filled")
        )
        filled = _partition_by_month(imputed.filter("status = 'filled'"))
        writers = {
            "receivals": filled.write.mode("append").partitionBy("arrival_month"),
            "quarantine": imputed.filter("status = 'incomplete'").write,
        }
        if not files.exists(spark, receivals_path) and filled.isEmpty():
            # Write unpartitioned: an empty partitioned table would have no file to infer its schema from.
            writers["receivals"] = filled.write
        run_in_parallel(
            spark,
            lambda name: writers[name].parquet(f"{staging_dir}/{name}.parquet"),
            writers,
        )
    return _read_stored_rows(history, folder)


def _to_storage_schema(bookings: DataFrame, status_if_complete: str) -> DataFrame:
    return bookings.withColumns(
        {
            "status": F.expr(
                f"if({_IS_COMPLETE}, '{status_if_complete}', 'incomplete')"
            ),
            "lacks": _missing_required_fields(),
            "source_row_no": F.col("row_no"),
            "row_no": F.expr(
                f"if(source = 'gate', row_no ^ {GENERATED_ROW_NO_BASE}, row_no)"
            ),
            "date_arrival": F.expr("nvl(string(arrival_utc), date_arrival)"),
        }
    )


def _partition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance rows by month for writing to ``receivals``. Incomplete rows get a null month to share one partition."""
    month = F.expr("if(status = 'incomplete', NULL, trunc(date(arrival_utc), 'month'))")
    return (
        df.drop("lacks")
        .withColumn("arrival_month", month)
        .hint("rebalance", "arrival_month")
    )


def _read_stored_rows(template: DataFrame, folder: str) -> DataFrame:
    """Read all rows under ``folder`` with the schema of ``template``, restoring their original ``row_no``."""
    reader = template.sparkSession.read.schema(template.schema).option(
        "recursiveFileLookup", True
    )
    df = reader.parquet(files.escape_glob(folder))
    return df.withColumns(
        {"row_no": F.col("source_row_no"), "lacks": _missing_required_fields()}
    ).drop("source_row_no")


def _missing_required_fields() -> Column:
    return F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in _REQUIRED_COLUMNS))
    )


def _parse_gate_records(lines: DataFrame) -> DataFrame:
    columns = {
        name: sql_type for name, sql_type in _RECEIVAL_TYPES.items() if name != "row_no"
    }
    headers = csv_lines.parse_file_headers(lines, ["file_name"], list(columns))
    raw = csv_lines.records(lines, headers, ["file_name"], list(columns))
    return raw.withColumns(
        {
            name: PARSERS[sql_type](name)
            for name, sql_type in columns.items()
            if sql_type != "string"
        }
    )


def _to_bookings(receivals: DataFrame, source: str) -> DataFrame:
    bookings = with_arrival_utc(receivals).select(
        F.lit(source).alias("source"), *_RECEIVAL_TYPES, "arrival_utc"
    )
    finite_weight = F.when(is_finite("net_weight"), F.col("net_weight"))
    return bookings.withColumns(
        {
            "net_weight": finite_weight,
            "date_arrival": F.col("date_arrival").cast("string"),
        }
    )


def _fill_missing_values(
    bookings: DataFrame, purchase_orders: DataFrame, transportation: DataFrame
) -> DataFrame:
    order_lines = get_current_lines(purchase_orders, "rm_id").withColumnRenamed(
        "rm_id", "ordered_rm_id"
    )
    weighings = transportation.groupBy("ticket_no").agg(
        F.min("weighed_at").alias("weighed_at"), latest_scale_weight()
    )
    fallbacks = {
        "rm_id": F.when(F.col("source") == "table", F.col("ordered_rm_id")),
        "arrival_utc": F.col("weighed_at"),
        "net_weight": F.when(is_finite_positive("scale_weight"), F.col("scale_weight")),
    }
    joined = join_dimension(
        join_dimension(bookings, order_lines, LINE_KEY), weighings, ["ticket_no"]
    )
    return joined.withColumns(
        {name: F.coalesce(name, expr) for name, expr in fallbacks.items()}
    ).select(*bookings.columns)
