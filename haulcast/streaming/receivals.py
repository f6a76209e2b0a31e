"""Streaming versions of the delivery jobs, reading from the receivals stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import TimeLike, filter_deliveries, with_arrival_utc
from haulcast.deliveries.cumulative import top_daily_curves
from haulcast.deliveries.ingest import (
    destination,
    parse_gate_receivals,
    normalise_receivals,
)
from haulcast.deliveries.rankings import TOP_K, top_k_by_weight
from haulcast.functions.numbers import total
from haulcast.functions.times import as_utc_datetime
from haulcast.session import run_in_parallel, create_small_dataframe
from haulcast.sources import files
from haulcast.sources.csv_records import CsvScan
from haulcast.sources.dataset import fill_missing_row_numbers
from haulcast.sources.schemas import TABLES
from haulcast.sources.stored_table import StoredTable, shard_by_id_range
from haulcast.streaming.runner import StreamRun, first_row_no

BOOKING_KEY = ["ticket_no", "rm_id", "arrival_utc", "net_weight"]

_N_SALTS = 256


def ingest(receivals: DataFrame, run: StreamRun) -> DataFrame:
    """Normalise receivals and append each to the typed table or its quarantine, in one atomic write."""
    return run.append_to(normalise_receivals(receivals), "receivals", ["destination"])


def ingest_files(input_dir: str, run: StreamRun) -> DataFrame:
    """Like :func:`ingest`, for a landing folder with any mix of CSV exports, gate CSV files, and Parquet files.

    Quoted fields may contain line breaks, and a line truncated inside quotes does not affect other records.
    Malformed records are quarantined with their ``raw_line`` instead of failing the stream.
    """
    spark = run.spark
    table = StoredTable(
        spark, f"{run.folder}/receivals", F.expr("int(destination = 'quarantine')")
    )

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        paths = [path for (path,) in new_files.collect()]
        parquet_paths = [
            files.escape_glob(path) for path in paths if path.endswith(".parquet")
        ]
        df = spark.read.schema(
            f"{TABLES['receivals'].schema}, raw_line string"
        ).parquet(*parquet_paths)
        if csv_paths := [path for path in paths if not path.endswith(".parquet")]:
            csv_df = parse_gate_receivals(CsvScan(spark, csv_paths, cut_lines=True))
            df = df.unionByName(
                fill_missing_row_numbers(csv_df, first_row_no(batch_id))
            )
        is_malformed = F.expr("raw_line IS NOT NULL OR time_status = 'malformed'")
        table.append(
            normalise_receivals(df).withColumn(
                "destination", destination(is_malformed)
            ),
            batch_id,
        )

    run.for_each_batch(run.new_files(input_dir), process_batch)
    return table.read()


def maintain_weekly_totals(receivals: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain a stored table of delivery totals per material and week (Monday to Sunday)."""
    weekly_totals = (
        filter_deliveries(receivals)
        .groupBy(
            "rm_id", F.expr("date_sub(arrival_day, weekday(arrival_day)) AS week_start")
        )
        .agg(
            F.expr("count(*) AS n_deliveries"),
            F.expr("nvl(sum(net_weight), 0) AS total_weight"),
            F.expr("max(arrival_utc) AS last_arrival"),
        )
    )
    table = StoredTable(run.spark, f"{run.folder}/weeks", F.year("week_start"))
    run.for_each_batch(
        weekly_totals,
        lambda batch_df, batch_id: table.upsert(
            batch_df, ["rm_id", "week_start"], batch_id
        ),
    )
    return table.read()


def maintain_top_curves(
    receivals: DataFrame, run: StreamRun, start: TimeLike, end: TimeLike, k: int = TOP_K
) -> DataFrame:
    """Publish the daily curves of the period's top ``k`` materials by weight after each batch.

    Daily totals are stored for all materials, so one that enters the top ``k`` later still has a complete curve.
    Ranking uses a stored total per material, and daily totals are read back only for the top ``k``.
    """
    run.require_unchanged(
        "period", f"the period from {as_utc_datetime(start)} to {as_utc_datetime(end)}"
    )
    daily_table, totals_table = (
        StoredTable(run.spark, f"{run.folder}/{name}", shard_by_id_range("rm_id"))
        for name in ("days", "totals")
    )
    curves_table = StoredTable(run.spark, f"{run.folder}/curves")

    def process_batch(daily_deltas: DataFrame, batch_id: int) -> None:
        total_deltas = daily_deltas.groupBy("rm_id").agg(
            F.sum("day_weight").alias("total_weight")
        )
        run_in_parallel(
            run.spark,
            lambda args: _upsert_totals(*args, batch_id),
            [(daily_table, daily_deltas), (totals_table, total_deltas)],
        )
        top_materials = create_small_dataframe(
            run.spark,
            top_k_by_weight(totals_table.read(), k).select("rm_id").collect(),
            "rm_id bigint",
        )
        curves_table.replace(
            top_daily_curves(
                daily_table.matching(top_materials, daily_deltas.schema), k
            ),
            batch_id,
        )

    def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("rm_id", "arrival_day").agg(
            total("net_weight").alias("day_weight")
        )

    deliveries = filter_deliveries(receivals, start, end).select(
        "rm_id", "arrival_day", "net_weight"
    )
    run.for_each_batch(
        deliveries,
        lambda batch_df, batch_id: process_batch(aggregate_by_day(batch_df), batch_id),
    )
    return curves_table.read()


def deduplicate_bookings(receivals: DataFrame, run: StreamRun) -> DataFrame:
    """Append the first occurrence of each ticketed booking. Rows without a ticket pass through and need no state.

    Deduplicate on a salted key first to limit skew: only a few copies of a hot key reach the final task.
    """
    arrivals = with_arrival_utc(receivals)
    salted_df = arrivals.filter("ticket_no IS NOT NULL").select(
        *BOOKING_KEY, F.pmod(F.xxhash64("row_no"), _N_SALTS).alias("salt")
    )
    deduplicated_df = salted_df.dropDuplicates().drop("salt").dropDuplicates()
    return run.append_to(
        deduplicated_df.union(
            arrivals.filter("ticket_no IS NULL").select(*BOOKING_KEY)
        ),
        "bookings",
    )


def _upsert_totals(table: StoredTable, deltas: DataFrame, batch_id: int) -> None:
    """Add the last column of ``deltas`` to the stored totals, using the other columns as the key."""
    *keys, value_col = deltas.columns
    table.merge(
        deltas,
        keys,
        lambda df: df.groupBy(*keys).agg(F.sum(value_col).alias(value_col)),
        batch_id,
    )
