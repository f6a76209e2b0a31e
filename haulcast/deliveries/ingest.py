"""Ingest receivals into typed tables and quarantine malformed records.

A typed table and its quarantine are the ``destination=table`` and ``destination=quarantine`` partitions
of one Parquet dataset. They are written in one pass and published together, so every row is always in
exactly one of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import (
    malformed_times,
    report_malformed,
    time_status,
    with_arrival_utc,
)
from haulcast.errors import InputError
from haulcast.functions.text import parse_number, parse_whole_number
from haulcast.functions.times import parse_utc
from haulcast.session import run_in_parallel
from haulcast.sources import csv_lines, files
from haulcast.sources.csv_records import CsvScan
from haulcast.sources.csv_tables import PARSERS, align_columns_by_header
from haulcast.sources.dataset import (
    GENERATED_ROW_NO_BASE,
    read_declared_columns,
    fill_missing_row_numbers,
)
from haulcast.sources.schemas import TABLES
from haulcast.sources.sinks import write_table

PARTITION_COLUMNS = ("destination", "arrival_month")

_RECEIVAL_TYPES = TABLES["receivals"].column_types
# CSV column -> (typed column, parser), in the order in which parse errors are reported.
_FILE_COLUMNS = {
    "rm_id": ("rm_id", parse_whole_number),
    "date_arrival": ("arrival_utc", parse_utc),
    "net_weight": ("net_weight", parse_number),
}


def destination(is_malformed: Column) -> Column:
    """Return ``quarantine`` for malformed rows and ``table`` otherwise."""
    return F.when(is_malformed, "quarantine").otherwise("table")


def normalise_receivals(receivals: DataFrame) -> DataFrame:
    """Add ``arrival_utc``, ``arrival_month``, ``time_status`` and ``destination``, keeping all input columns."""
    return (
        with_arrival_utc(receivals)
        .withColumns(
            {
                "arrival_month": F.trunc(F.to_date("arrival_utc"), "month"),
                "time_status": time_status(),
            }
        )
        .withColumn("destination", destination(F.expr("time_status = 'malformed'")))
    )


def store_normalised(
    receivals: DataFrame, path: str, *, strict: bool = False
) -> DataFrame:
    """Publish normalised receivals partitioned by month, enabling partition pruning in downstream jobs.

    With ``strict``, a malformed time fails the job before anything is written.
    """
    if strict:
        report_malformed(malformed_times(receivals), strict=True)
    return write_table(normalise_receivals(receivals), path, PARTITION_COLUMNS)


def load_exports(
    spark: SparkSession,
    exports: Sequence[tuple[str, str | None]],
    path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load CSV exports into one normalised table, with each export's zero-based index in ``export_no``.

    Each export is a pair of a path and a Spark datetime pattern (None for ISO style). The path is a file or a folder
    of files, plain or compressed, each with its own header. Existing ``row_no`` values are preserved, and missing ones
    continue from the maximum, in export order. Nothing is published if a ``row_no`` is duplicated or, with
    ``strict``, if a time is malformed.
    """
    if not exports:
        raise InputError("There is no export to load.")
    scans = run_in_parallel(spark, lambda export: CsvScan(spark, export[0]), exports)
    tables = [read_declared_columns(scan, "receivals") for scan in scans]
    row_offset = _max_assigned_row_no(scans, tables)
    for export_no, (scan, (_, time_format)) in enumerate(zip(scans, exports)):
        numbered = fill_missing_row_numbers(tables[export_no], row_offset).withColumn(
            "export_no", F.lit(export_no)
        )
        tables[export_no] = with_arrival_utc(numbered, time_format)
        row_offset += scan.n_records

    def validate(stored: DataFrame) -> None:
        (duplicate_row_no,) = (
            stored.groupBy("row_no")
            .count()
            .filter("count > 1")
            .agg(F.min("row_no"))
            .first()
        )
        if duplicate_row_no is not None:
            raise InputError(
                f"The exports give row_no {duplicate_row_no} to more than one row."
            )
        if strict:
            report_malformed(
                malformed_times(stored.filter("destination = 'quarantine'")),
                strict=True,
            )

    return write_table(
        normalise_receivals(reduce(DataFrame.unionByName, tables)),
        path,
        PARTITION_COLUMNS,
        validate,
    )


def parse_gate_receivals(scan: CsvScan) -> DataFrame:
    """Parse raw records into receivals with all declared columns and ``record_no``, using each file's own header.

    Malformed values become null. ``raw_line`` is populated for records with a malformed value and for all
    records of a file that is missing a required column.
    """
    has_required_columns = reduce(
        and_, (F.array_contains("header", name) for name in _FILE_COLUMNS)
    )
    raw = align_columns_by_header(
        scan,
        {name: [name] for name in _RECEIVAL_TYPES},
        is_complete=has_required_columns,
    )
    typed_columns = {
        f"typed_{name}": PARSERS.get(sql_type, F.col)(name)
        for name, sql_type in _RECEIVAL_TYPES.items()
    }
    is_parseable = " AND ".join(
        f"({name} IS NULL OR typed_{name} IS NOT NULL)" for name in _RECEIVAL_TYPES
    )
    return raw.withColumns(typed_columns).selectExpr(
        *(f"typed_{name} AS {name}" for name in _RECEIVAL_TYPES),
        f"if(is_complete AND {is_parseable}, NULL, record) AS raw_line",
        "record_no",
    )


def parse_receival_lines(
    lines: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Parse raw gate files into one typed row per record, restricted to the files in ``headers`` if given.

    Malformed fields become null and ``status`` names the first one; such records keep their ``raw_line``.
    """
    headers = _read_headers(lines) if headers is None else headers
    parsed = csv_lines.records(
        lines, headers, ["file_name"], list(_FILE_COLUMNS)
    ).withColumns(
        {f"typed_{name}": parse(name) for name, (_, parse) in _FILE_COLUMNS.items()}
    )
    error_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND typed_{name} IS NULL THEN 'bad_{name}'"
        for name in _FILE_COLUMNS
    )
    return parsed.withColumn(
        "status", F.expr(f"CASE {error_cases} ELSE 'ok' END")
    ).select(
        "row_no",
        "file_name",
        *[
            F.col(f"typed_{name}").alias(column)
            for name, (column, _) in _FILE_COLUMNS.items()
        ],
        "status",
        F.expr("if(status = 'ok', NULL, csv_line) AS raw_line"),
        destination(F.expr("status <> 'ok'")).alias("destination"),
    )


def ingest_new_files(lines: DataFrame, path: str) -> DataFrame:
    """Load the files not yet ingested into ``path``, and return all records loaded so far.

    Each run publishes one folder with its records and a manifest of their source files, so a file is
    either both loaded and listed or neither, even if a run is interrupted. Files are tracked by name, so
    they must be fully written when they appear.
    """
    spark = lines.sparkSession
    load_dirs = files.list_visible_children(spark, path)
    headers = _read_headers(lines)
    if load_dirs:
        loaded_files = spark.read.schema(headers.schema).parquet(
            *[f"{path}/{load}/files" for load in load_dirs]
        )
        headers = headers.join(loaded_files, "file_name", "anti")
    if not load_dirs or not headers.isEmpty():
        load_dirs.append(f"load={len(load_dirs) + 1}")
        with files.publishing(
            spark, f"{path}/{load_dirs[-1]}", replace=False
        ) as staging_dir:
            headers.write.parquet(f"{staging_dir}/files")
            manifest = spark.read.schema(headers.schema).parquet(f"{staging_dir}/files")
            parse_receival_lines(lines, manifest).write.partitionBy(
                "destination"
            ).parquet(f"{staging_dir}/records")
    schema = "row_no bigint, file_name string, rm_id bigint, arrival_utc timestamp_ntz, net_weight double"
    reader = spark.read.schema(f"{schema}, status string, raw_line string").option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*[f"{path}/{load}/records" for load in load_dirs])


def _read_headers(lines: DataFrame) -> DataFrame:
    return csv_lines.parse_file_headers(lines, ["file_name"], list(_FILE_COLUMNS))


def _max_assigned_row_no(scans: Sequence[CsvScan], tables: Sequence[DataFrame]) -> int:
    """Return the maximum ``row_no``. If every file has the column, return ``GENERATED_ROW_NO_BASE`` to avoid a scan."""
    if not any(scan.file_without("row_no") for scan in scans):
        return GENERATED_ROW_NO_BASE
    numbered = (
        table
        for scan, table in zip(scans, tables)
        if scan.header is None or "row_no" in scan.header
    )
    return max([0, *(table.agg(F.max("row_no")).first()[0] or 0 for table in numbered)])
