"""Locate and read the tables in a data folder, stored as Parquet or as the original CSV files."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, sum_of
from haulcast.session import run_in_parallel, materialised, create_small_dataframe
from haulcast.sources import csv_lines, csv_tables, files
from haulcast.sources.csv_records import CSV_SUFFIX_PATTERN, CsvScan, is_csv_name
from haulcast.sources.schemas import (
    ID_HEADER,
    OPTIONAL_DATASET_TABLES,
    REQUIRED_DATASET_TABLES,
    TABLES,
)

# Base for generated row numbers when only some rows have one. It is far above any source-supplied number.
GENERATED_ROW_NO_BASE = 1 << 62
_PARQUET_MAGIC = b"PAR1"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """Resolves tables by name from ``paths``, ``<folder>/<name>.parquet``, or the folder's CSV layout.

    A CSV table is a file or a folder of files. Files may be compressed, and extensions are case-insensitive. For
    jobs that read only receivals, ``folder`` may be that table's own path, or a folder of its CSV exports.
    """

    spark: SparkSession
    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)

    def find(self, name: str) -> str | None:
        """Return the path of a table, or None if it is missing."""
        path = next(filter(None, map(self._spelled_as, self._candidates(name))), None)
        return (
            self.folder
            if path is None and name == "receivals" and self._holds_only_exports()
            else path
        )

    def path(self, name: str) -> str:
        """Return the path of a required table, raising :class:`InputError` if it is missing."""
        path = self.find(name)
        if path is None:
            raise InputError(
                f"Table {name} is required but absent. Looked for: {', '.join(self._candidates(name))}"
            )
        return path

    def table(self, name: str) -> DataFrame:
        """Read a required table."""
        return read_table(self.spark, self.path(name), name)

    def for_rereading(self, name: str, columns: Iterable[str]) -> DataFrame:
        """Select columns of a table for repeated scans. CSV is materialised to scratch so it is parsed only once."""
        df = self.table(name)
        projected = df.select(*(column for column in columns if column in df.columns))
        return (
            materialised(projected)
            if is_csv_source(self.spark, self.path(name))
            else projected
        )

    def optional(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        path = self.find(name)
        return (
            read_table(self.spark, path, name)
            if path
            else create_small_dataframe(self.spark, [], TABLES[name].schema)
        )

    def names(self) -> list[str]:
        """Return the names of a forecaster's input tables, excluding missing optional ones."""
        return [*REQUIRED_DATASET_TABLES, *filter(self.find, OPTIONAL_DATASET_TABLES)]

    def tables(self) -> dict[str, DataFrame]:
        """Open all tables in :meth:`names` in parallel."""
        names = self.names()
        return dict(zip(names, run_in_parallel(self.spark, self.table, names)))

    def lines(self, name: str) -> DataFrame:
        """Read raw CSV lines from the Parquet table ``name``, or else from the files at its path or in the folder."""
        path = (
            self.path(name)
            if name in self.paths or self.folder is None
            else self.find(name) or self.folder
        )
        return (
            self.spark.read.parquet(path)
            if path.endswith(".parquet")
            else csv_lines.read_lines(self.spark, path)
        )

    def _candidates(self, name: str) -> list[str]:
        if name in self.paths:
            return [self.paths[name].rstrip("/")]
        if self.folder is None:
            return []
        folder = self.folder.rstrip("/")
        has_table_extension = is_csv_name(folder) or folder.endswith(".parquet")
        if name == "receivals" and (
            has_table_extension or files.is_file(self.spark, self.folder)
        ):
            return [folder]
        csv_paths = TABLES[name].csv_paths if name in TABLES else ()
        return [
            f"{folder}/{relative_path}"
            for relative_path in (f"{name}.parquet", *csv_paths)
        ]

    def _spelled_as(self, path: str) -> str | None:
        """Return ``path`` if it exists, otherwise a CSV path that differs only in its extension, or None."""
        if files.exists(self.spark, path):
            return path
        folder, basename = posixpath.split(path)
        names = filter(
            is_csv_name,
            (
                files.list_visible_children(self.spark, folder)
                if folder and is_csv_name(path)
                else ()
            ),
        )
        return next(
            (
                f"{folder}/{name}"
                for name in names
                if _strip_extension(name) == _strip_extension(basename)
            ),
            None,
        )

    def _holds_only_exports(self) -> bool:
        """Return whether the folder contains CSV files and no entry named after a known table."""
        if self.folder is None or "receivals" in self.paths:
            return False
        names = files.list_visible_children(self.spark, self.folder)
        return any(map(is_csv_name, names)) and TABLES.keys().isdisjoint(
            map(_strip_extension, names)
        )


Source = str | Dataset


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    """Return ``source`` if it is already a :class:`Dataset`, otherwise open it as a data folder."""
    return source if isinstance(source, Dataset) else Dataset(spark, str(source))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read required tables from a dataset, in the order of ``names``."""
    return [open_dataset(spark, source).table(name) for name in names]


def is_csv_source(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a CSV extension, is a folder containing CSV files, or is a non-Parquet file."""
    if is_csv_name(path) or path.endswith(".parquet"):
        return is_csv_name(path)
    if files.is_file(spark, path):
        return not files.starts_with(spark, path, _PARQUET_MAGIC)
    return any(map(is_csv_name, files.list_visible_children(spark, path)))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table ``name`` from CSV with its declared types, or else from Parquet."""
    needs_row_no = "row_no" in TABLES[name].column_types
    if is_csv_source(spark, path):
        return _apply_table_schema(
            csv_tables.read_text_columns(
                spark, path, "row_no" if needs_row_no else None
            ),
            name,
            path,
        )
    df = spark.read.parquet(path)
    if needs_row_no and "row_no" not in df.columns:
        df = _with_row_numbers(df)
    return _with_declared_columns(df, name, path)


def read_declared_columns(scan: CsvScan, name: str) -> DataFrame:
    """Read the typed columns of the table ``name`` plus ``record_no``, resolving columns by each file's own header.

    Files only need the required columns. Any other missing column is null, including ``row_no``.
    """
    spec = TABLES[name]
    column_aliases = {
        column: (column, ID_HEADER) if column == "id" else (column,)
        for column in spec.column_types
    }
    for column in spec.required:
        if invalid_file := scan.file_without(*column_aliases[column]):
            raise InputError(
                f"Table {name} at {invalid_file} lacks the required column {column}."
            )
    raw_df = csv_tables.align_columns_by_header(scan, column_aliases).select(
        *column_aliases, "record_no"
    )
    return csv_tables.cast_columns(raw_df, spec.column_types)


def fill_missing_row_numbers(records: DataFrame, offset: int) -> DataFrame:
    """Fill null ``row_no`` values with ``record_no + offset``, then drop ``record_no``."""
    return records.withColumn(
        "row_no", F.coalesce("row_no", F.col("record_no") + offset)
    ).drop("record_no")


def _apply_table_schema(raw_df: DataFrame, name: str, path: str) -> DataFrame:
    """Apply the declared schema of the table ``name`` to the string columns read from ``path``."""
    column_types = TABLES[name].column_types
    typed_df = csv_tables.cast_columns(
        raw_df, {ID_HEADER: column_types.get("id", "string"), **column_types}
    )
    return _with_declared_columns(typed_df, name, path)


def _strip_extension(name: str) -> str:
    return re.sub(CSV_SUFFIX_PATTERN, "", name).removesuffix(".parquet")


def _with_row_numbers(scan: DataFrame) -> DataFrame:
    """Add ``row_no`` to a Parquet scan, numbered from 1 across files in path order, regardless of input splits."""
    rows = scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    row_counts = rows.groupBy("_file").agg(F.count("*").alias("_n_rows"))
    file_offsets = accumulate(
        row_counts, [], ["_file"], {"_through": sum_of("_n_rows")}
    )
    row_no = F.expr("_through - _n_rows + _index + 1").alias(
        "row_no", metadata=csv_tables.GENERATED_ROW_NO_METADATA
    )
    return join_dimension(rows, file_offsets, ["_file"]).select(
        *(f"`{column}`" for column in scan.columns), row_no
    )


def _with_declared_columns(df: DataFrame, name: str, path: str) -> DataFrame:
    """Validate that required columns are present, and add missing optional columns as nulls."""
    spec = TABLES[name]
    existing_columns = set(df.columns)
    if (
        "id" in spec.required
        and "id" not in existing_columns
        and ID_HEADER in existing_columns
    ):
        df = df.withColumnRenamed(ID_HEADER, "id")
        existing_columns.add("id")
    for column in spec.required:
        if column not in existing_columns:
            raise InputError(
                f"Table {name} at {path} lacks the required column {column}."
            )
    null_columns = {
        column: F.lit(None).cast(sql_type)
        for column, sql_type in spec.column_types.items()
        if column not in existing_columns
    }
    if null_columns:
        _log.warning(
            "Table %s at %s lacks %s; jobs will see nulls there",
            name,
            path,
            ", ".join(null_columns),
        )
    return df.withColumns(null_columns) if null_columns else df
