"""Read CSV tables by column name, and write them so that every value survives a round trip.

Spark applies a declared schema by position, parses ``365.0`` as a null id and treats ``NA`` as a string. To avoid
this, files are read as strings and each column is then cast by name.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.functions.text import (
    missing_to_null,
    parse_boolean,
    parse_number,
    parse_whole_number,
    split_fields,
    unquote,
)
from haulcast.functions.times import parse_utc
from haulcast.sources import files
from haulcast.sources.csv_records import CsvScan

# Unlike in Spark's default dialect, embedded quotes are escaped by doubling and backslashes are literal.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

PARSERS = {
    "bigint": parse_whole_number,
    "int": lambda column: parse_whole_number(column).try_cast("int"),
    "double": parse_number,
    "boolean": parse_boolean,
    "timestamp_ntz": parse_utc,
    "date": lambda column: parse_utc(column).cast("date"),
}
_INFERRED_TYPES = ("bigint", "double", "boolean")

# Column metadata marking row numbers that were generated on read rather than supplied by the source.
GENERATED_ROW_NO_METADATA = {"counted": True}


def read_text_columns(
    spark: SparkSession,
    path: str,
    row_number_column: str | None = None,
    *,
    block_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as string columns.

    Empty lines and unnamed columns are skipped. Missing-value tokens and absent trailing fields become null, and a
    duplicate column name resolves to its first occurrence. If ``row_number_column`` is not in the header, it is added
    as a bigint row number in file order.
    """
    scan = CsvScan(spark, path, block_bytes=block_bytes)
    if scan.header is None:
        raise InputError(f"The files in {path} differ in their header.")
    positions = _get_column_positions(scan.header)
    columns = [
        F.get("fields", position).alias(name) for name, position in positions.items()
    ]
    if row_number_column and row_number_column not in positions:
        columns.append(
            F.col("record_no").alias(
                row_number_column, metadata=GENERATED_ROW_NO_METADATA
            )
        )
    return _normalise_fields(
        scan.records().withColumn("fields", split_fields("record")).select(*columns),
        positions,
    )


def align_columns_by_header(
    scan: CsvScan, column_aliases: Mapping[str, Sequence[str]], **file_columns: Column
) -> DataFrame:
    """Read records from files whose headers may differ, with a string column for each key of ``column_aliases``.

    Each column is read from the first of its aliases found in the file's header, and ``<key>_at`` holds that position.
    Both are null if no alias matches. Positions are resolved once per block to avoid joining records with headers.
    """
    positions = {
        f"{column}_at": F.coalesce(
            *(F.nullifzero(F.array_position("header", name)) for name in aliases)
        ).cast("int")
        for column, aliases in column_aliases.items()
    }
    records = scan.records(**positions, **file_columns).withColumn(
        "fields", split_fields("record")
    )
    fields = {
        column: F.try_element_at("fields", f"{column}_at") for column in column_aliases
    }
    return _normalise_fields(records.withColumns(fields).drop("fields"), column_aliases)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``column_types``, ignoring absent columns. An unparseable value fails the job."""
    target_types = {
        name: column_types.get(name, "string")
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.withColumns(
        {
            name: _parse_column(name, sql_type)
            for name, sql_type in target_types.items()
            if sql_type != "string"
        }
    )


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV table. If ``column_types`` is omitted, types are inferred with an extra pass over the data."""
    raw_df = read_text_columns(spark, path)
    return cast_columns(
        raw_df, _infer_types(raw_df) if column_types is None else column_types
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Publish ``df`` as a folder of CSV files, preserving surrounding whitespace, line breaks and microseconds."""
    with files.publishing(df.sparkSession, path) as staging_path:
        df.write.options(**CSV_OPTIONS).csv(staging_path, header=True)


def _normalise_fields(df: DataFrame, column_names: Collection[str]) -> DataFrame:
    unquoted = df.withColumns(
        {name: unquote(_quote_identifier(name)) for name in column_names}
    )
    return unquoted.withColumns(
        {name: missing_to_null(_quote_identifier(name)) for name in column_names}
    )


def _get_column_positions(header: Sequence[str]) -> dict[str, int]:
    """Map each name to its first position. Spark is case-insensitive, so names differing only in case get a suffix."""
    positions = {name: header.index(name) for name in header if name}
    lowercase_names = [name.lower() for name in positions]
    return {
        (
            name
            if name == lower or lowercase_names.count(lower) == 1
            else f"{name}{positions[name]}"
        ): positions[name]
        for name, lower in zip(positions, lowercase_names)
    }


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _parse_column(name: str, sql_type: str) -> Column:
    column = _quote_identifier(name)
    parse_error = F.raise_error(
        F.concat(
            F.lit(f"Column {name} has a value that is not of type {sql_type}: "), column
        )
    )
    return F.when(
        F.isnotnull(column), F.coalesce(PARSERS[sql_type](column), parse_error)
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Infer each column's type as the first of bigint, double and boolean that parses all its values, else string."""

    def infer_column_type(column: str) -> Column:
        candidates = [
            F.when(F.count(PARSERS[sql_type](column)) == F.count(column), sql_type)
            for sql_type in _INFERRED_TYPES
        ]
        return F.coalesce(*candidates, F.lit("string"))

    return dict(
        zip(
            df.columns,
            df.agg(
                *[infer_column_type(_quote_identifier(name)) for name in df.columns]
            ).first(),
        )
    )
