"""Read raw CSV files into a DataFrame of lines and parse each file using its own header.

Files from gates and uploads have differing schemas, which Spark's CSV reader does not support. The lines
DataFrame has ``file_name``, ``row_no`` and ``csv_line`` columns; each file's lowest ``row_no`` is its header.
"""

from __future__ import annotations

import codecs
import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.functions.text import field_values, missing_to_null, split_fields, unquote
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, sum_of
from haulcast.sources import files
from haulcast.sources.csv_bytes import (
    DECOMPRESSION_ERRORS,
    DECOMPRESSORS,
    SPARK_NATIVE_SUFFIXES,
    open_csv,
)
from haulcast.sources.csv_records import build_csv_glob

_TASK_DECOMPRESSED_SUFFIXES = tuple(
    suffix for suffix in DECOMPRESSORS if suffix not in SPARK_NATIVE_SUFFIXES
)
_BATCH_BYTES = 4 << 20


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a plain or compressed CSV file, or of all CSV files under a folder.

    ``file_name`` is relative to the folder and ``row_no`` is the line number. Blank lines before a header are skipped.
    An empty file yields one empty line so that it still appears in the result. A corrupt compressed file fails the job
    that reads the lines, with the file name in the error.
    """
    if not files.exists(spark, path):
        raise InputError(f"There is no CSV file or folder at {path}.")
    is_folder = files.is_folder(spark, path)

    def scan(file_format: str, compressions: Sequence[str]) -> DataFrame:
        options = (
            {
                "recursiveFileLookup": True,
                "pathGlobFilter": build_csv_glob(compressions),
            }
            if is_folder
            else {}
        )
        return spark.read.load(files.escape_glob(path), file_format, **options)

    if not is_folder and path.lower().endswith(_TASK_DECOMPRESSED_SUFFIXES):
        lines = _read_compressed_lines(scan("binaryFile", _TASK_DECOMPRESSED_SUFFIXES))
    else:
        lines = add_line_numbers(scan("text", SPARK_NATIVE_SUFFIXES))
        if (
            is_folder
            and files.describe_listing(
                compressed_files := scan("binaryFile", _TASK_DECOMPRESSED_SUFFIXES)
            )[0]
        ):
            lines = lines.union(_read_compressed_lines(compressed_files))
    empty_files = files.list_empty_files(
        scan("binaryFile", (*SPARK_NATIVE_SUFFIXES, *_TASK_DECOMPRESSED_SUFFIXES))
    ).selectExpr("1L", "path", "''")
    folder = (
        files.qualify_path(spark, path)
        if is_folder
        else posixpath.dirname(files.qualify_path(spark, path))
    )
    prefix_length = len(folder.rstrip("/")) + 1
    return lines.union(empty_files).withColumn(
        "file_name", F.substr("file_name", F.lit(prefix_length + 1))
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines of a text scan and return them from each header onwards, with the full path as ``file_name``.

    Large files are read in parallel blocks. A first pass counts the lines in each block, so line numbers
    can be assigned without sorting or shuffling the lines.
    """
    lines = text_df.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _serial",
        "value AS csv_line",
    )
    file_window = Window.partitionBy("_file")
    blocks = (
        lines.groupBy("_file", "_block")
        .agg(
            F.expr("count(*) AS _n_lines"),
            F.expr("max(_serial) AS _last_serial"),
            F.expr(
                r"min(_serial) FILTER (WHERE csv_line RLIKE r'\S') AS _first_filled"
            ),
        )
        .withColumn(
            "_shift",
            F.sum("_n_lines").over(file_window.orderBy("_block"))
            - F.col("_last_serial"),
        )
        .withColumn(
            "_header_row",
            F.min(F.col("_first_filled") + F.col("_shift")).over(file_window),
        )
        .selectExpr(
            "_file",
            "_block",
            "_shift",
            "_header_row",
            "url_decode(replace(_file, '+', '%2B')) AS file_name",
        )
    )
    numbered = join_dimension(lines, blocks, ["_file", "_block"]).withColumn(
        "row_no", F.expr("_serial + _shift")
    )
    return numbered.filter("row_no >= nvl(_header_row, 1)").select(
        "row_no", "file_name", "csv_line"
    )


def renumber_across_files(lines: DataFrame) -> DataFrame:
    """Convert the per-file ``row_no`` from :func:`read_lines` to a global row number, ordered by file name."""
    line_counts = lines.groupBy("file_name").agg(F.max("row_no").alias("n_lines"))
    cumulative_counts = accumulate(
        line_counts, [], ["file_name"], {"n_through": sum_of("n_lines")}
    )
    row_no_expr = "row_no + n_through - n_lines AS row_no"
    return join_dimension(lines, cumulative_counts, ["file_name"]).selectExpr(
        row_no_expr, "file_name", "csv_line"
    )


def parse_file_headers(
    lines: DataFrame, file_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per file with ``header_row`` and each column's 1-based position (or null) in ``<column>_at``."""
    first_lines = lines.groupBy(*file_keys).agg(
        F.expr("min(struct(row_no, csv_line)) AS _first")
    )
    return first_lines.withColumn("_names", field_values("_first.csv_line")).select(
        *file_keys,
        F.expr("_first.row_no AS header_row"),
        *[
            F.nullifzero(F.array_position("_names", name))
            .cast("int")
            .alias(f"{name}_at")
            for name in columns
        ],
    )


def records(
    lines: DataFrame,
    headers: DataFrame,
    file_keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the non-empty data lines with ``columns`` parsed as strings, using the positions in ``headers``.

    Missing-value tokens, absent columns and absent trailing fields become null.
    """
    data_lines = join_dimension(
        lines.filter("csv_line <> ''"), headers, file_keys, "inner"
    ).filter("row_no <> header_row")
    return (
        data_lines.withColumn("_fields", split_fields("csv_line"))
        .withColumns(
            {name: F.try_element_at("_fields", f"{name}_at") for name in columns}
        )
        .select(*dict.fromkeys([*lines.columns, *columns]))
        .withColumns({name: unquote(name) for name in columns})
        .withColumns({name: missing_to_null(name) for name in columns})
    )


def _read_compressed_lines(listing: DataFrame) -> DataFrame:
    """Read lines like :func:`add_line_numbers`, from a ``binaryFile`` scan of files that Spark cannot decompress."""
    _, _, has_direct_access = files.describe_listing(listing)
    compressed_files = (
        listing.select("path")
        if has_direct_access
        else listing.select("path", "content")
    )
    lines = compressed_files.mapInArrow(
        _decompress_files, "row_no bigint, file_name string, csv_line binary"
    )
    return lines.withColumn("csv_line", F.col("csv_line").cast("string"))


def _decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            yield from _read_file_lines(file["path"], file.get("content"))
        except DECOMPRESSION_ERRORS as error:
            raise InputError(
                f"{file['path']} is cut off or damaged: {error}."
            ) from error


def _read_file_lines(path: str, content: bytes | None) -> Iterator[pa.RecordBatch]:
    with open_csv(path, content) as stream:
        line_offset, lines = 0, [stream.readline().removeprefix(codecs.BOM_UTF8)]
        while lines[0].isspace():
            line_offset, lines = line_offset + 1, [stream.readline()]
        while lines:
            line_numbers = pa.array(
                range(line_offset + 1, line_offset + len(lines) + 1), pa.int64()
            )
            stripped_lines = [stream.as_written(line).rstrip(b"\r\n") for line in lines]
            yield pa.record_batch(
                {
                    "row_no": line_numbers,
                    "file_name": pa.repeat(path, len(lines)),
                    "csv_line": stripped_lines,
                }
            )
            line_offset, lines = line_offset + len(lines), stream.readlines(
                _BATCH_BYTES
            )
