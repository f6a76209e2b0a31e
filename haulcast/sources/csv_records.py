"""Read CSV files of any size in parallel blocks, including files with multiline fields.

Each block is a DataFrame row with a file path and a byte range. A block cannot determine whether it starts inside a
quoted field, but it can compute its final quote state and record count for both cases. The first pass adds these to
each row, and a prefix scan resolves each block's initial state and record offset. In the second pass, each row has
everything its task needs, so no text is shuffled or copied, and nothing is collected or broadcast.

Text is moved only for two kinds of non-seekable file. A large compressed file is decompressed by a single task and
its records are then repartitioned. A large file that only Spark can open is first materialised in chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from haulcast.errors import InputError
from haulcast.functions.text import field_values
from haulcast.operators.ordered import Frame, Measure, accumulate, max_of, sum_of
from haulcast.operators.skew import GroupSizes
from haulcast.session import materialised, get_parallelism
from haulcast.sources import files
from haulcast.sources.csv_blocks import BlockReader
from haulcast.sources.csv_bytes import (
    DECOMPRESSION_ERRORS,
    DECOMPRESSORS,
    SPARK_NATIVE_SUFFIXES,
    get_decompressor,
)
from haulcast.sources.csv_pieces import CsvChunks, make_chunk_reader

_COMPRESSION_PATTERN = "|".join(map(re.escape, DECOMPRESSORS))
_COMPRESSED_SUFFIX_PATTERN = rf"(?i)(?:{_COMPRESSION_PATTERN})$"
CSV_SUFFIX_PATTERN = rf"(?i)\.csv(?:{_COMPRESSION_PATTERN})?$"

_MIN_BLOCK_BYTES = 2 << 20
_MAX_BLOCK_BYTES = 128 << 20
_WHOLE_FILE_BYTES = 1 << 62
# A file that decompresses to more than this many blocks is repartitioned across tasks.
_MAX_BLOCKS_PER_TASK = 2
_BLOCK_COLUMNS = ("path", "start", "stop")
_CONTENT_COLUMNS = ("content", "piece", "beyond")
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "opens": pa.bool_(),
        "n_if_outside": pa.int64(),
        "stays_open": pa.bool_(),
        "n_if_within": pa.int64(),
        "n_bytes": pa.int64(),
        "lead_bytes": pa.int64(),
        "header_line": pa.binary(),
        "is_indivisible": pa.bool_(),
        "damage": pa.string(),
    }
)


def is_csv_name(path: str) -> bool:
    """Return whether the path has a CSV extension such as ``.csv`` or ``.csv.gz``, ignoring case."""
    return re.search(CSV_SUFFIX_PATTERN, path.rstrip("/")) is not None


def build_csv_glob(compression_suffixes: Sequence[str] = ("", *DECOMPRESSORS)) -> str:
    """Build a case-insensitive glob for names ending in ``.csv`` followed by one of ``compression_suffixes``."""
    extensions = ",".join(f".csv{suffix}" for suffix in compression_suffixes)
    return "*{%s}" % re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", extensions
    )


class CsvScan:
    """A scan over a list of CSV files, a single file, or a folder searched recursively.

    If the folder name has a CSV extension, all its files are read. Otherwise, only files with a CSV extension are.
    Tasks open files through PyArrow. When only Spark can open them, plain and gzip files can still be any size
    unless they use CR-only line endings, and other compressed files are limited to 2 GB.

    Blank lines before the header and empty lines between records are skipped. A truncated or corrupt compressed file
    raises an error naming the file. So does a file that ends inside a quoted field, unless ``cut_lines`` is set, in
    which case a line with an unterminated quote is isolated as its own record. ``block_bytes`` does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sequence[str],
        *,
        cut_lines: bool = False,
        block_bytes: int | None = None,
    ):
        self._listing = _list_files(spark, source)
        self._cut_lines = cut_lines
        n_files, n_bytes, self._is_direct = files.describe_listing(self._listing)
        split_bytes = block_bytes or _choose_block_bytes(spark, n_bytes)
        max_blocks = n_files + n_bytes // split_bytes
        self._n_tasks = max(
            1, min(max_blocks, get_parallelism(spark)), n_bytes // _MAX_BLOCK_BYTES
        )

        is_large = _is_large_text_file(block_bytes or _MAX_BLOCK_BYTES)
        self._whole_files = self._listing.where(~is_large).select("path", "content")
        self._pieces, block_dfs, group_sizes = (
            None,
            [self._cut(split_bytes)],
            GroupSizes(max_blocks, max_blocks),
        )
        if not self._is_direct and not self._listing.where(is_large).isEmpty():
            self._pieces = CsvChunks(_list_files(spark, source, "text").where(is_large))
            group_sizes = None
            block_dfs.append(self._pieces.for_summaries(cut_lines))

        summaries = (
            df.mapInArrow(
                partial(_summarise_blocks, cut_lines),
                from_arrow_schema(_BLOCK_SUMMARY_SCHEMA),
            )
            for df in block_dfs
        )
        self._blocks = materialised(
            _resolve_block_states(reduce(DataFrame.union, summaries), group_sizes)
        )
        (
            error_message,
            n_files_read,
            self.n_records,
            uncompressed_bytes,
            self._largest_file,
            *headers,
        ) = self._blocks.selectExpr(
            *(
                "min(fault)",
                "count_if(start = 0)",
                "nvl(sum(n_records), 0)",
                "nvl(sum(n_bytes), 0)",
            ),
            *(
                f"nvl(max(n_bytes) FILTER (WHERE stop = {_WHOLE_FILE_BYTES}), 0)",
                "min(header)",
                "max(header)",
            ),
        ).first()
        self._block_bytes = block_bytes or _choose_block_bytes(
            spark, uncompressed_bytes
        )
        if not error_message and n_files_read < n_files:
            empty_files = files.list_empty_files(self._listing).where(
                F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
            )
            (error_message,) = empty_files.selectExpr(
                "min(path) || ' is cut off or damaged: it has no bytes.'"
            ).first()
        if error_message:
            raise InputError(error_message)
        # Column names shared by all files that have a header, or None if the headers differ.
        self.header: list[str] | None = (
            (headers[0] or []) if headers[0] == headers[1] else None
        )

    def records(self, **file_columns: Column) -> DataFrame:
        """Return each ``record`` as a string with its ``record_no``, numbered from 1 across all files in path order.

        ``file_columns`` adds columns defined as expressions over a file's ``path`` and ``header`` (its column names).
        """
        blocks = self._blocks.where("n_records > 0")
        record_dfs = []
        if self._pieces:
            record_dfs.append(
                self._read(
                    self._pieces.for_records(self._blocks).where("n_records > 0"),
                    file_columns,
                )
            )
        if self._largest_file > (
            max_task_bytes := _MAX_BLOCKS_PER_TASK * self._block_bytes
        ):
            is_oversized = F.expr(
                f"stop <=> {_WHOLE_FILE_BYTES} AND n_bytes > {max_task_bytes}"
            )
            blocks, oversized = blocks.where(~is_oversized), blocks.where(is_oversized)
            record_dfs.append(
                _repartition_records(
                    self._read(self._openable(oversized), file_columns),
                    oversized,
                    self._block_bytes,
                )
            )
        records = reduce(
            DataFrame.union,
            record_dfs,
            self._read(self._openable(blocks), file_columns),
        )
        return records.withColumn("record", F.col("record").cast("string"))

    def file_without(self, *column_names: str) -> str | None:
        """Return the first file whose header contains none of ``column_names``, or None."""
        if self.header and not set(column_names).isdisjoint(self.header):
            return None
        return (
            self._blocks.where(~F.arrays_overlap("header", F.lit(list(column_names))))
            .agg(F.min("path"))
            .first()[0]
        )

    def _cut(self, block_bytes: int) -> DataFrame:
        if not self._is_direct:
            return self._whole_files.selectExpr(
                "*", "0L AS start", f"{_WHOLE_FILE_BYTES} AS stop"
            )
        size_expr = f"if(path RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}', {_WHOLE_FILE_BYTES}, {block_bytes:d})"
        offsets = self._listing.selectExpr(
            "path", f"explode(sequence(0L, length - 1, {size_expr})) AS start"
        )
        return offsets.selectExpr("*", f"start + {size_expr} AS stop").repartition(
            self._n_tasks
        )

    def _openable(self, blocks: DataFrame) -> DataFrame:
        return (
            blocks.repartition(self._n_tasks)
            if self._is_direct
            else self._whole_files.join(blocks, "path")
        )

    def _read(self, blocks: DataFrame, file_columns: dict[str, Column]) -> DataFrame:
        passthrough_columns = [
            column.alias(name) for name, column in file_columns.items()
        ]
        content_columns = [name for name in _CONTENT_COLUMNS if name in blocks.columns]
        blocks = blocks.select(
            *_BLOCK_COLUMNS,
            "starts_within",
            "n_before",
            *content_columns,
            *passthrough_columns,
        )
        schema = (
            StructType([blocks.schema[name] for name in file_columns])
            .add("record_no", "long")
            .add("record", "binary")
        )
        return blocks.mapInArrow(
            partial(_read_records, self._cut_lines, list(file_columns)), schema
        )


def _choose_block_bytes(spark: SparkSession, n_bytes: int) -> int:
    return min(
        max(n_bytes // get_parallelism(spark) + 1, _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES
    )


def _is_large_text_file(threshold_bytes: int) -> Column:
    """Match files above ``threshold_bytes`` that Spark can read as text. Uses only metadata, so no file is opened."""
    unsupported_suffixes = "|".join(
        re.escape(suffix)
        for suffix in DECOMPRESSORS
        if suffix not in SPARK_NATIVE_SUFFIXES
    )
    return F.expr(
        f"_metadata.file_size > {threshold_bytes:d} AND _metadata.file_name NOT RLIKE r'(?i)({unsupported_suffixes})$'"
    )


def _repartition_records(
    records: DataFrame, blocks: DataFrame, block_bytes: int
) -> DataFrame:
    """Repartition the ``records`` of oversized ``blocks`` into contiguous ranges of about ``block_bytes`` each."""
    n_records, n_bytes = blocks.agg(F.sum("n_records"), F.sum("n_bytes")).first()
    n_partitions = min(n_records, n_bytes // block_bytes + 1)
    return records.repartitionById(
        n_partitions,
        F.expr(f"int(record_no DIV {n_records // n_partitions + 1} % {n_partitions})"),
    )


def _list_files(
    spark: SparkSession, source: str | Sequence[str], file_format: str = "binaryFile"
) -> DataFrame:
    reader = spark.read.format(file_format).options(
        recursiveFileLookup=True, lineSep="\n"
    )
    if not isinstance(source, str):
        return reader.load([files.escape_glob(path) for path in source])
    if files.is_folder(spark, source) and not is_csv_name(source):
        reader = reader.option("pathGlobFilter", build_csv_glob())
    try:
        return reader.load(
            files.escape_glob(source) if files.exists(spark, source) else source
        )
    except AnalysisException as error:
        raise InputError(f"There is no CSV file or folder at {source}.") from error


def _resolve_block_states(
    summaries: DataFrame, group_sizes: GroupSizes | None
) -> DataFrame:
    """Resolve each block's initial quote state and record offset with a prefix scan.

    A block preserves, toggles or unconditionally sets the quote state. Its initial state is therefore the last state
    that was set, inverted once for each toggling block since.
    """

    def accumulate_per_file(blocks: DataFrame, **measures: Measure) -> DataFrame:
        return accumulate(blocks, ["path"], ["start"], measures, group_sizes)

    with_flip_counts = accumulate_per_file(
        summaries,
        flips=sum_of(F.expr("int(opens AND NOT stays_open)"), Frame.BEFORE),
        header=max_of("header_line"),
    )
    state_reset = F.expr(
        "if(opens = stays_open, struct(start, int(opens) + nvl(flips, 0) AS state), NULL)"
    )
    with_states = (
        accumulate_per_file(
            with_flip_counts,
            last_setting=max_of(state_reset, Frame.BEFORE),
            last_start=max_of("start", Frame.WHOLE),
        )
        .withColumn(
            "starts_within",
            F.expr("(nvl(last_setting.state, 0) + nvl(flips, 0)) % 2 = 1"),
        )
        .withColumn("n_records", F.expr("if(starts_within, n_if_within, n_if_outside)"))
    )
    error_expr = """CASE
        WHEN is_indivisible AND start < last_start
            THEN ' can be opened only by Spark, which needs a header that ends in LF at the start of so large a file.'
        WHEN start = last_start AND if(starts_within, stays_open, opens) THEN ' ends within a quoted field.'
        ELSE damage END"""
    with_running_counts = accumulate(
        with_states,
        [],
        ["path", "start"],
        {"n_through": sum_of("n_records")},
        group_sizes,
    )
    return with_running_counts.withColumn(
        "names", field_values("string(header)")
    ).selectExpr(
        *(*_BLOCK_COLUMNS, "starts_within", "n_records", "n_bytes", "lead_bytes"),
        "n_through - n_records AS n_before",
        "slice(names, 1, array_max(transform(names, (name, i) -> if(name = '', 0, i + 1)))) AS header",
        f"path || {error_expr} AS fault",
    )


def _summarise_blocks(
    cut_lines: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in _iter_blocks(batches):
        location = [block.get(name) for name in _BLOCK_COLUMNS]
        try:
            with _reader(block, cut_lines) as reader:
                outside_quotes, inside_quotes = reader.outcomes()
                header = None if block["start"] else reader.header
                is_unsplittable = "piece" in block and (
                    reader.ends_in_cr or not reader.header
                )
                summary = (
                    *location,
                    *outside_quotes,
                    *inside_quotes,
                    reader.n_bytes,
                    reader.lead_bytes,
                    header,
                    is_unsplittable,
                    None,
                )
        except (
            DECOMPRESSION_ERRORS if get_decompressor(block["path"]) else EOFError
        ) as error:
            summary = (
                *location,
                False,
                0,
                False,
                0,
                0,
                0,
                None,
                False,
                f" is cut off or damaged: {error}.",
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array([summary], pa.struct(_BLOCK_SUMMARY_SCHEMA))
        )


def _read_records(
    cut_lines: bool, carried: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, block in _iter_blocks(batches):
        record_offset = block["n_before"]
        with _reader(block, cut_lines) as reader:
            for records in reader.records(block["starts_within"]):
                columns = {
                    name: row[name].take(np.zeros(len(records), np.int32))
                    for name in carried
                }
                record_numbers = record_offset + np.arange(1, len(records) + 1)
                yield pa.record_batch(
                    columns | {"record_no": record_numbers, "record": records}
                )
                record_offset += len(records)


def _reader(block: dict, cut_lines: bool) -> BlockReader:
    if "piece" in block:
        return make_chunk_reader(block, cut_lines)
    return BlockReader(
        *(block[name] for name in _BLOCK_COLUMNS), cut_lines, block.get("content")
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, dict]]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch[i : i + 1], batch[i : i + 1].to_pylist()[0]
