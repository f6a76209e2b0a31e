"""Read WARC archives in parallel blocks, without mistaking payload bytes for a record boundary.

A payload can contain arbitrary bytes, even a nested archive, so record boundaries cannot be determined from a block
alone. However, each record gives the offset of the next. Tasks emit every candidate offset with its successor, and
pointer jumping finds those reachable from the start of the file. Only offsets are shuffled, never payloads.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.llm import warc_format
from haulcast.llm.documents import materialise
from haulcast.llm.warc_format import Fields, InvalidRecordError
from haulcast.session import get_parallelism
from haulcast.sources.files import open_in_task

# Placeholder for a null URL, since a response record requires a target URI.
NO_URL = "about:invalid"

_BLOCKS_PER_TASK = 32
_BUFFER_BYTES = 1 << 20
_CANDIDATES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files under ``path``."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile").load(path, **options).select("path", "length")
    )


def read_archives(files: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Read all records from ``files`` (``path``, ``length``). The result does not depend on ``block_bytes``.

    Returns ``path``, ``offset``, ``record_type``, ``url``, ``headers`` (keyed by lower-case name), ``payload``,
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1). A revisit record has a null payload, with the length and
    digest of the original payload. ``page_id`` and ``refers_to`` are null in archives from other writers.

    Paths must include a URI scheme, as those from :func:`list_archives` and the writer do. ``.gz`` files are read as
    gzip members. Empty files and null paths are skipped, and duplicate file entries are read once. If a file has a
    corrupt record, the job fails with its path and byte offset.
    """
    files = files.select("path", "length").dropna().where("length > 0").distinct()
    n_blocks = F.ceil(F.col("length") / block_bytes)
    total_blocks, max_file_blocks = (
        files.agg(F.sum(n_blocks), F.max(n_blocks)).fillna(1).first()
    )
    n_tasks = max(
        min(total_blocks, get_parallelism(files.sparkSession)),
        total_blocks // _BLOCKS_PER_TASK,
    )

    def partition_ranges(offsets: DataFrame) -> DataFrame:
        block_end = F.col("offset") - F.col("offset") % block_bytes + block_bytes
        return offsets.select("path", "offset", block_end.alias("end")).repartition(
            n_tasks
        )

    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    )
    blocks = partition_ranges(files.select("path", block_starts.alias("offset")))
    candidates = materialise(
        blocks.mapInArrow(_find_candidates, from_arrow_schema(_CANDIDATES_SCHEMA))
    )
    return partition_ranges(
        _resolve_block_entry_offsets(candidates, max_file_blocks)
    ).mapInArrow(_read_blocks, from_arrow_schema(_RECORDS_SCHEMA))


def _resolve_block_entry_offsets(
    candidates: DataFrame, max_file_blocks: int
) -> DataFrame:
    """Return the first record offset in each block that is reachable from the start of its file.

    Each candidate already has the offset at which its chain exits the block. Each iteration marks the targets of
    reached entries and then doubles every pointer's jump, so the iteration count is logarithmic in blocks per file.
    """
    key_columns = ["path", "offset"]
    exits = candidates.selectExpr("path", "exit AS offset")
    entries = candidates.where("offset = 0").unionByName(
        candidates.join(exits, key_columns, "left_semi")
    )
    nodes = entries.selectExpr(*key_columns, "exit AS target", "offset = 0 AS reached")
    for _ in range((max_file_blocks - 1).bit_length()):
        nodes = materialise(nodes)
        reached_targets = nodes.where("reached").selectExpr(
            "path", "target AS offset", "true AS marked"
        )
        next_hops = nodes.selectExpr("path", "offset AS target", "target AS further")
        nodes = (
            nodes.join(reached_targets, key_columns, "left")
            .join(next_hops, ["path", "target"], "left")
            .selectExpr(
                *key_columns,
                "further AS target",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return nodes.where("reached").select(*key_columns)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each offset where a well-formed record starts, with its successor and its chain's block exit offset."""
    for path, archive, start, end, compressed in _open_byte_ranges(batches):
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
        block = archive.read(end - start + len(magic) - 1)
        successors = (
            {} if start else {0: _require_next_offset(path, archive, 0, compressed)}
        )
        for match in re.finditer(re.escape(magic), block):
            with suppress(InvalidRecordError):
                successors[start + match.start()] = warc_format.find_next_offset(
                    archive, start + match.start(), compressed
                )
        exits: dict[int, int] = {}
        for offset in reversed(successors):
            exits[offset] = exits.get(successors[offset], successors[offset])
        yield _to_record_batch(
            [
                (path, offset, successors[offset], exits[offset])
                for offset in successors
            ],
            _CANDIDATES_SCHEMA,
        )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records that start between a resolved entry offset and the end of its block."""
    for path, archive, offset, end, compressed in _open_byte_ranges(batches):
        rows, buffered_bytes = [], 0
        while offset < end and archive.peek(1):
            try:
                for fields, block in warc_format.read_next_records(archive, compressed):
                    rows.append((path, offset, *_parse_record(fields, block)))
                    buffered_bytes += len(block)
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield _to_record_batch(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
            except InvalidRecordError as error:
                raise _corrupt_archive_error(path, offset, error) from None
            offset = archive.tell()
        if archive.peek(1):
            _require_next_offset(path, archive, offset, compressed)
        yield _to_record_batch(rows, _RECORDS_SCHEMA)


def _parse_record(fields: Fields, block: bytes) -> tuple:
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    http_fields, payload = warc_format.split_http(fields, block)
    if record_type == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload = None
        length = _parse_int64(http_fields.get("content-length"))
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        length = len(payload)
    page_ids = _parse_int64(fields.get("page-id")), _parse_int64(
        fields.get("refers-to-page-id")
    )
    return (
        record_type,
        None if url == NO_URL else url,
        *page_ids,
        length,
        digest,
        fields,
        payload,
    )


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _require_next_offset(
    path: str, archive: io.BufferedReader, offset: int, compressed: bool
) -> int:
    """Return the next offset after a known record boundary. An invalid record here means the archive is corrupt."""
    try:
        return warc_format.find_next_offset(archive, offset, compressed)
    except InvalidRecordError as error:
        raise _corrupt_archive_error(path, offset, error) from None


def _corrupt_archive_error(
    path: str, offset: int, error: InvalidRecordError
) -> ValueError:
    return ValueError(f"{path} is damaged at byte {offset}: {error}")


def _open_byte_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader, int, int, bool]]:
    """Yield ``(path, reader, start, end, compressed)`` for each byte range, with the reader positioned at ``start``."""
    for batch in batches:
        for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            with open_in_task(path) as file:
                yield path, io.BufferedReader(
                    _RangeReader(file, start), _BUFFER_BYTES
                ), start, end, path.endswith(".gz")


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


class _RangeReader(io.RawIOBase):
    """A seekable stream over range reads. Reads past EOF return no bytes, since a false candidate may point there."""

    def __init__(self, file: pa.NativeFile, position: int):
        self._file = file
        self._size = file.size()
        self._position = position

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: bytearray) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
