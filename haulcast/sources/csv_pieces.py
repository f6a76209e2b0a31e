"""Read large CSV files from file systems that only Spark can access, where tasks cannot seek to their blocks.

Spark's text reader reads lines in parallel but treats quoted line breaks as record boundaries. The lines are
therefore grouped into chunks, which are checkpointed once and then used as blocks. A join with later chunks
supplies any data that a block needs to read past its end.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.operators.ordered import Frame, accumulate, min_of
from haulcast.session import reliable_checkpoint, materialised
from haulcast.sources.csv_blocks import BlockReader, closes_cleanly

_CHUNK_KEY = ["path", "start"]
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "piece": pa.binary(),
        "closes_cleanly": pa.bool_(),
    }
)
_PLACEHOLDER_HEADER = b"-\n"


class CsvChunks:
    """Checkpointed chunks of a ``text`` scan that uses LF as its only line separator.

    ``start`` is 0 for a file's first chunk and increases for later chunks, but is not an exact byte offset.
    """

    def __init__(self, text: DataFrame):
        lines = text.selectExpr(
            "_metadata.file_path", "_metadata.file_block_start", "binary(value) AS line"
        )
        chunks = lines.mapInArrow(_build_chunks, from_arrow_schema(_CHUNK_SCHEMA))
        self._pieces = reliable_checkpoint(
            chunks.withColumn("path", F.expr("url_decode(replace(path, '+', '%2B'))"))
        )

    def for_summaries(self, cut_lines: bool) -> DataFrame:
        """Return all chunks. With ``cut_lines``, ``beyond`` holds a quote if the next closing quote is well-formed."""
        if not cut_lines:
            return self._pieces
        closing_quote = F.expr(
            "nvl2(closes_cleanly, struct(start, closes_cleanly), NULL) AS closing"
        )
        aggregations = {"next": min_of("closing", Frame.AFTER)}
        lookahead = accumulate(
            self._pieces.select(*_CHUNK_KEY, closing_quote),
            ["path"],
            ["start"],
            aggregations,
        )
        valid_closings = lookahead.where("next.closes_cleanly").select(
            *_CHUNK_KEY, F.lit(b'"').alias("beyond")
        )
        return self._pieces.join(materialised(valid_closings), _CHUNK_KEY, "left")

    def for_records(self, resolved_blocks: DataFrame) -> DataFrame:
        """Join ``resolved_blocks`` to their chunks, adding the remainder of each chunk's last record as ``beyond``."""
        leading_fragments = self._pieces.join(
            resolved_blocks.where("starts_within"), _CHUNK_KEY
        ).selectExpr(
            "n_before AS last_record",
            "struct(start, substr(piece, 1, int(lead_bytes)) AS bytes) AS lead",
        )
        remainder_expr = F.expr(
            "aggregate(sort_array(collect_list(lead)), binary(''), (rest, lead) -> rest || lead.bytes)"
        )
        remainders = leading_fragments.groupBy("last_record").agg(
            remainder_expr.alias("beyond")
        )
        keyed_blocks = resolved_blocks.withColumn(
            "last_record", F.expr("n_before + nullifzero(n_records)")
        )
        return self._pieces.join(
            materialised(keyed_blocks.join(remainders, "last_record", "left")),
            _CHUNK_KEY,
        )


def make_chunk_reader(block: dict, cut_lines: bool) -> BlockReader:
    """Create a reader that treats a :class:`CsvChunks` row as a single-block, in-memory file."""
    block_content = (_PLACEHOLDER_HEADER if block["start"] else b"") + block["piece"]
    return BlockReader(
        "",
        0,
        len(block_content),
        cut_lines,
        block_content + (block.get("beyond") or b""),
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one chunk per batch and input split.

    Every split except a file's first contains only lines that start after the split's first byte.
    """
    current_split, start = None, 0
    for batch in filter(len, batches):
        paths, offsets, lines = batch.columns
        split_changed = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        first_rows = np.flatnonzero(
            np.r_[True, split_changed.to_numpy(zero_copy_only=False)]
        )
        for first_row, stop_row in zip(first_rows, [*first_rows[1:], len(batch)]):
            path = paths[first_row].as_py()
            offset = offsets[first_row].as_py()
            if (path, offset) != current_split:
                current_split = (path, offset)
                start = offset + bool(offset)
            chunk = b"\n".join(
                [*lines[first_row:stop_row].to_numpy(zero_copy_only=False), b""]
            )
            yield pa.record_batch(
                [[path], [start], [chunk], [closes_cleanly(io.BytesIO(chunk))]],
                schema=_CHUNK_SCHEMA,
            )
            start += len(chunk)
