"""Exact substring deduplication using a suffix array sorted only up to the minimum match length.

Suffixes are ordered by a most-significant-digit radix sort that stops after ``min_bytes``. Singleton
buckets are pruned along the way; the groups that remain at full depth are exactly the windows that
occur more than once.

A shuffle sorts by the leading digit, then each task sorts by the window's bytes, eight at a time. Shuffling
one row per byte would move many times the corpus size, so the leading digit is a minimizer: the smallest
hash of the window's n-grams. Identical windows share a minimizer, as do long *runs* of consecutive
suffixes, which are shuffled as a single row. Text is fetched only for runs in non-singleton buckets. Hashes
are used only for partitioning: every match is verified against the actual bytes.

Buckets too large for one task are salted. Each sub-bucket emits its own duplicates and forwards one suffix
per distinct window to the next pass, which uses longer n-grams to split the bucket further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.llm.batches import value_lengths, elementwise_udf, chunk_slices
from haulcast.llm.bitmap import DigestBitmap
from haulcast.llm.documents import row_key, materialise, text_or_empty
from haulcast.llm.radix import equal_windows, split_by_leading_digit
from haulcast.operators.joins import join_dimension

_SUFFIXES_PER_PIECE = 1 << 15
# Buckets with more runs than this are salted, regardless of run length.
_MAX_BUCKET_RUNS = 256

_ORIGIN = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_PIECE = {"origin": _ORIGIN, "offset": pa.int32()}
_RUNS_SCHEMA = pa.schema(
    _PIECE
    | {
        "first": pa.int32(),
        "suffixes": pa.int32(),
        "digit": pa.int64(),
        "anchors": pa.int32(),
    }
)
# Ranges with null data are confirmed duplicates. Ranges with data are input to the next pass.
_BYTE_RANGES_SCHEMA = pa.schema(_PIECE | {"length": pa.int32(), "data": pa.binary()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept": pa.binary(),
    }
)


class _Run(NamedTuple):
    """Consecutive suffixes in the same bucket, stored as the bytes spanned by their windows."""

    doc_id: int | None
    text_hash: int
    offset: int
    digit: int
    salted: bool
    data: bytes


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_bucket_suffixes: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never span documents.
    All occurrences are removed, so duplicate rows of at least ``min_bytes`` lose their entire text. Shorter, empty
    and null texts are unaffected. ``max_bucket_suffixes`` limits the sort batch size and does not affect the result.

    Returns one row per input row, regardless of id: ``doc_id``, ``n_bytes``, ``removed`` (the merged byte ranges,
    end exclusive) and ``kept`` (the remaining bytes, which may contain partial UTF-8 characters).
    """
    if min_bytes < 1 or max_bucket_suffixes < 2:
        raise ValueError(
            "min_bytes must be at least 1 and max_bucket_suffixes at least 2"
        )
    typed_docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = typed_docs.select(
        row_key().alias("origin"), text_or_empty().cast("binary").alias("data")
    )
    ranges = _find_repeated_ranges(texts, min_bytes, max_bucket_suffixes)
    ranges_by_text = ranges.groupBy("origin").agg(
        F.collect_set(F.array("offset", "length")).alias("stretches")
    )
    removal = elementwise_udf(_remove_ranges, _REMOVAL_RESULT_TYPE)(
        F.struct("data", "stretches")
    )
    bitmap = DigestBitmap(_with_digest(ranges))
    texts = _with_digest(texts)
    base_columns = F.col("origin.doc_id"), F.length("data").cast("long").alias(
        "n_bytes"
    )
    deduplicated = join_dimension(
        bitmap.hits(texts), ranges_by_text, ["origin"]
    ).select(*base_columns, removal.alias("cut"))
    unchanged = bitmap.misses(texts).select(
        *base_columns, F.array().alias("removed"), F.col("data").alias("kept")
    )
    return deduplicated.select("doc_id", "n_bytes", "cut.*").union(unchanged)


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a ``digest`` column for bitmap pre-filtering, which avoids shuffling texts that cannot match a join."""
    return df.withColumn("digest", F.xxhash64("origin"))


def _find_repeated_ranges(texts: DataFrame, window: int, limit: int) -> DataFrame:
    """Return byte ranges, possibly overlapping, that together cover all repeated windows."""
    pieces = _pieces(texts, window)
    all_repeated = None
    gram_sizes = chain([max(1, window // 3), window - window // 12], repeat(window))
    for seed, gram in enumerate(gram_sizes):
        ranges = materialise(_sorting_pass(pieces, window, gram, seed, limit))
        repeated = ranges.where("data IS NULL").drop("data")
        all_repeated = (
            repeated if all_repeated is None else all_repeated.union(repeated)
        )
        pieces = ranges.where("data IS NOT NULL").drop("length")
        if pieces.isEmpty():
            break
    return all_repeated


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-length pieces that overlap so that each window is contained in exactly one."""
    offsets = F.sequence(
        F.lit(0), F.length("data") - window, F.lit(_SUFFIXES_PER_PIECE)
    )
    length = F.lit(_SUFFIXES_PER_PIECE + window - 1)
    pieces = F.transform(
        offsets,
        lambda offset: F.struct(offset, F.col("data").substr(offset + 1, length)),
    )
    return texts.where(F.length("data") >= window).select(
        "origin", F.inline(pieces).alias("offset", "data")
    )


def _sorting_pass(
    pieces: DataFrame, window: int, gram: int, seed: int, limit: int
) -> DataFrame:
    """Bucket suffixes by leading digit, drop singleton buckets, and sort the remaining suffixes by their bytes."""
    runs = materialise(
        pieces.mapInArrow(
            partial(_split_into_runs, window, gram, seed),
            from_arrow_schema(_RUNS_SCHEMA),
        )
    )
    n_salts = F.ceil(
        F.greatest(F.sum("suffixes") / limit, F.count("*") / _MAX_BUCKET_RUNS)
    )
    buckets = (
        runs.groupBy("digit")
        .agg(F.sum("anchors").alias("anchors"), n_salts.alias("salts"))
        .where("anchors > 1")
        .drop("anchors")
    )
    candidate_runs = materialise(
        join_dimension(runs, buckets, ["digit"], "inner")
        .groupBy(*_PIECE)
        .agg(
            F.collect_set(F.struct("first", "suffixes", "digit", "salts")).alias("runs")
        )
    )
    candidate_pieces = DigestBitmap(_with_digest(candidate_runs)).hits(
        _with_digest(pieces)
    )
    with_bytes = candidate_pieces.join(candidate_runs, list(_PIECE)).selectExpr(
        "origin.*",
        f"""inline(transform(runs, run -> struct(
            offset + run.first AS offset, run.digit AS digit, run.salts AS salts,
            substring(data, run.first + 1, run.suffixes + {window - 1}) AS data)))""",
    )
    return (
        with_bytes.repartition(
            "digit", F.pmod(F.xxhash64("doc_id", "text_hash", "offset"), "salts")
        )
        .sortWithinPartitions("digit")
        .withColumn("salted", F.col("salts") > 1)
        .select(*_Run._fields)
        .mapInArrow(
            partial(_sort_buckets, window, limit),
            from_arrow_schema(_BYTE_RANGES_SCHEMA),
        )
    )


def _split_into_runs(
    window: int, gram: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = batch["data"]
        sizes = value_lengths(batch["data"])
        parts = []
        for group in chunk_slices(sizes, 32 * _SUFFIXES_PER_PIECE):
            for chunk in chunk_slices(sizes[group], _SUFFIXES_PER_PIECE):
                piece_indices, *run_columns = split_by_leading_digit(
                    data[group][chunk].to_pylist(), window, gram, seed
                )
                parts.append((piece_indices + group.start + chunk.start, *run_columns))
            piece_indices, *run_columns = map(np.concatenate, zip(*parts))
            parts.clear()
            columns = [
                batch["origin"].take(piece_indices),
                batch["offset"].take(piece_indices),
                *run_columns,
            ]
            yield pa.record_batch(columns, names=_RUNS_SCHEMA.names).cast(_RUNS_SCHEMA)


def _sort_buckets(
    window: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes in batches of about ``limit``.

    Only salted buckets may be split across batches, because the next pass merges their results.
    """
    buffered_runs, n_suffixes = [], 0
    for batch in batches:
        for run in map(
            _Run._make, zip(*(column.to_pylist() for column in batch.columns))
        ):
            if n_suffixes >= limit and (
                run.salted or run.digit != buffered_runs[-1].digit
            ):
                yield _find_ranges_in_runs(buffered_runs, window)
                buffered_runs, n_suffixes = [], 0
            buffered_runs.append(run)
            n_suffixes += len(run.data) - window + 1
    if buffered_runs:
        yield _find_ranges_in_runs(buffered_runs, window)


def _find_ranges_in_runs(runs: list[_Run], window: int) -> pa.RecordBatch:
    """Return the repeated ranges, plus the distinct windows of salted runs. Identical runs are sorted only once."""
    runs_by_data: dict[bytes, list[_Run]] = {}
    for run in runs:
        runs_by_data.setdefault(run.data, []).append(run)
    groups = list(runs_by_data.values())
    buckets = [group[0].digit for group in groups]
    repeated, distinct = equal_windows(
        list(runs_by_data), buckets, list(map(len, groups)), window
    )

    ranges = [
        (run, start, end, None) for i, start, end in repeated for run in groups[i]
    ]
    ranges += [
        (run, start, end, run.data[start:end])
        for i, start, end in distinct
        if (run := groups[i][0]).salted
    ]
    rows = [
        ((run.doc_id, run.text_hash), run.offset + start, end - start, data)
        for run, start, end, data in ranges
    ]
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_BYTE_RANGES_SCHEMA))
    )


def _remove_ranges(row: dict) -> tuple[list[tuple[int, int]], bytes]:
    """Merge a text's overlapping or adjacent repeated ranges, and return them with the remaining bytes."""
    removed: list[tuple[int, int]] = []
    for start, length in sorted(row["stretches"] or ()):
        if removed and start <= removed[-1][1]:
            removed[-1] = (removed[-1][0], max(removed[-1][1], start + length))
        else:
            removed.append((start, start + length))
    bounds = [0, *chain.from_iterable(removed), len(row["data"])]
    return removed, b"".join(
        row["data"][start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
