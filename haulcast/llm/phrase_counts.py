"""Count all frequent phrases using a word suffix tree that is vertically partitioned to fit in memory.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011). Corpus scans count the suffixes under each word prefix, and any prefix that exceeds the budget is
extended by one word until all fit. Prefixes are then bin-packed into groups up to the budget. A single shuffle sends
each truncated suffix to its group, and one task builds that group's subtrees. A phrase's count is the sum of the leaf
counts under its node, so rare phrases are pruned within the task. Only the few nodes above the partition boundaries
are aggregated across groups.

Prefixes are hashed into a fixed number of cells (hash buckets), so the plan size is independent of the vocabulary.
A hash collision only sends prefixes to the same group: phrase counts are always based on the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.llm.batches import value_lengths, chunk_slices
from haulcast.llm.documents import materialise, text_or_empty
from haulcast.llm.suffix_trees import (
    Leaves,
    WordSuffixes,
    get_array_buffers,
    iter_subtree_nodes,
    iter_word_suffixes,
)
from haulcast.session import get_parallelism

_PORTION_BYTES = 1 << 20
_N_CELLS = 1 << 20
_CELLS_PER_SLICE = 1 << 16
_FEW_SUFFIXES_RATIO = 1 / 3
_GROUPS_PER_TASK = 4
_EXTENDED = -1
_SLICE_SCHEMA = pa.schema({"first": pa.int64(), "counts": pa.binary()})
_PACK_SCHEMA = pa.schema(
    {"group": pa.int32(), "lang": pa.string(), "leaves": pa.binary()}
)
_NODE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "n_words": pa.int32(),
        "phrase": pa.binary(),
        "count": pa.int64(),
    }
)


@dataclass
class PrefixPlan:
    """Partitioning plan that assigns suffixes to groups by prefix.

    ``tables[n]`` maps each cell of ``n + 1``-word prefixes to a group, or marks it as extended. Groups at or above
    ``limits[n]`` hold longer prefixes. A cell that exceeds the budget even at maximum depth, e.g. when one phrase
    dominates the corpus, is spread over the groups in ``range(overflow[cell], overflow[cell + 1])``.
    """

    n_cells: int
    tables: list[np.ndarray] = field(default_factory=list)
    limits: list[int] = field(default_factory=list)
    overflow: np.ndarray | None = None
    n_groups: int = 0

    def add_level(self, cell_counts: np.ndarray, budget: int) -> None:
        """Bin-pack the cells of the next prefix length into groups, marking those over budget as extended."""
        table = np.full(self.n_cells, _EXTENDED, np.int32)
        within_budget = np.flatnonzero(cell_counts <= budget)
        within_budget = within_budget[
            np.argsort(-cell_counts[within_budget], kind="stable")
        ]
        for chunk in chunk_slices(cell_counts[within_budget], budget):
            table[within_budget[chunk]] = self.n_groups
            self.n_groups += 1
        self.tables.append(table)
        self.limits.append(self.n_groups)

    def spread_overflow(self, cell_counts: np.ndarray, budget: int) -> None:
        """Allocate enough overflow groups for each last-level cell that exceeds the budget."""
        self.overflow = (
            self.n_groups
            + np.r_[
                0,
                np.cumsum(np.where(cell_counts > budget, cell_counts // budget + 1, 0)),
            ]
        )
        self.n_groups = int(self.overflow[-1])

    def route(
        self, suffixes: WordSuffixes, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each selected suffix's group, plus the positions and prefix hashes of those still unassigned."""
        groups = np.full(len(indices), _EXTENDED, np.int32)
        pending = np.arange(len(indices))
        hashes = np.zeros(len(indices), np.uint64)
        for n_words, table in enumerate(self.tables):
            hashes = suffixes.extended(hashes, indices[pending], n_words)
            groups[pending] = level_groups = table[self.cells(hashes)]
            pending = pending[level_groups == _EXTENDED]
            hashes = hashes[level_groups == _EXTENDED]
        return groups, pending, hashes

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cell index for each prefix hash."""
        return (hashes % np.uint64(self.n_cells)).astype(np.int64)

    def shared_depth(self, group: int) -> int:
        """Return the maximum depth at which a group's nodes may also have leaves in other groups."""
        return int(np.searchsorted(self.limits, group, side="right"))


def count_phrases(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    budget: int = 1 << 19,
    n_cells: int = _N_CELLS,
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``n_words``, ``phrase`` and ``count``. ASCII letters are lowercased. Phrases never span
    ``.,;:!?`` or line breaks, and words are delimited by spaces and tabs. Overlapping occurrences and duplicate rows
    are all counted. The empty phrase holds the total word count, even if below ``min_count``. A null ``lang`` becomes
    ``und``, null text is treated as empty, and no other columns are read.

    ``budget`` is the number of suffixes a task holds in memory at once. Only the plan is collected and broadcast, and
    it has ``n_cells`` entries per prefix length. Neither setting affects the result. If the corpus has more than
    ``budget * n_cells`` words, rare phrases are no longer pruned in the tasks and the final aggregation shuffles more.
    """
    if not 1 <= max_words < 256 or min(min_count, budget, n_cells) < 1:
        raise ValueError(
            "max_words must be 1 to 255, and min_count, budget and n_cells at least 1"
        )
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit("und"))
    texts = docs.select(
        lang.alias("lang"), text_or_empty().cast("binary").alias("text")
    )
    plan = plan_prefixes(texts, max_words, budget, n_cells)
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(vars(plan))
    n_tasks = max(
        min(plan.n_groups, get_parallelism(docs.sparkSession)),
        plan.n_groups // _GROUPS_PER_TASK,
    )
    return materialise(
        texts.mapInArrow(
            partial(_partition_suffixes, broadcast_plan, max_words),
            from_arrow_schema(_PACK_SCHEMA),
        )
        .repartitionById(n_tasks, F.col("group"))
        .sortWithinPartitions("group", "lang")
        .mapInArrow(
            partial(_count_subtree_nodes, broadcast_plan, max_words, min_count),
            from_arrow_schema(_NODE_SCHEMA),
        )
        .groupBy("lang", "n_words", F.expr("rtrim(string(phrase)) AS phrase"))
        .agg(F.sum("count").alias("count"))
        .where(f"count >= {min_count:d} OR n_words = 0")
    )


def plan_prefixes(
    texts: DataFrame, depth: int, budget: int, n_cells: int = _N_CELLS
) -> PrefixPlan:
    """Build a partitioning plan by scanning ``lang`` and binary ``text`` and extending prefixes that are over budget.

    Each scan resolves one more prefix length. Once few suffixes remain, one scan counts all remaining lengths. Those
    counts may include suffixes that get assigned to a shorter prefix, which only leaves some groups underfilled.
    """
    plan = PrefixPlan(n_cells)
    level_counts = []
    n_suffixes = 0
    n_pending = 1
    while n_pending and len(plan.tables) < depth:
        if not level_counts:
            n_lengths = (
                depth - len(plan.tables)
                if n_pending <= _FEW_SUFFIXES_RATIO * n_suffixes
                else 1
            )
            level_counts = list(_collect_cell_counts(texts, plan, depth, n_lengths))
        plan.add_level(cell_counts := level_counts.pop(0), budget)
        n_suffixes = n_suffixes or cell_counts.sum()
        n_pending = cell_counts[cell_counts > budget].sum()
    plan.spread_overflow(cell_counts, budget)
    return plan


def _collect_cell_counts(
    texts: DataFrame, plan: PrefixPlan, depth: int, n_lengths: int
) -> np.ndarray:
    """Count suffixes per cell, summing partial counts by slice so that only the totals reach the driver."""
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(vars(plan))
    partial_counts = texts.mapInArrow(
        partial(_count_cells, broadcast_plan, depth, n_lengths),
        from_arrow_schema(_SLICE_SCHEMA),
    )
    cell_counts = np.zeros(n_lengths * plan.n_cells, np.int64)
    for offset, counts in (
        partial_counts.repartition("first")
        .mapInArrow(_sum_slices, partial_counts.schema)
        .collect()
    ):
        cell_counts[offset : offset + _CELLS_PER_SLICE] = _decompress_counts(counts)
    return cell_counts.reshape(n_lengths, plan.n_cells)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for offset, counts in _iter_rows(batches):
        sums[offset] = sums.get(offset, 0) + _decompress_counts(counts)
    yield _compress_slices(sums)


def _compress_slices(slices: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    compressed = {
        offset: zstandard.compress(counts.tobytes(), 1)
        for offset, counts in slices.items()
        if counts.any()
    }
    return pa.record_batch(
        [list(compressed), list(compressed.values())], schema=_SLICE_SCHEMA
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[WordSuffixes]:
    for batch in filter(len, batches):
        langs = batch["lang"].dictionary_encode()
        sizes = value_lengths(batch["text"])
        lang_ids = langs.indices.to_numpy()
        rows_by_lang = np.split(
            np.argsort(lang_ids, kind="stable"), np.cumsum(np.bincount(lang_ids))[:-1]
        )
        for lang, rows in zip(langs.dictionary.to_pylist(), rows_by_lang):
            for chunk in chunk_slices(sizes[rows], _PORTION_BYTES):
                texts = batch["text"].take(rows[chunk]).to_pylist()
                yield from iter_word_suffixes(texts, lang, depth, 2 * _PORTION_BYTES)


def _count_cells(
    shared: Broadcast[dict],
    depth: int,
    n_lengths: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the unassigned suffixes per cell for each of the next ``n_lengths`` prefix lengths."""
    plan = PrefixPlan(**shared.value)
    cell_counts = np.zeros((n_lengths, plan.n_cells), np.int64)
    for suffixes in _iter_suffixes(batches, depth):
        _, pending, hashes = plan.route(suffixes, np.arange(len(suffixes.sizes)))
        for n_words, level in enumerate(cell_counts, start=len(plan.tables)):
            hashes = suffixes.extended(hashes, pending, n_words)
            np.add.at(level, plan.cells(hashes), 1)
    offsets = range(0, cell_counts.size, _CELLS_PER_SLICE)
    yield _compress_slices(
        {
            offset: cell_counts.ravel()[offset : offset + _CELLS_PER_SLICE]
            for offset in offsets
        }
    )


def _partition_suffixes(
    shared: Broadcast[dict], depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row of serialised leaves per text chunk and group, pre-aggregating equal suffixes before the shuffle."""
    plan = PrefixPlan(**shared.value)
    compressor = zstandard.ZstdCompressor(level=1)
    for suffixes in _iter_suffixes(batches, depth):
        indices, counts, suffix_texts = suffixes.distinct()
        groups, pending, hashes = plan.route(suffixes, indices)
        first = plan.overflow[plan.cells(hashes)]
        stop = plan.overflow[plan.cells(hashes) + 1]
        groups[pending] = first + (
            (hashes >> 32).astype(np.int64) + TaskContext.get().partitionId()
        ) % (stop - first)

        order = np.argsort(groups)
        groups, sizes, counts = (
            groups[order],
            suffixes.sizes[indices[order]],
            counts[order],
        )
        offsets, data = get_array_buffers(suffix_texts.take(order))
        bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
        payloads = [
            Leaves(
                data[offsets[start] : offsets[end]], sizes[start:end], counts[start:end]
            ).packed(compressor)
            for start, end in pairwise(bounds)
        ]
        yield pa.record_batch(
            [groups[bounds[:-1]], [suffixes.lang] * len(payloads), payloads],
            schema=_PACK_SCHEMA,
        )


def _count_subtree_nodes(
    shared: Broadcast[dict],
    depth: int,
    min_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the frequent nodes of each group's subtrees, plus partial counts for all their ancestors."""
    plan = PrefixPlan(**shared.value)
    for (group, lang), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        min_counts = [
            1 if n_words <= plan.shared_depth(group) else min_count
            for n_words in range(depth + 1)
        ]
        n_words, phrases, totals = zip(
            *iter_subtree_nodes(
                Leaves.unpacked([payload for *_, payload in rows]), min_counts
            )
        )
        n_words = np.repeat(np.int32(n_words), [len(counts) for counts in totals])
        columns = [
            pa.repeat(lang, len(n_words)),
            n_words,
            pa.concat_arrays(phrases),
            np.concatenate(totals),
        ]
        yield pa.record_batch(columns, schema=_NODE_SCHEMA)
