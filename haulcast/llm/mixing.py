"""Mix sources to target weights using pivotal sampling (dependent rounding).

All documents in a source have the same fractional expected number of copies. Rounding them independently would
add sampling error to the source's total. Instead, pairs of documents combine their fractional residuals, measured
in words, and a weighted random draw redistributes them so that one document is rounded up or down. This preserves
the total and each document's expectation. Each group's remaining residual is passed up a reduction tree until
one document per source remains, so a source deviates from its target by at most half a document.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from haulcast.llm.documents import (
    WORD,
    replicate_by_key,
    row_key,
    materialise,
    text_or_empty,
)
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, position

_ROWS_PER_BATCH = 10_000


class _Allocation(NamedTuple):
    """A document's allocation: whole ``copies`` plus ``undecided``, the residual in words still to be rounded."""

    doc_id: int | None
    text_hash: int
    source: str | None
    size: int
    source_size: int
    target: float
    node: int
    copies: int
    undecided: float


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. ``docs`` must also have a ``source`` column.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated in proportion to ``weights``
    (``source``, ``weight``). Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed. Null is treated as a regular source. Sources without a positive weight and documents without
    words get no copies. Duplicate rows are rounded separately. The plan is deterministic for given rows and ``seed``.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (per source),
    ``copies``, ``taken`` (copies times size) and ``key``.
    """
    if budget < 0 or max_epochs < 1 or fan_in < 2:
        raise ValueError(
            "budget must not be negative, max_epochs at least 1 and fan_in at least 2"
        )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    doc_sizes = materialise(
        docs.select(row_key("source").alias("key"), n_words.alias("size")).select(
            "key.*", "size"
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialise(
        join_dimension(sources, source_weights, ["source"], nulls_match=True).fillna(
            {"weight": 0.0}
        )
    )
    corpus_size, max_docs_per_source = (
        sources.agg(F.sum("source_size"), F.max("n_documents")).fillna(0).first()
    )
    targets = sources.withColumn(
        "target", _capped_target(sources, budget * corpus_size, max_epochs)
    )

    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    leaf_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text_hash"),
        F.ceil(F.col("n_documents") / fan_in),
    )
    allocations = join_dimension(
        doc_sizes, targets, ["source"], nulls_match=True
    ).withColumns(
        {
            "node": leaf_id,
            "copies": F.floor(epochs),
            "undecided": (epochs - F.floor(epochs)) * F.col("size"),
        }
    )
    return _round_in_tree(
        allocations.select(*_Allocation._fields), max_docs_per_source, fan_in, seed
    ).selectExpr(
        *("doc_id", "source", "size", "source_size", "target", "copies"),
        "copies * size AS taken",
        "struct(doc_id, text_hash, source) AS key",
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs``, unchanged, according to the copy counts from :func:`plan_mix`."""
    return replicate_by_key(
        docs,
        row_key("source"),
        plan.groupBy("key").agg(F.sum("copies").alias("copies")),
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    order_by = [F.col("source").isNull(), "source"]
    ranked_sources = accumulate(
        docs.select("source").distinct(), [], order_by, {"number": position()}
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("number") - 1) % len(weights)).cast("int"),
    )
    return ranked_sources.select("source", weight.alias("weight"))


def _capped_target(sources: DataFrame, total_words: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = (max_epochs * F.col("source_size")).cast("double")
    words_per_weight = 0.0
    n_uncapped = None
    while True:
        is_uncapped = words_per_weight * F.col("weight") < cap
        aggs = (
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.sum(F.when(~is_uncapped, cap)),
        )
        prev_n_uncapped, (n_uncapped, uncapped_weight, capped_words) = (
            n_uncapped,
            sources.agg(*aggs).first(),
        )
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            return F.least(words_per_weight * F.col("weight"), cap)
        words_per_weight = max(
            words_per_weight, (total_words - (capped_words or 0)) / uncapped_weight
        )


def _round_in_tree(
    allocations: DataFrame, max_docs_per_source: int, fan_in: int, seed: int
) -> DataFrame:
    """Round within each tree node and pass its one unrounded document to the parent. At the root, round to nearest."""
    levels, docs_per_node = [], 1
    round_nodes = partial(_round_nodes, to_arrow_schema(allocations.schema))
    while docs_per_node < max_docs_per_source:
        # Sort by descending size so that the document left unrounded tends to be small.
        ordered = allocations.repartition("source", "node").sortWithinPartitions(
            "source", "node", F.desc("size"), "doc_id", "text_hash", "undecided"
        )
        rounded = materialise(
            ordered.mapInArrow(
                partial(round_nodes, f"{seed} {len(levels)}"), allocations.schema
            )
        )
        levels.append(rounded.where("undecided = 0"))
        allocations = rounded.where("undecided > 0").withColumn(
            "node", F.expr(f"node DIV {fan_in:d}")
        )
        docs_per_node *= fan_in
    root_level = allocations.withColumn(
        "copies", F.expr("copies + int(undecided > 0 AND 2 * undecided >= size)")
    )
    return reduce(DataFrame.union, levels, root_level)


def _round_nodes(
    schema: pa.Schema, seed: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Round each node with its own seeded RNG, so results do not depend on partitioning or task retries."""
    allocs = (
        _Allocation(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    nodes = groupby(allocs, attrgetter("source", "node"))
    rounded = (
        alloc
        for node, group in nodes
        for alloc in _pivotal_sample(group, random.Random(f"{seed} {node}"))
    )
    while rows := list(islice(rounded, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _pivotal_sample(
    allocations: Iterable[_Allocation], rng: random.Random
) -> Iterator[_Allocation]:
    """Round allocations pairwise, preserving the total word count and leaving at most one with a residual."""
    pending = None
    for alloc in allocations:
        if not alloc.undecided:
            yield alloc
        elif pending is None:
            pending = alloc
        else:
            rounded, pending = _pivotal_step(pending, alloc, rng.random())
            yield rounded
    if pending is not None:
        yield pending


def _pivotal_step(
    first: _Allocation, second: _Allocation, draw: float
) -> tuple[_Allocation, _Allocation]:
    """Return ``(rounded, pending)``. The winner of the draw takes the combined residual, up to its own size."""
    residual = first.undecided + second.undecided
    upper = min(first.size, residual)
    lower = max(0.0, residual - second.size)
    winner, loser = (
        (first, second)
        if draw * (upper - lower) < first.undecided - lower
        else (second, first)
    )
    if residual >= winner.size:
        return winner._replace(copies=winner.copies + 1, undecided=0.0), loser._replace(
            undecided=residual - winner.size
        )
    return loser._replace(undecided=0.0), winner._replace(undecided=residual)
