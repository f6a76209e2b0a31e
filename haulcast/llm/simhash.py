"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into ``d + r`` blocks, two fingerprints within Hamming distance ``d`` match on at least ``r`` blocks.
Fingerprints are therefore bucketed by every combination of ``r`` blocks and compared only within a bucket.
``r`` grows with the corpus to keep random collisions rare, and does not affect the result.

Fingerprints are deduplicated first, and each bucket emits a spanning forest instead of all matching pairs.
Oversized buckets are split by the same principle: the bits that vary within the bucket are divided into
``d + 1`` blocks, and any two near duplicates match on at least one. This repeats until all buckets are small,
which preserves connectivity and avoids an all-pairs comparison even for very large clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import value_lengths, elementwise_udf, chunk_slices
from haulcast.llm.components import find_component_roots
from haulcast.llm.documents import (
    filter_kept_documents,
    row_key,
    materialise,
    text_or_empty,
)
from haulcast.operators.joins import join_dimension
from haulcast.session import get_parallelism

_BITS, _SEED = 64, 42
_SHINGLE_BATCH_SIZE = _FINGERPRINTS_AT_ONCE = _PAIRS_AT_ONCE = 1 << 15
# Buckets up to this size are verified in batches; larger ones are verified individually.
_SMALL_BUCKET_THRESHOLD = 128
_MEMBERS_PER_TASK = 1 << 22
# Comparing this many fingerprints costs about as much as shuffling one.
_CHANCE_BUCKET_SIZE = 64
# A bucket holds all fingerprints that have the same bits under a mask.
_BUCKET_KEYS = ["mask", "masked"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 1 << 15,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. A component's id is its
    smallest document id, or null if all are null. ``max_bucket_size`` limits the work per task and does not affect
    the result.

    Returns one row per input row, including duplicates: ``doc_id``, ``fingerprint`` (bigint), ``component_id``,
    ``kept`` (true for the component's first row and its exact duplicates) and ``key``.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS // 4 or max_bucket_size < 2:
        raise ValueError(
            "shingle_words must be positive, max_distance 0 to 15 and max_bucket at least 2"
        )
    hashed_docs = materialise(
        docs.select(
            row_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key"))
    fingerprints = materialise(
        hashed_docs.groupBy("fingerprint").agg(min_key.alias("first"))
    )

    roots = find_component_roots(
        _build_similarity_edges(
            fingerprints.select("fingerprint"), max_distance, max_bucket_size
        )
    )
    with_root = fingerprints.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    representatives = with_root.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    with_representative = join_dimension(with_root, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    return join_dimension(hashed_docs, with_representative, ["fingerprint"]).selectExpr(
        "key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row of ``docs`` per :func:`find_near_duplicates` component, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text: the bits set in the XXH64 hashes of more than half of its word shingles.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    return elementwise_udf(partial(_compute_simhash, shingle_words), pa.int64())(
        text.cast("binary")
    )


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed 64-bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    for n_matching in count(1):
        n_blocks = max_distance + n_matching
        if n_fingerprints <= _CHANCE_BUCKET_SIZE * 2 ** (_BITS * n_matching / n_blocks):
            break
    bounds = [1 << _BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [upper - lower for lower, upper in zip(bounds, bounds[1:])]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compute_simhash(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as the full similarity graph."""
    n_fingerprints = fingerprints.count()
    masks = [
        F.lit(mask).cast("long")
        for mask in build_block_masks(n_fingerprints, max_distance)
    ]
    # Fingerprints are so small that partitioning by file size would put far too many in each task.
    n_tasks = max(
        get_parallelism(fingerprints.sparkSession),
        n_fingerprints * len(masks) // _MEMBERS_PER_TASK,
    )
    members = _assign_buckets(
        fingerprints.repartition(n_tasks, "fingerprint").withColumn(
            "masks", F.array(masks)
        )
    )
    edges = []
    while not (
        oversized := _find_oversized_buckets(members, max_bucket_size)
    ).isEmpty():
        splits = materialise(
            _compute_bucket_splits(
                join_dimension(members, oversized, _BUCKET_KEYS, "semi"), max_distance
            )
        )
        with_splits = join_dimension(members, splits, _BUCKET_KEYS)
        edges.append(_verified(with_splits.filter("smallest IS NULL"), max_distance))
        clique_members = with_splits.filter("masks IS NULL AND fingerprint > smallest")
        edges.append(
            clique_members.selectExpr("fingerprint AS high", "smallest AS low")
        )
        members = materialise(_assign_buckets(with_splits).distinct())
    return reduce(DataFrame.union, edges, _verified(members, max_distance))


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    """Explode ``masks`` into one row per fingerprint and bucket."""
    exploded = fingerprints.select("fingerprint", F.explode("masks").alias("mask"))
    return exploded.withColumn("masked", F.expr("fingerprint & mask"))


def _find_oversized_buckets(members: DataFrame, max_bucket_size: int) -> DataFrame:
    return materialise(
        members.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .drop("count")
    )


def _compute_bucket_splits(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each bucket's ``smallest`` member and the extended ``masks`` used to split it.

    Any two near duplicates match under at least one mask. Varying bits are assigned round-robin, ordered by how
    evenly they split the bucket, to spread the most selective bits across masks. If at most ``max_distance`` bits
    vary, all members are near duplicates and ``masks`` is null.
    """
    n_blocks = max_distance + 1
    bit_counts = F.array(
        *(F.sum(F.getbit("fingerprint", F.lit(bit))) for bit in range(_BITS))
    )
    bit_stats = F.transform(
        "ones",
        lambda n, bit: F.struct(
            F.least(n, F.col("size") - n).alias("fewer"), bit.alias("bit")
        ),
    )
    varying_bits = F.sort_array(
        F.filter(bit_stats, lambda stat: stat["fewer"] > 0), asc=False
    )["bit"]

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter("varying", lambda _, i: i % n_blocks == block)
        return F.aggregate(
            block_bits, "mask", lambda mask, bit: mask.bitwiseOR(_bit_mask(bit))
        )

    masks = F.transform(F.sequence(F.lit(0), F.lit(max_distance)), extend_mask)
    return (
        members.groupBy(*_BUCKET_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.min("fingerprint").alias("smallest"),
            bit_counts.alias("ones"),
        )
        .withColumn("varying", varying_bits)
        .select(
            *_BUCKET_KEYS,
            "smallest",
            F.when(F.size("varying") >= n_blocks, masks).alias("masks"),
        )
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _verified(members: DataFrame, max_distance: int) -> DataFrame:
    """Return edges verified by Hamming distance, for buckets within the size limit."""
    return (
        members.groupBy(*_BUCKET_KEYS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members")
        .mapInArrow(partial(_verify_buckets, max_distance), "high long, low long")
    )


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_small = value_lengths(batch["members"]) <= _SMALL_BUCKET_THRESHOLD
        small_buckets = batch["members"].filter(is_small)
        sizes = value_lengths(small_buckets)
        for chunk in chunk_slices(sizes, _FINGERPRINTS_AT_ONCE):
            yield _build_spanning_forest(
                small_buckets[chunk].flatten().to_numpy(), sizes[chunk], max_distance
            )
        for bucket in batch["members"].filter(~is_small):
            yield _flood_fill_components(bucket.values.to_numpy(), max_distance)


def _flood_fill_components(members: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Flood-fill each component of a bucket from its smallest member, comparing only against unvisited nodes.

    The unvisited set shrinks quickly in a cluster of near duplicates, so most pairs are never compared.
    """
    nodes = np.sort(members)
    roots = nodes.copy()
    unvisited = np.arange(len(nodes))
    bits = nodes.view(np.uint64)
    while len(bits) > 1:
        root = nodes[unvisited[0]]
        frontier = bits[:1]
        unvisited = unvisited[1:]
        bits = bits[1:]
        while len(frontier) and len(bits):
            batch_size = _PAIRS_AT_ONCE // len(bits) + 1
            is_match = (
                np.bitwise_count(frontier[:batch_size, None] ^ bits).min(axis=0)
                <= max_distance
            )
            frontier = frontier[batch_size:]
            if is_match.any():
                roots[unvisited[is_match]] = root
                frontier = np.concatenate([bits[is_match], frontier])
                unvisited = unvisited[~is_match]
                bits = bits[~is_match]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )


def _build_spanning_forest(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each of the concatenated buckets, and link each member to its component's minimum."""
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    active = np.arange(len(members))
    remaining_in_bucket = np.repeat(np.cumsum(sizes), sizes) - active - 1
    for offset in range(1, sizes.max()):
        active = active[remaining_in_bucket[active] >= offset]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        roots = _union_find(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    has_parent = nodes != nodes[roots]
    return pa.record_batch({"high": nodes[has_parent], "low": nodes[roots[has_parent]]})


def _union_find(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair of ``left`` and ``right`` nodes, and return the root of every node."""
    while (parents[left] != parents[right]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[left], parents[right]),
            np.minimum(parents[left], parents[right]),
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
