"""Exact text deduplication by merging sorted runs of digests along a binomial tree, using only native Spark operators.

Each input partition starts as one run. Every round shuffles runs within small groups of partitions: each partition
receives one digest range from its group, sort-merges it, and keeps a single entry per verified text. Each round, a
run covers more of the corpus but a narrower digest range, so run sizes stay bounded. Each task exchanges data with
only a few others, and a text with millions of duplicates is reduced to one entry per run after the first round.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.llm.bitmap import DigestBitmap
from haulcast.llm.documents import (
    filter_kept_documents,
    row_key,
    materialise,
    text_or_empty,
)
from haulcast.operators.joins import join_dimension

# Runs are partitioned and sorted by the 64-bit digest. Entries merge only if byte length and SHA-256 also match.
_DEDUP_KEY = ["digest", "n_bytes", "sha256"]

KeepPolicy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs_df: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 4,
    compare_bytes: bool = True,
) -> DataFrame:
    """Group documents with identical text and select the document to keep from each group.

    ``keep`` selects the smallest or largest id; a null id is selected only if the group has no other. Null and
    empty texts form one group. Rows with the same id and text are counted individually, and are all marked as kept
    if their id is selected. ``fan_in`` is the number of runs per merge and must be a power of two. ``compare_bytes``
    also compares every duplicate with the kept text, at the cost of shuffling the candidate duplicates' texts.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``key``.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and fan_in a power of two"
        )
    texts = docs_df.select(
        "doc_id",
        row_key().alias("key"),
        text_or_empty().alias("text"),
        *_identity(text_or_empty()),
    )
    entries = materialise(texts.drop("text").withColumn("run", F.spark_partition_id()))
    groups = materialise(_merge_runs(entries, keep, fan_in).filter("group_size > 1"))
    if compare_bytes:
        candidates = DigestBitmap(groups).hits(texts.drop("key"))
        # The number of groups grows with the corpus, so use a sort-merge join regardless of input size.
        _check_hash_collisions(
            materialise(
                join_dimension(candidates, groups.hint("merge"), _DEDUP_KEY, "inner")
            )
        )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return join_dimension(entries, groups, _DEDUP_KEY).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "key",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns, even when entire rows are duplicated."""
    return filter_kept_documents(docs_df, find_exact_duplicates(docs_df, keep))


def _identity(text: Column) -> list[Column]:
    key_exprs = (F.xxhash64(text), F.octet_length(text), F.unhex(F.sha2(text, 256)))
    return [expr.alias(name) for expr, name in zip(key_exprs, _DEDUP_KEY)]


def _merge_runs(entries: DataFrame, keep: KeepPolicy, fan_in: int) -> DataFrame:
    """Merge runs into one entry per distinct text, with its row count and the id to keep.

    Each round replaces a few bits of an entry's run number with the corresponding bits of its digest prefix. This
    merges runs that differ only in those bits, so after the last round the digest alone determines the run.
    """
    run_bits = max(1, (entries.agg(F.max("run")).first()[0] or 0).bit_length())
    target_run = F.shiftrightunsigned("digest", 64 - run_bits).cast("int")
    doc_id = F.col("doc_id")
    rank = F.struct(
        doc_id.isNull(),
        (doc_id if keep == "smallest" else F.bitwise_not(doc_id)).alias("order"),
        doc_id,
    )
    runs = entries.select(
        "run", *_DEDUP_KEY, rank.alias("rank"), F.lit(1).alias("group_size")
    )
    for bit_offset in range(0, run_bits, fan_in.bit_length() - 1):
        bits_to_flip = (
            F.col("run").bitwiseXOR(target_run).bitwiseAND((fan_in - 1) << bit_offset)
        )
        # min() over a struct forces a sort-based aggregate: one streaming merge with no additional shuffle.
        runs = (
            runs.withColumn("run", F.col("run").bitwiseXOR(bits_to_flip))
            .repartitionById(1 << run_bits, "run")
            .groupBy(*_DEDUP_KEY, "run")
            .agg(F.min("rank").alias("rank"), F.sum("group_size").alias("group_size"))
        )
    return runs.select(*_DEDUP_KEY, F.col("rank.doc_id").alias("keep_id"), "group_size")


def _check_hash_collisions(copies: DataFrame) -> None:
    """Raise ``InputError`` if any text differs from the kept text with the same deduplication key."""
    kept_texts = (
        copies.filter("doc_id <=> keep_id")
        .groupBy(*_DEDUP_KEY)
        .agg(F.min("text").alias("kept_text"))
    )
    if (
        join_dimension(copies, kept_texts, _DEDUP_KEY)
        .agg(F.count_if(F.col("text") != F.col("kept_text")))
        .first()[0]
    ):
        raise InputError(
            "Two different texts agree in length and in both digests, so they were made to collide."
        )
