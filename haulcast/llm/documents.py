"""Shared helpers for corpus operators: tokenisation, row keys and materialised intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.llm.bitmap import DigestBitmap
from haulcast.session import materialised, session_settings

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a composite key to distinguish rows with null or duplicate ids. It is a struct, so joins are null-safe."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialised(df)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one document per kept key. ``keep_flags`` must have every document's :func:`row_key` and ``kept`` flag.

    Only candidates for removal are shuffled. All other documents bypass the shuffle.
    """
    copy_counts = materialise(
        keep_flags.groupBy("key")
        .agg(F.max("kept").cast("int").alias("copies"), F.count("*").alias("n_rows"))
        .withColumn("digest", F.xxhash64("key"))
    )
    drop_bitmap = DigestBitmap(copy_counts.filter("copies < n_rows"))
    hashed_docs = docs.select(
        F.xxhash64(row_key()).alias("digest"), F.struct("*").alias("document")
    )
    retained_candidates = replicate_by_key(
        drop_bitmap.hits(hashed_docs).select("document.*"),
        row_key(),
        drop_bitmap.hits(copy_counts),
    )
    return (
        drop_bitmap.misses(hashed_docs).select("document.*").union(retained_candidates)
    )


def replicate_by_key(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate the document for each ``key`` in ``copy_counts`` the number of times given by ``copies``.

    Documents that share a key are deduplicated to the one whose non-text columns sort first as JSON. Each task
    drops duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    tiebreaker = F.to_json(
        F.struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    )
    # Join on JSON: the struct keys differ in nullability, and casting between them would add a second shuffle.
    keyed_counts = copy_counts.select(F.to_json("key").alias("key"), "copies")
    keyed_docs = docs.select(
        F.to_json(key).alias("key"),
        tiebreaker.alias("others"),
        F.struct("*").alias("document"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("others"))
    deduplicated = (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .join(keyed_counts, "key")
    )
    replicated = deduplicated.filter("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select("document.*")
