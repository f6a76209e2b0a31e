import pytest
from pyspark.sql import functions as F

from haulcast.llm import bitmap
from haulcast.llm.documents import (
    replicate_by_key,
    filter_kept_documents,
    row_key,
    materialise,
)
from tests.support import get_executed_plan, collect_sorted_rows


def test_hot_key_is_partially_deduplicated_before_single_text_shuffle(
    spark, cluster_sized_joins
):
    docs = spark.range(0, 900, 1, 4).selectExpr(
        "if(id < 2, id, NULL) AS doc_id", "'same' AS text", "id % 7 AS extra"
    )
    copy_counts_df = materialise(
        docs.select(
            row_key().alias("key"), F.coalesce("doc_id", F.lit(2)).alias("copies")
        ).distinct()
    )
    replicated_df = replicate_by_key(docs, row_key(), copy_counts_df)
    plan_nodes = [
        node
        for node in get_executed_plan(replicated_df).splitlines()
        if "Exchange" in node or "WindowGroupLimit" in node
    ]
    assert ["Exchange" in node for node in plan_nodes] == [
        False,
        True,
        False,
        True,
    ] and "Partial" in plan_nodes[2]
    assert collect_sorted_rows(replicated_df) == [
        (None, "same", 0),
        (None, "same", 0),
        (1, "same", 1),
    ]


@pytest.mark.parametrize(("n_words", "n_hits"), [(1, 3000), (1 << 20, 1000)])
def test_bitmap_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, n_hits
):
    monkeypatch.setattr(bitmap, "_MAX_WORDS", n_words)
    df = spark.range(3000).select("id", F.xxhash64("id").alias("digest"))
    digest_bitmap = bitmap.DigestBitmap(df.filter("id < 1000"))
    assert collect_sorted_rows(digest_bitmap.hits(df), "id") == [
        (i,) for i in range(n_hits)
    ]
    assert collect_sorted_rows(digest_bitmap.misses(df), "id") == [
        (i,) for i in range(n_hits, 3000)
    ]


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_kept_rows_appear_once_regardless_of_bitmap_false_positives(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(bitmap, "_MAX_WORDS", n_words)
    docs = spark.range(250).selectExpr(
        "nullif(id % 200, 0) AS doc_id", "'same' AS text", "1 AS word", "2 AS bits"
    )
    keep_flags_df = docs.select(
        row_key().alias("key"), F.expr("NOT doc_id % 3 <=> 1 AS kept")
    )
    assert collect_sorted_rows(filter_kept_documents(docs, keep_flags_df)) == [
        (i or None, "same", 1, 2) for i in range(200) if i % 3 != 1
    ]
