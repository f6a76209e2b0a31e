import pytest
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.llm import exact_dedup, plans
from haulcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from haulcast.llm.sql import get_job_sql
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, run_sql
from tests.support import assert_same_table, get_executed_plan, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
def test_job_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_table(
        plans.exact_duplicate_groups(spark, folder),
        run_sql(folder, get_job_sql("exact_duplicate_groups")),
    )


def test_compares_raw_text_and_prefers_non_null_ids(spark):
    rows = [
        (3, "a"),
        (-1, "a"),
        (None, "a"),
        (4, "A"),
        (5, "a "),
        (6, None),
        (7, ""),
        (None, "b"),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, -1, 3, False),
        (-1, -1, 3, True),
        (3, -1, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
    ]


@pytest.mark.parametrize(("n_partitions", "fan_in"), [(1, 2), (11, 2), (21, 4)])
def test_finds_duplicates_for_any_partition_count_and_fan_in(
    spark, n_partitions, fan_in
):
    docs = spark.range(0, 600, 1, n_partitions).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id % 50)) AS text"
    )
    ids_by_text = {}
    for doc_id, text in collect_sorted_rows(docs):
        ids_by_text.setdefault(text, []).append(doc_id)
    expected = sorted(
        (i, max(ids), len(ids), i == max(ids))
        for ids in ids_by_text.values()
        for i in ids
    )
    assert (
        collect_sorted_rows(
            find_exact_duplicates(docs, "largest", fan_in, compare_bytes=False),
            *RESULT_COLUMNS
        )
        == expected
    )


def test_each_merge_round_uses_one_shuffle_and_sort_aggregate(spark):
    docs = spark.range(64).selectExpr(
        "id AS doc_id", "int(id) AS run", "string(id % 5) AS text"
    )
    hashed_df = docs.select("*", *exact_dedup._identity(F.col("text")))
    plan = get_executed_plan(exact_dedup._merge_runs(hashed_df, "smallest", 4))
    assert plan.count("Exchange") == 3
    assert (
        "SortAggregate" in plan and "HashAggregate" not in plan and "Python" not in plan
    )


def test_short_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    original_identity = exact_dedup._identity
    constant_digest = F.lit(-7).cast("long").alias("digest")
    monkeypatch.setattr(
        exact_dedup,
        "_identity",
        lambda text: [constant_digest, *original_identity(text)[1:]],
    )
    docs = make_documents_df(spark, [(1, "a"), (2, "b"), (3, "a")])
    assert collect_sorted_rows(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_byte_comparison_detects_collision_of_all_digests(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_identity",
        lambda _: [F.lit(1).alias(name) for name in exact_dedup._DEDUP_KEY],
    )
    with pytest.raises(InputError, match="different texts"):
        find_exact_duplicates(make_documents_df(spark, [(1, "a"), (2, "b")]))


def test_deduplication_keeps_one_complete_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    rows = collect_sorted_rows(deduped_df)
    assert set(rows) <= set(collect_sorted_rows(odd_docs))
    assert sorted(row[1] or "" for row in rows) == sorted(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )


def test_empty_input(no_docs):
    assert collect_sorted_rows(find_exact_duplicates(no_docs)) == []
