import random
from collections import Counter

import pytest

from haulcast.llm import mixing, plans
from haulcast.llm.mixing import assign_round_robin_weights, mix_documents, plan_mix
from haulcast.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_words,
    write_table,
)
from tests.support import assert_same_rows, collect_sorted_rows

WEIGHT_SCHEMA = "source string, weight double"


def assert_on_target(plan):
    """Assert that copy counts are their expected values rounded up or down, and each source is within half a document of its target."""
    rows_by_source = {}
    for source, *row in collect_sorted_rows(
        plan, "source", "size", "source_size", "target", "copies", "taken"
    ):
        rows_by_source.setdefault(source, []).append(row)
    for rows in rows_by_source.values():
        sizes, (source_size, *_), (target, *_), _, sampled_sizes = zip(*rows)
        assert source_size == sum(sizes)
        assert abs(sum(sampled_sizes) - target) <= max(sizes) / 2 + 1e-6
        for size, _, _, copies, sampled_size in rows:
            assert sampled_size == copies * size and copies <= 3
            assert abs(copies - target / source_size) < 1 if size else copies == 0


@pytest.mark.parametrize("tables", ["larger_sample", "odd_corpus"])
def test_job_allocates_full_corpus_budget(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    plan = plans.source_mix(spark, data_dir).toArrow()
    texts = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in texts]
    assert_same_rows(collect_sorted_rows(plan, "doc_id", "size"), sizes)
    assert sum(
        dict(collect_sorted_rows(plan, "source", "target")).values()
    ) == pytest.approx(sum(n for _, n in sizes))
    assert_on_target(plan)


def compute_redistributed_targets(rows):
    """Iteratively cap targets and redistribute the excess. Return the per-source targets and the redistribution count."""
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, n_redistributions = (
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        {},
        0,
    )
    while True:
        remaining_budget = sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in allocations
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations, n_redistributions
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = targets | capped
        n_redistributions = n_redistributions + 1


@pytest.fixture(scope="module")
def cascade(spark, tmp_path_factory):
    """Write a corpus sized so that each redistribution pushes one more source over its cap."""
    sizes = {"a": 1, "b": 50, "c": 34, "d": 177, "e": 738}
    rows = [
        (i, "w " * size, None, source) for i, (source, size) in enumerate(sizes.items())
    ]
    return write_table(
        tmp_path_factory.mktemp("cascade"), "documents", make_documents_df(spark, rows)
    )


@pytest.mark.parametrize(
    ("tables", "fewest_resharings"), [("sample", 0), ("odd_corpus", 1), ("cascade", 4)]
)
def test_targets_match_iterative_redistribution(
    spark, request, tables, fewest_resharings
):
    data_dir = request.getfixturevalue(tables)
    targets, n_redistributions = compute_redistributed_targets(
        collect_sorted_rows(
            plans.read_table(spark, data_dir, "documents"), "text", "source"
        )
    )
    assert dict(
        collect_sorted_rows(plans.source_mix(spark, data_dir), "source", "target")
    ) == pytest.approx(targets)
    assert n_redistributions >= fewest_resharings


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "", None, source)
            for source in ["src10", None, "😀", "src2", "～", "Z", "src2"]
        ],
    )
    assert dict(collect_sorted_rows(assign_round_robin_weights(docs, [5, 2, 1]))) == {
        "Z": 5,
        "src10": 2,
        "src2": 1,
        "～": 5,
        "😀": 2,
        None: 1,
    }


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 590, None: 200, "unweighted": 100, "wordless": 0}
    docs = make_documents_df(
        spark,
        [
            (i, "w " * size, None, source)
            for i, (source, size) in enumerate(sizes.items())
        ],
    )
    weights = create_small_dataframe(
        spark,
        [("a", 5.0), ("b", 2.0), ("c", 3.0), (None, 1.0), ("wordless", 9.0)],
        WEIGHT_SCHEMA,
    )
    targets = dict(collect_sorted_rows(plan_mix(docs, weights), "source", "target"))
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 502.5, None: 167.5, "unweighted": 0, "wordless": 0}
    )
    capped_copies = dict(
        collect_sorted_rows(plan_mix(docs, weights, budget=100), "source", "copies")
    )
    assert capped_copies == {
        "a": 3,
        "b": 3,
        "c": 3,
        None: 3,
        "unweighted": 0,
        "wordless": 0,
    }


def test_deep_tree_meets_target_regardless_of_partitioning(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + int(id % 17)) AS text",
        "string(id % 7 DIV 3) AS source",
    )
    weights = assign_round_robin_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights, fan_in=5).toArrow()
    assert_on_target(plan)
    assert collect_sorted_rows(
        plan_mix(docs.repartition(3), weights, fan_in=5)
    ) == collect_sorted_rows(plan)
    assert collect_sorted_rows(
        plan_mix(docs, weights, seed=1, fan_in=5)
    ) != collect_sorted_rows(plan)


def test_pivotal_sampling_preserves_total_and_expected_values():
    expected_copies = {100: 0.3, 7: 0.9, 40: 0.5, 1: 0.2, 13: 0.0}
    allocations = [
        mixing._Allocation(0, 0, "s", size, 0, 0.0, 0, 0, size * fraction)
        for size, fraction in expected_copies.items()
    ]
    rng = random.Random(0)
    mean_copies = Counter()
    n_trials = 10_000
    for _ in range(n_trials):
        rounded = list(mixing._pivotal_sample(allocations, rng))
        assert sum(alloc.undecided > 0 for alloc in rounded) <= 1
        assert sum(
            alloc.copies * alloc.size + alloc.undecided for alloc in rounded
        ) == pytest.approx(56.5)
        mean_copies.update(
            {
                alloc.size: (alloc.copies + alloc.undecided / alloc.size) / n_trials
                for alloc in rounded
            }
        )
    assert dict(mean_copies) == pytest.approx(expected_copies, abs=0.015)


def test_mix_contains_planned_copies_of_each_row(odd_docs):
    plan = plan_mix(odd_docs, assign_round_robin_weights(odd_docs, [5, 2, 1]))
    mixed_df = mix_documents(odd_docs, plan)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = [
        row
        for *row, copies in collect_sorted_rows(
            plan, "doc_id", "source", "size", "copies"
        )
        for _ in range(copies)
    ]
    rows = collect_sorted_rows(mixed_df, "doc_id", "text", "lang", "source")
    assert set(rows) <= set(EDGE_CASE_ROWS)
    assert_same_rows(
        [[doc_id, source, len(split_words(text))] for doc_id, text, _, source in rows],
        expected,
    )


def test_empty_input(no_docs):
    assert (
        collect_sorted_rows(plan_mix(no_docs, assign_round_robin_weights(no_docs, [1])))
        == []
    )


def test_assigns_round_robin_weights_when_sources_exceed_task_limit(spark, tiny_tasks):
    sources = [*(f"{i:03d}" for i in range(300)), None]
    docs = make_documents_df(
        spark, [(i, "word", None, source) for i, source in enumerate(sources)]
    )
    expected = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    assert (
        dict(collect_sorted_rows(assign_round_robin_weights(docs, (5, 2, 1))))
        == expected
    )
