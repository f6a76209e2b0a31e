import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulcast.llm import plans
from haulcast.llm.collocations import score_collocations, top_collocations
from haulcast.llm.phrase_counts import count_phrases, plan_prefixes
from haulcast.llm.sql import get_job_sql
from haulcast.llm.suffix_trees import Leaves, iter_subtree_nodes, iter_word_suffixes
from haulcast.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, run_sql
from tests.support import assert_same_table, collect_sorted_rows

COUNT_SCHEMA = "lang string, n_words int, phrase string, count bigint"


def phrase_counts(texts, depth=5):
    counts = Counter()
    for text in texts:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                counts.update(
                    tuple(words[start:end])
                    for end in range(start, min(start + depth, len(words)) + 1)
                )
    return counts


def brute_force_collocations(rows, min_count, k, absorb_percent=100):
    for lang in sorted({row[2] or "und" for row in rows}):
        counts = phrase_counts(row[1] for row in rows if (row[2] or "und") == lang)
        candidates = [
            words for words in counts if len(words) >= 2 and counts[words] >= min_count
        ]
        subphrases = (
            (w, w[i:j])
            for w in candidates
            for i in range(len(w))
            for j in range(i + 2, len(w) + 1)
        )
        absorbed = {
            part
            for words, part in subphrases
            if part != words and 100 * counts[words] >= absorb_percent * counts[part]
        }
        scored = []
        for words in set(candidates) - absorbed:
            split_counts = [
                (counts[words[:split]], counts[words[split:]])
                for split in range(1, len(words))
            ]
            scores = [
                1000 * counts[words] * counts[()] // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(words),
                    counts[words],
                    *split_counts[scores.index(min(scores))],
                    counts[()],
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:k], start=1))


def make_skewed_rows():
    """Generate synthetic documents heavily skewed towards one word and one phrase."""
    rng = random.Random(0)
    words = ["the"] * 6 + ["The", "of", "É", "é", "new york", "a,", "b.\n", "c\td"]
    rows = [
        (i, " ".join(rng.choices(words, k=60)), rng.choice(["en", "und", None]))
        for i in range(60)
    ]
    return [*rows, *[(0, "spam " * 300, "en")] * 4]


def test_job_matches_reference_sql(spark, larger_sample):
    expected = run_sql(larger_sample, get_job_sql("phrase_collocations"))
    assert len(expected) > 50
    assert_same_table(plans.phrase_collocations(spark, larger_sample), expected)


@pytest.mark.parametrize(
    ("budget", "n_cells", "absorb_percent"),
    [(100, 100_000, 100), (100, 7, 100), (10**6, 64, 60)],
)
def test_matches_brute_force_for_any_partition_plan(
    spark, budget, n_cells, absorb_percent
):
    counts_df = count_phrases(
        make_documents_df(spark, make_skewed_rows()),
        min_count=5,
        budget=budget,
        n_cells=n_cells,
    )
    result_df = top_collocations(score_collocations(counts_df, absorb_percent), k=70)
    assert collect_sorted_rows(result_df) == list(
        brute_force_collocations(make_skewed_rows(), 5, 70, absorb_percent)
    )


def test_frequent_prefixes_are_extended_until_groups_fit_budget(spark):
    texts = [text.encode() for _, text, _ in make_skewed_rows()]
    plan = plan_prefixes(
        create_small_dataframe(
            spark, [("en", text) for text in texts], "lang string, text binary"
        ),
        5,
        100,
    )
    (suffixes,) = iter_word_suffixes(texts, "en", 5, 10**6)
    groups, overflow, _ = plan.route(suffixes, np.arange(len(suffixes.sizes)))
    assert len(plan.tables) == 5 and np.bincount(groups[groups >= 0]).max() <= 100
    assert 1000 < len(overflow) <= 100 * (plan.n_groups - plan.limits[-1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aAbé\x00 \t.\r", max_size=40), max_size=4),
    st.integers(1, 5),
    st.integers(1, 30),
)
def test_leaf_totals_match_phrase_counts_for_any_chunk_size(texts, depth, max_bytes):
    actual = Counter()
    for chunk in iter_word_suffixes(
        [text.encode() for text in texts], "en", depth, max_bytes
    ):
        suffixes, counts, suffix_bytes = chunk.distinct()
        leaves = Leaves(
            b"".join(suffix_bytes.to_pylist()), chunk.sizes[suffixes], counts
        )
        for _, phrases, totals in iter_subtree_nodes(leaves, [1] * (depth + 1)):
            actual.update(
                {
                    tuple(phrase.decode().split(" ")[:-1]): n
                    for phrase, n in zip(phrases.to_pylist(), totals)
                }
            )
    assert actual == phrase_counts(texts, depth)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n, a = 10**17 + 3, 10**15 + 1
    counts = {
        "": n,
        "x": 3 * a,
        "y": 9 * a,
        "z": 7 * a + 1,
        "x y": 3 * a,
        "y z": 7 * a,
        "x y z": a,
    }
    counts_df = create_small_dataframe(
        spark,
        [
            ("en", len(phrase.split()), phrase, count)
            for phrase, count in counts.items()
        ],
        COUNT_SCHEMA,
    )
    assert (
        "en",
        "x y z",
        a,
        3 * a,
        7 * a,
        n,
        1000 * n // (21 * a),
    ) in collect_sorted_rows(score_collocations(counts_df))


def test_edge_case_rows_match_brute_force(odd_docs):
    result_df = top_collocations(
        score_collocations(count_phrases(odd_docs, min_count=2))
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_collocations(EDGE_CASE_ROWS, 2, 2000)
    )


def test_empty_input(no_docs):
    assert (
        collect_sorted_rows(
            top_collocations(score_collocations(count_phrases(no_docs)))
        )
        == []
    )
