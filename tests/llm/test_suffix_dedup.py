import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulcast.llm import plans, suffix_dedup
from haulcast.llm.radix import equal_windows, split_by_leading_digit
from haulcast.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

CHUNKS_STRATEGY = st.lists(
    st.text("ab\x00", min_size=12, max_size=40).map(str.encode), min_size=1, max_size=5
)


def brute_force_dedup(rows, window_size):
    """Count all byte windows and return each row's ID, byte length, removed ranges and remaining bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\x01" * window_size
        ranges = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", removal_mask)
        ]
        results.append(
            (
                row[0],
                len(text),
                ranges,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def test_duplicate_must_meet_min_length_within_document_boundaries(spark):
    rows = [
        (1, "xxabcdyy"),
        (2, "abcd"),
        (3, "1abc"),
        (4, "d2"),
        (5, "zzzzz"),
        (6, "qqqq"),
        (7, "é€1"),
        (8, "é€2"),
    ]
    assert collect_sorted_rows(
        remove_repeated_substrings(make_documents_df(spark, rows), min_bytes=4),
        "doc_id",
        "kept",
    ) == [
        (1, b"xxyy"),
        (2, b""),
        (3, b"1abc"),
        (4, b"d2"),
        (5, b""),
        (6, b"qqqq"),
        (7, b"1"),
        (8, b"2"),
    ]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_same_rows(
        collect_sorted_rows(remove_repeated_substrings(odd_docs)),
        brute_force_dedup(EDGE_CASE_ROWS, 200),
    )


def test_removes_nothing_when_sort_finds_no_equal_windows(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "equal_windows", lambda *_: ([], []))
    assert (
        collect_sorted_rows(
            remove_repeated_substrings(
                make_documents_df(
                    spark, [(1, generate_text(1, 80)), (2, generate_text(1, 80))]
                )
            ),
            "removed",
        )
        == [([],)] * 2
    )


def test_empty_input(no_docs):
    assert collect_sorted_rows(remove_repeated_substrings(no_docs)) == []


def test_finds_duplicate_spanning_chunk_boundary(spark):
    long_text = generate_text(1, 12_000)
    rows = [
        (1, long_text),
        (2, long_text[32_700:32_900]),
        (3, long_text[65_400:65_599]),
    ]
    assert_same_rows(
        collect_sorted_rows(remove_repeated_substrings(make_documents_df(spark, rows))),
        brute_force_dedup(rows, 200),
    )


@pytest.mark.parametrize("window", [1, 24])
def test_oversized_buckets_take_extra_passes_with_same_result(
    spark, monkeypatch, window
):
    rng = random.Random(0)
    passage = generate_text(0, 6)
    pass_calls = []
    rows = [
        (i, generate_text(i, 3) + passage[: rng.randint(8, 40)] + generate_text(-i, 3))
        for i in range(1, 120)
    ]
    rows += [(200 + i, passage) for i in range(60)] + [(300, "Q")]
    original_sorting_pass = suffix_dedup._sorting_pass
    monkeypatch.setattr(
        suffix_dedup,
        "_sorting_pass",
        lambda *args: pass_calls.append(args) or original_sorting_pass(*args),
    )
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), min_bytes=window, max_bucket_suffixes=30
    )
    assert_same_rows(collect_sorted_rows(result), brute_force_dedup(rows, window))
    assert len(pass_calls) >= 3


@settings(deadline=None)
@given(CHUNKS_STRATEGY, st.integers(1, 12), st.integers(1, 12))
def test_equal_windows_share_leading_digit_with_multiple_anchors(
    chunks, window_size, ngram_size
):
    digits_by_window = {}
    anchor_counts = Counter()
    covered_positions = []
    for chunk_idx, offset, count, digit, n_anchors in zip(
        *split_by_leading_digit(
            chunks, window_size, min(ngram_size, window_size), seed=0
        )
    ):
        anchor_counts[digit] += n_anchors
        for start in range(offset, offset + count):
            covered_positions.append((chunk_idx, start))
            digits_by_window.setdefault(
                chunks[chunk_idx][start : start + window_size], []
            ).append(digit)
    assert covered_positions == [
        (i, start)
        for i, chunk in enumerate(chunks)
        for start in range(len(chunk) - window_size + 1)
    ]
    for digits in digits_by_window.values():
        assert len(set(digits)) == 1
        assert len(digits) == 1 or anchor_counts[digits[0]] > 1


@settings(deadline=None)
@given(
    CHUNKS_STRATEGY,
    st.integers(1, 12),
    st.lists(st.integers(1, 2), min_size=5, max_size=5),
)
def test_radix_sort_finds_repeated_and_distinct_windows(chunks, window_size, copies):
    def count_windows(spans):
        texts = [chunks[i][start:end] for i, start, end in spans]
        return Counter(
            text[offset : offset + window_size]
            for text in texts
            for offset in range(len(text) - window_size + 1)
        )

    counts = count_windows(
        (i, 0, len(chunk)) for i, chunk in enumerate(chunks) for _ in range(copies[i])
    )
    repeated_spans, distinct_spans = equal_windows(
        chunks, [0] * len(chunks), copies[: len(chunks)], window_size
    )
    expanded_spans = [span for span in repeated_spans for _ in range(copies[span[0]])]
    assert count_windows(expanded_spans) == {
        text: count for text, count in counts.items() if count > 1
    }
    assert count_windows(distinct_spans) == dict.fromkeys(counts, 1)


def test_job_matches_brute_force(spark, sample):
    rows = collect_sorted_rows(
        pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(ranges),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, ranges, remaining_bytes in brute_force_dedup(rows, 200)
    ]
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)
    assert (
        collect_sorted_rows(plans.repeated_passage_removal(spark, sample)) == expected
    )
