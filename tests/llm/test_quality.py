import statistics
from collections import Counter

import pytest

from haulcast.llm import plans
from haulcast.llm.quality import (
    extract_domain,
    fit_prior,
    evaluate_document_quality,
    compute_quality_metrics,
)
from haulcast.llm.sql import get_job_sql
from haulcast.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
def test_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        plans.quality_verdicts(spark, data_dir),
        run_sql(data_dir, get_job_sql("quality_verdicts")),
    )


def compute_reference_metrics(text):
    """Return a text's metrics, whether it fails a base rule, and whether it counts toward its host's failure rate."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_words = len(words)
    word_chars = len("".join(words))
    n_dup_lines = len(lines) - len(set(lines))
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    base_failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
    any_failed = (
        base_failed
        or 10 * n_symbols > n_words
        or 10 * n_dup_lines > 3 * len(lines)
        or not 2 * n_words <= word_chars <= 20 * n_words
    )
    return (
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        any_failed,
    )


def test_sample_edge_case_and_boundary_documents_match_brute_force(spark, sample):
    rows = [
        *collect_sorted_rows(
            plans.read_table(spark, sample, "documents"),
            "doc_id",
            "text",
            "lang",
            "source",
        ),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (2000 + i, generate_text(i, 30) if i < 3 else "$$$", None, "spam")
        for i in range(60)
    ]
    vocab = [f"word{i}" for i in range(45)]
    boundary_cases = dict(
        enumerate(
            [vocab[:9], vocab[:10], vocab + vocab[:5], vocab[:44] + vocab[:5]], 9001
        )
    )
    rows += [
        (doc_id, " ".join(words), None, None)
        for doc_id, words in boundary_cases.items()
    ]

    metrics = [compute_reference_metrics(row[1]) for row in rows]
    failures_by_host = {}
    for row, row_metrics in zip(rows, metrics):
        failures_by_host.setdefault(row[3], []).append(row_metrics[-1])
    del failures_by_host[None]
    failure_rates = list(map(statistics.fmean, failures_by_host.values()))
    mean_inverse_count = statistics.fmean(
        1 / len(flags) for flags in failures_by_host.values()
    )
    mean = statistics.fmean(failure_rates)
    strength = max(
        (1 - mean_inverse_count)
        / (
            statistics.variance(failure_rates) / (mean * (1 - mean))
            - mean_inverse_count
        )
        - 1,
        2,
    )
    rejected_hosts = {
        host
        for host, flags in failures_by_host.items()
        if (sum(flags) + mean * strength) / (len(flags) + strength) > 0.5
    }
    expected = [
        (row[0], *m[:-1], not m[-2] and row[3] not in rejected_hosts)
        for row, m in zip(rows, metrics)
    ]

    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert_same_rows(
        collect_sorted_rows(
            evaluate_document_quality(make_documents_df(spark, rows)), *columns
        ),
        expected,
    )
    assert "spam" in rejected_hosts and [row[-1] for row in expected[-4:]] == [
        False,
        True,
        True,
        False,
    ]


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d e X a b c d e"),
        (2, "z z z z z z"),
        (3, "z z z z z"),
        (4, "hi\n \n \nhi\nhi\r\nhi"),
        (5, "#😀 <a b>\x0b|"),
        (6, None),
    ]
    metrics_df = compute_quality_metrics(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (1, 11, 11, 0, 0, 10),
        (2, 6, 6, 0, 0, 6),
        (3, 5, 5, 0, 0, 0),
        (4, 4, 8, 0, 2, 0),
        (5, 4, 7, 4, 0, 0),
        (6, 0, 0, 0, 0, 0),
    ]


def test_rejects_host_only_with_sufficient_evidence(spark):
    failures_and_passes = {"spam": (90, 10), "unlucky": (2, 1), None: (30, 1)}
    failures_and_passes |= {f"fine{i}": (1, 19) for i in range(20)}
    rows = [
        (None, "too short" if i < n_failed else generate_text(i, 40), None, host)
        for host, (n_failed, n_passed) in failures_and_passes.items()
        for i in range(n_failed + n_passed)
    ]
    evaluated_df = evaluate_document_quality(make_documents_df(spark, rows))
    assert "Python" not in get_executed_plan(evaluated_df)
    results = set(collect_sorted_rows(evaluated_df, "host", "base_failed", "kept"))
    assert {
        host
        for host, base_failed, is_kept in results
        if not base_failed and not is_kept
    } == {"spam"}
    assert not any(base_failed and is_kept for _, base_failed, is_kept in results)


@pytest.mark.parametrize(
    ("hosts", "mean", "strength"),
    [
        ([(100, 10), (100, 20), (100, 30)], 0.2, 0.99 / 0.0525 - 1),
        ([(100, 20), (1000, 200)], 0.2, 1000),
        ([(50, 0), (50, 50)], 0.5, 2),
        ([(1, 0), (1, 1)], 0.5, 1000),
        ([(10, 3)], 0.3, 1000),
    ],
)
def test_fits_prior_by_method_of_moments(spark, hosts, mean, strength):
    prior = fit_prior(
        create_small_dataframe(spark, hosts, "n_documents bigint, n_failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((mean, strength))


def test_extracts_domain_from_url(spark):
    urls = create_small_dataframe(
        spark, [("https://WWW.Example.org:8/a?b",), ("no url",), (None,)], "url string"
    )
    assert collect_sorted_rows(urls.select(extract_domain("url"))) == [
        (None,),
        (None,),
        ("example.org",),
    ]


def test_empty_input(no_docs):
    assert collect_sorted_rows(evaluate_document_quality(no_docs)) == []
