"""Evaluate documents with heuristic quality rules, and hosts by their failure rate, using only Spark built-ins.

A host's raw failure rate is noisy when it has few documents. Rates are therefore shrunk towards a beta prior
fitted across all hosts (empirical Bayes), so a host is only rejected when there is enough evidence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.numbers import as_column
from haulcast.llm.documents import WORD, materialise, text_or_empty
from haulcast.operators.joins import join_dimension

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5

# A document that violates any of these rules is rejected.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
# These only affect the host's failure rate, since code, tables and poetry also violate them.
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
}
RULES = BASE_RULES | HOST_RULES

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior defined by the expected failure rate of an unseen host and an effective sample size in documents."""

    mean: float
    strength: float


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = 0.5,
    prior_strengths: tuple[float, float] = PRIOR_STRENGTHS,
) -> DataFrame:
    """Flag documents as kept if they pass the base rules and their host's smoothed failure rate is within the limit.

    Null and empty texts have no words and fail as too short. Documents with a null host are only checked against the
    base rules. Duplicate rows each count towards their host, and a rate equal to ``max_failure_rate`` passes.
    ``prior_strengths`` sets the lower and upper bounds on the fitted prior's effective sample size.

    Returns one row per input row, with the columns of :func:`compute_quality_metrics` plus ``base_failed``,
    ``host_rate``, ``host_rejected`` and ``kept``.
    """
    metrics = materialise(compute_quality_metrics(docs, host))
    host_quality = evaluate_host_quality(
        metrics, max_failure_rate, prior_strengths
    ).select("host", "host_rate", "host_rejected")
    return (
        join_dimension(metrics, host_quality, ["host"])
        .fillna({"host_rejected": False})
        .withColumn("base_failed", _violates_any_rule(BASE_RULES))
        .withColumn("kept", F.expr("NOT base_failed AND NOT host_rejected"))
    )


def compute_quality_metrics(
    docs: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``host`` and the metrics used by the quality rules for each document.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once in the text.
    """
    tokenised = docs.select(
        "doc_id",
        as_column(host).alias("host"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)).alias(
            "lines"
        ),
        F.regexp_count(text_or_empty(), F.lit(_SYMBOL)).alias("symbols"),
    )
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(
            _build_word_windows(F.col("words")), _count_words_in_repeated_windows
        ),
    }
    return tokenised.select(
        "doc_id",
        "host",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )


def evaluate_host_quality(
    metrics: DataFrame,
    max_failure_rate: float = 0.5,
    prior_strengths: tuple[float, float] = PRIOR_STRENGTHS,
) -> DataFrame:
    """Return each host's document count, total and per-rule failures, smoothed ``host_rate`` and ``host_rejected``."""
    host_stats = materialise(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(_violates_any_rule(RULES)).alias("n_failed"),
            *(
                F.count_if(F.expr(rule)).alias(f"n_{name}")
                for name, rule in RULES.items()
            ),
        )
    )
    prior = fit_prior(host_stats, prior_strengths)
    smoothed_rate = (F.col("n_failed") + prior.mean * prior.strength) / (
        F.col("n_documents") + prior.strength
    )
    return host_stats.withColumns(
        {"host_rate": smoothed_rate, "host_rejected": smoothed_rate > max_failure_rate}
    )


def fit_prior(
    host_stats: DataFrame, strength_bounds: tuple[float, float] = PRIOR_STRENGTHS
) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, weighting all hosts equally.

    Observed variance combines sampling noise and between-host variance. The smaller the latter, the stronger the prior.
    """
    mean, variance, mean_inverse_size = host_stats.selectExpr(
        "coalesce(avg(n_failed / n_documents), 0D)",
        "var_samp(n_failed / n_documents)",
        "avg(1 / n_documents)",
    ).first()
    min_strength, max_strength = strength_bounds
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _violates_any_rule(rules: dict[str, str]) -> Column:
    return F.expr(" OR ".join(f"({rule})" for rule in rules.values()))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _build_word_windows(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    return F.transform(
        first_words, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, _WINDOW_WORDS))
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count words in duplicate windows, found by sorting. Skip the sort in the common case where all are distinct."""
    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    starts = _evaluate_once(F.sort_array(indexed_windows), _find_repeat_starts)
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        _evaluate_once(starts, _count_covered_words),
    ).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, without double-counting overlaps."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda total, count: total + count)
