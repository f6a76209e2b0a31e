"""Find collocations: phrases whose two parts co-occur more often than chance at every split point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.documents import materialise
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate_in_chunks, position

_SCORE_SCALE = 1000


def score_collocations(counts: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases in the output of :func:`haulcast.llm.phrase_counts.count_phrases`.

    A phrase with ``a`` occurrences in ``n`` words is split at each word boundary into parts with counts ``l`` and ``r``.
    Its ``score`` is the minimum ``floor(1000 * a * n / (l * r))``, computed exactly at any corpus size, with ties going
    to the first split. A phrase is dropped if a longer phrase containing it has at least ``absorb_percent`` percent of
    its count, even if the longer phrase is also dropped.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. The result is empty if no phrase is frequent.
    """
    phrases = counts.filter("n_words >= 2").selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    subphrases_sql = """flatten(transform(sequence(1, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), first -> array_join(slice(words, first, length), ' '))))"""
    superphrase_counts = phrases.selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "a"
    ).filter("contains(phrase, ' ')")
    max_superphrase_counts = superphrase_counts.groupBy("lang", "phrase").agg(
        F.max("a").alias("held")
    )
    retained_phrases = phrases.join(
        max_superphrase_counts, ["lang", "phrase"], "left"
    ).filter(
        f"held IS NULL OR {_to_decimal_sql('held')} * 100 < {_to_decimal_sql('a')} * {absorb_percent:d}"
    )

    splits = retained_phrases.withColumn(
        "cut", F.expr("explode(sequence(1, size(words) - 1))")
    )
    # A subphrase is at least as frequent as the full phrase, so it is always present in the counts table.
    for count_col, words_sql in {
        "l": "slice(words, 1, cut)",
        "r": "slice(words, cut + 1, size(words))",
        "n": "array()",
    }.items():
        part_counts = counts.filter(
            "n_words = 0" if count_col == "n" else "n_words > 0"
        )
        keyed_splits = splits.withColumn("part", F.expr(f"concat_ws(' ', {words_sql})"))
        splits = join_dimension(
            keyed_splits,
            part_counts.selectExpr("lang", "phrase AS part", f"count AS {count_col}"),
            ["lang", "part"],
        )
    score_sql = f"{_to_decimal_sql('a')} * {_to_decimal_sql('n')} * {_SCORE_SCALE} DIV ({_to_decimal_sql('l')} * {_to_decimal_sql('r')})"
    min_scores = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.expr(f"min(struct({score_sql} AS score, cut, l, r)) AS cut")
    )
    return min_scores.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(scored: DataFrame, k: int = 2000) -> DataFrame:
    """Return the top ``k`` phrases per language with a 1-based ``rank``.

    Phrases are ordered by score descending, count descending, then phrase ascending. Ranks are computed in chunks
    so that no single task has to sort an entire language.
    """
    scored = materialise(scored)
    sort_keys = [-F.col("score"), -F.col("a"), "phrase"]
    ranked = accumulate_in_chunks(
        scored, ["lang"], sort_keys, {"rank": position()}, scored.count()
    )
    return ranked.filter(F.col("rank") <= k).select("lang", "rank", *scored.columns[1:])


def _to_decimal_sql(column: str) -> str:
    return f"cast({column} AS decimal(19, 0))"
