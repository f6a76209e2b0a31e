"""Pairwise comparison of submissions on their shared ids.

Pairs are generated from each id's array of predictions and partially aggregated in the same task,
so only one row per task and submission pair is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.evaluation.alignment import join_valid_pairs

# Losses that differ by no more than this count as a tie.
_TIE_TOLERANCE = 0.000001


def compare_submissions(solution: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute scores, win counts and residual correlation for each pair of submissions."""
    both_have_variance = (
        "min(a.residual) < max(a.residual) AND min(b.residual) < max(b.residual)"
    )
    correlation = "try_divide(covar_pop(a.residual, b.residual), stddev_pop(a.residual) * stddev_pop(b.residual))"
    return (
        join_valid_pairs(solution, submissions)
        .groupBy("id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(submission_name, residual, loss))) AS entries"
            )
        )
        .select("entries", F.posexplode("entries").alias("place", "a"))
        .select("a", F.expr("explode(slice(entries, place + 2, size(entries))) AS b"))
        .groupBy(
            F.expr("a.submission_name AS name_a"), F.expr("b.submission_name AS name_b")
        )
        .agg(
            F.expr("count(*) AS n_shared"),
            F.expr("avg(a.loss) AS score_a"),
            F.expr("avg(b.loss) AS score_b"),
            F.expr(f"count_if(b.loss - a.loss > {_TIE_TOLERANCE}) AS n_a_better"),
            F.expr(f"count_if(a.loss - b.loss > {_TIE_TOLERANCE}) AS n_b_better"),
            F.expr(
                f"if({both_have_variance}, {correlation}, NULL) AS residual_correlation"
            ),
        )
    )
