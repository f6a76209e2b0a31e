"""Submission diagnostics: loss breakdowns, optimal scale factors and score confidence intervals."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.evaluation.alignment import join_valid_pairs
from haulcast.functions.loss import SCORE_QUANTILE, check_quantile
from haulcast.operators.ordered import Frame, accumulate, sum_of
from haulcast.operators.ranking import top_k_per_group
from haulcast.session import materialised, get_parallelism

QUANTILES = (0.2, 0.5, 0.8)


def loss_by_quantile(
    solution: DataFrame, submissions: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute each submission's mean loss at each quantile, split into under- and overprediction.

    The loss is linear in the mean shortfall and the mean excess, so one pass covers all quantiles.
    """
    for q in quantiles:
        check_quantile(q)
    decimal_scale = max(2, *(-Decimal(str(q)).as_tuple().exponent for q in quantiles))
    return (
        join_valid_pairs(solution, submissions)
        .groupBy("submission_name")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(if(residual > 0, residual, 0)) AS shortfall"),
            F.expr("avg(if(residual < 0, -residual, 0)) AS excess"),
        )
        .withColumn("level", F.explode(F.lit(sorted({float(q) for q in quantiles}))))
        .withColumns(
            {
                "under_loss": F.expr("level * shortfall"),
                "over_loss": F.expr("(1 - level) * excess"),
            }
        )
        .selectExpr(
            "submission_name",
            f"cast(level AS decimal({decimal_scale + 1}, {decimal_scale})) AS q",
            "n_pairs",
            "under_loss + over_loss AS mean_loss",
            "under_loss",
            "over_loss",
        )
    )


def loss_by_horizon(
    solution: DataFrame, submissions: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute each submission's loss, bias and calibration by forecast horizon."""
    horizons = mapping.selectExpr(
        "id", "datediff(forecast_end_date, forecast_start_date) + 1 AS horizon_days"
    )
    return (
        join_valid_pairs(solution, submissions)
        .join(horizons, "id")
        .groupBy("submission_name", "horizon_days")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(loss) AS mean_loss"),
            F.expr("avg(weight) AS mean_actual"),
            F.expr("avg(predicted_weight) AS mean_predicted"),
            F.expr("count_if(residual < 0) / count(*) AS share_below"),
            F.expr("count_if(residual <= 0) / count(*) AS share_at_or_below"),
        )
    )


def loss_by_material(
    solution: DataFrame, submissions: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute the pair count, total loss and overprediction loss per submission and material."""
    return (
        join_valid_pairs(solution, submissions)
        .join(mapping.select("id", "rm_id"), "id")
        .groupBy("submission_name", "rm_id")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("sum(loss) AS total_loss"),
            F.expr("sum(if(residual < 0, loss, 0)) AS over_loss"),
        )
    )


def worst_materials(
    solution: DataFrame, submissions: DataFrame, mapping: DataFrame, k: int = 10
) -> DataFrame:
    """Return each submission's top ``k`` materials by loss. Losses equal to six decimals are ordered by ``rm_id``."""
    losses = materialised(loss_by_material(solution, submissions, mapping))
    submission_totals = losses.groupBy("submission_name").agg(
        F.sum("total_loss").alias("all_loss")
    )
    top_k = top_k_per_group(
        losses,
        ["submission_name"],
        [F.round("total_loss", 6).desc(), "rm_id"],
        k,
        "loss_rank",
    )
    return top_k.join(submission_totals, "submission_name").selectExpr(
        "submission_name",
        "rm_id",
        "loss_rank",
        "total_loss",
        "over_loss",
        "try_divide(total_loss, all_loss) AS loss_share",
    )


def fit_scale_factors(
    solution: DataFrame, submissions: DataFrame, q: float = SCORE_QUANTILE
) -> DataFrame:
    """Find the exact scale factor for each submission's predictions that minimises its loss.

    The factor is the ``q``-quantile of the ratios actual / predicted, weighted by prediction. After
    scaling, pairs below that ratio are overpredicted and those above it are underpredicted, so the
    running sums also give the new loss.
    """
    by_ratio = (
        join_valid_pairs(solution, submissions, q)
        .groupBy(
            "submission_name",
            F.expr("nvl(try_divide(weight, predicted_weight), double('inf')) AS ratio"),
        )
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("sum(loss) AS loss"),
            F.expr("sum(weight) AS actual"),
            F.expr("sum(predicted_weight) AS predicted"),
        )
    )
    measures = {
        "actual_through": sum_of("actual"),
        "predicted_through": sum_of("predicted"),
        "all_actual": sum_of("actual", Frame.WHOLE),
        "all_predicted": sum_of("predicted", Frame.WHOLE),
    }
    excess = "ratio * predicted_through - actual_through"
    shortfall = (
        "all_actual - actual_through - ratio * (all_predicted - predicted_through)"
    )
    loss_at_ratio = f"greatest({1 - q}D * ({excess}) + {q}D * ({shortfall}), 0)"
    # No ratio qualifies if all predictions are zero. Scaling then has no effect, so the factor defaults to 1.
    quantile_filter = (
        f"FILTER (WHERE predicted > 0 AND predicted_through >= {q}D * all_predicted)"
    )
    return (
        accumulate(by_ratio, ["submission_name"], ["ratio"], measures)
        .groupBy("submission_name")
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            F.expr(f"nvl(min(ratio) {quantile_filter}, 1) AS factor"),
            F.expr("sum(loss) / sum(n_pairs) AS score_before"),
            F.expr(
                f"least(min_by({loss_at_ratio}, ratio) {quantile_filter}, sum(loss)) / sum(n_pairs) AS score_after"
            ),
        )
    )


def score_intervals(
    solution: DataFrame,
    submissions: DataFrame,
    mapping: DataFrame,
    confidence: float = 0.9,
    n_resamples: int = 600,
    seed: int = 0,
) -> DataFrame:
    """Compute each score and its confidence interval by resampling materials with replacement.

    Uses the Poisson bootstrap. Draw counts are derived from a hash of the material and resample, so
    tasks need no coordination, reruns are deterministic, and all submissions share the same resamples.
    Resample 0 contains every material once and gives the point estimate.
    """
    uniform = F.expr(
        f"shiftrightunsigned(xxhash64({seed:d}, rm_id, resample), 11) / {2**53}D"
    )
    resampled = (
        loss_by_material(solution, submissions, mapping)
        .repartition(get_parallelism(solution.sparkSession), "rm_id")
        .withColumn("resample", F.expr(f"explode(sequence(0, {n_resamples:d}))"))
        .withColumn("uniform", uniform)
        .withColumn(
            "draws",
            F.when(F.expr("resample = 0"), 1).otherwise(_poisson_draw("uniform")),
        )
        .filter("draws > 0")
        .groupBy("submission_name", "resample")
        .agg(
            F.expr("count(*) AS n_drawn"),
            F.expr("sum(draws * total_loss) / sum(draws * n_pairs) AS mean_loss"),
        )
    )
    tail_prob = (1 - confidence) / 2
    return resampled.groupBy("submission_name").agg(
        F.expr("min_by(n_drawn, resample) AS n_materials"),
        F.expr("min_by(mean_loss, resample) AS score"),
        F.expr(
            f"percentile(mean_loss, {tail_prob}D) FILTER (WHERE resample > 0) AS score_low"
        ),
        F.expr(
            f"percentile(mean_loss, {1 - tail_prob}D) FILTER (WHERE resample > 0) AS score_high"
        ),
    )


def _poisson_draw(uniform_column: str) -> Column:
    """Draw a Poisson(1) count by inverse transform sampling from a column that is uniform on [0, 1).

    The CDF is truncated at the limit of double precision.
    """
    pmf = (math.exp(-1) / math.factorial(count) for count in itertools.count())
    cdf = list(
        itertools.accumulate(itertools.takewhile(lambda prob: 1 + prob > 1, pmf))
    )
    when_clauses = " ".join(
        f"WHEN {uniform_column} < {bound!r}D THEN {count}"
        for count, bound in enumerate(cdf)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(cdf)} END")
