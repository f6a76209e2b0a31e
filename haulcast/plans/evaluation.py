"""Jobs that validate, score and analyse submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.evaluation import (
    alignment,
    audits,
    comparison,
    diagnostics,
    score_log,
    scoring,
    uploads,
)
from haulcast.functions.loss import SCORE_QUANTILE
from haulcast.sources.dataset import Source, open_dataset, read_tables
from haulcast.sources.sinks import resolve_output_folder, write_table

_SCORING_TABLES = ("solution", "submissions")
_SCORING_AND_MAPPING_TABLES = (*_SCORING_TABLES, "prediction_mapping")


def score_submissions(
    spark: SparkSession, data: Source, *, q: float = SCORE_QUANTILE
) -> DataFrame:
    """Validate every submission against the solution, and score the valid ones by mean pinball loss."""
    solution, submissions = read_tables(spark, data, *_SCORING_TABLES)
    return scoring.with_missing_ids(
        scoring.evaluate_submissions(solution, submissions, q=q), solution, submissions
    )


def score_uploaded_files(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate and score raw submission CSV files; the ``upload_verdicts`` output table also has rejection reasons.

    ``upload_lines`` is a table of lines, or a folder with a file or subfolder per submission.
    """
    dataset = open_dataset(spark, data)
    lines = uploads.with_submission_names(dataset.lines("upload_lines"))
    scored = uploads.evaluate_uploads(lines, dataset.table("solution"))
    return write_table(
        scored, f"{resolve_output_folder(spark, output_dir)}/upload_verdicts"
    ).drop("reason")


def upload_schema_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Validate the columns and types of each uploaded file, and locate its first invalid value."""
    return uploads.audit_files(
        uploads.with_submission_names(open_dataset(spark, data).lines("upload_lines"))
    )


def record_submission_scores(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Record submissions and their notes in the score log, and return it with ranks and the running best score."""
    log = score_log.open_log(spark, resolve_output_folder(spark, output_dir))
    score_log.record(
        log,
        *read_tables(spark, data, *_SCORING_TABLES),
        open_dataset(spark, data).optional("submission_notes"),
    )
    return score_log.build_leaderboard(log).drop("status", "is_upload")


def log_submission_files(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    *,
    note: str = "Upload",
    n_recordings: int = 2,
) -> DataFrame:
    """Update the score log, record all uploaded CSV submissions in it, and return the leaderboard.

    Each upload's note is ``note`` followed by its name. ``haulcast log`` records one submission with a custom note.
    """
    dataset = open_dataset(spark, data)
    log = score_log.open_log(spark, resolve_output_folder(spark, output_dir))
    solution = dataset.table("solution")
    lines = uploads.with_submission_names(dataset.lines("upload_lines"))
    score_log.record(
        log,
        solution,
        dataset.optional("submissions"),
        dataset.optional("submission_notes"),
    )
    for batch_index in range(n_recordings):
        batch = lines.filter(
            F.pmod(F.hash("submission_name"), n_recordings) == batch_index
        )
        score_log.record_uploads(
            log, solution, batch, F.concat_ws(" ", F.lit(note), "submission_name")
        )
    leaderboard = score_log.build_leaderboard(log).withColumn(
        "status", F.expr("if(is_upload, status, NULL)")
    )
    return leaderboard.withColumnRenamed("status", "upload_status").drop("is_upload")


def known_predictions(spark: SparkSession, data: Source) -> DataFrame:
    """Return the predictions considered for scoring: all rows, valid or not, whose id is in the solution."""
    return audits.filter_known_ids(*read_tables(spark, data, *_SCORING_TABLES))


def aligned_forecast_losses(
    spark: SparkSession, data: Source, *, q: float = SCORE_QUANTILE
) -> DataFrame:
    """Join every submission to the solution on id, and compute the residual and loss."""
    return alignment.aligned_losses(*read_tables(spark, data, *_SCORING_TABLES), q)


def duplicate_ids(spark: SparkSession, data: Source) -> DataFrame:
    """Find the duplicate ids that prevent a one-to-one join between the solution and a submission."""
    return audits.duplicate_ids(*read_tables(spark, data, *_SCORING_TABLES))


def missing_predictions(spark: SparkSession, data: Source) -> DataFrame:
    """Count the required ids without a prediction in each submission, and list the first five."""
    return scoring.find_missing_predictions(*read_tables(spark, data, *_SCORING_TABLES))


def submission_value_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Count unknown ids and null, negative, infinite, zero and positive predictions per submission."""
    return audits.audit_values(*read_tables(spark, data, *_SCORING_TABLES))


def loss_by_quantile(
    spark: SparkSession,
    data: Source,
    *,
    quantiles: Sequence[float] = diagnostics.QUANTILES,
) -> DataFrame:
    """Compute each submission's mean loss at several quantiles, split into underprediction and overprediction."""
    return diagnostics.loss_by_quantile(
        *read_tables(spark, data, *_SCORING_TABLES), quantiles
    )


def loss_by_horizon(spark: SparkSession, data: Source) -> DataFrame:
    """Compute each submission's loss, bias and calibration by forecast horizon."""
    return diagnostics.loss_by_horizon(
        *read_tables(spark, data, *_SCORING_AND_MAPPING_TABLES)
    )


def worst_materials_by_loss(
    spark: SparkSession, data: Source, *, k: int = 10
) -> DataFrame:
    """Return each submission's top ``k`` materials by loss, with the portion due to overprediction."""
    return diagnostics.worst_materials(
        *read_tables(spark, data, *_SCORING_AND_MAPPING_TABLES), k
    )


def pairwise_submission_comparison(spark: SparkSession, data: Source) -> DataFrame:
    """Compare submissions pairwise on shared ids, to show which scores better and which differ enough to blend."""
    return comparison.compare_submissions(*read_tables(spark, data, *_SCORING_TABLES))


def best_scale_factor(spark: SparkSession, data: Source) -> DataFrame:
    """Fit the scale factor that minimises each submission's loss."""
    return diagnostics.fit_scale_factors(*read_tables(spark, data, *_SCORING_TABLES))


def bootstrap_score_intervals(
    spark: SparkSession, data: Source, *, confidence: float = 0.9
) -> DataFrame:
    """Estimate a bootstrap confidence interval for each score by resampling materials."""
    return diagnostics.score_intervals(
        *read_tables(spark, data, *_SCORING_AND_MAPPING_TABLES), confidence
    )
