"""Persistent log of submission metadata and scores, with one row per submission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.evaluation.scoring import evaluate_submissions
from haulcast.evaluation.uploads import evaluate_uploads
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, min_of, sum_of
from haulcast.operators.skew import GroupSizes
from haulcast.session import materialised, create_small_dataframe
from haulcast.sources.csv_lines import read_lines
from haulcast.sources.stored_table import StoredTable

# Scores that differ by no more than this share a rank.
_TIE_TOLERANCE = 0.000001
_KEY = ["submission_name"]
_METADATA_COLUMNS = ("submitted_at", "model_family", "notes")
_OUTCOME_COLUMNS = ("status", "is_upload", "score")
_DATED_NAME = r"(?s)^sub_((?!0000)\d{4}-\d\d-\d\d)_(.+)"


def open_log(spark: SparkSession, output_folder: str) -> StoredTable:
    """Return the score log shared by all jobs that use this output folder."""
    return StoredTable(spark, f"{output_folder}/score_log")


def record(
    log: StoredTable, solution: DataFrame, submissions: DataFrame, metadata: DataFrame
) -> None:
    """Validate and score ``submissions``, then upsert their outcomes and ``metadata`` into the log.

    A submission found only in ``metadata`` keeps its stored outcome, and one missing from it keeps
    its stored metadata.
    """
    scored = evaluate_submissions(solution, submissions).withColumn(
        "is_upload", F.lit(False)
    )
    updates = metadata.select(
        *_KEY, F.struct(*_METADATA_COLUMNS).alias("described")
    ).join(
        scored.select(*_KEY, F.struct(*_OUTCOME_COLUMNS).alias("outcome")), _KEY, "full"
    )
    if log.exists():
        updates = (
            updates.join(log.read(), _KEY, "left")
            .withColumn(
                "described", F.coalesce("described", F.struct(*_METADATA_COLUMNS))
            )
            .withColumn("outcome", F.coalesce("outcome", F.struct(*_OUTCOME_COLUMNS)))
        )
    log.upsert(updates.select(*_KEY, "described.*", "outcome.*"), _KEY)


def record_uploads(
    log: StoredTable, solution: DataFrame, lines: DataFrame, note: Column
) -> DataFrame:
    """Evaluate and log submissions from raw CSV lines, including rejected ones. Return outcomes with reasons."""
    evaluated = materialised(evaluate_uploads(lines, solution))
    _upsert_entries(
        log, evaluated.withColumns({"notes": note, "is_upload": F.lit(True)})
    )
    return evaluated


def record_files(
    log: StoredTable, solution: DataFrame, path: str, name: str, note: str | None
) -> DataFrame:
    """Run :func:`record_uploads` for one submission read from a CSV file or a folder of CSV files."""
    lines = read_lines(solution.sparkSession, path).withColumn(
        "submission_name", F.lit(name)
    )
    return record_uploads(log, solution, lines, F.lit(note).cast("string"))


def record_score(
    log: StoredTable,
    spark: SparkSession,
    name: str,
    note: str,
    status: str,
    score: float | None,
) -> None:
    """Upsert an already evaluated submission into the log."""
    schema = "submission_name string, notes string, status string, is_upload boolean, score double"
    _upsert_entries(
        log, create_small_dataframe(spark, [(name, note, status, False, score)], schema)
    )


def build_leaderboard(log: StoredTable) -> DataFrame:
    """Return the log with each entry's ``score_rank`` and the best score as of its submission time."""
    entries = log.read()
    # Both running aggregates process at most two rows per entry.
    max_rows = 2 * entries.count()
    sizes = GroupSizes(max_rows, max_rows)
    min_scores = (
        entries.filter("submitted_at IS NOT NULL")
        .groupBy("submitted_at")
        .agg(F.min("score").alias("lowest"))
    )
    running_best = accumulate(
        min_scores, [], ["submitted_at"], {"best_so_far": min_of("lowest")}, sizes
    ).drop("lowest")
    return join_dimension(
        join_dimension(entries, _rank_scores(entries, sizes), ["score"]),
        running_best,
        ["submitted_at"],
    )


def _rank_scores(entries: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Rank each distinct score.

    Each score gets a zero-count sentinel row at ``score - _TIE_TOLERANCE``. The running count at that
    row is the number of entries with a better score.
    """
    score_and_sentinel = f"inline(array(struct(score AS level, count), struct(score - {_TIE_TOLERANCE}D AS level, 0L AS count)))"
    levels = (
        entries.filter("score IS NOT NULL")
        .groupBy("score")
        .count()
        .selectExpr("score", score_and_sentinel)
    )
    cumulative = accumulate(
        levels, [], ["level", "count", "score"], {"n_better": sum_of("count")}, sizes
    )
    return cumulative.filter("count = 0").selectExpr(
        "score", "int(n_better + 1) AS score_rank"
    )


def _upsert_entries(log: StoredTable, entries: DataFrame) -> None:
    """Upsert full rows, parsing the submission date and model family from names like ``sub_2015-01-23_trees``."""
    submitted_at = F.regexp_extract("submission_name", _DATED_NAME, 1).try_cast(
        "timestamp_ntz"
    )
    model_family = F.when(
        submitted_at.isNotNull(), F.regexp_extract("submission_name", _DATED_NAME, 2)
    )
    with_metadata = entries.withColumns(
        {"submitted_at": submitted_at, "model_family": model_family}
    )
    log.upsert(with_metadata.select(*_KEY, *_METADATA_COLUMNS, *_OUTCOME_COLUMNS), _KEY)
