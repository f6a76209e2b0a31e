"""Schema validation and scoring for submissions uploaded as raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.evaluation.scoring import reason, evaluate_submissions, with_missing_ids
from haulcast.functions.text import parse_boolean, parse_number, parse_whole_number
from haulcast.session import materialised
from haulcast.sources import csv_lines
from haulcast.sources.csv_records import CSV_SUFFIX_PATTERN
from haulcast.sources.schemas import ID_HEADER

_FILE_KEY = ["submission_name", "file_name"]
_REQUIRED_COLUMNS = [ID_HEADER, "predicted_weight"]

# Aggregate that infers the column type. Booleans are accepted only if every value is a non-null boolean.
_PREDICTION_TYPE = """
    CASE WHEN NOT any(is_non_numeric) THEN 'numeric' WHEN every(is_boolean) THEN 'boolean' ELSE 'text' END"""


def with_submission_names(lines: DataFrame) -> DataFrame:
    """Add ``submission_name``, if absent, from the top-level path: ``a/0.csv`` and ``a.csv.gz`` both map to ``a``."""
    if "submission_name" in lines.columns:
        return lines
    top_level = F.substring_index("file_name", "/", 1)
    return lines.withColumn(
        "submission_name", F.regexp_replace(top_level, CSV_SUFFIX_PATTERN, "")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report whether each file has the required columns, along with its prediction type and first invalid row."""
    headers = materialised(
        csv_lines.parse_file_headers(lines, _FILE_KEY, _REQUIRED_COLUMNS)
    )
    file_stats = (
        _parse_records(lines, headers)
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr(f"{_PREDICTION_TYPE} AS found_type"),
            F.expr("count_if(is_non_numeric) AS n_non_numeric"),
            F.expr("min(row_no) FILTER (WHERE is_non_numeric) AS first_bad_row"),
        )
    )
    return headers.join(file_stats, _FILE_KEY, "left").selectExpr(
        *_FILE_KEY,
        "nvl(n_records, 0) AS n_records",
        f"{ID_HEADER}_at IS NOT NULL AS has_id",
        "predicted_weight_at IS NOT NULL AS has_prediction",
        "nvl2(predicted_weight_at, nvl(found_type, 'numeric'), NULL) AS prediction_type",
        "if(found_type = 'text', n_non_numeric, 0) AS n_non_numeric",
        "if(found_type = 'text', first_bad_row, NULL) AS first_bad_row",
    )


def evaluate_uploads(lines: DataFrame, solution: DataFrame) -> DataFrame:
    """Return ``status``, ``missing_column``, ``score`` and a readable ``reason`` per submission, across its files."""
    headers = materialised(
        csv_lines.parse_file_headers(lines, _FILE_KEY, _REQUIRED_COLUMNS)
    )
    records = materialised(
        _parse_records(lines, headers.dropna()).drop("file_name", "row_no")
    )
    when_clauses = " ".join(
        f"WHEN any({name}_at IS NULL) THEN '{name}'" for name in _REQUIRED_COLUMNS
    )
    column_checks = headers.groupBy("submission_name").agg(
        F.expr(f"CASE {when_clauses} END AS missing_column")
    )
    inferred_types = records.groupBy("submission_name").agg(
        F.expr(f"{_PREDICTION_TYPE} AS found_type")
    )
    predictions = records.filter("is_id_usable")
    scored = evaluate_submissions(
        solution, predictions, column_checks.select("submission_name")
    )
    status = (
        F.when(F.isnotnull("missing_column"), "missing_column")
        .when(F.expr("found_type = 'text'"), "non_numeric")
        .otherwise(F.col("status"))
    )
    results = column_checks.join(inferred_types, "submission_name", "left").join(
        scored, "submission_name"
    )
    detail = F.expr("coalesce(missing_column, missing_ids, 'predicted_weight')")
    return (
        with_missing_ids(results.withColumn("status", status), solution, predictions)
        .withColumn("reason", reason("status", detail))
        .selectExpr(
            "submission_name",
            "status",
            "missing_column",
            "if(status = 'ok', score, NULL) AS score",
            "reason",
        )
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    parsed = csv_lines.records(
        lines, headers, _FILE_KEY, _REQUIRED_COLUMNS
    ).withColumns(
        {
            "whole_id": parse_whole_number(ID_HEADER),
            "number": parse_number("predicted_weight"),
            "flag": parse_boolean("predicted_weight"),
        }
    )
    return parsed.selectExpr(
        *_FILE_KEY,
        "row_no",
        f"{ID_HEADER} IS NULL OR whole_id IS NOT NULL AS is_id_usable",
        "predicted_weight IS NOT NULL AND number IS NULL AS is_non_numeric",
        "flag IS NOT NULL AS is_boolean",
        "whole_id AS id",
        "nvl(number, double(flag)) AS predicted_weight",
    )
