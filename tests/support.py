"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from haulcast.plans.sql import with_common_ctes
from haulcast.session import create_small_dataframe
from haulcast.sources.schemas import TABLES

NAN, INF = math.nan, math.inf

# Skew threshold low enough to trigger hot-key handling on small test tables.
TINY_GROUP_ROWS = "3"

SCHEMAS = {
    name: spec.schema for name, spec in TABLES.items() if name != "sample_submission"
} | {
    "receival_lines": "row_no bigint, file_name string, csv_line string",
    "upload_lines": "row_no bigint, submission_name string, file_name string, csv_line string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_on_call(
    module: ModuleType, function_name: str, call_number: int
) -> AbstractContextManager:
    """Patch a function to raise :class:`Stopped` on call ``call_number`` (1-based)."""
    original = getattr(module, function_name)
    call_counter = itertools.count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call_number:
            raise Stopped
        return original(*args, **kwargs)

    return mock.patch.object(module, function_name, wrapper)


def reference_pinball_loss(
    actual: ArrayLike, predicted: ArrayLike, q: float = 0.2
) -> float:
    """Compute the mean pinball loss with NumPy, independently of Spark."""
    residuals = np.subtract(actual, predicted)
    return float(q * residuals.clip(0).mean() + (1 - q) * (-residuals).clip(0).mean())


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. Missing columns default to null, and ``row_no`` to a 1-based index."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)], schema
    )


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from partial rows, using the defaults of :func:`make_arrow_table`."""
    return create_small_dataframe(
        spark,
        [tuple(row.values()) for row in make_arrow_table(name, rows).to_pylist()],
        SCHEMAS[name],
    )


def write_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write text files, keyed by relative path, to ``folder`` and return the folder path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_query(folder: str, sql: str) -> list[tuple]:
    """Run a query with the library's common CTEs available and return the rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(folder, with_common_ctes(sql)).to_pylist()
    ]


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    selected = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_sort_key
    )


def assert_same_rows(actual: Sequence, expected: Sequence) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, non-nested column types and rows match."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual_table.column_names == expected.column_names
    for got, wanted in zip(actual_table.schema, expected.schema):
        assert pa.types.is_nested(got.type) or got.type == wanted.type, got.name
    assert_same_rows(collect_sorted_rows(actual_table), collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass(frozen=True)
class StageMetrics:
    """Task metrics aggregated over one Spark stage."""

    n_tasks: int
    rows_scanned: int
    rows_from_shuffle: int
    rows_to_shuffle: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        n
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for n in tracker.getJobInfo(job_id).stageIds
    }:
        attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
        if n_tasks := attempt.numCompleteTasks():
            stages.append(
                StageMetrics(
                    n_tasks,
                    attempt.inputRecords(),
                    attempt.shuffleReadRecords(),
                    attempt.shuffleWriteRecords(),
                )
            )


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _is_close(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
