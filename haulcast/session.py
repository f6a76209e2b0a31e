"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulcast.errors import InputError

# These settings only tune performance and resource usage. They do not affect job results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# The JVM does not JIT-compile methods above this size, which Spark would generate when casting a wide CSV table.
CODEGEN_METHOD_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    **CODEGEN_METHOD_LIMIT_SETTINGS,
}

_MAX_CONCURRENT_JOBS = 8
_RUN_ID = uuid.uuid4().hex

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for haulcast jobs. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("haulcast").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, default in _RUNTIME_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: at least one per core on a cluster, at most one per core in local mode."""
    counts = (
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(counts) if is_local(spark) else max(counts)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def scratch_folder(spark: SparkSession) -> str:
    """Return this process's scratch folder, which is accessible to all executors and survives executor loss."""
    return f"{_shared_folder(spark)}/haulcast-{_RUN_ID}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialised(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a scratch Parquet table, giving downstream plans pruning and accurate size statistics."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage, preserving its partitions and their row order."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_shared_folder(df.sparkSession))
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_folder().name


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared folder for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="haulcast-", ignore_cleanup_errors=True)
