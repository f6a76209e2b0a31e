"""Atomic output writers. A rerun overwrites the previous output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.session import run_in_parallel, scratch_path
from haulcast.sources import files
from haulcast.sources.schemas import ID_HEADER, TABLES

_log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in shared scratch space."""
    return output_dir.rstrip("/") if output_dir else scratch_path(spark, "output")


def validate_file_name(name: str) -> str:
    """Return ``name``, or raise if it is not a valid file name, could escape its folder, or is hidden from Spark."""
    if (
        not name
        or name.startswith(("_", "."))
        or any(character in name for character in "/\\:*?[]{}")
    ):
        raise InputError(f"{name!r} cannot be used as a file name.")
    return name


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Atomically write ``df`` as Parquet and read it back. ``validate`` runs on the staged data and may raise to abort.

    Partitioned tables are rebalanced first, so small partitions get one file and large ones are split across tasks.
    """
    reader = df.sparkSession.read.schema(df.schema)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with files.publishing(df.sparkSession, path) as staging_path:
        output_df.write.partitionBy(*partition_by).parquet(staging_path)
        if validate:
            validate(reader.parquet(files.escape_glob(staging_path)))
    _log.info("Wrote table %s", path)
    return reader.parquet(files.escape_glob(path)).select(
        *[f"`{name}`" for name in df.columns]
    )


def write_tables(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    names: Sequence[str],
    folder: str,
) -> dict[str, DataFrame]:
    """Read and stage tables in parallel, then publish them as ``<name>.parquet`` once all writes have succeeded."""
    paths = {name: f"{folder}/{name}.parquet" for name in names}
    with ExitStack() as stack:
        staging_paths = {
            name: stack.enter_context(files.publishing(spark, paths[name]))
            for name in names
        }

        def stage_table(name: str) -> DataFrameReader:
            df = read_table(name)
            df.write.parquet(staging_paths[name])
            return spark.read.schema(df.schema)

        readers = run_in_parallel(spark, stage_table, names)
    _log.info("Wrote %d tables to %s", len(names), folder)
    return {
        name: reader.parquet(files.escape_glob(paths[name]))
        for name, reader in zip(names, readers)
    }


def write_submission(
    forecast: DataFrame, folder: str, name: str, *, single_file: bool = False
) -> str:
    """Atomically write ``id`` and ``predicted_weight`` to ``<folder>/<name>.csv`` and return that path.

    By default the output is a folder of part files, each with the header ``ID,predicted_weight``. ``single_file``
    produces one upload-ready file instead, at the cost of writing it in a single task.
    """
    spark = forecast.sparkSession
    path = f"{folder}/{validate_file_name(name)}.csv"
    submission_df = forecast.select(F.col("id").alias(ID_HEADER), "predicted_weight")
    with files.publishing(spark, path) as staging_path:
        if single_file:
            parts_dir = f"{staging_path}-parts"
            submission_df.repartition(1).sortWithinPartitions(ID_HEADER).write.csv(
                parts_dir, header=True
            )
            (part_file,) = files.list_visible_children(spark, parts_dir)
            files.move(spark, f"{parts_dir}/{part_file}", staging_path)
        else:
            submission_df.write.csv(staging_path, header=True)
    _log.info("Wrote submission %s", path)
    return path


def read_written_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_submission` output. It has a known schema and no quoting, so Spark's CSV reader is enough."""
    return spark.read.csv(
        files.escape_glob(path),
        TABLES["sample_submission"].schema,
        header=True,
        mode="FAILFAST",
    )


def write_csv_per_group(
    df: DataFrame, path: str, group_col: str, value_col: str
) -> None:
    """Atomically write CSV files partitioned by ``group_col``, each with the header ``ID,<value_col>``."""
    output_df = df.select(group_col, F.col("id").alias(ID_HEADER), value_col).hint(
        "rebalance", group_col
    )
    with files.publishing(df.sparkSession, path) as staging_path:
        output_df.write.partitionBy(group_col).csv(staging_path, header=True)
