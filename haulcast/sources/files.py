"""File operations that Spark has no API for, implemented with the session's Hadoop file systems."""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from haulcast.session import scratch_folder, create_small_dataframe

# Sibling folder where an output is archived when a rerun replaces it. Spark's readers skip it.
SUPERSEDED = "_superseded"

_log = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether the file's content starts with ``prefix``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_empty_files(listing: DataFrame) -> DataFrame:
    """Return the ``path`` of each zero-byte input file of a ``binaryFile`` scan, which omits them from its rows."""
    input_files = create_small_dataframe(
        listing.sparkSession,
        [(unquote(uri),) for uri in listing.inputFiles()],
        "uri string",
    )
    return input_files.selectExpr(
        "regexp_replace(uri, '^([^:]+):///', '$1:/') AS path"
    ).join(listing, "path", "anti")


def describe_listing(listing: DataFrame) -> tuple[int, int, bool]:
    """Return a file scan's file count, total size in bytes, and whether :func:`open_in_task` can open its files."""
    uris = listing._jdf.inputFiles()
    plan = listing._jdf.queryExecution().analyzed()
    try:
        if len(uris):
            open_in_task(unquote(uris[0])).close()
        can_open = True
    except (OSError, pa.ArrowException):
        can_open = False
    return len(uris), int(str(plan.stats().sizeInBytes())), can_open


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :func:`qualify_path` result to a PyArrow file system and path, as tasks have no Hadoop file systems."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def open_in_task(path: str) -> pa.NativeFile:
    """Open a path returned by :func:`qualify_path` for random-access reads."""
    file_system, arrow_path = resolve_arrow_path(path)
    return file_system.open_input_file(arrow_path)


def list_visible_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding hidden and staging entries, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


@contextmanager
def publishing(
    spark: SparkSession, path: str, *, replace: bool = True
) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` once the block succeeds.

    Readers therefore never see partial output. Existing output at ``path`` is archived in the sibling
    ``_superseded`` folder, or raises :class:`FileExistsError` if ``replace`` is false. Temporary files may be
    written next to the staging path, and are removed with the staging folder.
    """
    parent, name = posixpath.split(qualify_path(spark, path))
    unique_suffix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_folder = f"{parent}/_staging-{unique_suffix}"
    staging_path = f"{staging_folder}/output"
    try:
        yield staging_path
        if exists(spark, path):
            if not replace:
                raise FileExistsError(f"Another run has already written {path}.")
            archive_path = f"{parent}/{SUPERSEDED}/{name}-{unique_suffix}"
            move(spark, path, archive_path)
            _log.info(
                "Replacing %s; the earlier version is kept as %s", path, archive_path
            )
        move(spark, staging_path, path)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_folder)
        file_system.delete(hadoop_path, True)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder. Results returned by jobs may still depend on it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_folder(spark))
    file_system.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent if needed."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"Could not rename {source} to {target}.")


def write_json(
    spark: SparkSession, path: str, value: Any, *, replace: bool = True
) -> None:
    """Publish a small JSON document."""
    with publishing(spark, path, replace=replace) as staging_path:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(json.dumps(value, indent=1, default=str).encode())
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
