"""Persist training results with the config that produced them, so that they can be reused after a restart."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import SparkSession

from haulcast.sources import files

_log = logging.getLogger(__name__)


def save_record(
    spark: SparkSession, path: str, training_config: dict[str, Any], **results: Any
) -> None:
    """Write ``results`` and their ``training_config`` to ``path`` as JSON."""
    files.write_json(spark, path, {"recipe": training_config, **results})


def load_record(
    spark: SparkSession, path: str, training_config: dict[str, Any]
) -> dict[str, Any] | None:
    """Return the record at ``path``, or None if it is missing or was saved with a different training config."""
    record = files.read_json(spark, path) if files.exists(spark, path) else None
    if record and record["recipe"] != training_config:
        _log.info("Not reusing %s, which was made with %s", path, record["recipe"])
        return None
    return record
