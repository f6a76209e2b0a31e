"""Helpers for building and querying small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
_SYLLABLES = ("th", "er", "an", "ing", "ou", "st", "ble", "wh")

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "key document others place copies data origin offset digest run rank kept keep_id group_size host words lines "
    "n_words fingerprint root node size target weight language personal_data ids n_best payload content original"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Covers nulls in every column; empty, blank and very long texts; ties; and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, generate_text(4, 60), "en", "a"),
    (4, generate_text(4, 60), "en", "a"),
    (5, generate_text(5, 60), "en", "b"),
    (5, generate_text(6, 70), None, "b"),
    (None, generate_text(7, 50), "en", None),
    (None, generate_text(8, 50), "en", "c"),
    (None, generate_text(5, 60), "en", "c"),
    (-(2**63), "Ünï ▁ 漢字 😀\x00 a b", "en", ""),
    (2**63 - 1, generate_text(9, 30_000), "en", "c"),
    (6, "x" * 70_000, "en", "é"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows; lang and source default to null."""
    return create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of :data:`CLASHING_NAMES`, plus one with a dot in its name."""
    return df.withColumns({name: F.lit(name) for name in [*CLASHING_NAMES, "a.b"]})


def write_table(folder: Path, name: str, df: DataFrame) -> str:
    """Write ``df`` to ``<folder>/<name>.parquet`` and return the folder path."""
    pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
