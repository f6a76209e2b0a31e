"""Ingest successive exports into a stored table, applying each row exactly once.

Each export is identified by its content and checkpointed separately. A manifest stored with the table holds the number
and checksum of every row, and an export appends only its new rows to it.

A source-supplied ``row_no`` is never changed. A duplicate of a manifest row is skipped, and a row that reuses a
manifest row number with different content is rejected.

An export without row numbers is aligned with earlier rows by position. If its leading rows repeat an earlier export,
or the history starting at an export's first row or at a recent row, they reuse their existing numbers. The remaining
rows are numbered after the current maximum. If they repeat most of an earlier export, the export is treated as edited
or reordered and is rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.operators.checksums import row_checksum
from haulcast.operators.joins import join_dimension
from haulcast.operators.ranking import get_latest_per_key
from haulcast.session import materialised, create_small_dataframe
from haulcast.sources.csv_tables import GENERATED_ROW_NO_METADATA
from haulcast.sources.stored_table import StoredTable, shard_by_id_range

_MANIFEST_SCHEMA = "row_no bigint, checksum bigint, feed string"
_UNNUMBERED_EXPORT_SCHEMA = "feed string, series string, n_rows bigint, runs array<array<bigint>>, ends array<bigint>"

_log = logging.getLogger(__name__)


def iter_pending_batches(
    rows: DataFrame, table: StoredTable, n_batches: int
) -> Iterator[tuple[DataFrame, int | None]]:
    """Yield the export rows not yet applied to ``table``, batched by ``row_no`` range, with each range's upper bound.

    The table's feed must be the export's checksum. Storing the upper bound as the batch's position lets a later run
    resume after it, even with different batch boundaries. A new table always gets a batch, even an empty one, so that
    it is created. An export that conflicts with earlier ones raises :class:`InputError` and changes nothing.
    """
    if n_batches < 1:
        raise ValueError("There must be at least one batch.")
    rows, min_row_no, max_row_no = _select_new_rows(rows, table)
    if min_row_no is not None and table.position is not None:
        min_row_no = max(min_row_no, table.position + 1)
    if min_row_no is not None and min_row_no <= max_row_no:
        batch_size = (max_row_no - min_row_no) // n_batches + 1
        for start in range(min_row_no, max_row_no + 1, batch_size):
            end = min(start + batch_size - 1, max_row_no)
            yield rows.filter(F.col("row_no").between(start, end)), end
    elif not table.exists():
        yield rows, None


@dataclass(frozen=True)
class _RowNumbering:
    """An export's row numbers, as ``runs`` of (start, count). Exports that extend one another share a ``series``."""

    series: str
    runs: tuple[tuple[int, int], ...] = ()

    def fitted(self, n_rows: int, next_row_no: int) -> _RowNumbering:
        """Return a copy truncated or extended to ``n_rows``, with any new numbers starting at ``next_row_no``."""
        runs: list[tuple[int, int]] = []
        for start, count in (*self.runs, (next_row_no, n_rows)):
            count = min(count, n_rows)
            n_rows -= count
            if runs and sum(runs[-1]) == start:
                runs[-1] = (runs[-1][0], runs[-1][1] + count)
            elif count:
                runs.append((start, count))
        return _RowNumbering(self.series, tuple(runs))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return the rows this numbering covers, with ``row_no`` mapped from position to assigned number."""
        cases, offset = [], 0
        for start, count in self.runs:
            cases.append(
                f"WHEN row_no <= {offset + count} THEN row_no + {start - 1 - offset}L"
            )
            offset += count
        return rows.filter(f"row_no <= {offset}").withColumn(
            "row_no", F.expr(f"CASE {' '.join(cases)} END")
        )


def _select_new_rows(
    rows: DataFrame, table: StoredTable
) -> tuple[DataFrame, int | None, int | None]:
    """Return the rows no other export has applied, with their final ``row_no`` and its minimum and maximum."""
    manifest = StoredTable(
        rows.sparkSession,
        f"{table.path}/rows",
        shard_by_id_range("row_no"),
        table.feed,
        sorted_by="row_no",
    )
    if rows.schema["row_no"].metadata == GENERATED_ROW_NO_METADATA:
        rows = _assign_row_numbers(rows, table, manifest)
    if manifest.positions.keys() - {table.feed}:
        rows = materialised(_drop_applied_rows(rows, table, manifest))
    min_row_no, max_row_no, n_unnumbered = rows.selectExpr(
        "min(row_no)", "max(row_no)", "count_if(row_no IS NULL)"
    ).first()
    if n_unnumbered:
        raise InputError(
            f"The export has a column row_no, but {n_unnumbered} of its rows have no number."
        )
    if min_row_no is not None and manifest.position is None:
        manifest.append(
            _compute_row_checksums(rows).withColumn("feed", F.lit(table.feed)),
            max_row_no,
        )
    return rows, min_row_no, max_row_no


def _compute_row_checksums(rows: DataFrame) -> DataFrame:
    return rows.select("row_no", row_checksum(rows.drop("row_no")).alias("checksum"))


def _drop_applied_rows(
    rows: DataFrame, table: StoredTable, manifest: StoredTable
) -> DataFrame:
    """Drop rows already applied by other exports. An interrupted export may have unapplied rows in the manifest."""
    manifest_rows = materialised(
        manifest.matching(rows.select("row_no"), _MANIFEST_SCHEMA).filter(
            F.col("feed") != table.feed
        )
    )
    overlap = _compute_row_checksums(rows).join(
        manifest_rows.selectExpr("row_no", "checksum AS known"), "row_no"
    )
    first_conflict, n_conflicts = (
        overlap.filter("checksum <> known")
        .agg(F.min("row_no"), F.count_distinct("row_no"))
        .first()
    )
    if n_conflicts:
        raise InputError(
            f"Row {first_conflict} differs from the row of that number in an earlier export; {n_conflicts} rows do in all. "
            "Send corrections and new rows under new numbers."
        )
    checkpoints = create_small_dataframe(
        rows.sparkSession, list(table.positions.items()), "feed string, done bigint"
    )
    return rows.join(
        manifest_rows.join(checkpoints, "feed").filter("row_no <= done"),
        "row_no",
        "anti",
    )


def _assign_row_numbers(
    rows: DataFrame, table: StoredTable, manifest: StoredTable
) -> DataFrame:
    """Replace an export's positional ``row_no`` with final row numbers, which are assigned once and persisted."""
    spark = rows.sparkSession
    checksums = _compute_row_checksums(rows)
    exports = StoredTable(
        spark, f"{table.path}/unnumbered", feed=table.feed, sorted_by="feed"
    )
    if exports.position is not None:
        return _load_numberings(exports.read().filter(F.col("feed") == table.feed))[
            0
        ].apply(rows)
    n_rows, *boundary_checksums = checksums.selectExpr(
        "max(row_no)", "min_by(checksum, row_no)", "max_by(checksum, row_no)"
    ).first()
    if not n_rows:
        return rows
    max_row_no = max([0, *manifest.positions.values(), *exports.positions.values()])
    numbering = _RowNumbering(table.feed)
    if manifest.exists() and (
        candidates := _candidates(
            checksums, n_rows, boundary_checksums[0], max_row_no, exports, manifest
        )
    ):
        numbering = _find_best_overlap(checksums, candidates, manifest) or numbering
    numbering = numbering.fitted(n_rows, max_row_no + 1)
    record = (table.feed, numbering.series, n_rows, numbering.runs, boundary_checksums)
    exports.append(
        create_small_dataframe(spark, [record], _UNNUMBERED_EXPORT_SCHEMA),
        sum(numbering.runs[-1]) - 1,
    )
    return numbering.apply(rows)


def _candidates(
    checksums: DataFrame,
    n_rows: int,
    first_checksum: int,
    max_row_no: int,
    exports: StoredTable,
    manifest: StoredTable,
) -> list[_RowNumbering]:
    """Return candidate alignments with the history, or with earlier exports whose first or last row is in this one."""
    related = []
    if exports.exists():
        longest_per_series = get_latest_per_key(
            exports.read(), ["series"], ["n_rows"]
        ).withColumn("checksum", F.explode("ends"))
        related = _load_numberings(
            longest_per_series.join(checksums.select("checksum").distinct(), "checksum")
        )
    recent_rows = manifest.matching(
        checksums.selectExpr(f"{max_row_no - n_rows}L + row_no AS row_no"),
        _MANIFEST_SCHEMA,
    )
    starts = {
        *recent_rows.filter(F.col("checksum") == first_checksum)
        .agg(F.min("row_no"), F.max("row_no"))
        .first()
    } - {None}
    starts |= {numbering.runs[0][0] for numbering in related}
    return [
        *related,
        *(
            _RowNumbering(exports.feed, ((start, max_row_no + 1 - start),))
            for start in sorted(starts)
        ),
    ]


def _load_numberings(exports: DataFrame) -> list[_RowNumbering]:
    rows = sorted(exports.select("series", "runs").distinct().collect())
    return [_RowNumbering(series, tuple(map(tuple, runs))) for series, runs in rows]


def _find_best_overlap(
    checksums: DataFrame, candidates: list[_RowNumbering], manifest: StoredTable
) -> _RowNumbering | None:
    """Return the conflict-free candidate with the most matching rows. Raise if the remaining rows look like duplicates."""
    aligned_dfs = (
        numbering.apply(checksums).withColumn("n", F.lit(i))
        for i, numbering in enumerate(candidates)
    )
    candidate_rows = reduce(DataFrame.union, aligned_dfs)
    manifest_rows = (
        manifest.matching(candidate_rows.select("row_no"), _MANIFEST_SCHEMA)
        .selectExpr("row_no", "checksum AS known")
        .distinct()
    )
    overlap = materialised(candidate_rows.join(manifest_rows, "row_no"))
    match_stats = overlap.groupBy("n").agg(
        F.count("*").alias("n_shared"), F.expr("every(checksum = known) AS agrees")
    )
    best = match_stats.filter("agrees").orderBy(F.desc("n_shared"), "n").first()

    remaining_rows = checksums.filter(F.col("row_no") > (best.n_shared if best else 0))
    first_positions = remaining_rows.groupBy(F.col("checksum").alias("known")).agg(
        F.min("row_no").alias("place")
    )
    by_candidate = join_dimension(overlap, first_positions, ["known"]).groupBy("n")
    duplicate_starts = by_candidate.agg(
        F.expr(
            "if(count(place) >= greatest(2, count(*) / 2), min(place), NULL) AS place"
        )
    )
    if (first_duplicate := duplicate_starts.agg(F.min("place")).first()[0]) is not None:
        raise InputError(
            f"From its row {first_duplicate} on, the export repeats most of an earlier one, but not unchanged and in order. "
            "Without a column row_no, old rows cannot be told from new ones."
        )
    if best:
        _log.warning(
            "The export's first %d rows repeat earlier ones and are applied only once",
            best.n_shared,
        )
    return candidates[best.n] if best else None
