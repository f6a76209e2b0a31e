"""An incrementally updated, merge-on-read Parquet table.

Plain Parquet folders cannot be updated in place, so each batch writes only its own rows to a new folder and then
publishes a small commit file listing the active folders. Readers see the latest record for each key. A failure
before the commit leaves the table unchanged, and readers never see a partial batch. Assumes a single writer.
"""

from __future__ import annotations

import heapq
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulcast.errors import InputError
from haulcast.operators.joins import join_dimension
from haulcast.session import create_small_dataframe
from haulcast.sources import files

_MAX_SHARDS = 4096
_IDS_PER_SHARD_BITS = 22
# Tiered compaction merges this many folders of one level into one of the next, which limits write amplification.
_FOLDERS_PER_LEVEL = 16
_VERSION_COLUMN = "_version"
# Maximum number of key ranges scanned per lookup. Pages are kept small so Parquet can skip those between ranges.
_MAX_KEY_RANGES = 128
_KEY_CELL_BITS = 12
_PAGE_ROWS = 1024

_log = logging.getLogger(__name__)


def shard_by_id_range(id_column: Column | str) -> Column:
    """Assign shard numbers by contiguous id range, so that a batch of recent ids touches few shards."""
    return F.shiftright(id_column, _IDS_PER_SHARD_BITS)


@dataclass(frozen=True)
class _Commit:
    """Commit metadata. ``positions`` is keyed by feed; ``folders`` maps shard -> folder -> compaction level."""

    number: int = 0
    positions: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    keys: Sequence[str] = ()
    folders: dict[str, dict[str, int]] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path``. Rows with the same key must have the same integer ``shard`` value.

    A batch may carry a monotonically increasing ``position``, such as a streaming batch id. Batches at or before
    the last committed position are skipped, which makes replays idempotent. Positions are tracked per ``feed``.
    Files are sorted by ``sorted_by``, or by the key if unset, so that lookups can skip most data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shard: Column | None = None,
        feed: str = "",
        sorted_by: str | None = None,
    ):
        self.path, self.feed = path, feed
        self._spark, self._sorted_by = spark, sorted_by
        self._shard = F.lit(0) if shard is None else F.pmod(shard, F.lit(_MAX_SHARDS))
        commit_files = files.list_visible_children(spark, f"{path}/commits")
        self._seen = (
            _Commit(**files.read_json(spark, f"{path}/commits/{commit_files[-1]}"))
            if commit_files
            else _Commit()
        )

    @property
    def positions(self) -> Mapping[str, int]:
        """The last committed position of each feed seen so far."""
        return self._last_commit().positions

    @property
    def position(self) -> int | None:
        """The last committed position of this instance's feed."""
        return self.positions.get(self.feed)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._last_commit().number > 0

    def is_new(self, position: int | None) -> bool:
        """Return whether a batch at this position still needs to be applied."""
        last_position = self.position
        return position is None or last_position is None or position > last_position

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        commit = self._last_commit()
        if commit.schema is None:
            raise InputError(f"There is no stored table at {self.path}.")
        return self._current(commit, self._read(commit, commit.folders))

    def matching(self, lookup_df: DataFrame, schema: StructType | str) -> DataFrame:
        """Semi-join the table to ``lookup_df`` on all lookup columns, which must determine the shard.

        The scan is pruned to the matching shards and to narrow ranges around the values of the first lookup column.
        If the table does not exist yet, return an empty DataFrame with the given ``schema``.
        """
        commit = self._last_commit()
        range_col = lookup_df.columns[0]
        if commit.schema is None:
            return create_small_dataframe(self._spark, [], schema)
        shards, min_key, max_key = lookup_df.agg(
            F.collect_set(self._shard), F.min(range_col), F.max(range_col)
        ).first()
        shards_df = self._read(
            commit, {str(shard): commit.folders.get(str(shard), ()) for shard in shards}
        )
        pruned_df = shards_df.filter(
            _build_key_range_filter(lookup_df, range_col, min_key, max_key)
            | F.col(range_col).isNull()
        )
        return self._current(
            commit,
            join_dimension(
                pruned_df,
                lookup_df.distinct(),
                lookup_df.columns,
                "semi",
                nulls_match=True,
            ),
        )

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        position: int | None = None,
        group: Sequence[str] | None = None,
    ) -> None:
        """Union ``changes`` with stored rows matching on ``group`` (default: ``keys``), apply ``merge_fn``, and upsert."""
        if self.is_new(position):
            existing_df = self.matching(
                changes.select(*(group or keys)), changes.schema
            )
            self._commit(merge_fn(existing_df.unionByName(changes)), keys, position)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], position: int | None = None
    ) -> None:
        """Insert or replace rows by key. ``changes`` must have one row per key."""
        if self.is_new(position):
            self._commit(changes, keys, position)

    def append(self, df: DataFrame, position: int | None = None) -> None:
        """Append rows to a table that has no key."""
        self.upsert(df, (), position)

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        if self.is_new(position):
            self._commit(df, (), position, keep_others=False)

    def _read(
        self, commit: _Commit, folders: Mapping[str, Collection[str]]
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(_VERSION_COLUMN, "long")
        paths = [
            f"{self.path}/data/{name}/shard={shard}"
            for shard, names in folders.items()
            for name in names
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], schema)
        )

    @staticmethod
    def _current(commit: _Commit, df: DataFrame) -> DataFrame:
        has_updates = any(len(levels) > 1 for levels in commit.folders.values())
        return (_get_latest_records(df, commit.keys) if has_updates else df).drop(
            _VERSION_COLUMN
        )

    def _commit(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position: int | None,
        *,
        keep_others: bool = True,
    ) -> None:
        previous = self._last_commit()
        folders = {
            shard: dict(levels)
            for shard, levels in previous.folders.items()
            if keep_others
        }
        to_compact = {
            shard: full_levels
            for shard, levels in folders.items()
            if (full_levels := _pop_full_levels(levels))
        }
        versioned_df = df.withColumn(
            _VERSION_COLUMN, F.lit(previous.number + 1).cast("long")
        )
        if to_compact:
            versioned_df = _get_latest_records(
                versioned_df.unionByName(self._read(previous, to_compact)), keys
            )

        folder = f"{previous.number + 1:010d}-{uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{folder}"
        sort_cols = [self._sorted_by] if self._sorted_by else keys
        output_df = versioned_df.withColumn("shard", self._shard).hint(
            "rebalance", "shard"
        )
        writer = output_df.sortWithinPartitions("shard", *sort_cols).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        writer.partitionBy("shard").parquet(output_path)
        for shard in (
            name.removeprefix("shard=")
            for name in files.list_visible_children(self._spark, output_path)
        ):
            folders.setdefault(shard, {})[folder] = 1 + max(
                to_compact.get(shard, {}).values(), default=-1
            )

        positions = (
            previous.positions
            if position is None
            else {**previous.positions, self.feed: position}
        )
        commit = _Commit(
            previous.number + 1, positions, df.schema.jsonValue(), [*keys], folders
        )
        files.write_json(
            self._spark, self._commit_path(commit.number), asdict(commit), replace=False
        )
        self._seen = commit
        _log.info(
            "Committed version %d of %s at position %s",
            commit.number,
            self.path,
            position,
        )

    def _last_commit(self) -> _Commit:
        while files.exists(
            self._spark, next_path := self._commit_path(self._seen.number + 1)
        ):
            self._seen = _Commit(**files.read_json(self._spark, next_path))
        return self._seen

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}.json"


def _build_key_range_filter(
    lookup_df: DataFrame, key: str, min_key: Any, max_key: Any
) -> Column:
    """Build a pushdown predicate covering all lookup keys: their min-max range, excluding the widest gaps."""
    if not isinstance(min_key, int) or max_key - min_key <= 1:
        return F.col(key).between(min_key, max_key)
    bucket_bits = max(0, (max_key - min_key).bit_length() - _KEY_CELL_BITS)
    buckets = (
        lookup_df.filter(F.isnotnull(key))
        .groupBy(F.shiftright(key, bucket_bits))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = [
        (end, start)
        for (*_, end), (_, start, _) in pairwise(sorted(buckets))
        if start - end > 2**bucket_bits
    ]
    widest_gaps = heapq.nlargest(
        _MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted([min_key, *chain.from_iterable(widest_gaps), max_key])
    return F.expr(
        " OR ".join(
            f"`{key}` >= {low} AND `{key}` <= {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return df
    latest_values = [
        F.max_by(name, _VERSION_COLUMN).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def _pop_full_levels(levels: dict[str, int]) -> dict[str, int]:
    """Remove and return the folders of consecutive full levels, starting at level 0. These are the shard's newest."""
    to_compact, level = {}, 0
    while (
        len(level_folders := [name for name in levels if levels[name] == level])
        >= _FOLDERS_PER_LEVEL
    ):
        to_compact |= {name: levels.pop(name) for name in level_folders}
        level += 1
    return to_compact
