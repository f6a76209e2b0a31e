"""Joins for skewed keys. None forces a broadcast; Spark chooses one when either side is small enough."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.session import get_parallelism

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 4096


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a fact table with many rows per key to a dimension table with one or a few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join come
    directly from a shuffle. A dimension that was just aggregated by the same keys does not, so a
    plain equi-join leaves the hot key in one task. Null-safe join keys hash differently, which
    forces a separate shuffle of the dimension, the smaller side.
    """
    if not nulls_match:
        dimension_df = dimension_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
        )
    aliases = {key: f"_looked_up_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return fact_df.join(dimension_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def build_required_rows(
    owners: DataFrame, items: DataFrame, item_key: str
) -> DataFrame:
    """Return the Cartesian product of ``owners`` and ``items``, such as every required id for every submission.

    Items are hashed into blocks and each owner is replicated to every block, so the work is evenly
    distributed and neither side has to fit in memory.
    """
    n_blocks = min(_BLOCKS_PER_TASK * get_parallelism(items.sparkSession), _MAX_BLOCKS)
    items_by_block = items.selectExpr(
        "*", f"pmod(hash(`{item_key}`), {n_blocks}) AS _block"
    )
    owners_by_block = owners.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS _block"
    )
    return items_by_block.join(owners_by_block, "_block").drop("_block")
