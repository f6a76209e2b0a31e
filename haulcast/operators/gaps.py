"""Find each owner's first missing required items. Cost scales with the supplied rows, not with owners times items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, position
from haulcast.operators.ranking import top_k_per_group

_BLOCK_SIZE = 64


def find_first_missing_items(
    owners: DataFrame,
    required: DataFrame,
    supplied: DataFrame,
    owner_col: str,
    item_col: str,
    k: int,
) -> DataFrame:
    """Return the ``k`` smallest required items that each owner has not supplied, ranked in the ``place`` column.

    Nulls sort first. Duplicates count once, and supplied items that are not required are ignored. ``owners``
    lists every owner to check, including those with no supplied rows.

    Items are indexed in sort order and tracked in 64-bit bitmasks, one per block. An owner's first missing items
    are in its non-empty blocks or its first empty block, which is block 0 or follows a non-empty one. Other blocks
    are skipped. If ``owners`` is empty, the items are neither indexed nor read.
    """
    if not 1 <= k <= _BLOCK_SIZE:
        raise ValueError(f"k must be 1 to {_BLOCK_SIZE}")
    if owners.isEmpty():
        schema_df = owners.select(owner_col, F.lit(0).alias("place")).unionByName(
            required.select(item_col), True
        )
        return schema_df.limit(0)
    indexed_items = accumulate(
        required.select(item_col).distinct(), [], [item_col], {"number": position()}
    )
    indexed_items = indexed_items.withColumn("number", F.col("number") - 1)
    supplied_bitmasks = (
        join_dimension(
            supplied.select(owner_col, item_col),
            indexed_items,
            [item_col],
            "inner",
            nulls_match=True,
        )
        .groupBy(owner_col, F.expr(f"number DIV {_BLOCK_SIZE} AS block"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(number % {_BLOCK_SIZE}))) AS ticks"))
    )
    current_and_next_block = F.expr(
        "inline(array(struct(block, ticks), struct(block + 1 AS block, 0L AS ticks)))"
    )
    unset_bits = F.expr(
        f"slice(filter(sequence(0, {_BLOCK_SIZE - 1}), bit -> getbit(ticks, bit) = 0), 1, {k:d})"
    )
    missing_indices = (
        supplied_bitmasks.select(owner_col, current_and_next_block)
        .union(owners.select(owner_col, F.lit(0), F.lit(0)))
        .groupBy(owner_col, "block")
        .agg(F.bit_or("ticks").alias("ticks"))
        .filter("ticks <> -1")
        .withColumn("bit", F.explode(unset_bits))
        .select(owner_col, F.expr(f"block * {_BLOCK_SIZE} + bit AS number"))
    )
    # Indices past the last item rank after all real missing items and are dropped by the inner join.
    return join_dimension(
        top_k_per_group(missing_indices, [owner_col], ["number"], k, "place"),
        indexed_items,
        ["number"],
        "inner",
    ).drop("number")
