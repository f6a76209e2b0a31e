"""Running aggregates over ordered groups of any size.

A window function processes each group in one task, which fails when one material accounts for a third of
all deliveries. :func:`accumulate` splits large groups into consecutive chunks, runs the window within each
chunk, and merges in the partial aggregates of the group's other chunks. Chunk boundaries are sampled from
the full sort key, so even rows with the same timestamp are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulcast.functions.numbers import as_column
from haulcast.operators.joins import join_dimension
from haulcast.operators.skew import GroupSizes, estimate_group_sizes, max_group_rows
from haulcast.session import materialised, get_parallelism

_CHUNKS_PER_TASK = 16
_MAX_CHUNK_BOUNDARIES = 2**17 - 1


class Frame(Enum):
    """The window frame of an aggregate, relative to the current row within its group."""

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be merged. It ignores nulls and returns null if there are no values."""

    value: Column
    frame: Frame
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column | str, frame: Frame = Frame.THROUGH) -> Measure:
    """Return a measure for the sum of ``value`` over the frame."""
    return Measure(as_column(value), frame, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def max_of(value: Column | str, frame: Frame = Frame.THROUGH) -> Measure:
    """Return a measure for the maximum of ``value`` over the frame."""
    return Measure(as_column(value), frame, F.max, F.greatest)


def min_of(value: Column | str, frame: Frame = Frame.THROUGH) -> Measure:
    """Return a measure for the minimum of ``value`` over the frame."""
    return Measure(as_column(value), frame, F.min, F.least)


def position() -> Measure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return sum_of(F.lit(1))


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Measure],
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys``, or computed over all rows if ``keys`` is empty.

    ``order_by`` sorts ascending with nulls first and must be unique within each group. Pass ``group_sizes``
    if they are known or cheap to estimate upstream; otherwise ``df`` is materialised and sampled to
    estimate them. Either way, ``df`` is computed only once.
    """
    if not keys:
        return accumulate(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, measures, group_sizes
        ).drop("_all")
    order_by = [as_column(column) for column in order_by]
    skew_threshold = max_group_rows(df.sparkSession)
    if group_sizes is None or group_sizes.largest > skew_threshold:
        df = materialised(df)
        group_sizes = estimate_group_sizes(df, keys)
    if group_sizes.largest > skew_threshold:
        return accumulate_in_chunks(df, keys, order_by, measures, group_sizes.total)
    return df.withColumns(_build_window_aggregates(measures, keys, order_by))


def accumulate_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Measure],
    n_rows: int,
) -> DataFrame:
    """Like :func:`accumulate`, but always chunk a materialised ``df`` of about ``n_rows`` rows evenly across tasks."""
    chunk_keys, order_by = [*keys, "_chunk"], [as_column(column) for column in order_by]
    chunked_df = _with_chunk(df, keys, order_by, n_rows)
    chunk_aggregates = (
        chunked_df.filter("_is_cut")
        .groupBy(*chunk_keys)
        .agg(*[m.aggregate(m.value).alias(name) for name, m in measures.items()])
    )
    carry_cols = []
    for name, m in measures.items():
        cross_chunk_window = _build_window_spec(
            Frame.BEFORE if m.frame is Frame.THROUGH else m.frame,
            keys,
            [F.col("_chunk")],
        )
        carry_cols.append(
            m.aggregate(name).over(cross_chunk_window).alias(f"_carried_{name}")
        )
    # Small enough to broadcast: only split groups appear here, with at most two rows per chunk boundary.
    carry_df = F.broadcast(chunk_aggregates.select(*chunk_keys, *carry_cols))

    windowed_df = chunked_df.withColumns(
        _build_window_aggregates(measures, chunk_keys, order_by)
    )
    merged_cols = {
        name: (F.coalesce if m.frame is Frame.WHOLE else m.merge)(
            F.col(f"_carried_{name}"), F.col(name)
        )
        for name, m in measures.items()
    }
    joined_df = join_dimension(windowed_df, carry_df, chunk_keys, nulls_match=True)
    return joined_df.withColumns(merged_cols).select(*df.columns, *measures)


def _build_window_spec(
    frame: Frame, keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    # Spark recomputes a shrinking frame for every row, so AFTER uses a growing frame in reverse order instead.
    if frame is Frame.AFTER:
        order_by = [column.desc() for column in order_by]
    end = {
        Frame.THROUGH: Window.currentRow,
        Frame.WHOLE: Window.unboundedFollowing,
    }.get(frame, -1)
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _build_window_aggregates(
    measures: Mapping[str, Measure], keys: Sequence[str], order_by: Sequence[Column]
) -> dict[str, Column]:
    return {
        name: m.aggregate(m.value).over(_build_window_spec(m.frame, keys, order_by))
        for name, m in measures.items()
    }


def _with_chunk(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n_rows: int
) -> DataFrame:
    """Add ``_chunk``, the number of the group's chunk boundaries at or before the row, and ``_is_cut``.

    ``_is_cut`` flags groups that were split. Boundaries are sampled by row hash, which depends only on
    the data, so a retried task assigns every row to the same chunk.
    """
    n_boundaries = min(
        _CHUNKS_PER_TASK * get_parallelism(df.sparkSession), _MAX_CHUNK_BOUNDARIES // 2
    )
    max_boundaries = 2 * n_boundaries - 1
    with_sort_key = df.withColumn(
        "_place",
        F.struct(*[column.alias(f"_{i}") for i, column in enumerate(order_by)]),
    )
    row_hash = F.xxhash64(*keys, "_place")
    boundaries = (
        with_sort_key.select(*keys, "_place")
        .filter(row_hash % max(1, n_rows // n_boundaries) == 0)
        .orderBy(row_hash, *keys, "_place")
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )
    search_df = join_dimension(
        with_sort_key, F.broadcast(boundaries), keys, nulls_match=True
    ).withColumn("_chunk", F.lit(0))
    # Binary search over the boundaries, unrolled into one projection per bit.
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = f"_chunk + {2**bit}"
        search_step = F.expr(
            f"if(try_element_at(_cuts, {probe}) <= _place, {probe}, _chunk)"
        )
        search_df = search_df.withColumn("_chunk", search_step)
    # The optimiser traces a join key back through projections, which would triple the expression size at every step.
    # The generator (explode) acts as an optimisation barrier.
    chunked_df = search_df.withColumn("_is_cut", F.isnotnull("_cuts")).drop(
        "_cuts", "_place"
    )
    return chunked_df.withColumn("_chunk", F.explode(F.array("_chunk")))
