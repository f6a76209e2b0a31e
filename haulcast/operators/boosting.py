"""Distributed, histogram-based gradient-boosted regression trees.

Features are binned once, and the rows are stored in blocks that can be reused across fits. Each tree level takes
one pass over the blocks, in which tasks aggregate row counts, weights and residuals per node and bin. Only those
histograms are collected to the driver.

The trees match those of Spark's ``GBTRegressor``, which re-bins on every fit and caches several objects per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.operators.joins import join_dimension
from haulcast.operators.vectors import as_matrix, sum_over_tasks
from haulcast.session import reliable_checkpoint

_N_BINS = 32
_ROWS_FOR_EDGES = 10_000
_ROWS_PER_SAMPLE = 30_000
_ROWS_PER_TASK = 750_000
_RELATIVE_TIE_TOLERANCE = 1e-10
_ROUNDING_ERROR = 1e-12


class Node(NamedTuple):
    """A leaf or a split. Rows whose ``feature`` is at most ``threshold`` go to ``left``, the rest to ``left + 1``."""

    value: float
    n_rows: int
    left: int | None = None
    feature: int | None = None
    threshold: float | None = None


Tree = list[Node]


@dataclass(frozen=True)
class BinnedRows:
    """Checkpointed blocks of binned training rows, and the bin ``edges`` of each feature."""

    blocks: DataFrame
    edges: list[np.ndarray]
    bin_type: np.dtype


def bin_rows(
    rows: DataFrame, group: Sequence[str], place: str, seed: int
) -> BinnedRows | None:
    """Bin the ``inputs`` array and checkpoint it with ``label`` and ``weight``. Return None if ``rows`` is empty.

    The ``group`` columns and ``place``, the position within a group, must form a unique key. That key and ``seed``
    determine the sample used to estimate the bin edges, making them independent of input splits and core count.
    """
    n_rows, total_weight = rows.agg(F.count("*"), F.sum("weight")).first()
    if not n_rows:
        return None
    keys = [*group, place]
    fraction = min(_ROWS_FOR_EDGES / n_rows, 1.0)
    keys_df = (
        rows.select(*keys)
        .repartition(n_rows // _ROWS_PER_SAMPLE + 1, *group)
        .sortWithinPartitions(*keys)
    )
    sample_df = join_dimension(
        rows,
        F.broadcast(_sample_rows(keys_df, fraction, seed)),
        keys,
        "inner",
        nulls_match=True,
    )
    inputs, weights = (
        sample_df.select("inputs", "weight")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
        .columns
    )
    edges = [
        _compute_bin_edges(
            values, weights.to_numpy(), fraction * total_weight, min(_N_BINS, n_rows)
        )
        for values in as_matrix(inputs).T
    ]
    bin_type = np.min_scalar_type(max(map(len, edges)))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.array(
                list(map(np.searchsorted, edges, as_matrix(batch["inputs"]).T)),
                bin_type,
            )
            block = {
                "bins": bins,
                "label": batch["label"].to_numpy(),
                "weight": batch["weight"].to_numpy(),
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in block.items()}
            )

    training_df = rows.selectExpr(
        "inputs", "double(label) AS label", "double(weight) AS weight"
    )
    blocks = training_df.mapInArrow(
        pack_blocks, "bins binary, label binary, weight binary"
    )
    n_partitions = min(
        n_rows // _ROWS_PER_SAMPLE + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return BinnedRows(
        reliable_checkpoint(
            blocks.repartition(max(n_partitions, n_rows // _ROWS_PER_TASK + 1))
        ),
        edges,
        bin_type,
    )


def fit_boosted_trees(
    rows: BinnedRows,
    n_trees: int,
    depth: int,
    learning_rate: float,
    min_leaf_rows: int,
    largest_label: float = np.inf,
) -> list[Tree]:
    """Fit a tree ensemble with squared error loss. Labels are capped at ``largest_label``."""
    if n_trees < 1 or depth < 0 or min_leaf_rows < 1 or not 0 < learning_rate <= 1:
        raise ValueError(
            "Boosting needs a tree, a row per leaf, no negative depth and a learning rate in (0, 1]."
        )
    trees = []
    # The first tree fits the labels. Later trees fit the negative gradient, which is twice the residual.
    for step_size in [1.0] + [2 * learning_rate] * (n_trees - 1):
        tree = _grow_tree(rows, trees, depth, min_leaf_rows, largest_label)
        trees.append([node._replace(value=step_size * node.value) for node in tree])

    def to_raw_threshold(node: Node) -> Node:
        return (
            node._replace(threshold=float(rows.edges[node.feature][node.threshold]))
            if node.left
            else node
        )

    return [list(map(to_raw_threshold, tree)) for tree in trees]


def predict_ensemble(trees: list[Tree], inputs: Column | str) -> Column:
    """Return the sum of the trees' predictions for an array column of features."""

    @F.arrow_udf("double")
    def tree_output(rows: pa.Array) -> pa.Array:
        return pa.array(_predict_block(trees, as_matrix(rows).T))

    return tree_output(inputs)


def fitted(rows: BinnedRows, trees: list[Tree]) -> DataFrame:
    """Return the ``prediction``, ``label`` and ``weight`` of each row that the trees were trained on."""

    def to_bin_threshold(node: Node) -> Node:
        return (
            node._replace(
                threshold=list(rows.edges[node.feature]).index(node.threshold)
            )
            if node.left
            else node
        )

    binned_trees = [list(map(to_bin_threshold, tree)) for tree in trees]
    bin_type = rows.bin_type

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, label, weight in _unpack_blocks(batches, bin_type):
            yield pa.record_batch(
                {
                    "prediction": _predict_block(binned_trees, bins),
                    "label": label,
                    "weight": weight,
                }
            )

    return rows.blocks.mapInArrow(
        predict, "prediction double, label double, weight double"
    )


def _sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as Spark ML's trees do for this seed. ``DataFrame.sample`` would select different rows."""
    spark = rows.sparkSession
    derived_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sample_rdd = rows._jdf.javaRDD().sample(False, fraction, derived_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, rows._jdf.schema()), spark
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints that split the values into bins of roughly equal weight.

    Any ``expected_weight`` not accounted for by the nonzero values is assigned to the value zero.
    """
    is_nonzero = values != 0
    values = values[is_nonzero]
    weights = weights[is_nonzero]
    if (
        remaining_weight := expected_weight - weights.sum()
    ) > _ROUNDING_ERROR * expected_weight:
        values = np.append(values, 0.0)
        weights = np.append(weights, remaining_weight)
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cum_weights = np.bincount(inverse_indices, weights).cumsum().tolist()
    edges = []
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        target = (len(edges) + 1) * expected_weight / n_bins
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            edges.append(midpoint)
    return np.array(edges)


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], bin_type: np.dtype
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's bin indices, shaped ``(n_features, n_rows)``, with its labels and weights."""
    for batch in batches:
        for block in zip(*batch.columns):
            bins, label, weight = map(
                np.frombuffer,
                (field.as_buffer() for field in block),
                (bin_type, float, float),
            )
            yield bins.reshape(-1, len(label)), label, weight


def _assign_leaves(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the node index of each row's leaf. ``features`` has shape ``(n_features, n_rows)``."""
    index_type = np.min_scalar_type(-len(tree)).type

    def traverse(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if not node.left:
            return index_type(node_id)
        left = traverse(node.left)
        right = traverse(node.left + 1)
        return left + (features[node.feature] > node.threshold) * (right - left)

    return np.broadcast_to(traverse(0), features.shape[1])


def _predict_block(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    predictions = np.zeros(features.shape[1])
    for tree in trees:
        predictions += np.array([node.value for node in tree]).take(
            _assign_leaves(tree, features)
        )
    return predictions


def _grow_tree(
    rows: BinnedRows,
    prior_trees: list[Tree],
    depth: int,
    min_leaf_rows: int,
    largest_label: float,
) -> Tree:
    """Fit a tree to the residuals of ``prior_trees``. Thresholds in both the prior and new trees are bin indices."""
    (root_histogram,) = _compute_histograms(
        rows, prior_trees, [Node(0.0, 0)], [0], largest_label
    )
    tree, frontier = [_make_leaf(root_histogram[:, 0].sum(axis=1))], {0: root_histogram}
    for level in range(1, depth + 1):
        splits = []
        for node_id, histogram in frontier.items():
            if split := _find_best_split(histogram, min_leaf_rows):
                feature, split_bin = split
                tree[node_id] = tree[node_id]._replace(
                    left=len(tree), feature=feature, threshold=split_bin
                )
                tree += [
                    _make_leaf(side.sum(axis=1))
                    for side in np.split(histogram[:, feature], [split_bin + 1], axis=1)
                ]
                splits.append(
                    (
                        *sorted(
                            [len(tree) - 2, len(tree) - 1],
                            key=lambda child: tree[child].n_rows,
                        ),
                        histogram,
                    )
                )
        if level == depth or not splits:
            break
        # Histogram subtraction: aggregate only the smaller child, then subtract it from the parent to get the larger.
        child_histograms = _compute_histograms(
            rows,
            prior_trees,
            tree,
            [smaller for smaller, _, _ in splits],
            largest_label,
        )
        frontier = {}
        for (smaller, larger, parent), histogram in zip(splits, child_histograms):
            frontier |= {
                smaller: histogram,
                larger: np.where(parent[0] > histogram[0], parent - histogram, 0.0),
            }
    return tree


def _make_leaf(sums: np.ndarray) -> Node:
    n_rows, weight, residual = sums
    return Node(float(residual / weight), int(n_rows))


def _compute_histograms(
    rows: BinnedRows,
    prior_trees: list[Tree],
    tree: Tree,
    leaves: list[int],
    largest_label: float,
) -> np.ndarray:
    """Aggregate row count, weight and weighted residual by feature and bin for each of ``leaves``, in one pass."""
    n_features = len(rows.edges)
    n_bins = max(map(len, rows.edges)) + 1
    bin_type = rows.bin_type
    n_cells = len(leaves) * n_bins
    node_offsets = np.full(len(tree), -1)
    node_offsets[leaves] = np.arange(0, n_cells, n_bins)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        histograms = np.zeros((3, n_features, n_cells))
        for bins, label, weight in _unpack_blocks(batches, bin_type):
            offsets = node_offsets.take(_assign_leaves(tree, bins))
            if len(active_rows := np.flatnonzero(offsets >= 0)) < len(offsets):
                bins, label, weight, offsets = (
                    array.take(active_rows, axis=-1)
                    for array in (bins, label, weight, offsets)
                )
            residual = weight * (
                np.minimum(label, largest_label) - _predict_block(prior_trees, bins)
            )
            for feature, feature_bins in enumerate(bins):
                cells = offsets + feature_bins
                for total, values in zip(histograms, (None, weight, residual)):
                    total[feature] += np.bincount(cells, values, n_cells)
        return histograms.ravel()

    return np.moveaxis(
        sum_over_tasks(rows.blocks, aggregate_partition).reshape(
            3, n_features, len(leaves), n_bins
        ),
        2,
        0,
    )


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[int, int] | None:
    """Return the feature and last left-hand bin of the split that most reduces the squared error.

    Ties go to the first such split. Returns None if no valid split reduces the error.
    """
    cum_sums = histogram.cumsum(axis=2)
    (n_left, left_weight, left_sum), (n_right, right_weight, right_sum) = (
        cum_sums,
        cum_sums[:, :, -1:] - cum_sums,
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = np.abs(left_sum / left_weight - right_sum / right_weight)
        is_valid = (np.minimum(n_left, n_right) >= min_leaf_rows) & (
            mean_diff > _ROUNDING_ERROR
        )
        gain = np.where(is_valid, left_weight * right_weight * mean_diff**2, 0.0)
    if not is_valid.any():
        return None
    return divmod(
        int(np.argmax(gain >= gain.max() * (1 - _RELATIVE_TIE_TOLERANCE))),
        gain.shape[1],
    )
