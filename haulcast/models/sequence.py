"""A single LSTM for all materials, trained in parallel with parameter averaging.

The network reads a material's past steps and then its future steps, for which only the orders are known.
For each future step it outputs a sigmoid gate for each of three amounts: the orders due in that step, those due
in the previous step, and the mean delivered weight per step. It is trained on the pinball loss of the running total.

In each epoch, every task trains a copy of the weights on its own partition of the series, and the copies are
averaged. Only model weights are sent over the network, and they are checkpointed after each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.loss import SCORE_QUANTILE
from haulcast.models.lstm import Lstm, sigmoid
from haulcast.models.records import save_record, load_record
from haulcast.models.series import PAST_STEPS, prepare_training_data, count_future_steps
from haulcast.operators.vectors import as_array_column, as_matrix, sum_over_tasks

_N_INPUTS = 8
_N_AMOUNTS = 3
_MAX_AMOUNT_MULTIPLIER = 1.25
_SERIES_PER_TASK = 4000
# A forward pass retains the gate activations of every step, about 20 KB per series.
_SERIES_PER_PREDICTION = 256
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99


@dataclass(frozen=True)
class SequenceSettings:
    """Network size and training hyperparameters."""

    n_hidden: int = 16
    n_epochs: int = 5
    passes_per_epoch: int = 2
    batch_size: int = 128
    learning_rate: float = 0.02
    decay_per_epoch: float = 0.7
    seed: int = 0

    @property
    def network(self) -> Lstm:
        """The LSTM layer configured by these settings."""
        return Lstm(_N_INPUTS, self.n_hidden, _N_AMOUNTS)


class _EncodedBatch(NamedTuple):
    """A batch of series as arrays whose last axis indexes the series. Material weights are divided by ``scale``."""

    scale: np.ndarray
    inputs: np.ndarray
    amounts: np.ndarray
    actual_totals: np.ndarray
    importance: np.ndarray

    def take(self, indices: np.ndarray) -> _EncodedBatch:
        return _EncodedBatch(*(array.take(indices, axis=-1) for array in self))


def train(
    series: DataFrame,
    cutoff: date,
    settings: SequenceSettings,
    folder: str,
    history: str = "",
) -> np.ndarray:
    """Train the network and return its weights.

    Resumes from the epoch checkpoints in ``folder`` that match the cutoff, settings and ``history``.
    """
    spark = series.sparkSession
    config = _build_training_config(
        cutoff, count_future_steps(series), settings, history
    )
    paths = _epoch_paths(folder, settings)
    n_finished = 0
    weights = settings.network.initial_weights(settings.seed)
    while n_finished < len(paths) and (
        checkpoint := load_record(spark, paths[n_finished], config)
    ):
        n_finished = n_finished + 1
        weights = np.array(checkpoint["weights"])
    if n_finished == len(paths):
        return weights

    examples, n_examples = prepare_training_data(
        series.filter("n_known > 0"), [F.xxhash64("origin", "rm_id")], _SERIES_PER_TASK
    )
    for epoch in range(n_finished, len(paths)):
        if n_examples:
            totals = sum_over_tasks(
                examples, partial(_train_local_epoch, weights, settings, epoch)
            )
            weights = totals[1:] / totals[0]
        save_record(spark, paths[epoch], config, weights=weights.tolist())
    return weights


def is_trained(
    spark: SparkSession,
    cutoff: date,
    n_steps: int,
    settings: SequenceSettings,
    folder: str,
    history: str,
) -> bool:
    """Return whether :func:`train` would find a matching checkpoint for every epoch."""
    config = _build_training_config(cutoff, n_steps, settings, history)
    return all(
        load_record(spark, path, config) for path in _epoch_paths(folder, settings)
    )


def per_step(
    series: DataFrame, cutoff: date, settings: SequenceSettings, weights: np.ndarray
) -> DataFrame:
    """Predict the delivered weight in each step after ``cutoff``, as one ``per_step`` array per ``rm_id``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = _SERIES_PER_PREDICTION
        for chunk in (
            batch.slice(start, size)
            for batch in batches
            for start in range(0, len(batch), size)
        ):
            encoded = _encode(chunk)
            outputs, _ = settings.network.run(weights, encoded.inputs)
            predictions = (sigmoid(outputs[PAST_STEPS:]) * encoded.amounts).sum(
                axis=1
            ) * encoded.scale
            yield pa.record_batch(
                {
                    "rm_id": chunk.column("rm_id"),
                    "per_step": as_array_column(predictions.T),
                }
            )

    return series.filter(F.col("origin") == cutoff).mapInArrow(
        predict, "rm_id bigint, per_step array<double>"
    )


def _build_training_config(
    cutoff: date, n_steps: int, settings: SequenceSettings, history: str
) -> dict:
    """Build the config that checkpoints must match. ``n_epochs`` is ignored so that training can be extended."""
    return {
        "cutoff": str(cutoff),
        "history": history,
        "n_steps": n_steps,
        **asdict(settings),
        "n_epochs": None,
    }


def _epoch_paths(folder: str, settings: SequenceSettings) -> list[str]:
    return [
        f"{folder}/epoch_{epoch + 1:04d}.json" for epoch in range(settings.n_epochs)
    ]


def _encode(batch: pa.RecordBatch) -> _EncodedBatch:
    delivered, due, open_orders, outcome = (
        as_matrix(batch[name]).T for name in ("delivered", "due", "open", "outcome")
    )
    mean_delivered = delivered.mean(axis=0)
    scale = 1 + (mean_delivered + open_orders[PAST_STEPS:].mean(axis=0)) / 2
    future_padding = np.zeros_like(outcome)
    padded_delivered = np.concatenate([delivered, future_padding])
    prior_year = np.concatenate(
        [np.zeros_like(delivered), delivered[np.arange(len(outcome)) % PAST_STEPS]]
    )
    # The constants only normalise each channel to roughly [-1, 1].
    channels = np.broadcast_arrays(
        *(
            np.log1p(weights / scale)
            for weights in (padded_delivered, prior_year, due, open_orders)
        ),
        np.concatenate([np.ones_like(delivered), future_padding]),
        np.log(scale) / 5 - 1.5,
        np.log1p(batch["n_days_year"].to_numpy()) / 2 - 1,
        np.log1p(batch["days_idle"].to_numpy()) / 2 - 1.5,
    )
    amounts = np.broadcast_arrays(
        open_orders[PAST_STEPS:], open_orders[PAST_STEPS - 1 : -1], mean_delivered
    )
    is_known = np.arange(len(outcome))[:, None] < batch["n_known"].to_numpy()
    return _EncodedBatch(
        scale=scale,
        inputs=np.stack(channels, axis=1).astype(np.float32),
        amounts=(_MAX_AMOUNT_MULTIPLIER * np.stack(amounts, axis=1) / scale).astype(
            np.float32
        ),
        actual_totals=(outcome.cumsum(axis=0) / scale).astype(np.float32),
        importance=(is_known * np.sqrt(scale)).astype(np.float32),
    )


def _train_local_epoch(
    weights: np.ndarray,
    settings: SequenceSettings,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Run one epoch of Adam updates on a partition. Return ``n_series * [1, *weights]`` for weighted averaging."""
    weights = weights.astype(np.float32)
    learning_rate = settings.learning_rate * settings.decay_per_epoch**epoch
    rng = np.random.default_rng([settings.seed, epoch])
    first_moment, second_moment = np.zeros((2, len(weights)), np.float32)
    n_series = 0
    n_updates = 0
    n_passes = settings.passes_per_epoch
    for batch in batches:
        n_series += len(batch)
        encoded = _EncodedBatch(*map(np.ascontiguousarray, _encode(batch)))
        shuffled_indices = np.concatenate(
            [rng.permutation(len(batch)) for _ in range(n_passes)]
        )
        for indices in np.array_split(
            shuffled_indices, n_passes * math.ceil(len(batch) / settings.batch_size)
        ):
            gradient = _loss_gradient(settings.network, weights, encoded.take(indices))
            n_updates += 1
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            gradient_rms = np.sqrt(second_moment / (1 - _SQUARE_DECAY**n_updates))
            weights -= (
                learning_rate
                * first_moment
                / (1 - _MEAN_DECAY**n_updates)
                / (gradient_rms + 1e-8)
            )
    return n_series * np.concatenate([[1.0], weights])


def _loss_gradient(
    network: Lstm, weights: np.ndarray, encoded: _EncodedBatch
) -> np.ndarray:
    outputs, backward = network.run(weights, encoded.inputs)
    gates = sigmoid(outputs[PAST_STEPS:])
    predicted_totals = (gates * encoded.amounts).sum(axis=1).cumsum(axis=0)
    d_totals = encoded.importance * (
        (predicted_totals > encoded.actual_totals) - SCORE_QUANTILE
    )
    d_steps = d_totals[::-1].cumsum(axis=0)[::-1]
    d_outputs = np.zeros_like(outputs)
    d_outputs[PAST_STEPS:] = d_steps[:, None, :] * encoded.amounts * gates * (1 - gates)
    return backward(d_outputs)
