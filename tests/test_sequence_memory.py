"""Tests that LSTM memory usage per task is independent of the number of series in the partition."""

from datetime import date

from haulcast.models import sequence
from haulcast.models.lstm import Lstm
from haulcast.models.sequence import SequenceSettings
from tests.support import collect_sorted_rows


def test_all_series_are_predicted_in_bounded_batches(spark):
    class BatchLimitedLstm(Lstm):
        def run(self, weights, inputs):
            if inputs.shape[2] > 256:
                raise MemoryError(f"{inputs.shape[2]} series at once")
            return Lstm.run(self, weights, inputs)

    class BatchLimitedSettings(SequenceSettings):
        network = BatchLimitedLstm(**vars(SequenceSettings().network))

    lengths = {"delivered": 12, "due": 17, "open": 17, "outcome": 5}
    series = spark.range(0, 1_000, 1, 1).selectExpr(
        "DATE '2015-01-01' AS origin",
        *(f"id AS {name}" for name in ("rm_id", "n_days_year", "days_idle", "n_known")),
        *(
            f"array_repeat(double(id), {length}) AS {name}"
            for name, length in lengths.items()
        ),
    )
    predicted = collect_sorted_rows(
        sequence.per_step(
            series,
            date(2015, 1, 1),
            BatchLimitedSettings(),
            BatchLimitedSettings.network.initial_weights(0),
        )
    )
    assert [(rm_id, len(steps)) for rm_id, steps in predicted] == [
        (rm_id, 5) for rm_id in range(1_000)
    ]
