"""Delivery analytics, forecasting and forecast evaluation for raw materials, on Apache Spark."""

import sys

from pyspark import cloudpickle

from haulcast.deliveries.cumulative import top_cumulative_weight
from haulcast.errors import HaulcastError, InputError, ValidationError
from haulcast.evaluation.scoring import mean_pinball_loss, score
from haulcast.functions.loss import pinball_loss
from haulcast.session import build_session
from haulcast.sources.csv_tables import read_csv
from haulcast.sources.dataset import Dataset
from haulcast.sources.sinks import write_submission
from haulcast.sources.stored_table import StoredTable

__all__ = [
    "Dataset",
    "HaulcastError",
    "InputError",
    "StoredTable",
    "ValidationError",
    "build_session",
    "mean_pinball_loss",
    "pinball_loss",
    "read_csv",
    "score",
    "top_cumulative_weight",
    "write_submission",
]

# Pickle the few functions that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
