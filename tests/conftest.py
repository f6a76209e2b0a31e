from __future__ import annotations

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from haulcast.operators.skew import MAX_GROUP_ROWS
from haulcast.session import build_session, session_settings
from tests.awkward import write_edge_case_dataset
from tests.support import SCHEMAS, TINY_GROUP_ROWS, sample_folder, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        # Results must not depend on the time zone, so use one with a large UTC offset, DST and a skipped day (2011).
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest sample dataset."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to a sample dataset with enough materials to measure model accuracy."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def only_mapping(tmp_path_factory: pytest.TempPathFactory, awkward: str) -> str:
    """Path to a dataset in which every table except ``prediction_mapping`` is empty."""
    mapping = pq.read_table(f"{awkward}/prediction_mapping.parquet").to_pylist()
    tables = {name: [] for name in SCHEMAS} | {"prediction_mapping": mapping}
    return write_folder(tmp_path_factory.mktemp("only_mapping"), **tables)


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample dataset and the edge-case dataset, the latter with a low hot-key threshold."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, {MAX_GROUP_ROWS: TINY_GROUP_ROWS}):
        yield


@pytest.fixture
def cluster_sized_joins(spark: SparkSession) -> Iterator[None]:
    """Simulate large joins on small data by disabling auto-broadcast and lowering the AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        yield
