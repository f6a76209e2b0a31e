"""Read tables as streams and run streaming queries with restartable sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from haulcast.errors import InputError
from haulcast.operators.checksums import checksum
from haulcast.session import (
    reliable_checkpoint,
    session_settings,
    create_small_dataframe,
    get_parallelism,
)
from haulcast.sources import files
from haulcast.sources.csv_records import CsvScan
from haulcast.sources.dataset import (
    GENERATED_ROW_NO_BASE,
    Dataset,
    read_declared_columns,
    is_csv_source,
    fill_missing_row_numbers,
)
from haulcast.sources.schemas import TABLES

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_FILES_PER_CORE = 4
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_ROWS_PER_BATCH_BITS = 38


def first_row_no(batch_id: int) -> int:
    """Return a batch's first generated row number, which exceeds all source row numbers and grows with ``batch_id``."""
    return GENERATED_ROW_NO_BASE + (batch_id << _ROWS_PER_BATCH_BITS)


@dataclass(frozen=True)
class StreamRun:
    """The table and checkpoint location of a streaming job, and its trigger settings.

    By default the job processes the available files in about ``n_batches`` batches and stops.
    With ``watch_seconds`` it keeps running and polls for new files at that interval.
    """

    spark: SparkSession
    folder: str
    n_batches: int = 3
    watch_seconds: float | None = None
    # Upstream queries that prepare this stream's input, keyed by folder. They start and stop with it.
    _feeders: dict[str, DataStreamWriter] = field(default_factory=dict, init=False)

    def source(
        self, dataset: Dataset, name: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table as a stream with its declared schema.

        A folder is watched for new files, read as Parquet unless the folder name or a file name indicates CSV. Each
        CSV file has its own header. A single-file source is split once up front, so it can be replayed in batches.
        """
        path = self._input_folder(dataset, name, columns)
        if is_csv_source(self.spark, path):
            stream_df = self._converted(path, name)
        else:
            stream_df = self._reader(path).schema(TABLES[name].schema).parquet(path)
        return stream_df.select(*(columns or TABLES[name].column_types))

    def new_files(self, folder: str) -> DataFrame:
        """Stream the ``path`` of each new file in a folder, with a bounded number of files per batch."""
        return (
            self._reader(folder)
            .format("binaryFile")
            .schema(_FILE_SCHEMA)
            .load(folder)
            .select("path")
        )

    def decided_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a JSON value that the stream's state depends on, computing and persisting it on the first run."""
        path = f"{self.folder}/{name}.json"
        if not files.exists(self.spark, path):
            files.write_json(self.spark, path, compute_value(), replace=False)
        return files.read_json(self.spark, path)

    def require_unchanged(self, name: str, value: str) -> None:
        """Raise if the stream was started with a different ``value``, since resuming would mix incompatible results."""
        initial_value = self.decided_once(name, lambda: value)
        if initial_value != value:
            raise InputError(
                f"The stream in {self.folder} was started with {initial_value}, not {value}."
            )

    def append_to(
        self, stream_df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append the stream to the Parquet table ``name`` with exactly-once semantics, and return that table."""
        path = f"{self.folder}/{name}"
        self._run(
            stream_df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        if not files.list_visible_children(self.spark, path):
            return create_small_dataframe(self.spark, [], stream_df.schema)
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each batch's new or updated rows and its id, which is stable across replays.

        If the stream has never had a batch, ``process_batch`` is called with an empty one so its tables get created.
        """
        empty_df = create_small_dataframe(self.spark, [], stream_df.schema)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating a batch updates the stream's state and must happen exactly once. The union then moves it
            # to the job's session, which unlike the stream's uses adaptive query execution to handle skew.
            process_batch(empty_df.unionByName(reliable_checkpoint(batch_df)), batch_id)

        self._run(stream_df.writeStream.outputMode("update").foreachBatch(on_batch))
        if not files.list_visible_children(
            self.spark, f"{self.folder}/checkpoint/commits"
        ):
            process_batch(empty_df, -1)

    def _input_folder(
        self, dataset: Dataset, name: str, columns: Sequence[str] | None
    ) -> str:
        path = dataset.path(name)
        if files.is_folder(self.spark, path):
            return path
        df = dataset.for_rereading(name, columns or TABLES[name].column_types)
        self.require_unchanged(name, f"{name} of {checksum(df)}")
        replay_dir = f"{self.folder}/replay/{name}"
        if not files.exists(self.spark, replay_dir):
            with files.publishing(
                self.spark, replay_dir, replace=False
            ) as staging_path:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / self.n_batches)
                ).parquet(staging_path)
        return replay_dir

    def _converted(self, input_dir: str, name: str) -> DataFrame:
        """Stream the rows of the CSV files that arrive in ``input_dir``.

        Spark's CSV stream source requires uniform headers and line endings, and reads each file in one task. Instead,
        an upstream query parses each batch of files with the batch reader and writes it once as Parquet for this stream.
        """
        folder = f"{self.folder}/converted/{name}"

        def convert_to_parquet(new_files: DataFrame, batch_id: int) -> None:
            paths = [path for (path,) in new_files.collect()]
            output_path = f"{folder}/rows/{batch_id}"
            if paths and not files.exists(self.spark, output_path):
                df = read_declared_columns(CsvScan(self.spark, paths), name)
                df = (
                    fill_missing_row_numbers(df, first_row_no(batch_id))
                    if "row_no" in df.columns
                    else df.drop("record_no")
                )
                with files.publishing(
                    self.spark, output_path, replace=False
                ) as staging_path:
                    df.write.parquet(staging_path)

        files.make_folder(self.spark, f"{folder}/rows")
        self._feeders[folder] = self.new_files(input_dir).writeStream.foreachBatch(
            convert_to_parquet
        )
        reader = self._reader(input_dir).options(
            recursiveFileLookup=True, maxFilesPerTrigger=self._most_files()
        )
        return reader.schema(TABLES[name].schema).parquet(f"{folder}/rows")

    def _most_files(self) -> int:
        return _MAX_FILES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _reader(self, folder: str) -> DataStreamReader:
        files_per_batch = math.ceil(
            len(files.list_visible_children(self.spark, folder)) / self.n_batches
        )
        max_files = self._most_files()
        # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
        return self.spark.readStream.options(
            maxFilesPerTrigger=(
                max_files
                if self.watch_seconds
                else min(max(files_per_batch, 1), max_files)
            ),
            maxFileAge="36500d",
        )

    def _run(self, writer: DataStreamWriter) -> None:
        """Run the upstream queries, then the main query. In watch mode, run all concurrently until one terminates."""
        queries = []
        try:
            for folder, query_writer in {**self._feeders, self.folder: writer}.items():
                queries.append(self._start(query_writer, folder))
                if not self.watch_seconds:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(1) for query in queries):
                continue
        finally:
            for query in queries:
                query.stop()

    def _start(self, writer: DataStreamWriter, folder: str) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(get_parallelism(self.spark))
        trigger = (
            {"processingTime": f"{self.watch_seconds} seconds"}
            if self.watch_seconds
            else {"availableNow": True}
        )
        with session_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", f"{folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
