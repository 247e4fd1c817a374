"""Read input tables as file streams and run streaming queries over all available data."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfgap.operators.merge import union_all
from shelfgap.session import is_local, resolve_output_folder, scratch_scope
from shelfgap.sources import feeds, files
from shelfgap.sources.store import MissingTableError, Table
from shelfgap.sources.tables import get_parquet_paths, read_table

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
DEFAULT_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 10_000
# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# State holds one row per key and is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


class StreamJob:
    """A named streaming job that reads tables from `data_dir` and writes tables to `out_dir/name`.

    The checkpoint is stored with the output tables, so a run with the same `out_dir` resumes where the last stopped.
    """

    def __init__(
        self, spark: SparkSession, name: str, data_dir: str, out_dir: str | None
    ):
        self.spark, self.data_dir = spark, data_dir
        self.folder = files.join(resolve_output_folder(spark, out_dir), name)

    def table(self, name: str, bucket_by: str | None = None) -> Table:
        """Return an output or state table maintained by this job."""
        return Table(self.spark, self.folder, name, bucket_by)

    def static(self, name: str) -> DataFrame:
        """Read a static input that does not change while the stream runs."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str, *metadata_cols: str) -> DataFrame:
        """Stream all Parquet files and raw response bodies of an input, using its declared schema.

        A table published by another job is reprocessed whenever it is replaced. `metadata_cols` lists the Parquet
        `_metadata` fields to add as columns.
        """
        # Missing files of a replaced table version can be ignored, because the new version supersedes them.
        streams = []
        ignore_missing_files = Table(self.spark, self.data_dir, name).exists()
        for path in get_parquet_paths(self.spark, self.data_dir, name):
            path = (
                self._as_deliveries(name, path)
                if files.is_file(self.spark, path)
                else path
            )
            input_files = feeds.read_parquet_input(
                self.spark.read, path, name
            ).inputFiles()
            reader = self._reader(len(input_files)).option(
                "ignoreMissingFiles", ignore_missing_files
            )
            df = feeds.read_parquet_input(reader, path, name, input_files)
            streams.append(
                df.select("*", *[f"_metadata.{column}" for column in metadata_cols])
            )
        if not streams:
            raise MissingTableError(
                f"{self.data_dir} has no files of {name} to stream."
            )
        if name in feeds.FILE_PATTERNS and files.exists(
            self.spark, files.join(self.data_dir, name)
        ):
            input_files = feeds.read_bodies(
                self.spark.read, self.data_dir, name
            ).inputFiles()
            streams.append(
                feeds.read_bodies(self._reader(len(input_files)), self.data_dir, name)
            )
        return union_all(streams)

    def run(
        self,
        rows: DataFrame,
        mode: str,
        process_batch: Callable[[DataFrame], object],
        output_table: Table,
    ) -> DataFrame:
        """Call `process_batch` on each available micro-batch of `rows`, then stop and read `output_table`.

        Spark replays an unfinished batch after a restart, so `process_batch` must be idempotent.
        A batch from a stateful stream should be read only once.
        """

        def run_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df)

        writer = rows.writeStream.outputMode(mode).foreachBatch(run_batch)
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", files.join(self.folder, "_checkpoint")
        )
        with _apply_state_settings(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not output_table.exists():
            process_batch(self.spark.createDataFrame([], rows.schema))
        return output_table.read()

    def _reader(self, file_count: int) -> DataStreamReader:
        files_per_batch = min(
            math.ceil(file_count / DEFAULT_BATCH_COUNT), MAX_FILES_PER_BATCH
        )
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch or MAX_FILES_PER_BATCH,
            maxFileAge=MAX_FILE_AGE,
        )

    def _as_deliveries(self, name: str, path: str) -> str:
        """Stage a single-file table as a directory of part files, since file streams only monitor directories.

        If the source file has changed it is staged again. Reprocessing the rows it already contained is safe.
        """
        staging_table = self.table(f"delivered_{name}")
        source_metadata = {"source": files.fingerprint(self.spark, [path])}
        if staging_table.note() != source_metadata:
            df = feeds.read_parquet_input(self.spark.read, path, name)
            staging_table.replace(
                df,
                source_metadata,
                maxRecordsPerFile=math.ceil(df.count() / DEFAULT_BATCH_COUNT),
            )
        return files.join(staging_table.home, "v*")


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state settings that the session has not set. A streaming query copies them at startup.

    State partitions cannot be coalesced at runtime, so local mode defaults to one partition per core.
    """
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
