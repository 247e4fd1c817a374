"""Spark session setup, with helpers for shared storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfgap.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("shelfgap").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. Only local mode can fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfgap-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a new folder on shared storage that is deleted on application exit."""
    return out_dir or files.make_temp_folder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table on shared storage, so the result survives executor loss.

    Unlike a checkpoint, the table gives the planner accurate size statistics and supports column pruning.
    """
    path = files.join(
        resolve_output_folder(rows.sparkSession, _scratch_dir.get()),
        f"rows-{uuid.uuid4().hex}",
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffled_once(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist `rows` within the block, so all jobs reuse its last shuffle and preserve its partitioning.

    Partitions that do not fit in memory are reread from the shuffle output; `on_disk` caches to disk only. Partitions
    on a lost executor are recomputed, so the source data must remain available while `rows` is in use.
    """
    try:
        yield rows.persist(
            StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_ONLY
        )
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data this thread materializes within the block on block exit instead of application exit."""
    with files.scratch_folder(spark, get_shared_folder(spark)) as folder:
        token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job(item)` concurrently for all items, so one job's straggler tasks do not leave the cluster idle.

    A failure is raised only after the other jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
