"""Readers for landed feeds: the raw responses from upstream services, before any cleaning.

A feed consists of the Parquet table `NAME.parquet`, with one row per response or price bar, plus any `*.parquet` files
and raw payload files at any depth under the folder `NAME`. Each payload file is treated as a successful response, with
its modification time as the fetch time.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    split,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shelfgap.functions.dates import to_utc_timestamp_ntz
from shelfgap.operators.merge import union_all
from shelfgap.sources import files, schemas
from shelfgap.sources.csv_payloads import csv_records
from shelfgap.sources.store import MissingTableError
from shelfgap.sources.tables import (
    conform_to_schema,
    get_parquet_paths,
    read_parquet,
    percent_decode,
)

log = logging.getLogger(__name__)

FILE_PATTERNS = {
    "fx_responses": "*.csv",
    "cpi_responses": "*.xml",
    "product_responses": "*.json",
    "price_bars": "*.csv",
}
BARS_FEED = "price_bars"

# Maps output columns to the headers of the per-ticker price bar files, named TICKER.csv.
BAR_FIELDS = {
    "bar_time": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "traded_volume": "Volume",
}

MIN_SPLIT_BYTES = 4 * 2**20
MIN_TASK_BYTES = 48 * 2**10


class BarsReadResult(NamedTuple):
    """Landed price bars, plus the `file` and `ticker` (if derivable from the file name) of each corrupt file."""

    rows: DataFrame
    unreadable: DataFrame


def is_successful_response() -> Column:
    """Return a predicate for HTTP status 200. A null status, caused by a timeout, evaluates to false."""
    return col("http_status").eqNullSafe(200)


def feed_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the feed's table or folder exists, even if it is empty."""
    return bool(get_parquet_paths(spark, folder, name))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed with its declared schema. Raise `MissingTableError` if it does not exist."""
    if name == BARS_FEED:
        return read_bars(spark, folder).rows
    parquet_dfs = [
        _repartition_if_small(
            read_parquet_input(spark.read, path, name), files.size(spark, path)
        )
        for path in _get_required_paths(spark, folder, name)
    ]
    return union_all(
        [*parquet_dfs, *_read_if_folder_exists(spark, folder, name, read_bodies)]
    )


def read_bars(spark: SparkSession, folder: str) -> BarsReadResult:
    """Read the price bars feed, reporting corrupt files separately so they do not block other tickers.

    Detection costs one scan of the Parquet files. A CSV file is corrupt if it lacks a date or close field.
    """
    parquet_dfs, corrupt_files = [], []
    for path in _get_required_paths(spark, folder, BARS_FEED):
        df = read_parquet_input(spark.read, path, BARS_FEED)
        if not _is_readable(df):
            corrupt_files += _find_corrupt_files(spark, df.inputFiles())
            df = _read_bar_files(
                spark, sorted(set(df.inputFiles()) - set(corrupt_files))
            )
        parquet_dfs.append(df)
    for file in corrupt_files:
        log.warning("Skipping the unreadable file %s.", file)
    corrupt_files_df = _create_file_df(spark, corrupt_files).withColumn(
        "ticker", lit(None).cast("string")
    )
    return BarsReadResult(
        union_all(
            [
                *parquet_dfs,
                *_read_if_folder_exists(spark, folder, BARS_FEED, read_bodies),
            ]
        ),
        union_all(
            [
                corrupt_files_df,
                *_read_if_folder_exists(
                    spark, folder, BARS_FEED, _find_corrupt_payload_files
                ),
            ]
        ),
    )


def read_parquet_input(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    name: str,
    listed_files: list[str] | None = None,
) -> DataFrame:
    """Read the Parquet files of input `name` at `path`, ignoring other file types in a feed folder."""
    if name in FILE_PATTERNS and not path.endswith(".parquet"):
        reader = reader.option("pathGlobFilter", "*.parquet")
    return read_parquet(reader, schemas.INPUTS[name], [path], listed_files)


def read_bodies(
    reader: DataFrameReader | DataStreamReader, folder: str, name: str
) -> DataFrame:
    """Read a feed's raw payload files and conform them to the feed's table schema."""
    payloads_df = _read_payload_files(reader, folder, name)
    return conform_to_schema(
        _parse_bars(payloads_df) if name == BARS_FEED else payloads_df,
        schemas.FEEDS[name],
    )


def _get_required_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    if not (paths := get_parquet_paths(spark, folder, name)):
        raise MissingTableError(f"The feed {name} is missing from {folder}.")
    return paths


def _read_if_folder_exists(
    spark: SparkSession, folder: str, name: str, read_fn: Callable
) -> list[DataFrame]:
    return (
        [read_fn(spark.read, folder, name)]
        if files.exists(spark, files.join(folder, name))
        else []
    )


def _read_payload_files(
    reader: DataFrameReader | DataStreamReader, folder: str, name: str
) -> DataFrame:
    options = {
        "wholetext": True,
        "pathGlobFilter": FILE_PATTERNS[name],
        "recursiveFileLookup": True,
    }
    return reader.text(files.join(folder, name), **options).select(
        _file_id(col("_metadata.file_path"), name).alias("response_id"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        lit(200).alias("http_status"),
        col("value").alias("payload"),
        col("_metadata.file_path").alias("file"),
    )


def _file_id(uri: Column, name: str) -> Column:
    """Hash the path relative to the feed folder, so same-named files in different subfolders get distinct IDs."""
    return xxhash64(percent_decode(substring_index(uri, f"/{name}/", -1)))


def _repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a table too small for Spark to split, as highly compressed payloads are slow to parse on one core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < MIN_SPLIT_BYTES
        else df
    )


def _extract_ticker() -> Column:
    return percent_decode(regexp_extract("file", r"([^/]*)\.csv\z", 1)).alias("ticker")


def _parse_bars(payloads_df: DataFrame) -> DataFrame:
    schema = schemas.FEEDS[BARS_FEED]
    records_df = csv_records(payloads_df, BAR_FIELDS).where(col("body_state").isNull())
    return records_df.select(
        xxhash64("response_id", "line_index").alias("row_id"),
        _extract_ticker(),
        *[col(name).try_cast(schema[name].dataType).alias(name) for name in BAR_FIELDS],
        "fetched_at",
    )


def _find_corrupt_payload_files(
    reader: DataFrameReader, folder: str, name: str
) -> DataFrame:
    """Find corrupt files by anti-joining the file listing to the valid files, since empty files yield no rows."""
    df = _read_payload_files(reader, folder, name)
    has_required_fields = col("bar_time").isNotNull() & col("close_price").isNotNull()
    is_valid = coalesce(
        col("payload").contains(BAR_FIELDS["close_price"]), has_required_fields
    )
    validity_df = (
        csv_records(df, BAR_FIELDS)
        .groupBy("response_id")
        .agg(bool_and(is_valid).alias("is_whole"))
    )
    files_df = _create_file_df(df.sparkSession, df.inputFiles())
    join_condition = _file_id(files_df["file"], name) == validity_df["response_id"]
    return files_df.join(
        validity_df.where("is_whole"), join_condition, "left_anti"
    ).select("file", _extract_ticker())


def _create_file_df(spark: SparkSession, uris: list[str]) -> DataFrame:
    uri_array = array_remove(split(lit("\n".join(uris)), "\n"), "")
    return spark.range(1, numPartitions=1).select(explode(uri_array).alias("file"))


def _read_bar_files(spark: SparkSession, uris: list[str]) -> DataFrame:
    return read_parquet(
        spark.read,
        schemas.FEEDS[BARS_FEED],
        [files.to_escaped_path(uri) for uri in uris],
    )


def _find_corrupt_files(spark: SparkSession, uris: list[str]) -> list[str]:
    """The files that cannot be read, found by halving a list that holds at least one."""
    if len(uris) == 1:
        return uris
    halves = uris[: len(uris) // 2], uris[len(uris) // 2 :]
    return [
        uri
        for half in halves
        if not _is_readable(_read_bar_files(spark, half))
        for uri in _find_corrupt_files(spark, half)
    ]


def _is_readable(df: DataFrame) -> bool:
    try:
        df.write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return False
    return True
