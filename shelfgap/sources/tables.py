"""Locate and read tables by name.

Within a directory, `name` resolves either to a table written there by a job, or to all Parquet files found
recursively at `name` and `name.parquet`.
"""

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    try_element_at,
    try_url_decode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfgap import defaults
from shelfgap.sources import files, schemas
from shelfgap.sources.store import MissingTableError, Table

log = logging.getLogger(__name__)

# Spark config key for the code list directory, and the value that selects the built-in code lists.
CODE_LISTS_SETTING = "spark.shelfgap.codeLists"
BUILT_IN = "builtin"
# Hive's placeholder for null in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_parquet_paths(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """Return the existing paths that may contain the table's plain Parquet files."""
    paths = (files.join(base_dir, f"{name}.parquet"), files.join(base_dir, name))
    return [path for path in paths if files.exists(spark, path)]


def percent_decode(uri_component: Column) -> Column:
    """Decode a percent-encoded URI component, preserving plus signs."""
    return try_url_decode(replace(uri_component, lit("+"), lit("%2B")))


def read_parquet(
    reader: DataFrameReader | DataStreamReader,
    schema: StructType,
    paths: list[str],
    input_files: list[str] | None = None,
) -> DataFrame:
    """Read `paths` recursively, filling missing columns from partition directories such as `ticker=KC`.

    A streaming DataFrame cannot list its files, so streaming callers must pass those known so far as `input_files`.
    """
    df = reader.schema(schema).parquet(*paths, recursiveFileLookup=True)
    partition_cols = set(
        re.findall(
            r"/(\w+)=[^/\n]*(?=/)",
            "\n".join(df.inputFiles() if input_files is None else input_files),
        )
    )

    def get_partition_value(name: str) -> Column:
        matches = regexp_extract_all(
            "_metadata.file_path", lit(f"/{name}=([^/]*)(?=/)")
        )
        encoded = try_element_at(matches, lit(-1))
        return nullif(
            percent_decode(percent_decode(encoded)), lit(NULL_PARTITION)
        ).try_cast(schema[name].dataType)

    return df.withColumns(
        {
            name: coalesce(name, get_partition_value(name))
            for name in schema.names
            if name in partition_cols
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, filling any missing from `df` with nulls."""
    filled_df = df.withColumns(
        {name: lit(None) for name in schema.names if name not in df.columns}
    )
    return filled_df.select(*[col(field.name).cast(field.dataType) for field in schema])


def find_table(
    spark: SparkSession, base_dir: str, name: str, as_stored: bool = False
) -> DataFrame | None:
    """Read a table with its declared schema, or its stored schema if `as_stored`. Return None if it does not exist.

    If `CODE_LISTS_SETTING` is set on the session, it overrides `base_dir` for code lists.
    """
    schema = None if as_stored else schemas.INPUTS.get(name)
    if name in schemas.CODE_LISTS and (
        code_list_source := spark.conf.get(CODE_LISTS_SETTING, None)
    ):
        if code_list_source == BUILT_IN:
            return spark.createDataFrame(
                list(defaults.CODE_LISTS[name]), schemas.CODE_LISTS[name]
            )
        base_dir = code_list_source
    table = Table(spark, base_dir, name)
    if table.exists():
        return conform_to_schema(table.read(), schema) if schema else table.read()
    if not (paths := get_parquet_paths(spark, base_dir, name)):
        return None
    try:
        return (
            read_parquet(spark.read, schema, paths)
            if schema
            else spark.read.parquet(*paths)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        log.warning("%s holds no Parquet files.", paths[0])
        return None


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a required table, raising `MissingTableError` if it does not exist."""
    df = find_table(spark, base_dir, name)
    if df is not None:
        return df
    if name in schemas.CODE_LISTS:
        raise MissingTableError(
            f"The code list {name} is missing from {spark.conf.get(CODE_LISTS_SETTING, str(base_dir))}. "
            f"Name its folder, or '{BUILT_IN}', with --code-lists or {CODE_LISTS_SETTING}."
        )
    raise MissingTableError(f"The table {name} is missing from {base_dir}.")


def copy_code_list(
    spark: SparkSession, source_dir: str, target_dir: str | None, name: str
) -> None:
    """Copy a code list, if it exists, to the downstream job's input directory."""
    if target_dir and not files.is_same_path(spark, source_dir, target_dir):
        if (df := find_table(spark, source_dir, name)) is not None:
            Table(spark, target_dir, name).publish(df)
