"""Read and write the JSON output consumed by chart front ends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    explode_outer,
    parse_json,
    schema_of_variant,
    try_variant_get,
    variant_get,
    when,
)

from shelfgap.sources import files

# Spark omits null fields by default, which a front end cannot distinguish from a schema change.
EXPLICIT_NULLS = {"ignoreNullFields": "false"}


def write_records(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new folder as JSON Lines, and return the data read back from it."""
    df.write.options(**EXPLICIT_NULLS).json(folder)
    return df.sparkSession.read.schema(df.schema).json(folder, mode="FAILFAST")


def publish_records(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as the latest version in `folder`, and return the data read back from it."""
    with files.new_edition(df.sparkSession, folder) as version_folder:
        return write_records(df, version_folder)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at `path` as one row, with its `file_name` and its full text as `payload`."""
    # Spark skips empty files, so an empty document would otherwise silently pass validation.
    if not files.exists(spark, path) or not files.size(spark, path):
        raise FileNotFoundError(f"There is no document at {path}.")
    return spark.read.text(path, wholetext=True).select(
        "_metadata.file_name", col("value").alias("payload")
    )


def flatten_documents(
    documents_df: DataFrame, sections: tuple[str, ...], depth: int
) -> DataFrame:
    """Flatten the top-level `sections` up to `depth` levels, into one row per scalar or null with its dotted path."""
    children = try_variant_get("node", "$", "map<string,variant>")
    nodes_df = documents_df.select(parse_json("payload").alias("node"))
    nodes_df = nodes_df.select(explode(children).alias("path", "node")).where(
        col("path").isin(*sections)
    )
    for _ in range(depth - 1):
        nodes_df = nodes_df.select(
            "path", "node", explode_outer(children).alias("key", "child")
        ).select(
            concat_ws(".", "path", "key").alias("path"),
            when(col("key").isNull(), col("node"))
            .otherwise(col("child"))
            .alias("node"),
        )
    is_string = schema_of_variant("node") == "STRING"
    return nodes_df.select(
        "path",
        when(is_string, variant_get("node", "$", "string")).alias("text_value"),
        when(~is_string, try_variant_get("node", "$", "double")).alias("number_value"),
    )
