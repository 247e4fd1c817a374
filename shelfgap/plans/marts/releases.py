"""Mart releases for external consumers: sorted, plain Parquet at `FOLDER/TABLE`, overwritten by each release."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfgap.functions.dates import format_year_month
from shelfgap.operators.merge import union_with_source
from shelfgap.plans.marts import dimensions, facts, star
from shelfgap.plans.marts.facts import fetched_before
from shelfgap.session import materialize, shuffled_once
from shelfgap.sources import files
from shelfgap.sources.store import Table

MANIFEST_KEY = ("table_name", "month")
UNDATED_MONTH = "(all)"


def release(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    folder: str,
    gathered: Collection[str] = (),
) -> DataFrame:
    """Overwrite every table and return a manifest of each month's `row_count` and first and last row positions.

    The manifest is computed by reading the tables back as a consumer would, and is written last, as `release_manifest`.
    `gathered` lists the inputs that are already range-partitioned by series.
    """
    written_tables = star.write_all(spark, inputs, folder, sort=True, gathered=gathered)
    positions_df = union_with_source(
        "table_name",
        {
            name: _get_row_positions(spark.read.parquet(files.join(folder, name)))
            for name in written_tables
        },
    )
    # This window processes only one row per file and month.
    file_window = Window.partitionBy("table_name").orderBy("file")
    row_offset = F.sum("rows").over(file_window) - F.sum("rows").over(
        file_window.rangeBetween(0, 0)
    )
    manifest = (
        positions_df.groupBy(*MANIFEST_KEY, "file")
        .agg(
            count("*").alias("rows"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
        .withColumn("before", row_offset)
        .groupBy(*MANIFEST_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(col("before") + col("first")).alias("first_position"),
            F.max(col("before") + col("last")).alias("last_position"),
        )
    )
    return Table(spark, folder, "release_manifest").replace(manifest)


@contextmanager
def shared_by_releases(
    inputs: Mapping[str, DataFrame], cutoff: date
) -> Iterator[dict[str, DataFrame]]:
    """Yield the inputs with prices and indices shuffled once, for reuse by the pre-`cutoff` and full releases.

    Frequently polled series are deduplicated to the latest fetch on each side of the cutoff, since neither release
    can use any other. Observation dates are also materialized once.
    """
    shared_inputs = dict(inputs)
    with ExitStack() as stack:
        for fact_name, series_key in star.SERIES_KEYS.items():
            (raw_name,) = star.TABLES[fact_name].inputs
            partitioned_df = facts.gathered(
                inputs[raw_name],
                series_key,
                in_order=True,
                period=fetched_before(cutoff),
            )
            shared_inputs[raw_name] = stack.enter_context(
                shuffled_once(partitioned_df, on_disk=True)
            )
            shared_inputs[star.OBSERVATION_DATE_TABLES[raw_name]] = materialize(
                dimensions.get_observation_dates(shared_inputs[raw_name])
            )
        yield shared_inputs


def filter_inputs_as_of(
    inputs: Mapping[str, DataFrame], cutoff: date
) -> dict[str, DataFrame]:
    """Filter the mart inputs to rows fetched before `cutoff`. Exchange rates are filtered by observation date."""
    filtered_inputs = {
        name: df.where(fetched_before(cutoff))
        for name, df in inputs.items()
        if "fetched_at" in df.columns
    }
    return {
        **inputs,
        **filtered_inputs,
        "fx_rates": inputs["fx_rates"].where(col("obs_date") < cutoff),
    }


def compare_releases(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Add each month's `previous_count` to the current manifest. A month missing from a release counts as 0 rows."""
    joined_df = previous.select(
        *MANIFEST_KEY, col("row_count").alias("previous_count")
    ).join(current, list(MANIFEST_KEY), "full")
    return joined_df.fillna(0, ["previous_count", "row_count"])


def _get_row_positions(df: DataFrame) -> DataFrame:
    month = (
        format_year_month(col("date")) if "date" in df.columns else lit(UNDATED_MONTH)
    )
    return df.select(month, "_metadata.file_path", col("_metadata.row_index") + 1).toDF(
        "month", "file", "place"
    )
