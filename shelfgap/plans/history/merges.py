"""Merge an extract into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from shelfgap.operators.merge import classify_changes
from shelfgap.sources.store import Table

PRICE_KEY = ("commodity", "date")
INDEX_KEY = ("idbank", "date")


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    replacing: DataFrame | None = None,
) -> DataFrame:
    """Merge `source_df` into `table`, writing only changed rows, and return the merge log.

    The log is the output of `classify_changes`. `replacing` limits the merge to a subset of the table;
    rows in that subset that are missing from the source are deleted.

    The log is written first, to `TABLE_log/VERSION`, and the table is then updated in a single commit.
    The merge is idempotent, so an interrupted one can be completed by rerunning it.
    """
    target_df = table.read() if replacing is None else replacing
    log_table = Table(table.spark, f"{table.path}_log", f"{table.next_number():08d}")
    merge_log = log_table.replace(
        classify_changes(target_df, source_df, keys, deletes=replacing is not None)
    )
    changes = merge_log.where(col("outcome") != "unchanged").withColumn(
        "gone", col("outcome") == "deleted"
    )
    if not changes.isEmpty():
        table.upsert(changes, keys, delete_flag="gone")
    return merge_log


def with_outcomes(
    merged_df: DataFrame, merge_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `previous` and `outcome` to every merged row. Rows missing from the source are labelled `kept`."""
    values = struct(*[name for name in merged_df.columns if name not in keys])
    is_unmatched = col("outcome").isNull()
    audit_columns = {
        "previous": when(is_unmatched, values).otherwise(col("previous")),
        "outcome": when(is_unmatched, "kept").otherwise(col("outcome")),
    }
    return merged_df.join(
        merge_log.select(*keys, "previous", "outcome"), list(keys), "left"
    ).withColumns(audit_columns)


def replace_date_ranges(table: Table, source_df: DataFrame) -> DataFrame:
    """Overwrite each commodity's prices between its first and last date in `source_df`, inclusive.

    Returns one row per commodity in the resulting table, with deleted and added row counts and summary statistics.
    """
    date_ranges = source_df.groupBy("commodity").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    rows_in_range = (
        table.read()
        .join(date_ranges, "commodity")
        .where(col("date").between(col("first"), col("last")))
    )
    merge_counts = (
        merge_into(table, source_df, PRICE_KEY, replacing=rows_in_range)
        .groupBy("commodity")
        .agg(
            count_if(col("outcome") != "inserted").alias("deleted_count"),
            count_if(col("outcome") != "deleted").alias("added_count"),
        )
    )
    summary = (
        table.read()
        .groupBy("commodity")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            max_by("price_usd", "date").alias("last_price_usd"),
        )
    )
    count_columns = [
        coalesce(name, lit(0)).alias(name) for name in ("deleted_count", "added_count")
    ]
    return summary.join(merge_counts, "commodity", "left").select(
        "commodity",
        col("added_count").isNotNull().alias("refreshed"),
        *count_columns,
        *summary.columns[1:],
    )
