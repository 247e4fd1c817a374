"""Extract the product catalogue from paginated JSON responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    desc_nulls_last,
    row_number,
    shiftleft,
    upper,
    when,
)

from shelfgap.functions.text import first_item
from shelfgap.sources.feeds import is_successful_response
from shelfgap.sources.json_payloads import product_entries
from shelfgap.sources.schemas import PRODUCT_ATTRIBUTES

ENTRY_KEY = ("response_id", "entry_index")
REQUIRED_FIELDS = ("product_name", "brand")
UNKNOWN_ORIGIN = "Unknown"
# Number of low bits of `row_id` reserved for the entry index. The high bits hold the response id.
ENTRY_INDEX_BITS = 20


def extract_country_entries(responses: DataFrame, country: str) -> DataFrame:
    """Return cleaned entries for products sold in `country`. Redelivered pages are not deduplicated."""
    entries = product_entries(
        responses.where(is_successful_response()).drop("http_status")
    )
    return entries.where(array_contains("countries", country)).select(
        *ENTRY_KEY,
        col("_id").alias("product_id"),
        "product_name",
        first_item(col("brands")).alias("brand"),
        first_item(col("categories")).alias("category"),
        upper("nutriscore_grade").alias("nutriscore"),
        when(col("has_origins"), col("origins"))
        .otherwise(UNKNOWN_ORIGIN)
        .alias("origin_country"),
        col("popularity_key").try_cast("long").alias("popularity_key"),
        "fetched_at",
    )


def filter_complete_entries(entries: DataFrame) -> DataFrame:
    """Drop entries with a null name or brand. Empty strings are kept."""
    return entries.dropna(subset=REQUIRED_FIELDS)


def extract_catalogue(responses: DataFrame, country: str) -> DataFrame:
    """Return distinct complete entries, deduplicating after parsing to avoid shuffling payloads."""
    return (
        filter_complete_entries(extract_country_entries(responses, country))
        .drop("popularity_key")
        .distinct()
    )


def with_row_ids(entries: DataFrame) -> DataFrame:
    """Add a `row_id` that orders entries by response id, then entry index."""
    return entries.withColumn(
        "row_id",
        shiftleft("response_id", ENTRY_INDEX_BITS).bitwiseOR(col("entry_index")),
    )


def get_most_popular_products(
    responses: DataFrame, country: str, count: int
) -> DataFrame:
    """Rank the top `count` entries by popularity, then drop incomplete ones. Ranks may have gaps."""
    order_by = [
        desc_nulls_last("popularity_key"),
        asc_nulls_last("product_id"),
        *ENTRY_KEY,
    ]
    top_entries = (
        extract_country_entries(responses, country)
        .distinct()
        .orderBy(*order_by)
        .limit(count)
    )
    rank = (
        row_number()
        .over(Window.orderBy(*order_by))
        .cast("long")
        .alias("popularity_rank")
    )
    return filter_complete_entries(
        top_entries.select(rank, "popularity_key", "product_id", *PRODUCT_ATTRIBUTES)
    )
