"""Parse catalogue pages stored in a column as JSON objects with a `products` array."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    exists,
    from_json,
    json_object_keys,
    posexplode_outer,
    when,
)

from shelfgap.functions import json_text
from shelfgap.functions.evaluation import evaluate_once

_PRODUCT_SCHEMA = """
    _id string, product_name string, brands string, categories string, nutriscore_grade string,
    origins string, countries array<string>, popularity_key string
"""


def product_entries(bodies: DataFrame) -> DataFrame:
    """Explode `payload` into one row per product object, with the input columns, `entry_index` and product fields.

    Products are parsed individually, so a type mismatch nulls only that field rather than the whole page. `has_origins`
    distinguishes a missing `origins` key from a null value. Numbers keep their original text. A page with no products
    yields one row with `body_state` set to `malformed` or `no_data`; only these rows retain `payload`.
    """
    passthrough_cols = [*bodies.columns, "body_state"]
    products = col("_page.products")
    has_products = exists(products, json_text.is_object).eqNullSafe(True)
    state = when(col("_page").isNull(), "malformed").when(~has_products, "no_data")
    has_origins = col("_fields.origins").isNotNull() | array_contains(
        json_object_keys("_text"), "origins"
    )
    page = json_text.parse_json_object(
        json_text.quote_json_numbers(col("payload")), "products: array<string>"
    )
    return (
        bodies.withColumn("_page", evaluate_once(page))
        .withColumns(
            {"body_state": state, "payload": when(state.isNotNull(), col("payload"))}
        )
        .select(
            *passthrough_cols,
            posexplode_outer(when(has_products, products)).alias("entry_index", "_text")
        )
        .where(col("entry_index").isNull() | json_text.is_object(col("_text")))
        .withColumn("_fields", evaluate_once(from_json("_text", _PRODUCT_SCHEMA)))
        .select(
            *passthrough_cols,
            col("entry_index").cast("long"),
            "_fields.*",
            has_origins.alias("has_origins")
        )
    )
