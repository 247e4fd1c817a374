"""Build the product history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfgap.operators.latest import newest
from shelfgap.operators.ordered import with_previous, with_row_number
from shelfgap.plans.marts.dimensions import (
    EXPOSURE_COLUMN,
    filter_with_product_id,
    with_exposure,
)
from shelfgap.sources.schemas import PRODUCT_ATTRIBUTES


def build_product_versions(products: DataFrame) -> DataFrame:
    """Return one version for each period in which a product's attributes were unchanged, numbered from 1.

    Placeholder barcodes can heavily skew `product_id`, so no step requires all of a product's rows in one task.
    """
    keys = ["product_id"]
    order_by = ["fetched_at"]
    attributes = struct(*PRODUCT_ATTRIBUTES)
    snapshots = newest(
        filter_with_product_id(products),
        [*keys, *order_by],
        ["row_id"],
        PRODUCT_ATTRIBUTES,
    )
    changes = (
        with_previous(snapshots, keys, order_by, {"before": attributes})
        .where(~attributes.eqNullSafe(col("before")))
        .drop("before")
    )
    versions = with_row_number(
        changes, keys, order_by, "version_no", following={"valid_to": col("fetched_at")}
    )
    valid_from = col("fetched_at").alias("valid_from")
    return with_exposure(versions).select(
        "product_id",
        *PRODUCT_ATTRIBUTES,
        EXPOSURE_COLUMN,
        "version_no",
        valid_from,
        "valid_to"
    )
