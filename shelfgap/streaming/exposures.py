"""Product counts per brand and exposure, updated incrementally as edits move products between groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelfgap.functions.rules import exposure
from shelfgap.operators.latest import newest
from shelfgap.operators.merge import classify_changes, filter_changed_keys
from shelfgap.plans.marts.dimensions import filter_with_product_id
from shelfgap.session import materialize
from shelfgap.sources.schemas import ARRIVAL_ORDER
from shelfgap.sources.store import Table

PRODUCT_KEY = ("product_id",)
GROUP_KEY = ("brand", "exposure")


def update_counts(counts: Table, members: Table, products: DataFrame) -> None:
    """Apply a batch of catalogue rows to `members` (each product's current group) and the per-group `counts`.

    Incrementing a count is not idempotent, so both tables record an update counter and `counts` is committed
    first. A batch replayed after a failure between the two commits sees that `counts` is ahead and skips it.
    A batch replayed after both commits has no newer rows to apply.
    """
    updates_df = materialize(_get_membership_updates(members, products))
    commit_metadata = {"updates": members.note().get("updates", 0) + 1}
    if counts.note() != commit_metadata:
        counts.upsert(
            _compute_updated_counts(counts, updates_df),
            GROUP_KEY,
            delete_flag="emptied",
            note=commit_metadata,
        )
    members.upsert(updates_df.drop("previous"), PRODUCT_KEY, note=commit_metadata)


def _get_membership_updates(members: Table, products: DataFrame) -> DataFrame:
    """Return batch rows that are new or newer than the stored row, with the stored values in `previous`.

    `members` is filtered to the batch's products first, so a small batch does not shuffle the whole table.
    """
    tagged_df = filter_with_product_id(products).withColumn(
        "exposure", exposure(col("category"))
    )
    incoming_df = newest(
        tagged_df, PRODUCT_KEY, ARRIVAL_ORDER, [*GROUP_KEY, *ARRIVAL_ORDER]
    )
    existing_df = (
        filter_changed_keys(members.read_near(products), products, PRODUCT_KEY)
        if members.exists()
        else incoming_df.limit(0)
    )
    is_newer = struct(*ARRIVAL_ORDER) > struct(
        *[f"previous.{name}" for name in ARRIVAL_ORDER]
    )
    return (
        classify_changes(existing_df, incoming_df, PRODUCT_KEY)
        .where(col("previous").isNull() | is_newer)
        .drop("outcome")
    )


def _compute_updated_counts(counts: Table, updates_df: DataFrame) -> DataFrame:
    """Return the new count for each group that gained or lost products."""
    previous_df = updates_df.where(col("previous").isNotNull()).select("previous.*")
    deltas_df = updates_df.select(*GROUP_KEY, lit(1).alias("product_count")).union(
        previous_df.select(*GROUP_KEY, lit(-1))
    )
    if counts.exists():
        deltas_df = deltas_df.unionByName(
            filter_changed_keys(counts.read_near(deltas_df), deltas_df, GROUP_KEY)
        )
    total = F.sum("product_count")
    return deltas_df.groupBy(*GROUP_KEY).agg(
        total.alias("product_count"), (total == 0).alias("emptied")
    )
