"""Maintain tables with the latest record per key. The table is the only state, so no key is stored twice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfgap.operators.latest import newest
from shelfgap.session import materialize
from shelfgap.sources.store import Table


def upsert_latest(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> None:
    """Upsert `updates_df`, which must be unique on `keys`, keeping existing rows that are newer by `order_by`.

    Reads only the buckets affected by the updates. The operation is idempotent.
    """
    if table.exists():
        updates_df = materialize(updates_df)
        existing_df = table.read_near(updates_df).join(
            updates_df, list(keys), "left_semi"
        )
        updates_df = newest(updates_df.unionByName(existing_df), keys, order_by)
    table.upsert(updates_df, keys)
