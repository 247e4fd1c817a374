"""Validation of required keys in JSON documents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    flatten,
    json_object_keys,
    lit,
    map_contains_key,
    size,
    sort_array,
    transform,
    when,
)

from shelfgap import defaults
from shelfgap.functions import json_text
from shelfgap.functions.evaluation import evaluate_once


class RequiredKeys(NamedTuple):
    """Required dot-separated key `paths`, and the `item_keys` required of each object in one top-level `array`."""

    paths: tuple[str, ...]
    array: str | None = None
    item_keys: tuple[str, ...] = ()

    @classmethod
    def parse(cls, text: str) -> "RequiredKeys":
        """Parse a comma-separated list of keys, where `products[]._id` denotes a key of each array item."""
        keys = [key.partition("[].") for key in text.split(",")]
        arrays = {name for name, separator, _ in keys if separator}
        if len(arrays) > 1:
            raise ValueError(
                f"Only the items of one array can be checked, not those of {sorted(arrays)}."
            )
        paths = tuple(dict.fromkeys(name for name, _, _ in keys))
        return cls(
            paths,
            next(iter(arrays), None),
            tuple(key for _, separator, key in keys if separator),
        )


PRODUCT_PAGE_KEYS = RequiredKeys(
    ("count", "page", "products"), "products", ("_id", "product_name", "brands")
)

# Keys required in every report, regardless of its data.
REPORT_KEYS = RequiredKeys(
    (
        "metadata.last_updated",
        "metadata.sources",
        "kpis.fx_eur_usd",
        "summary.top_pressure",
        "summary.commodity_regime",
        "charts.commodities",
        "charts.fx",
        "charts.yoy_commodity",
        "charts.momentum",
    )
)

# Keys required when prices are available for all benchmarks.
FULL_REPORT_KEYS = RequiredKeys(
    (
        *REPORT_KEYS.paths,
        *[f"charts.commodities.{name}" for name in defaults.BENCHMARKS],
    )
)


def check_documents(documents: DataFrame, required: RequiredKeys) -> DataFrame:
    """Replace `payload` with `well_formed`, `missing_keys`, `item_count`, `incomplete_count` and `passed`.

    A key with a null value counts as present. Documents are validated row by row, without a shuffle.
    """
    passthrough_columns = [name for name in documents.columns if name != "payload"]
    root = col("_root")
    items = F.filter(
        json_text.parse_json_array(root[lit(required.array).cast("string")]),
        json_text.is_object,
    )
    item_keys = lit(list(required.item_keys)).cast("array<string>")
    missing_per_item = transform(
        items, lambda item: array_except(item_keys, json_object_keys(item))
    )
    missing_keys = [when(~_has_path(root, path), path) for path in required.paths]
    missing_keys += [
        when(array_contains(flatten("_lacking"), key), f"{required.array}.{key}")
        for key in required.item_keys
    ]
    return (
        documents.withColumn(
            "_root", evaluate_once(json_text.parse_json_object(col("payload")))
        )
        .withColumn("_lacking", evaluate_once(coalesce(missing_per_item, F.array())))
        .select(
            *passthrough_columns,
            root.isNotNull().alias("well_formed"),
            sort_array(array_distinct(array_compact(F.array(*missing_keys)))).alias(
                "missing_keys"
            ),
            size("_lacking").cast("long").alias("item_count"),
            size(F.filter("_lacking", lambda keys: size(keys) > 0))
            .cast("long")
            .alias("incomplete_count"),
        )
        .withColumn("passed", col("well_formed") & (size("missing_keys") == 0))
    )


def _has_path(members: Column, path: str) -> Column:
    *parents, key = path.split(".")
    for parent in parents:
        members = json_text.members(members[parent])
    return coalesce(map_contains_key(members, key), lit(False))
