"""Star schema table definitions and dependencies, with functions to build, load and write the tables."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfgap.plans.marts import dimensions, facts, pressure
from shelfgap.session import run_concurrently
from shelfgap.sources.schemas import PRODUCT_ATTRIBUTES
from shelfgap.sources.store import MissingTableError, Table
from shelfgap.sources.tables import find_table, read_table

log = logging.getLogger(__name__)


class TableDefinition(NamedTuple):
    """A table's build function, inputs, required columns, column used to measure completeness, and sort order."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    columns: tuple[str, ...]
    telling_column: str
    order: tuple[str, ...] = ()


TABLES = {
    "dim_date": TableDefinition(
        dimensions.dim_date,
        ("commodity_prices", "cpi_indices"),
        ("date", "year", "month", "quarter", "month_name"),
        "month_name",
        ("date",),
    ),
    "dim_product": TableDefinition(
        dimensions.dim_product,
        ("food_products",),
        ("product_id", *PRODUCT_ATTRIBUTES, dimensions.EXPOSURE_COLUMN),
        "category",
    ),
    "fact_commodities": TableDefinition(
        facts.fact_commodities,
        ("commodity_prices",),
        (
            "date",
            "commodity",
            "price_usd",
            "wow_change_pct",
            "yoy_change_pct",
            "rolling_13w_avg",
        ),
        "yoy_change_pct",
        ("commodity", "date"),
    ),
    "fact_inflation": TableDefinition(
        facts.fact_inflation,
        ("cpi_indices",),
        (
            "date",
            "category",
            "cpi_index",
            "idbank",
            "yoy_inflation_pct",
            "mom_change_pct",
        ),
        "yoy_inflation_pct",
        ("category", "date"),
    ),
    "fact_fx": TableDefinition(
        facts.fact_fx,
        ("fx_rates",),
        ("date", "fx_eur_usd", "yoy_change_pct"),
        "yoy_change_pct",
        ("date",),
    ),
    "mart_category_pressure": TableDefinition(
        pressure.category_pressure,
        ("fact_commodities", "fact_inflation", "fact_fx", "category_bridge"),
        (
            "date",
            "inflation_category",
            "cpi_index",
            "yoy_inflation_pct",
            "commodity",
            "commodity_price_usd",
            "commodity_yoy_pct",
            "fx_eur_usd",
            "fx_yoy_pct",
            "cost_squeeze_score",
        ),
        "commodity_yoy_pct",
        ("date", *pressure.PAIR_KEY),
    ),
    "mart_momentum": TableDefinition(
        pressure.momentum,
        ("fact_commodities",),
        (
            "date",
            "commodity",
            "price_usd",
            "wow_change_pct",
            "rolling_13w_avg",
            *pressure.MOMENTUM_LAGS,
        ),
        "change_12w_pct",
        ("commodity", "date"),
    ),
}

# A mart folder also stores the catalogue's brand order, which the risk tables need and `dim_product` lacks.
STORED_TABLES = TABLES | {
    "brand_exposures": TableDefinition(
        dimensions.brand_exposures,
        ("food_products",),
        ("brand", "commodity", "product_count", "first_row_id"),
        "brand",
    ),
}

MARTS = ("mart_category_pressure", "mart_momentum")

# Tables within a layer are independent of each other and are written concurrently.
BUILD_LAYERS = (
    (
        "fact_commodities",
        "fact_inflation",
        "fact_fx",
        "dim_date",
        "dim_product",
        "brand_exposures",
    ),
    MARTS,
)

# Series key column of each fact table that holds multiple series.
SERIES_KEYS = {"fact_commodities": "commodity", "fact_inflation": "category"}

# Optional inputs holding a raw table's `get_observation_dates` output, for steps that need only its dates.
OBSERVATION_DATE_TABLES = {
    "commodity_prices": "price_days",
    "cpi_indices": "index_days",
}

REQUIRED_RAW_TABLES = ("commodity_prices", "cpi_indices", "fx_rates")

# The catalogue comes from a service that is often down, and nothing else depends on it.
OPTIONAL_TABLES = ("food_products", "dim_product", "brand_exposures")

# Always written sorted, so each file covers a range of months and downstream readers can skip files.
ALWAYS_SORTED_TABLES = ("mart_category_pressure",)


def derive(spark: SparkSession, raw_dir: str, name: str, **options) -> DataFrame:
    """Return table `name` as a lazy plan over the raw tables. `options` are passed to its build function."""
    if name not in STORED_TABLES:
        return read_table(spark, raw_dir, name)
    return _build_table(partial(derive, spark, raw_dir), name, options)


def load(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Read table `name` from `folder`, or derive it from the available tables if it is missing.

    Analyses load their inputs this way, so they run on either a refreshed warehouse or raw tables alone.
    """
    if name not in STORED_TABLES:
        return read_table(spark, folder, name)
    stored_df = find_table(spark, folder, name)
    return (
        _build_table(partial(load, spark, folder), name, options)
        if stored_df is None
        else stored_df
    )


def _build_table(
    get_table: Callable[..., DataFrame], name: str, options: Mapping
) -> DataFrame:
    """Build table `name`. Facts derived only for the pressure mart drop series not in the bridge before windowing."""
    if name != "mart_category_pressure":
        return STORED_TABLES[name].build(
            *map(get_table, STORED_TABLES[name].inputs), **options
        )
    bridge = get_table("category_bridge")
    commodities = get_table("fact_commodities", only=bridge.select("commodity"))
    inflation = get_table("fact_inflation", only=bridge.select("inflation_category"))
    return pressure.category_pressure(
        commodities, inflation, get_table("fact_fx"), bridge
    )


def read_inputs(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Read the raw tables and the bridge table, keyed by name. Only the catalogue is optional."""
    tables = {
        name: find_table(spark, raw_dir, name)
        for name in (*REQUIRED_RAW_TABLES, "food_products")
    }
    if missing := [name for name in REQUIRED_RAW_TABLES if tables[name] is None]:
        raise MissingTableError(
            f"Cannot build the marts: {raw_dir} lacks {', '.join(missing)}."
        )
    if tables["food_products"] is None:
        log.warning("%s has no catalogue; skipping dim_product.", raw_dir)
        del tables["food_products"]
    return tables | {"category_bridge": read_table(spark, raw_dir, "category_bridge")}


def get_buildable_layers(inputs: Mapping[str, DataFrame]) -> list[list[str]]:
    """Return `BUILD_LAYERS`, excluding the tables that depend on the catalogue if it is missing."""
    return [
        [
            name
            for name in layer
            if "food_products" in inputs or name not in OPTIONAL_TABLES
        ]
        for layer in BUILD_LAYERS
    ]


def publish(df: DataFrame, mart_dir: str, name: str, sort: bool = False) -> DataFrame:
    """Overwrite table `name` with `df`, applying its sort order if `sort` is set or the table is always sorted."""
    if STORED_TABLES[name].order and (sort or name in ALWAYS_SORTED_TABLES):
        df = df.orderBy(*STORED_TABLES[name].order)
    return Table(df.sparkSession, mart_dir, name).publish(df)


def write(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    mart_dir: str,
    name: str,
    sort: bool = False,
    gathered: Collection[str] = (),
) -> DataFrame:
    """Build and overwrite one table. Marts read the already written facts to stay consistent and avoid recomputation.

    `gathered` lists the inputs that are already partitioned by series.
    """
    sources = [
        read_table(spark, mart_dir, dep) if dep in STORED_TABLES else inputs[dep]
        for dep in STORED_TABLES[name].inputs
    ]
    if name in SERIES_KEYS and STORED_TABLES[name].inputs[0] not in gathered:
        sources = [
            facts.gathered(raw_df, SERIES_KEYS[name], in_order=sort)
            for raw_df in sources
        ]
    if name == "dim_date":
        sources = [
            inputs.get(OBSERVATION_DATE_TABLES[dep], inputs[dep])
            for dep in STORED_TABLES[name].inputs
        ]
    options = {"stored": True} if name in MARTS else {}
    if name == "mart_category_pressure":
        options["price_days"] = inputs.get(OBSERVATION_DATE_TABLES["commodity_prices"])
    return publish(STORED_TABLES[name].build(*sources, **options), mart_dir, name, sort)


def write_all(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    mart_dir: str,
    sort: bool = False,
    gathered: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite every buildable table in `mart_dir` and return the star schema tables read back from storage."""
    written_tables = {}
    write_table = partial(write, spark, inputs, mart_dir, sort=sort, gathered=gathered)
    for layer in get_buildable_layers(inputs):
        written_tables.update(zip(layer, run_concurrently(spark, write_table, layer)))
    return {name: df for name, df in written_tables.items() if name in TABLES}
