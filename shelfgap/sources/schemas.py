"""Explicit schemas for all input tables. Schema inference would turn a series code like `001` into a number.

Timestamps are timezone-naive and represent UTC. `row_id` and `response_id` are assigned on arrival; delivery is
at-least-once, so rows with the same ID are duplicates.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
NUMBER = DoubleType()
INSTANT = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Deduplication order: among rows with the same key, the one that sorts last by these columns is the latest.
ARRIVAL_ORDER = ("fetched_at", "row_id")
PRODUCT_ATTRIBUTES = (
    "product_name",
    "brand",
    "category",
    "nutriscore",
    "origin_country",
)

RAW_TABLES = {
    "commodity_prices": _build_schema(
        row_id=ID, commodity=TEXT, obs_date=DAY, price_usd=NUMBER, fetched_at=INSTANT
    ),
    "cpi_indices": _build_schema(
        row_id=ID,
        category=TEXT,
        idbank=TEXT,
        obs_date=DAY,
        cpi_index=NUMBER,
        fetched_at=INSTANT,
    ),
    "fx_rates": _build_schema(obs_date=DAY, fx_eur_usd=NUMBER),
    "food_products": _build_schema(
        row_id=ID,
        product_id=TEXT,
        **dict.fromkeys(PRODUCT_ATTRIBUTES, TEXT),
        fetched_at=INSTANT
    ),
}

RESPONSE_SCHEMA = _build_schema(
    response_id=ID, fetched_at=INSTANT, http_status=IntegerType(), payload=TEXT
)

FEEDS = {
    "fx_responses": RESPONSE_SCHEMA,
    "cpi_responses": RESPONSE_SCHEMA,
    "product_responses": RESPONSE_SCHEMA,
    "price_bars": _build_schema(
        row_id=ID,
        ticker=TEXT,
        bar_time=TEXT,
        open_price=NUMBER,
        high_price=NUMBER,
        low_price=NUMBER,
        close_price=NUMBER,
        traded_volume=LongType(),
        fetched_at=INSTANT,
    ),
}

CODE_LISTS = {
    "commodity_tickers": _build_schema(
        commodity=TEXT,
        ticker=TEXT,
        in_cents=BooleanType(),
        band_low=NUMBER,
        band_high=NUMBER,
    ),
    "cpi_series": _build_schema(idbank=TEXT, category=TEXT),
    "category_bridge": _build_schema(inflation_category=TEXT, commodity=TEXT),
}

INPUTS = {**RAW_TABLES, **FEEDS, **CODE_LISTS}
