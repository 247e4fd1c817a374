"""Helpers for building small input tables in tests."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgap.plans.marts.star import TABLES
from shelfgap.sources.schemas import INPUTS

FETCHED_AT = datetime(2025, 12, 2, 8)


def week(offset: int) -> date:
    """Return the Monday `offset` weeks after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(weeks=offset)


def month(offset: int) -> date:
    """Return the first day of the month `offset` months after January 2024."""
    return date(2024 + offset // 12, offset % 12 + 1, 1)


def arrow(schema: str, rows) -> pa.Table:
    """Build an Arrow table from rows. `schema` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(INPUTS.get(schema) or StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows))


def mart(name: str, columns: str, rows) -> pa.Table:
    """Build a mart table, populating the space-separated `columns` from `rows` and leaving the rest null."""
    column_types = dict.fromkeys(
        ("commodity", "category", "inflation_category", "idbank"), pa.string()
    )
    column_types["date"] = pa.date32()
    schema = pa.schema(
        (column, column_types.get(column, pa.float64()))
        for column in TABLES[name].columns
    )
    return pa.Table.from_pylist(
        [dict(zip(columns.split(), row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else arrow(name, rows),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def make_weekly_prices(
    commodity: str, prices, first_week: int = 0, first_id: int = 0
) -> list[tuple]:
    return [
        (first_id + n, commodity, week(first_week + n), price, FETCHED_AT)
        for n, price in enumerate(prices)
    ]


def make_monthly_indices(
    category: str, indices, first_month: int = 0, first_id: int = 0
) -> list[tuple]:
    return [
        (first_id + n, category, "001", month(first_month + n), index, FETCHED_AT)
        for n, index in enumerate(indices)
    ]


def make_bars(*quotes: tuple, first_id: int = 0) -> list[tuple]:
    """Build price bar rows from (ticker, timestamp, close) tuples."""
    return [
        (
            first_id + n,
            ticker,
            timestamp and str(timestamp),
            None,
            None,
            None,
            close,
            0,
            FETCHED_AT,
        )
        for n, (ticker, timestamp, close) in enumerate(quotes)
    ]


def product(
    row_id: int,
    code: str | None,
    brand: str = "A",
    category=None,
    grade=None,
    origin=None,
    day: int = 0,
):
    """Build a product catalogue row fetched `day` days after `FETCHED_AT`."""
    return (
        row_id,
        code,
        "Bar",
        brand,
        category,
        grade,
        origin,
        FETCHED_AT + timedelta(day),
    )


def make_responses(*payloads) -> list[tuple]:
    return [
        (row_id, FETCHED_AT, 200, payload) for row_id, payload in enumerate(payloads)
    ]
