"""Table-level acceptance checks. All checks for a table are computed in a single pass."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from shelfgap import defaults
from shelfgap.functions.numbers import finite_or_null
from shelfgap.operators.merge import union_all
from shelfgap.plans.marts import star
from shelfgap.plans.marts.dimensions import EXPOSURE_COLUMN
from shelfgap.sources.schemas import ARRIVAL_ORDER, RAW_TABLES
from shelfgap.sources.tables import find_table

MIN_CATEGORIES = 5
MIN_FX_MONTHS = 24
MIN_FX_CHANGES = 12


class Check(NamedTuple):
    """An aggregate metric and the predicate it must satisfy. `prepare` adds any helper columns the metric needs."""

    name: str
    observed: Column
    passes: Callable[[Column], Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None


def expect_at_least(name: str, observed: Column, minimum: int) -> Check:
    """Expect the observed count to be at least `minimum`."""
    return Check(name, observed, lambda count: count >= minimum)


def expect_no_violations(name: str, is_violation: Column) -> Check:
    """Expect no rows to match `is_violation`."""
    return Check(name, count_if(is_violation), lambda count: count == 0)


def expect_positive(column: str) -> Check:
    """Expect the minimum finite value to be greater than 0."""
    return Check(
        "min_value", F.min(_to_finite_double(column)), lambda min_value: min_value > 0
    )


def expect_latest_between(
    name: str, column: str, date_column: str, low: float, high: float
) -> Check:
    """Expect the latest finite value to be between `low` and `high`, inclusive."""
    latest = max_by(
        _to_finite_double(column),
        when(_to_finite_double(column).isNotNull(), col(date_column)),
    )
    return Check(name, latest, lambda value: value.between(low, high))


def expect_sorted(name: str, column: str) -> Check:
    """Expect non-decreasing values by file path and row index. Uses a global window: calendar-sized tables only."""

    def with_previous_value(df: DataFrame) -> DataFrame:
        file_order_window = Window.orderBy("_metadata.file_path", "_metadata.row_index")
        return df.withColumn(
            "_before",
            lag(column).over(file_order_window) if df.inputFiles() else col(column),
        )

    return expect_no_violations(name, col(column) < col("_before"))._replace(
        prepare=with_previous_value
    )


def check_table(
    spark: SparkSession,
    name: str,
    df: DataFrame | None,
    required_columns: Sequence[str],
    checks: Sequence[Check],
) -> DataFrame:
    """Run the row count and schema checks, then `checks`, returning one row each. A missing table fails them all."""
    exists = df is not None
    df = df if exists else spark.range(0).select()
    missing_columns = [
        column for column in required_columns if column not in df.columns
    ]
    df = df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))
    checks = [
        expect_at_least("row_count", F.count("*"), 1),
        Check("missing_columns", lit(len(missing_columns)), lambda count: count < 1),
        *checks,
    ]
    for check in checks:
        df = check.prepare(df) if check.prepare else df
    results = [
        struct(
            lit(check.name).alias("check_name"),
            check.observed.cast("double").alias("observed"),
            (lit(exists) & check.passes(check.observed).eqNullSafe(True)).alias(
                "passed"
            ),
        )
        for check in checks
    ]
    results_df = df.agg(array(*results).alias("results"))
    return results_df.select(lit(name).alias("table_name"), inline("results"))


def check_raw_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validate the four raw tables as stored, including duplicate rows."""
    benchmark = when(col("commodity").isin(*defaults.BENCHMARKS), col("commodity"))
    checks = {
        "commodity_prices": [
            expect_positive("price_usd"),
            expect_at_least(
                "required_commodities",
                count_distinct(benchmark),
                len(defaults.BENCHMARKS),
            ),
        ],
        "cpi_indices": [
            expect_positive("cpi_index"),
            expect_at_least(
                "category_count", count_distinct("category"), MIN_CATEGORIES
            ),
        ],
        "fx_rates": [
            expect_positive("fx_eur_usd"),
            expect_latest_between(
                "latest_rate", "fx_eur_usd", "obs_date", *defaults.PLAUSIBLE_FX_RATE
            ),
        ],
    }
    required_columns = {
        name: set(schema.names) - set(ARRIVAL_ORDER)
        for name, schema in RAW_TABLES.items()
    }
    return _check_folder(spark, raw_dir, required_columns, checks)


def check_mart_folder(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Validate the seven star schema tables as stored."""
    checks = {
        "dim_date": [expect_sorted("date_decreases", "date")],
        "dim_product": [
            expect_no_violations(
                "unknown_exposures",
                ~col(EXPOSURE_COLUMN).isin(*defaults.EXPOSURES).eqNullSafe(True),
            )
        ],
        "fact_fx": [
            expect_at_least("month_count", F.count("*"), MIN_FX_MONTHS),
            expect_at_least("yoy_count", F.count("yoy_change_pct"), MIN_FX_CHANGES),
        ],
    }
    required_columns = {
        name: definition.columns for name, definition in star.TABLES.items()
    }
    return _check_folder(spark, mart_dir, required_columns, checks).withColumn(
        "observed", col("observed").cast("long")
    )


def _check_folder(
    spark: SparkSession, folder: str, required_columns: dict, checks: dict
) -> DataFrame:
    tables = {
        name: find_table(spark, folder, name, as_stored=True)
        for name in required_columns
    }
    return union_all(
        check_table(spark, name, df, required_columns[name], checks.get(name, []))
        for name, df in tables.items()
        if df is not None or name not in star.OPTIONAL_TABLES
    )


def _to_finite_double(column: str) -> Column:
    return finite_or_null(col(column).try_cast("double"))
