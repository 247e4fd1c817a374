"""Column profiling and value checks against reference data and exposure rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    regexp_like,
    struct,
)

from shelfgap import defaults
from shelfgap.functions.numbers import finite_or_null
from shelfgap.functions.rules import classify_range, exposure, first_matching_label
from shelfgap.operators.latest import last_non_null_per_key


def profile(df: DataFrame) -> DataFrame:
    """Compute exact row, non-null and distinct counts per column, plus min and max for double columns.

    Non-finite doubles count as null, and adding 0.0 normalizes negative zero. Spark aggregates all columns
    in one scan and shuffles by column and value, so no single task has to process an entire column.
    """
    column_stats = []
    for name, dtype in df.dtypes:
        numeric_value = (
            finite_or_null(col(name)) + 0.0
            if dtype == "double"
            else lit(None).cast("double")
        )
        value = numeric_value if dtype == "double" else col(name)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count(value).alias("non_null_count"),
                count_distinct(value).alias("distinct_count"),
                F.min(numeric_value).alias("min_value"),
                F.max(numeric_value).alias("max_value"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def check_series_coverage(
    expected_series: DataFrame, df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Count the dates with a finite `value_col` per expected series (`subject`), which passes if it has any."""
    valid_df = df.where(finite_or_null(col(value_col)).isNotNull())
    date_counts = valid_df.groupBy(key_col).agg(
        count_distinct("obs_date").alias("days")
    )
    observed_days = coalesce("days", lit(0))
    return expected_series.join(date_counts, key_col, "left").select(
        col(key_col).alias("subject"),
        observed_days.alias("observed"),
        (observed_days > 0).alias("passed"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null `value` of a column with its `row_count`."""
    values = df.select(col(column).alias("value")).dropna()
    return values.groupBy("value").agg(count("*").alias("row_count"))


def count_unlisted_values(
    df: DataFrame, column: str, accepted_df: DataFrame
) -> DataFrame:
    """Count rows per value missing from the single-column `accepted_df`. Aggregating first avoids join skew."""
    return value_counts(df, column).join(
        accepted_df.toDF("value"), "value", "left_anti"
    )


def check_latest_price_ranges(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Check each tracked commodity's latest non-null price against its expected range to catch unit errors."""
    non_null_prices = prices.where(col("price_usd").isNotNull()).select(
        "commodity", "date", "price_usd"
    )
    range_status = classify_range(col("price_usd"), col("band_low"), col("band_high"))
    return (
        last_non_null_per_key(non_null_prices, ["commodity"])
        .join(tickers, "commodity")
        .select(
            *non_null_prices.columns,
            range_status.alias("verdict"),
            (range_status == "within").alias("passed")
        )
    )


def audit_exposure_mapping(products: DataFrame) -> DataFrame:
    """Return each category's row count, exposure, matched keyword and two misclassification indicators.

    `inside_word` is true if the keyword never matches at the start of a word, like `pain` in `Spain`.
    `overruled` lists the exposures whose rules also match but have lower priority.
    """
    rules = defaults.EXPOSURE_KEYWORDS
    category_text = lower("value")
    assigned_exposure = exposure(col("value"))
    keyword = first_matching_label(
        {
            word: category_text.contains(word)
            for words in rules.values()
            for word in words
        }
    )
    matched_exposures = array(
        *[exposure(col("value"), {name: words}) for name, words in rules.items()]
    )
    return (
        value_counts(products, "category")
        .withColumn("keyword", keyword)
        .select(
            col("value").alias("category"),
            "row_count",
            assigned_exposure.alias("exposure"),
            "keyword",
            (~regexp_like(category_text, concat(lit(r"(?<!\p{L})"), "keyword"))).alias(
                "inside_word"
            ),
            array_except(
                matched_exposures, array(assigned_exposure, lit(defaults.NO_EXPOSURE))
            ).alias("overruled"),
        )
    )
