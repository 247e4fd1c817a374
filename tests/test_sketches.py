"""Tests that compare approximate aggregations with exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfgap.plans.analytics import jobs, sketches
from shelfgap.plans.marts.dimensions import dim_product
from tests.compare import assert_rows_equal, run_reference_sql
from tests.tables import FETCHED_AT


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large_catalogue(spark):
    """Return a catalogue too large for sketches to be exact, where three brands have 30%, 1% and 0.49% of rows."""
    bucket = col("id") % 10_000
    brand = (
        when(bucket < 3000, "")
        .when(bucket < 3100, "just in")
        .when(bucket < 3149, "just out")
    )
    columns = {
        "product_id": col("id").cast("string"),
        "brand": brand.otherwise(F.hex("id")),
    }
    constants = {
        "product_name": "Bar",
        "category": "Cacao",
        "nutriscore": "A",
        "origin_country": "",
        "fetched_at": str(FETCHED_AT),
    }
    return spark.range(200_000).withColumns(
        columns | {name: lit(value) for name, value in constants.items()}
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    by_month = defaultdict(list)
    for row in (
        run_reference_sql(folder, "fact_commodities")
        .select(["date", "yoy_change_pct"])
        .drop_null()
        .to_pylist()
    ):
        bisect.insort(by_month[row["date"].replace(day=1)], row["yoy_change_pct"])
    actual = {
        row.date: row for row in jobs.approx_yoy_quantiles(spark, folder).collect()
    }
    assert {day: row.value_count for day, row in actual.items()} == {
        day: len(values) for day, values in by_month.items()
    }
    for day, values in by_month.items():
        for name, quantile in sketches.QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(values, 1)
                if value == actual[day][name]
            ]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for row in run_reference_sql(folder, "exposed_products").to_pylist():
        for period in ("all", f"{row['fetched_at']:%Y-%m}"):
            groups[row["exposure"], period].append(row)
    actual = {
        (row.exposure, row.period): row
        for row in jobs.approx_catalogue_counts(spark, folder).collect()
    }
    assert {key: row.row_count for key, row in actual.items()} == {
        key: len(rows) for key, rows in groups.items()
    }
    for key, rows in groups.items():
        for estimate, column in (
            ("product_estimate", "product_id"),
            ("brand_estimate", "brand"),
        ):
            assert actual[key][estimate] == pytest.approx(
                len({row[column] for row in rows}), rel=0.05, abs=2
            )


def test_large_distinct_counts_ignore_duplicates_and_partitioning(large_catalogue):
    baseline_df = sketches.catalogue_counts(large_catalogue.coalesce(1)).drop(
        "row_count"
    )
    assert baseline_df.first().product_estimate == pytest.approx(200_000, rel=0.05)
    assert_rows_equal(
        sketches.catalogue_counts(large_catalogue.union(large_catalogue)).drop(
            "row_count"
        ),
        baseline_df,
    )


def test_dominant_brands_include_frequent_and_exclude_rare_brands(spark, folder):
    products = run_reference_sql(folder, "exposed_products").to_pydict()
    totals = Counter(products["exposure"])
    counts = Counter(zip(products["exposure"], products["brand"]))
    actual = {
        (row.exposure, row.brand): row
        for row in jobs.approx_dominant_brands(spark, folder).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.exposure_rows == totals[row.exposure]
        assert (
            abs(row.row_estimate - counts[key])
            <= 0.005 * row.exposure_rows
            <= counts[key]
        )


def test_dominant_brands_are_detected_in_long_tail_distribution(large_catalogue):
    actual = {
        row.brand: row.row_estimate
        for row in sketches.dominant_brands(dim_product(large_catalogue)).collect()
    }
    assert actual == pytest.approx({"": 60_000, "just in": 2000}, abs=1000)
