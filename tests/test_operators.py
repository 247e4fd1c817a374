import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from shelfgap.operators import ordered, series
from shelfgap.operators.graph import connected_components
from shelfgap.operators.latest import (
    repartition_by_series,
    last_non_null_per_key,
    newest,
)
from shelfgap.operators.merge import (
    classify_changes,
    prefilter_by_key_hash,
    combine_scalars,
    exclude_by_key_hash,
)
from shelfgap.operators.skew import CHUNK_ROWS, salted_join
from tests.compare import assert_rows_equal
from tests.tables import make_df, month, week


def make_reference_window():
    return Window.partitionBy("key").orderBy("major", "minor")


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: about half the rows share one key, and about half of those tie on the first sort column."""
    rng = random.Random(1)
    keys = [rng.choice(["hot", f"k{rng.randrange(300)}"]) for _ in range(3000)]
    rows = [
        (key, rng.choice([5, 5, None, rng.getrandbits(62)]), n, n % 7 or None)
        for n, key in enumerate(keys)
    ]
    return make_df(
        spark, "key string, major long, minor long, value long", rows
    ).repartition(4)


@pytest.fixture(scope="module")
def gappy(spark):
    rows = [
        ("a", week(0), 1.0, 7.0),
        ("a", week(1), 2.0, None),
        ("a", week(9), None, None),
        ("b", week(0), None, 3.0),
    ]
    return make_df(spark, "key string, date date, x double, y double", rows)


@pytest.mark.parametrize("piece_rows", [1, 40, 10**9])
def test_chunked_lag_and_lead_match_plain_window(skewed, piece_rows):
    order_by = ["major", "minor"]
    value_cols = {"other": col("value")}
    expected_lag = skewed.withColumn(
        "other", lag("value").over(make_reference_window())
    )
    assert_rows_equal(
        ordered.with_previous(skewed, ["key"], order_by, value_cols, piece_rows),
        expected_lag,
    )
    expected_lead = skewed.select(
        "*",
        row_number().over(make_reference_window()),
        lead("value").over(make_reference_window()),
    )
    assert_rows_equal(
        ordered.with_row_number(skewed, ["key"], order_by, "n", value_cols, piece_rows),
        expected_lead,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_chunked_row_numbers_match_plain_window(skewed, keys):
    order_by = ["major", -col("minor")]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_rows_equal(
        ordered.with_row_number(skewed, keys, order_by, "n", piece_rows=40), expected
    )


def test_results_stay_exact_when_split_points_are_exhausted(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "CUT_BITS", 3)
    hot_key_df = skewed.where("key = 'hot'")
    actual = ordered.with_previous(
        hot_key_df, ["key"], ["major", "minor"], {"other": col("value")}, piece_rows=1
    )
    assert_rows_equal(
        actual,
        hot_key_df.withColumn("other", lag("value").over(make_reference_window())),
    )


def test_hot_key_is_split_into_small_chunks(skewed):
    chunk_sizes = (
        ordered._pieces(skewed, ["key"], ["major", "minor"], piece_rows=40)
        .groupBy("key", "_piece")
        .count()
    )
    assert chunk_sizes.agg(F.max("count")).first()[0] < 250


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    df = skewed.withColumn("key", nullif("key", lit("k2")))
    lookup = make_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("x", "e")],
    )
    assert_rows_equal(
        salted_join(df, lookup, ["key"], ["minor"], how, piece_rows=40),
        df.join(lookup, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(4000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    joined = salted_join(df, df.groupBy("key").count(), ["key"], ["id"], piece_rows=40)
    assert (
        max(
            size
            for _, size in joined.groupBy(spark_partition_id())
            .agg(count("*"))
            .collect()
        )
        < 800
    )


def test_newest_keeps_nulls_and_last_non_null_skips_them(gappy):
    assert_rows_equal(
        newest(gappy, ["key"], ["date"]),
        [("a", week(9), None, None), ("b", week(0), None, 3)],
    )
    assert_rows_equal(
        last_non_null_per_key(gappy, ["key"]),
        [("a", week(9), 2, 7), ("b", week(0), None, 3)],
    )


def test_month_end_rows_omit_empty_months(gappy):
    expected = [
        ("a", month(0), 2, None),
        ("a", month(2), None, None),
        ("b", month(0), None, 3),
    ]
    assert_rows_equal(series.month_end_rows(gappy, ["key"]), expected)


def test_stored_flag_does_not_change_month_end_or_latest_rows(gappy):
    assert_rows_equal(
        series.month_end_rows(gappy, ["key"], stored=True),
        series.month_end_rows(gappy, ["key"]),
    )
    assert_rows_equal(
        series.get_latest_rows(gappy, ["key"], 2, stored=True),
        series.get_latest_rows(gappy, ["key"], 2),
    )


@pytest.mark.parametrize("heavy", ["'polled'", "NULL"])
def test_skewed_series_is_pre_aggregated_before_repartitioning(spark, heavy):
    key_expr = (
        f"CASE WHEN id >= 60 THEN {heavy} WHEN id >= 10 THEN string(id % 4) END AS key"
    )
    df = spark.range(8 * CHUNK_ROWS).selectExpr(key_expr, "id % 5 AS day", "id")
    keys = ["key", "day"]
    repartitioned = repartition_by_series(df, keys, ["id"])
    assert repartitioned.count() <= 60
    assert_rows_equal(newest(repartitioned, keys, ["id"]), newest(df, keys, ["id"]))


def test_key_hash_collisions_do_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr("shelfgap.operators.merge.NAME_SLOTS", 8)
    df = make_df(
        spark, "key string", [(None,), *[(str(number),) for number in range(40)]]
    )
    filter_keys = make_df(spark, "name string", [("3",), ("3",), ("7",)])
    candidates = prefilter_by_key_hash(df, "key", filter_keys)
    assert {"3", "7"} < {key for (key,) in candidates.collect()}
    assert_rows_equal(candidates.union(exclude_by_key_hash(df, "key", filter_keys)), df)


@pytest.mark.parametrize("deletes", [False, True])
def test_classify_changes_by_series_matches_join_result(spark, deletes):
    schema = "key string, day int, x double"
    keys = ["day", "key"]
    stored = make_df(
        spark, schema, [("a", 1, 1), ("a", 2, None), ("a", 3, None), ("b", 1, None)]
    )
    incoming = make_df(
        spark, schema, [("a", 1, 1), ("a", 2, None), ("a", 3, 3), ("c", 1, None)]
    )
    assert_rows_equal(
        classify_changes(stored, incoming, keys, deletes, series=["key"]),
        classify_changes(stored, incoming, keys, deletes),
    )


def test_series_arrays_preserve_null_positions(gappy):
    expected = [
        ("a", ["2024-01-01", "2024-01-08", "2024-03-04"], [7, None, None]),
        ("b", ["2024-01-01"], [3]),
    ]
    assert_rows_equal(
        series.collect_series_arrays(gappy, ["key"], {"ys": col("y")}), expected
    )


def test_classify_changes_distinguishes_null_values_from_missing_rows(spark):
    stored = make_df(
        spark, "key long, value double", [(1, None), (2, None), (3, 0.0), (4, None)]
    )
    incoming = make_df(
        spark, "key long, value double", [(1, None), (2, 5.0), (3, -0.0), (5, None)]
    )
    expected = [
        (1, "unchanged"),
        (2, "updated"),
        (3, "unchanged"),
        (4, "deleted"),
        (5, "inserted"),
    ]
    assert_rows_equal(
        classify_changes(stored, incoming, ["key"], deletes=True).select(
            "key", "outcome"
        ),
        expected,
    )


def test_combine_scalars_returns_null_for_empty_table(spark):
    assert_rows_equal(
        combine_scalars({"some": spark.range(7, 8), "none": spark.range(0)}),
        [(7, None)],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [f"n{n}" for n in random.Random(2).sample(range(1000), 400)]
    chain = nodes[:300]
    star = nodes[300:397]
    cycle = nodes[397:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle * 2, cycle[1:] + cycle),
        ("x", "x"),
    ]
    components = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a string, b string", edges), small_graph=100
    ).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )
