import json
from pathlib import Path

import pyarrow.parquet as pq

from shelfgap.plans.marts.facts import fact_commodities
from shelfgap.plans.quality import acceptance, audits
from shelfgap.plans.quality.documents import RequiredKeys, check_documents
from tests.compare import assert_rows_equal
from tests.tables import arrow, make_df, week, make_weekly_prices, write_tables


def results(checks_df) -> dict:
    return {
        (row.table_name, row.check_name): (row.observed, row.passed)
        for row in checks_df.collect()
    }


def test_missing_tables_and_columns_fail_without_stopping_other_checks(spark, tmp_path):
    write_tables(tmp_path, fx_rates=[(week(0), 1.3)])
    pq.write_table(
        arrow("commodity string, obs_date date", [("Cocoa", week(0))]),
        tmp_path / "commodity_prices.parquet",
    )
    actual = results(acceptance.check_raw_folder(spark, str(tmp_path)))
    assert {table for table, _ in actual} == {
        "fx_rates",
        "commodity_prices",
        "cpi_indices",
    }
    assert all(
        passed for (table, _), (_, passed) in actual.items() if table == "fx_rates"
    )
    assert not any(
        passed for (table, _), (_, passed) in actual.items() if table == "cpi_indices"
    )
    assert actual["commodity_prices", "row_count"] == (1, True)
    assert actual["commodity_prices", "missing_columns"] == (1, False)
    assert actual["commodity_prices", "min_value"] == (None, False)
    assert actual["commodity_prices", "required_commodities"] == (1, False)


def test_mart_checks_detect_unsorted_dates_and_unknown_exposures(spark, tmp_path):
    Path(tmp_path, "dim_date").mkdir()
    for name, weeks in {"b": [2, 4, 3], "a": [0, 1, 1, 5]}.items():
        pq.write_table(
            arrow("date date", [(week(n),) for n in weeks]),
            tmp_path / "dim_date" / f"{name}.parquet",
        )
    exposures = arrow(
        "primary_commodity_exposure string", [("Cocoa",), ("cocoa",), (None,)]
    )
    pq.write_table(exposures, tmp_path / "dim_product.parquet")
    actual = results(acceptance.check_mart_folder(spark, str(tmp_path)))
    assert actual["dim_date", "date_decreases"] == (2, False)
    assert actual["dim_date", "missing_columns"] == (4, False)
    assert actual["dim_product", "unknown_exposures"] == (2, False)


def test_empty_mart_folder_fails_all_required_checks(spark, tmp_path):
    Path(tmp_path, "fact_fx").mkdir()
    actual = results(acceptance.check_mart_folder(spark, str(tmp_path)))
    assert [passed for _, passed in actual.values()] == [False] * 15


def test_required_keys_may_be_nested_and_null(spark):
    documents = [
        {"meta": {"source": None}, "items": [{"id": None}, 5]},
        {"meta": None, "items": [{"nested": {"id": 1}}, {}, {"id": 1}]},
        {"meta": {"Source": 1}, "items": {"id": 1}},
        [],
        {"meta": '{"source": 1}', "items": "[{}]"},
    ]
    payload_df = make_df(
        spark, "id long, payload string", enumerate(map(json.dumps, documents))
    )
    assert_rows_equal(
        check_documents(payload_df, RequiredKeys.parse("meta.source,items[].id")),
        [
            (0, True, [], 1, 0, True),
            (1, True, ["items.id", "meta.source"], 3, 2, False),
            (2, True, ["meta.source"], 0, 0, False),
            (3, False, ["items", "meta.source"], 0, 0, False),
            (4, True, ["meta.source"], 0, 0, False),
        ],
    )


def test_spike_requires_three_neighbours_unless_price_is_non_positive(spark):
    series = {
        "long": [2, 2, None, 30, 4, 4],
        "low": [5, 5, 5, 0.5],
        "short": [1, 100, 1],
        "alone": [0],
    }
    rows = [
        row
        for name, prices in series.items()
        for row in make_weekly_prices(name, prices)
    ]
    spikes = audits.price_spikes(
        fact_commodities(make_df(spark, "commodity_prices", rows))
    )
    expected = [
        ("long", 30, 3, "too_high"),
        ("low", 0.5, 5, "too_low"),
        ("alone", 0, None, "not_positive"),
    ]
    assert_rows_equal(spikes.drop("date"), expected)
