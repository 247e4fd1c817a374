"""Test feed extraction. All payloads in this file, valid or malformed, are synthetic."""

import json
import os
import re
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from shelfgap.plans.extracts import jobs
from shelfgap.plans.extracts.products import (
    extract_catalogue,
    get_most_popular_products,
)
from shelfgap.plans.extracts.rates import extract_daily_rates
from shelfgap.plans.extracts.rejects import BadFeedError
from shelfgap.plans.history.jobs import replace_price_snapshots
from shelfgap.sources.csv_payloads import csv_records
from shelfgap.sources.feeds import read_feed
from shelfgap.sources.store import MissingTableError
from shelfgap.sources.tables import find_table, read_table
from shelfgap.sources.xml_payloads import xml_observations
from shelfgap.streaming import jobs as streams
from tests.compare import assert_rows_equal
from tests.tables import (
    FETCHED_AT,
    arrow,
    make_bars,
    make_df,
    month,
    make_responses,
    week,
    make_weekly_prices,
    write_tables,
)

PAYLOAD_SCHEMA = "id long, payload string"
MEAT_IDBANK = "001764229"


def make_xml_payload(*observations: tuple[str, str], idbank: str = MEAT_IDBANK) -> str:
    tags = "".join(
        f'<Obs TIME_PERIOD="{period}" OBS_VALUE="{value}"/>'
        for period, value in observations
    )
    return f'<Data><DataSet><Series IDBANK="{idbank}">{tags}</Series></DataSet></Data>'


def page(*products) -> str:
    defaults = {"product_name": "Bar", "brands": "A", "countries": ["france"]}
    return json.dumps(
        {
            "products": [
                defaults | product if isinstance(product, dict) else product
                for product in products
            ]
        }
    )


def write_landing_files(directory: Path, payloads: dict[str, str]) -> None:
    """Write the payloads with modification times one minute apart to simulate fetch order."""
    directory.mkdir(parents=True)
    for minute, (filename, payload) in enumerate(payloads.items()):
        (directory / filename).write_text(payload, "utf-8")
        os.utime(directory / filename, (1.7e9 + 60 * minute,) * 2)


def test_csv_fields_are_resolved_by_header_name_per_payload(spark):
    payloads = [
        "A,B\n1,2",
        '\ufeff"B",x,"A"\r\n\r\n"two\nlines, ""quoted""",5" pipe,1\r\n3\r\n',
        "a,B\n1,2\n",
        ",".join(["x"] * 500) + ",A\n" + "," * 500 + "far",
        None,
    ]
    records = csv_records(
        make_df(spark, PAYLOAD_SCHEMA, enumerate(payloads)), {"a": "A", "b": "B"}
    )
    assert_rows_equal(
        records.select("id", "a", "b"),
        [
            (0, "1", "2"),
            (1, "1", 'two\nlines, "quoted"'),
            (1, None, "3"),
            (2, None, "2"),
            (3, "far", None),
            (4, None, None),
        ],
    )


def test_large_payloads_are_parsed_without_truncation(spark):
    payload = 'B,A\n"' + 'x""' * 200_000 + '",first\n' + "x,more\n" * 50_000
    assert (
        csv_records(make_df(spark, PAYLOAD_SCHEMA, [(0, payload)]), {"a": "A"})
        .where("a in ('first', 'more')")
        .count()
        == 50_001
    )
    assert (
        xml_observations(
            make_df(
                spark,
                PAYLOAD_SCHEMA,
                [(0, make_xml_payload(*[("2024-01", "1")] * 20_000))],
            )
        ).count()
        == 20_000
    )


def test_daily_rates_keep_latest_valid_record_within_lookback_window(spark):
    older = "TIME_PERIOD,OBS_VALUE\n2022-12-31,1\n2023-01-01,2\n2025-12-31,3\n2026-01-01,4\n2024-05-06,0.5"
    newer = "OBS_VALUE,TIME_PERIOD\n9,2024-05-06\n8,2024-05-06\nn/a,2025-12-31"
    responses = make_df(
        spark,
        "fx_responses",
        [(2, FETCHED_AT, 200, older), (1, FETCHED_AT + timedelta(1), 200, newer)],
    )
    expected = [(date(2023, 1, 1), 2), (date(2024, 5, 6), 8), (date(2025, 12, 31), 3)]
    assert_rows_equal(extract_daily_rates(responses, date(2025, 12, 31)), expected)


def test_xml_is_parsed_only_if_entire_payload_is_well_formed(spark):
    valid = make_xml_payload(("2024-01", "1"))
    namespaced = (
        valid.replace("<", "<p:")
        .replace("<p:/", "</p:")
        .replace("<p:Data>", "<p:Data xmlns:p='urn:a>b'>")
    )
    payloads_by_state = {
        None: [
            valid,
            namespaced,
            f"<?xml version='1.0'?>\n<!-- <a> -->{valid}\n<!-- end -->",
            valid[6:-7],
        ],
        "malformed": [
            None,
            "",
            "text",
            valid[:-1],
            valid[:-7],
            valid + "x",
            valid + valid,
            valid.replace("1", "&"),
        ],
        "no_data": ["<Data/>", "<html><p>Busy</p></html>", make_xml_payload()],
    }
    cases = [
        (state, payload)
        for state, payloads in payloads_by_state.items()
        for payload in payloads
    ]
    actual = xml_observations(
        make_df(spark, PAYLOAD_SCHEMA, enumerate(payload for _, payload in cases))
    )
    expected = [
        (payload_id, state, None if state else MEAT_IDBANK)
        for payload_id, (state, _) in enumerate(cases)
    ]
    assert_rows_equal(actual.select("id", "body_state", "idbank"), expected)


@pytest.mark.parametrize(
    "broken",
    [
        make_xml_payload(("2024-Q1", "1")),
        make_xml_payload(("2024-02", "1,5")),
        make_xml_payload()[:-3],
    ],
)
@pytest.mark.usefixtures("built_in_code_lists")
def test_strict_mode_fails_before_writing(spark, tmp_path, out_dir, broken):
    feeds_dir = write_tables(
        tmp_path,
        cpi_responses=make_responses(make_xml_payload(("2024-01", "100")), broken),
    )
    with pytest.raises(BadFeedError):
        jobs.ingest_cpi(spark, feeds_dir, out_dir, strict=True)
    assert find_table(spark, out_dir, "cpi_indices") is None


@pytest.mark.usefixtures("built_in_code_lists")
def test_strict_mode_ignores_out_of_scope_records(spark, tmp_path):
    responses = make_responses(
        make_xml_payload(("2024-01", "100"), ("2019-12", "99")),
        make_xml_payload(("junk", "junk"), idbank="1764229"),
    )
    extract = jobs.ingest_cpi(
        spark, write_tables(tmp_path, cpi_responses=responses), strict=True
    )
    assert_rows_equal(extract, [(month(0), 100, "Meat", MEAT_IDBANK)])


@pytest.mark.usefixtures("built_in_code_lists")
def test_rejects_are_quarantined_with_their_raw_values(spark, tmp_path, out_dir):
    responses = make_responses(
        make_xml_payload(("2024-01", "100"), ("2024-02", "1,5")), "oops"
    )
    jobs.cpi_rejects(
        spark,
        write_tables(
            tmp_path, cpi_responses=[*responses * 2, (2, FETCHED_AT, 503, "Busy")]
        ),
        out_dir,
    )
    assert_rows_equal(
        read_table(spark, out_dir, "cpi_quarantine").select(
            "response_id", "reason", "period", "value", "payload"
        ),
        [
            (0, "bad_value", "2024-02", "1,5", None),
            (1, "malformed", None, None, "oops"),
            (2, "http_error", None, None, "Busy"),
        ],
    )


def test_origin_defaults_to_unknown_only_if_product_level_key_is_missing(spark):
    payload = page(
        {"_id": 7, "packaging": {"origins": "x"}},
        None,
        {"origins": None},
        "text",
        {"origins": ""},
    )
    entries = extract_catalogue(
        make_df(spark, "product_responses", make_responses(payload, payload + "}")),
        "france",
    )
    assert_rows_equal(
        entries.select("entry_index", "product_id", "origin_country"),
        [(0, "7", "Unknown"), (2, None, None), (4, None, "")],
    )


def test_unnamed_products_are_filtered_after_ranking(spark):
    products = [
        {"_id": str(n), "popularity_key": n, "countries": ["peru"]} for n in range(5)
    ]
    payload = page(
        *products[:3],
        products[3] | {"brands": None},
        products[4],
        {"popularity_key": 99},
    )
    top_products = get_most_popular_products(
        make_df(spark, "product_responses", make_responses(payload) * 2), "peru", 3
    )
    assert_rows_equal(
        top_products.select("popularity_rank", "product_id"), [(1, "4"), (3, "2")]
    )


@pytest.mark.usefixtures("built_in_code_lists")
def test_feeds_are_ingested_from_raw_landing_files(spark, tmp_path):
    csv_template = "TIME_PERIOD,OBS_VALUE\n2024-01-01,{}\n"
    write_landing_files(
        tmp_path / "fx_responses",
        {
            "z.csv": csv_template.format(1.1),
            "a.csv": csv_template.format(1.2),
            "notes.txt": "x",
        },
    )
    write_landing_files(
        tmp_path / "cpi_responses",
        {"release.xml": make_xml_payload(("2024-01", "101"))},
    )
    write_landing_files(
        tmp_path / "product_responses", {"1.json": page({"brands": "Été, B"})}
    )
    write_landing_files(
        tmp_path / "price_bars",
        {
            "KC=F.csv": "Date,Close\n2024-01-01 23:00:00-05:00,182.8",
            "CC=F.csv": "Not found",
        },
    )
    assert_rows_equal(jobs.ingest_fx(spark, str(tmp_path)), [(week(0), 1.2)])
    assert_rows_equal(
        jobs.ingest_cpi(spark, str(tmp_path)), [(month(0), 101, "Meat", MEAT_IDBANK)]
    )
    assert_rows_equal(
        jobs.ingest_products(spark, str(tmp_path)).select("brand"), [("Été",)]
    )
    assert_rows_equal(
        jobs.ingest_prices(spark, str(tmp_path)), [(week(0), 1.828, "Coffee")]
    )
    assert_rows_equal(
        streams.stream_fx_monthly(spark, str(tmp_path)), [(month(0), 1, 1.2, None)]
    )
    assert_rows_equal(
        streams.stream_price_ingest(spark, str(tmp_path)).select("commodity"),
        [("Coffee",)],
    )


def test_ticker_is_parsed_from_filename_with_special_characters(spark, tmp_path):
    tickers = ["^IDX", "A+B 100%", "BRK.B"]
    write_landing_files(
        tmp_path / "price_bars",
        {f"{ticker}.csv": "Date,Close\n2024-01-01,1" for ticker in tickers},
    )
    assert_rows_equal(
        read_feed(spark, str(tmp_path), "price_bars").select("ticker"),
        [(ticker,) for ticker in tickers],
    )


@pytest.mark.usefixtures("built_in_code_lists")
def test_unreadable_ticker_is_skipped_and_reported(spark, tmp_path, out_dir):
    write_landing_files(
        tmp_path / "price_bars", {"coffee.parquet": "not a Parquet file"}
    )
    bars = make_bars(("CC=F", week(0), 4e3), ("SB=F", week(0), None))
    pq.write_table(
        arrow("price_bars", bars), tmp_path / "price_bars" / "others.parquet"
    )
    assert_rows_equal(
        jobs.ingest_prices(spark, str(tmp_path), out_dir), [(week(0), 4000, "Cocoa")]
    )
    assert_rows_equal(
        read_table(spark, out_dir, "skipped_tickers").select("ticker"),
        [("KC=F",), ("SB=F",), ("ZW=F",)],
    )


@pytest.mark.usefixtures("built_in_code_lists")
def test_corrupt_files_are_reported_and_block_snapshot_replacement(
    spark, tmp_path, out_dir
):
    feeds_dir = write_tables(
        tmp_path / "in", commodity_prices=make_weekly_prices("Cocoa", [1, 1, 1])
    )
    bars_dir = Path(feeds_dir, "price_bars")
    truncated_csv = "Date,Open,Close\n2024-01-01,1,200\n2024-01-08,1"
    write_landing_files(
        bars_dir, {"KC=F.csv": truncated_csv, "SB=F.csv": "", "ZW=F.csv": "Date,Close"}
    )
    for n in range(3):
        pq.write_table(
            arrow("price_bars", make_bars(("CC=F", week(n), 4e3), first_id=n)),
            bars_dir / f"{n} [a].parquet",
        )
    pq.write_table(arrow("price_bars", []), bars_dir / "empty.parquet")
    os.truncate(bars_dir / "1 [a].parquet", 300)

    expected = [
        (week(0), 4000, "Cocoa"),
        (week(2), 4000, "Cocoa"),
        (week(0), 2, "Coffee"),
    ]
    assert_rows_equal(jobs.ingest_prices(spark, feeds_dir, out_dir), expected)
    unreadable_files = {
        unquote(Path(row.file).name): row.ticker
        for row in read_table(spark, out_dir, "unreadable_files").collect()
    }
    assert unreadable_files == {
        "1 [a].parquet": None,
        "KC=F.csv": "KC=F",
        "SB=F.csv": "SB=F",
    }
    counts = jobs.price_bar_rejects(spark, feeds_dir).where(
        "outcome = 'unreadable_file'"
    )
    assert_rows_equal(
        counts.drop("outcome"), [(ticker, 1) for ticker in unreadable_files.values()]
    )
    with pytest.raises(BadFeedError, match="cannot be read"):
        replace_price_snapshots(spark, feeds_dir, out_dir)


@pytest.mark.usefixtures("built_in_code_lists")
def test_feed_unions_table_with_recursively_listed_files(spark, tmp_path):
    make_csv = "TIME_PERIOD,OBS_VALUE\n{},1.5".format
    feeds_dir = write_tables(tmp_path, fx_responses=make_responses(make_csv(week(0))))
    write_landing_files(tmp_path / "fx_responses", {"rates.csv": make_csv(week(1))})
    write_landing_files(
        tmp_path / "fx_responses" / "2024" / "01", {"rates.csv": make_csv(week(2))}
    )
    write_tables(
        tmp_path / "fx_responses" / "day=3",
        fx_responses=[(3, FETCHED_AT, 200, make_csv(week(3)))],
    )
    assert_rows_equal(
        jobs.ingest_fx(spark, feeds_dir), [(week(n), 1.5) for n in range(4)]
    )
    assert jobs.fx_rejects(spark, feeds_dir).count() == 4
    assert_rows_equal(
        streams.stream_fx_monthly(spark, feeds_dir), [(month(0), 4, 1.5, None)]
    )

    partitioned_writer = make_df(
        spark, "price_bars", make_bars(("CC=F", week(0), 4e3))
    ).write.partitionBy("ticker")
    partitioned_writer.parquet(f"{feeds_dir}/price_bars")
    write_landing_files(
        tmp_path / "price_bars" / "day=2024-01-02",
        {"KC=F.csv": "Date,Close\n2024-01-01,200"},
    )
    for job in (jobs.ingest_prices, streams.stream_price_ingest):
        assert_rows_equal(
            job(spark, feeds_dir).select("commodity", "price_usd"),
            [("Cocoa", 4000), ("Coffee", 2)],
        )


def test_json_numbers_preserve_their_original_text(spark):
    numbers = ["12345678.0", "1.50", "-0", "1E+3", "0.10e-2", "12345678901234567890123"]
    payload = page(
        *[{"_id": f"<{number}>", "product_name": 'x": 1.50,'} for number in numbers]
    )
    entries = extract_catalogue(
        make_df(
            spark, "product_responses", make_responses(re.sub('"<|>"', "", payload))
        ),
        "france",
    )
    assert_rows_equal(
        entries.select("product_id", "product_name"),
        [(number, 'x": 1.50,') for number in numbers],
    )


@pytest.mark.parametrize(
    "job", [jobs.ingest_fx, jobs.ingest_cpi, jobs.ingest_prices, jobs.ingest_products]
)
def test_empty_extract_does_not_overwrite_existing_table(
    spark, small_dir, empty_dir, out_dir, job
):
    existing = job(spark, small_dir, out_dir)
    assert not existing.isEmpty()
    assert_rows_equal(job(spark, empty_dir, out_dir), existing)


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="fx_responses"):
        jobs.ingest_fx(spark, str(tmp_path))
