"""Tests that streaming jobs match the batch results regardless of arrival order or interruptions."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfgap.plans.extracts.jobs import ingest_prices
from shelfgap.sources import store
from shelfgap.sources.schemas import CODE_LISTS
from shelfgap.sources.store import Table
from shelfgap.streaming import boards, jobs
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    FETCHED_AT,
    arrow,
    make_bars,
    month,
    make_monthly_indices,
    product,
    week,
    make_weekly_prices,
    write_tables,
)

# Maps each job to its streaming inputs and the last table it commits in a micro-batch.
STREAMS = {
    "stream_price_ingest": (["price_bars"], "prices"),
    "stream_fx_monthly": (["fx_responses"], "monthly_rates"),
    "stream_cpi_inflation": (["cpi_responses"], "latest_inflation"),
    "stream_momentum": (["commodity_prices"], "board"),
    "stream_category_pressure": (["commodity_prices", "cpi_indices"], "pressure"),
    "stream_band_alerts": (["commodity_prices"], "alerts"),
    "stream_exposure_counts": (["food_products"], "members"),
    "stream_feed_health": (
        ["fx_responses", "cpi_responses", "product_responses"],
        "daily_health",
    ),
}


def write_input_batch(input_dir: Path, name: str, table) -> None:
    (input_dir / name).mkdir(exist_ok=True)
    pq.write_table(
        table, input_dir / name / f"{len(list((input_dir / name).iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, out_dir, stop_before_commit, name
):
    job, (inputs, last_table) = getattr(jobs, name), STREAMS[name]
    for static_table in (*CODE_LISTS, "fx_rates"):
        (tmp_path / f"{static_table}.parquet").symlink_to(
            Path(awkward_dir, f"{static_table}.parquet")
        )

    def write_input_slice(start: float, end: float) -> None:
        for table in inputs:
            rows = pq.read_table(Path(awkward_dir, f"{table}.parquet"))
            order = random.Random(3).sample(range(len(rows)), len(rows))
            write_input_batch(
                tmp_path,
                table,
                rows.take(order[int(start * len(rows)) : int(end * len(rows))]),
            )

    write_input_slice(0.0, 0.4)
    write_input_slice(0.3, 0.7)
    stop_before_commit(last_table, 2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, str(tmp_path), out_dir)

    write_input_slice(0.6, 1.0)
    assert_matches_sql(job(spark, str(tmp_path), out_dir), awkward_dir, name)
    job(spark, str(tmp_path), out_dir)
    assert Table(spark, f"{out_dir}/{name}", last_table).version().number == 3


def test_single_file_table_is_streamed_in_multiple_batches(spark, small_dir, out_dir):
    jobs.stream_momentum(spark, small_dir, out_dir)
    board = Table(spark, f"{out_dir}/stream_momentum", "board")
    assert board.version().number == 3
    assert (
        max(len(row.recent_weeks) for row in board.read().collect())
        == boards.LOOKBACK_WEEKS
    )


def test_single_file_table_is_reprocessed_when_modified(spark, tmp_path, out_dir):
    for prices in ([1.0], [1.0, 2.0]):
        input_dir = write_tables(
            tmp_path, commodity_prices=make_weekly_prices("A", prices)
        )
        assert (
            jobs.stream_momentum(spark, input_dir, out_dir).first().price_usd
            == prices[-1]
        )


@pytest.mark.usefixtures("built_in_code_lists")
def test_mart_row_requires_both_join_sides_and_is_deleted_when_price_is_nulled(
    spark, tmp_path, out_dir, monkeypatch
):
    def run_stream():
        return jobs.stream_category_pressure(spark, str(tmp_path), out_dir).select(
            "date"
        )

    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 1)
    write_tables(tmp_path, fx_rates=[])
    (tmp_path / "cpi_indices").mkdir()
    write_input_batch(
        tmp_path,
        "commodity_prices",
        arrow("commodity_prices", make_weekly_prices("Wheat", [5] * 6)),
    )
    assert_rows_equal(run_stream(), [])
    write_input_batch(
        tmp_path,
        "cpi_indices",
        arrow("cpi_indices", make_monthly_indices("Bread & Cereals", [100, 101])),
    )
    assert_rows_equal(run_stream(), [(month(0),), (month(1),)])
    write_input_batch(
        tmp_path,
        "commodity_prices",
        arrow("commodity_prices", [(99, "Wheat", week(4), None, FETCHED_AT)]),
    )
    assert_rows_equal(run_stream(), [(month(1),)])


def test_exposure_counts_drop_empty_groups_and_ignore_stale_rows(
    spark, tmp_path, out_dir
):
    (tmp_path / "food_products").mkdir()
    assert_rows_equal(jobs.stream_exposure_counts(spark, str(tmp_path), out_dir), [])
    for row_id, category, expected in [
        (2, "Cacao", "Cocoa"),
        (3, "Pains", "Wheat"),
        (1, "Cafés", "Wheat"),
    ]:
        write_input_batch(
            tmp_path,
            "food_products",
            arrow(
                "food_products",
                [(row_id, "1", "Bar", "A", category, None, None, FETCHED_AT)],
            ),
        )
        assert_rows_equal(
            jobs.stream_exposure_counts(spark, str(tmp_path), out_dir),
            [("A", expected, 1)],
        )


def test_failure_after_compaction_does_not_double_count(
    spark, tmp_path, out_dir, stop_before_commit, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 1)
    for row_id in range(3):
        product_row = (row_id, str(row_id), "Bar", "A", "Cacao", None, None, FETCHED_AT)
        write_input_batch(
            tmp_path, "food_products", arrow("food_products", [product_row])
        )
    stop_before_commit("members", 4)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        jobs.stream_exposure_counts(spark, str(tmp_path), out_dir)
    assert_rows_equal(
        jobs.stream_exposure_counts(spark, str(tmp_path), out_dir), [("A", "Cocoa", 3)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_price_ingest",
        "stream_category_pressure",
        "stream_cpi_inflation",
        "stream_exposure_counts",
        "stream_band_alerts",
    ],
)
def test_single_row_batch_reads_one_bucket_per_state_table(
    spark, tmp_path, out_dir, monkeypatch, name
):
    def make_input_rows(key: int, row_id: int) -> dict:
        fetched_at = FETCHED_AT + timedelta(key, seconds=row_id)
        body = f'<Series IDBANK="{key}"><Obs TIME_PERIOD="2024-01" OBS_VALUE="{row_id}"/></Series>'
        return {
            "price_bars": make_bars((str(key), week(key), 5 + row_id), first_id=row_id)[
                0
            ],
            "commodity_prices": (row_id, str(key), week(0), 5 + row_id, fetched_at),
            "cpi_indices": (row_id, str(key), str(key), month(0), 100, fetched_at),
            "cpi_responses": (row_id, fetched_at, 200, body),
            "food_products": product(row_id, str(key), brand=str(key)),
        }

    def read_near_spy(table, keys_df):
        pruned_df = original_read_near(table, keys_df)
        bucket_reads.append({Path(file).parent.name for file in pruned_df.inputFiles()})
        return pruned_df

    keys = [str(key) for key in range(40)]
    bucket_reads = []
    original_read_near = Table.read_near
    pairs = list(zip(keys, keys))
    tickers = [(key, key, False, 0, 1) for key in keys]
    write_tables(
        tmp_path,
        fx_rates=[],
        category_bridge=pairs,
        cpi_series=pairs,
        commodity_tickers=tickers,
    )
    for batch in (
        [make_input_rows(key, key) for key in range(40)],
        [make_input_rows(7, 99)],
    ):
        for table in STREAMS[name][0]:
            write_input_batch(
                tmp_path, table, arrow(table, [row[table] for row in batch])
            )
        assert getattr(jobs, name)(spark, str(tmp_path), out_dir).count() == 40
        monkeypatch.setattr(Table, "read_near", read_near_spy)
    assert bucket_reads and all(len(buckets) == 1 for buckets in bucket_reads)
    assert "state" not in {
        path.name for path in Path(out_dir, name, "_checkpoint").iterdir()
    }


@pytest.mark.usefixtures("built_in_code_lists")
def test_price_ingest_applies_corrections_and_ignores_stale_or_invalid_bars(
    spark, tmp_path, out_dir
):
    def ingest_bars(first_id: int, *closes: float | None):
        bars = make_bars(
            *[("CC=F", week(i), close) for i, close in enumerate(closes)],
            first_id=first_id,
        )
        write_input_batch(tmp_path, "price_bars", arrow("price_bars", bars))
        return jobs.stream_price_ingest(spark, str(tmp_path), out_dir).select(
            "price_usd", "row_id"
        )

    assert_rows_equal(ingest_bars(10, 4000), [(4000, 10)])
    assert_rows_equal(ingest_bars(0, 3000, 5000), [(4000, 10), (5000, 1)])
    assert_rows_equal(ingest_bars(20, None, 6000), [(4000, 10), (6000, 21)])
    assert_rows_equal(ingest_bars(30, None), [(4000, 10), (6000, 21)])


@pytest.mark.usefixtures("built_in_code_lists")
def test_stream_recovers_when_published_source_is_replaced_before_restart(
    spark, tmp_path, out_dir, stop_before_commit
):
    def extract_and_stream(*closes: float):
        bars = make_bars(*[("CC=F", week(i), close) for i, close in enumerate(closes)])
        ingest_prices(
            spark, write_tables(tmp_path, price_bars=bars), str(tmp_path / "raw")
        )
        return jobs.stream_momentum(spark, str(tmp_path / "raw"), out_dir).select(
            "price_usd", "wow_change_pct"
        )

    assert_rows_equal(extract_and_stream(4000), [(4000, None)])
    stop_before_commit(
        "board", Table(spark, f"{out_dir}/stream_momentum", "board").next_number()
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        extract_and_stream(4000, 5000)
    assert_rows_equal(extract_and_stream(4000, 5000, 6000), [(6000, 20)])
