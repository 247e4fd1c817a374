"""Test the ML models for holdout performance, empty input handling and look-ahead leakage."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfgap.defaults import EXPOSURES, HOLDOUT_START
from shelfgap.models import jobs
from shelfgap.sources import files
from tests.compare import assert_rows_equal, run_reference_sql
from tests.tables import FETCHED_AT, write_tables


def metrics(spark, out_dir: str, name: str) -> dict:
    return json.loads(
        Path(
            files.find_latest_version(spark, f"{out_dir}/{name}"), "metrics.json"
        ).read_text()
    )


def held_out(cases: dict[tuple, float]) -> list[tuple]:
    """Return (date, *series, value, value three months later) for each case in the holdout period."""
    return [
        (
            day,
            *series,
            value,
            cases.get(((day + pd.DateOffset(months=3)).date(), *series)),
        )
        for (day, *series), value in cases.items()
        if day >= HOLDOUT_START
    ]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_classifier_beats_majority_class_baseline(spark, sample_dir, out_dir):
    result = jobs.exposure_classifier(spark, sample_dir, out_dir)
    expected = [
        (
            (
                row["product_id"],
                "test" if row["product_id"][-1] in "01" else "train",
                row["exposure"],
            )
            if row["category"]
            else (row["product_id"], "unlabelled", None)
        )
        for row in run_reference_sql(sample_dir, "current_products").to_pylist()
    ]
    assert_rows_equal(result.select("product_id", "split", "rule_exposure"), expected)
    predictions = result.toArrow().to_pandas()
    assert (
        predictions.predicted_exposure.isin(EXPOSURES).all()
        and predictions.confidence.between(0, 1).all()
    )
    test_set = predictions[predictions.split == "test"]
    accuracy = (test_set.predicted_exposure == test_set.rule_exposure).mean()
    assert accuracy > test_set.rule_exposure.value_counts(normalize=True).max() + 0.2
    assert metrics(spark, out_dir, "exposure_classifier")["accuracy"] == pytest.approx(
        accuracy
    )


def test_classifier_ignores_case_and_does_not_train_on_test_rows(spark, tmp_path):
    def predict_exposures(subdir: str, products: list[tuple]) -> list[str]:
        rows = [
            (n, code, name, "A", category, None, None, FETCHED_AT)
            for n, (code, name, category) in enumerate(products)
        ]
        result = jobs.exposure_classifier(
            spark, write_tables(tmp_path / subdir, food_products=rows)
        )
        return [
            row.predicted_exposure for row in result.orderBy("product_id").collect()
        ]

    unseen = [("10", "SÜSSE", "Cacao"), ("11", "süße", "Cacao"), ("12", "", None)]
    assert predict_exposures("untrained", unseen) == ["Other"] * 3
    assert (
        predict_exposures("trained", [*unseen, ("13", "Süße", "Bonbons")])[:2]
        == ["Sugar"] * 2
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_early_warning_beats_current_score_baseline(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    result = jobs.squeeze_early_warning(spark, data_dir, out_dir)
    monthly_rows = (
        run_reference_sql(data_dir, "cost_shelf_points").drop_null().to_pylist()
    )
    cases = held_out(
        {
            (row["date"], row["inflation_category"], row["commodity"]): row["score"]
            for row in monthly_rows
        }
    )
    assert_rows_equal(
        result.drop("probability"),
        [
            (*case, None if future_score is None else future_score > 0)
            for *case, future_score in cases
        ],
    )
    predictions = result.toArrow().to_pandas()
    assert predictions.probability.between(0, 1).all()
    labelled = predictions.dropna().astype({"squeezed_later": bool})
    model_auc, baseline_auc = (
        area_under_roc(labelled[column], labelled.squeezed_later)
        for column in ("probability", "cost_squeeze_score")
    )
    assert model_auc > baseline_auc
    expected = {
        "cases": len(labelled),
        "area_under_roc": model_auc,
        "baseline_area_under_roc": baseline_auc,
    }
    assert metrics(spark, out_dir, "squeeze_early_warning") == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_forecast_beats_no_change_baseline(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    result = jobs.inflation_forecast(spark, data_dir, out_dir)
    monthly_rows = (
        run_reference_sql(data_dir, "fact_inflation")
        .select(["date", "category", "yoy_inflation_pct"])
        .drop_null()
        .to_pylist()
    )
    cases = held_out(
        {
            (row["date"], row["category"]): row["yoy_inflation_pct"]
            for row in monthly_rows
        }
    )
    assert_rows_equal(
        result.select("date", "category", "yoy_inflation_pct", "actual_yoy_pct"), cases
    )
    forecasts = result.toArrow().to_pandas()
    assert np.isfinite(forecasts.forecast_yoy_pct).all()
    model_mae, baseline_mae = (
        (forecasts[column] - forecasts.actual_yoy_pct).abs().mean()
        for column in ("forecast_yoy_pct", "yoy_inflation_pct")
    )
    assert model_mae < baseline_mae
    errors = {
        "mean_absolute_error": model_mae,
        "baseline_mean_absolute_error": baseline_mae,
    }
    expected = {"cases": forecasts.actual_yoy_pct.count(), **errors}
    assert metrics(spark, out_dir, "inflation_forecast") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (jobs.squeeze_early_warning, "squeezed_later"),
        (jobs.inflation_forecast, "actual_yoy_pct"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, outcome
):
    cutoff = date(2025, 3, 1)
    for name in ("commodity_prices", "cpi_indices", "category_bridge"):
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        before_cutoff = (
            table
            if name == "category_bridge"
            else table.filter(pc.field("obs_date") < cutoff)
        )
        pq.write_table(before_cutoff, tmp_path / f"{name}.parquet")
    full_result = job(spark, small_dir).drop(outcome)
    assert_rows_equal(
        job(spark, str(tmp_path)).drop(outcome),
        full_result.where(full_result.date < cutoff),
    )


def test_models_without_training_data_return_neutral_predictions(spark, small_dir):
    early_cutoff = date(2000, 1, 1)
    warnings = jobs.squeeze_early_warning(spark, small_dir, holdout_start=early_cutoff)
    assert_rows_equal(warnings.select("probability").distinct(), [(0.5,)])
    forecasts = (
        jobs.inflation_forecast(spark, small_dir, holdout_start=early_cutoff)
        .toArrow()
        .to_pandas()
    )
    assert np.isfinite(forecasts.forecast_yoy_pct).all()
    assert (forecasts.forecast_yoy_pct - forecasts.yoy_inflation_pct).median() == 0


@pytest.mark.parametrize(
    "job",
    [jobs.exposure_classifier, jobs.squeeze_early_warning, jobs.inflation_forecast],
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
