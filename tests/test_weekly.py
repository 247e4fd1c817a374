import json
import shutil
from pathlib import Path

import pandas as pd
import pytest

from shelfgap.plans.extracts import jobs as extracts
from shelfgap.plans.marts import star
from shelfgap.plans.marts.jobs import build_all_marts, fact_inflation
from shelfgap.plans.reports.jobs import risk_table
from shelfgap.plans.weekly import weekly_refresh
from shelfgap.sources import schemas
from shelfgap.sources.store import Table
from tests.compare import assert_rows_equal
from tests.tables import make_responses, write_tables


def get_table_versions(spark, base_dir: str) -> dict[str, int]:
    return {
        name: Table(spark, base_dir, name).next_number() - 1
        for name in (*schemas.RAW_TABLES, *star.TABLES)
    }


@pytest.mark.usefixtures("built_in_code_lists")
def test_correction_with_unchanged_file_size_updates_report(spark, tmp_path, out_dir):
    input_dir = write_tables(tmp_path / "in", cpi_responses=[], price_bars=[])
    Path(input_dir, "fx_responses").mkdir()
    for rate in (1.1, 1.2):
        Path(input_dir, "fx_responses", "rates.csv").write_text(
            f"TIME_PERIOD,OBS_VALUE\n2025-12-01,{rate}"
        )
        weekly_refresh(spark, input_dir, out_dir)
        assert (
            json.loads(Path(out_dir, "report.json").read_text("utf-8"))["kpis"][
                "fx_eur_usd"
            ]
            == rate
        )


def test_conflicting_series_resolve_by_latest_response_then_lowest_value_then_code(
    spark, tmp_path, out_dir
):
    def make_xml(*observations: tuple) -> str:
        template = (
            '<Series IDBANK="{}"><Obs TIME_PERIOD="2024-0{}" OBS_VALUE="{}"/></Series>'
        )
        return f"<Data>{''.join(template.format(*obs) for obs in observations)}</Data>"

    older = make_xml(("a", 1, 1), ("a", 2, 7), ("b", 2, 6), ("c", 3, 5), ("b", 3, 5))
    newer = make_xml(("c", 1, 9))
    input_dir = write_tables(
        tmp_path,
        cpi_responses=make_responses(older, newer),
        cpi_series=[(code, "Meat") for code in "abc"],
    )
    assert extracts.ingest_cpi(spark, input_dir, out_dir).count() == 6
    assert_rows_equal(
        fact_inflation(spark, out_dir).select("idbank", "cpi_index"),
        [("c", 9), ("b", 6), ("b", 5)],
    )
