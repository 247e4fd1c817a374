import os
from pathlib import Path

import pytest

from shelfgap.jobs import discover_jobs
from shelfgap.session import build_session
from shelfgap.sources.schemas import INPUTS
from shelfgap.sources.store import Table
from shelfgap.sources.tables import BUILT_IN, CODE_LISTS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a large UTC offset and DST to verify that results do not depend on it.
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUTS, ()))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def built_in_code_lists(spark):
    spark.conf.set(CODE_LISTS_SETTING, BUILT_IN)
    yield
    spark.conf.unset(CODE_LISTS_SETTING)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job by name against a temporary directory containing only the given tables."""
    return lambda name, **tables: discover_jobs()[name](
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table's latest write, keyed by table name."""
    plans, original_write = {}, Table._write

    def capture_plan_and_write(table, df, *args, **kwargs):
        plans[Path(table.path).name] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    return plans


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a one-time failure after a table version is written but before it is committed."""

    def inject_failure(table_name: str, version_number: int) -> None:
        original_commit = Table._commit

        def commit_or_fail(table, version):
            if (
                table.path.endswith(f"/{table_name}")
                and version.number == version_number
            ):
                monkeypatch.setattr(Table, "_commit", original_commit)
                raise Stopped(table.path)
            return original_commit(table, version)

        monkeypatch.setattr(Table, "_commit", commit_or_fail)

    return inject_failure
