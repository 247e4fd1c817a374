import duckdb
import pytest


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Run a DuckDB query against the sample corpus and return its rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{sample_dir}/{table_name}.parquet'"
            )
        yield lambda query: connection.sql(query).fetchall()
