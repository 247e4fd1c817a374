import random

import pytest
from pyspark.sql.functions import col, length, lit, sha2, size

import corpus_pipeline
from shelfgap.llm import secrets
from shelfgap.session import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_prose
from tests.tables import make_df

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "domain",
    "epoch",
    "spans",
    "path",
    "_domain",
    "component_id",
    "doc",
    "row",
    "key",
    "a.b",
)


@pytest.fixture(scope="module")
def outputs(spark, small_dir):
    """Return the input DataFrame (sample documents plus edge cases), followed by the output of each stage."""
    rng = random.Random(0)
    duplicate_row = (-3, generate_prose(rng), None, None, None)
    # This credential is fake.
    secret_row = (-4, generate_prose(rng, 60) + " token=" + "Z" * 20, "en", "src0", 0)
    edge_case_rows = [
        (-1, None, "en", "src0", None),
        (-2, "", "en", "src0", 0),
        duplicate_row,
        duplicate_row,
        secret_row,
    ]
    edge_case_rows += [
        (None, generate_prose(rng), None, None, None),
        (-5, generate_prose(rng, 20_000), "en", None, 1),
    ]
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet").unionByName(
        make_df(spark, DOC_SCHEMA, edge_case_rows)
    )
    stage_dfs = [docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir)))
    return stage_dfs


def test_all_stages_except_last_preserve_schema(outputs):
    for df in outputs[1:-1]:
        assert df.dtypes == outputs[0].dtypes
    assert_rows_equal(
        outputs[-1].select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).distinct(),
        [("mine",) * len(CONFLICTING_COLUMNS)],
    )


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(
    spark, outputs, small_dir
):
    retained_ids = {row.doc_id for row in outputs[1].collect()}
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.95 * len(labels)
    assert not retained_ids & {-1, -2}


def test_deduplication_keeps_one_document_per_cluster(outputs):
    deduplicated_rows = outputs[2].collect()
    assert (
        len({row.text for row in deduplicated_rows})
        == len(deduplicated_rows)
        < outputs[1].select("text").distinct().count()
    )
    assert [row.doc_id for row in deduplicated_rows].count(-3) == 1


def test_redaction_removes_all_secrets_and_preserves_row_count(outputs):
    secrets_before_df, secrets_after_df = (
        secrets.find_secrets(df).where(size("spans") > 0) for df in outputs[2:4]
    )
    assert (
        secrets_before_df.count()
        == outputs[3].where(col("text").contains("[SECRET]")).count()
        > 0
    )
    assert secrets_after_df.isEmpty()
    assert (
        outputs[3].where(col("n_chars") == length("text")).count() == outputs[2].count()
    )


def test_mixture_is_downsampled_upsampled_and_fully_tokenized(outputs):
    assert outputs[4].select("doc_id").distinct().count() < min(
        outputs[3].count(), outputs[4].count()
    )
    assert_rows_equal(
        outputs[5].select("doc_id", "decoded_sha256"),
        outputs[4].select("doc_id", sha2("text", 256)),
    )


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    make_df(spark, DOC_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
