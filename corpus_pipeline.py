"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones. Texts are never truncated, and empty input produces
empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfgap.llm import bpe, digests, jaccard, mixing, policy, secrets
from shelfgap.llm.frames import unique_column_name
from shelfgap.session import materialize
from shelfgap.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score, based on the text only. Null texts and texts with no words are dropped."""
    policy.limit_arrow_batch_size(spark)
    return docs.where(
        policy.quality_score(docs, read_table(spark, sf_dir, "labels"))
        >= policy.QUALITY.threshold
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group. Null ids are dropped."""
    policy.limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample domains, languages and sources to their target weights; a null language or source is its own group.

    A document appears once per epoch that samples it. Documents with no words are excluded.
    """
    domain_col = unique_column_name(docs, "domain")
    epoch_col = unique_column_name(docs, "epoch")
    config = replace(
        policy.MIXTURE_CONFIG, levels=(domain_col, *policy.MIXTURE_CONFIG.levels[1:])
    )
    return mixing.sample_mixture(
        docs.withColumn(domain_col, policy.domain(col("text"))), config, into=epoch_col
    ).drop(domain_col, epoch_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and digests of the ids and the decoded text. Null text is treated as empty."""
    policy.limit_arrow_batch_size(spark)
    return digests.digest_tokens(bpe.round_trip(docs, policy.vocabulary()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
