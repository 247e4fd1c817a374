"""Jobs that run the operators with production settings on a directory of tables. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from shelfgap.llm import (
    bpe,
    chat,
    digests,
    jaccard,
    mixing,
    policy,
    secrets,
    sharding,
    threshold_search,
    toxicity,
)
from shelfgap.llm.permutation_index import PermutationIndex
from shelfgap.sources.tables import read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's shingle count, near-duplicate component and match count."""
    policy.limit_arrow_batch_size(spark)
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's nearest neighbours by cosine similarity using a permutation index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        policy.select_query_vectors(vectors), policy.NEIGHBOURS
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-k inner product search over quantized embeddings for each query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return threshold_search.top_k(
        vectors, policy.select_query_vectors(vectors), policy.NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on the labels outside the held-out fold."""
    policy.limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(
        docs, policy.TOXICITY.training_labels(read_table(spark, data_dir, "labels"))
    )
    return policy.TOXICITY.verdicts(docs, model.score(col("text")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets detected in each document."""
    return digests.digest_spans(
        secrets.find_secrets(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning each document once per epoch that uses it."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    docs = docs.withColumns(
        {
            "domain": policy.domain(col("text")),
            "n_tokens": mixing.word_count(col("text")),
        }
    )
    sampled_docs = mixing.sample_mixture(docs, policy.MIXTURE_CONFIG, col("n_tokens"))
    return sampled_docs.select(
        "doc_id", *policy.MIXTURE_CONFIG.levels, "n_tokens", "epoch"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using documents labelled good outside the held-out fold as the reference."""
    policy.limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    return policy.QUALITY.verdicts(
        docs, policy.quality_score(docs, read_table(spark, data_dir, "labels"))
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    record_size = length(text_bytes).cast("long") + policy.RECORD_OVERHEAD_BYTES
    metadata_columns = [
        record_size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    ]
    docs = read_table(spark, data_dir, "documents").select("doc_id", *metadata_columns)
    sharded_docs = sharding.assign_shards(docs, policy.SHARDS)
    return sharded_docs.select(
        *docs.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    policy.limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return digests.digest_tokens(
        bpe.round_trip(docs, policy.vocabulary(tokenizer_path))
    ).drop("token_ids")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn."""
    return chat.build_chat_examples(read_table(spark, data_dir, "conversations"))
