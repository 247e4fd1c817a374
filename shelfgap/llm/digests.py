"""Compact digests of large outputs, used to compare two runs without transferring the full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfgap.llm import chat
from shelfgap.llm.secrets import BASE_RULES


def digest_spans(secrets_df: DataFrame) -> DataFrame:
    """Summarize each `find_secrets` row as counts per base rule, a hash of those spans, and all spans serialized."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    base_digest = sha2(
        serialize_spans(F.filter("spans", lambda span: span.kind.isin(base_kinds))), 256
    )
    return secrets_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        base_digest.alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def digest_tokens(encoded_df: DataFrame) -> DataFrame:
    """Add `n_tokens` and a hash of the token ids to `round_trip` output, and replace the decoded text with its hash."""
    digest_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(digest_columns).drop("decoded")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Build chat examples from `turns` and apply `of_examples`. Only replies in long conversations are reshuffled."""
    short_digests, long_digests = map(
        of_examples, chat.build_chat_examples_by_length(turns)
    )
    return long_digests.unionByName(short_digests)


def of_examples(examples: DataFrame) -> DataFrame:
    """Summarize each conversation's turns and replies, as recovered from its examples' text and loss masks."""
    parsed_df = examples.select(
        "conv_id",
        when(col("is_whole"), chat.parse(col("text"))).alias("turns"),
        struct("loss_start", chat.extract_target_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    transcript = array_join(
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    hashed_df = parsed_df.withColumns(
        {"n_turns": size("turns"), "turns_sha256": sha2(transcript, 256)}
    )
    return hashed_df.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum(length("reply.text")).alias("loss_chars"),
        sha2(array_join(sort_array(collect_list("reply"))["text"], ""), 256).alias(
            "loss_sha256"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
