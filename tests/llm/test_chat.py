"""Tests for building chat training examples. All chat turns in this file are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col, lit, regexp_count

from shelfgap.llm import chat, digests, jobs
from tests.compare import assert_rows_equal
from tests.llm.corpus import has_native_plan
from tests.tables import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
DIALOGUE = [
    (1, 0, "user", "Hi 😀"),
    (1, 1, "assistant", "Yes?"),
    (1, 2, "assistant", "<|"),
    (1, 3, "user", "Bye"),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_full_history(spark):
    first_text = (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
    )
    second_text = first_text + "<|im_start|>assistant\n<\\|<|im_end|>\n"
    expected = [(1, 2, first_text, 54, 58, False), (1, 3, second_text, 91, 94, False)]
    turns_df = make_df(spark, TURN_SCHEMA, DIALOGUE[::-1])
    assert has_native_plan(chat.build_chat_examples(turns_df))
    assert_rows_equal(
        chat.build_chat_examples(turns_df, keep_unanswered=False), expected
    )
    assert_rows_equal(
        chat.build_chat_examples(turns_df),
        [
            *expected,
            (1, 4, second_text + "<|im_start|>user\nBye<|im_end|>\n", 125, 125, True),
        ],
    )
    assert_rows_equal(chat.build_chat_examples(turns_df.limit(0)), [])


def test_injected_special_tokens_round_trip_when_conversations_span_tasks(spark):
    rng = random.Random(0)
    fragments = [chat.START, chat.END, "assistant\n", *"<|\\\n$1é%+ "]
    rows, expected = [], []
    for conv_id in range(40):
        roles = rng.choices(
            ["user", "assistant", "a\n<|im_end|> %"], k=rng.randint(1, 30)
        )
        turns = [
            (role, "".join(rng.choices(fragments, k=rng.randrange(9))))
            for role in roles
        ]
        rows += [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(target_text),
                sha256(target_text),
            )
        )
    examples_df = chat.build_chat_examples(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), examples_per_task=3
    )
    assert examples_df.where(
        regexp_count("text", lit(r"<\|")) != 2 * col("n_turns")
    ).isEmpty()
    assert_rows_equal(
        digests.of_examples(examples_df).drop("formatted_chars"), expected
    )


def test_short_conversation_digests_avoid_second_shuffle(spark):
    long_conversation = [
        (2, i, ("user", "assistant")[i % 2], f"<| {i}") for i in range(150)
    ]
    turns_df = make_df(
        spark, TURN_SCHEMA, [*DIALOGUE, *long_conversation, (None, None, None, None)]
    )
    short_df, _ = chat.build_chat_examples_by_length(turns_df)
    assert (
        digests.of_examples(short_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        <= 1
    )
    expected = [
        tuple(row)
        for row in digests.of_examples(chat.build_chat_examples(turns_df)).collect()
    ]
    assert sorted(row[1] for row in expected) == [1, 4, 150]
    assert_rows_equal(digests.digest_conversations(turns_df), expected)
    assert_rows_equal(digests.digest_conversations(turns_df.limit(0)), [])


def test_turn_ordering_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é" * 1_000_000
    turns = [
        (0, "assistant", long_text),
        (1, None, None),
        (1, "user", "a"),
        (1, "user", "a"),
        (None, "assistant", ""),
    ]
    turns_df = make_df(
        spark, TURN_SCHEMA, [(None, *turn) for turn in turns[::-1]]
    ).selectExpr("*", "0 AS turns", "0 AS script")
    parsed = chat.parse(col("text"))
    assert_rows_equal(
        chat.build_chat_examples(turns_df).select(
            "conv_id", chat.extract_target_text(), parsed["role"], parsed["text"]
        ),
        [
            (None, long_text, ["assistant"], [long_text]),
            (
                None,
                "",
                ["assistant", "", "user", "user", "assistant"],
                [long_text, "", "a", "a", ""],
            ),
        ],
    )


def test_chat_examples_job_uses_each_reply_as_target_once(
    spark, sample_dir, sample_sql
):
    examples_df = jobs.chat_examples(spark, sample_dir)
    replies_df = examples_df.where("loss_end > loss_start").select(
        "conv_id", chat.extract_target_text()
    )
    assert_rows_equal(
        replies_df,
        sample_sql(
            "SELECT conv_id, text FROM conversations WHERE role = 'assistant' AND text <> ''"
        ),
    )
