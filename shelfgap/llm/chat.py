"""Chat formatting by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own: all turns up to it, of which only that reply is trained on. A turn
is written as `<|im_start|>role`, a line break, its text, `<|im_end|>` and a line break. In texts, a backslash is put
into every `<|`, and one more where some stand already; roles are URL-encoded. So no content can pose as a marker,
and the original can always be read back.
"""

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline_outer,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from shelfgap.llm.frames import bind_once, prefix_scan

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# The output of a conversation grows with the square of its length, so a long one is dealt out to several tasks.
EXAMPLES_PER_TASK = 32


def build_chat_examples(
    turns: DataFrame,
    keep_unanswered: bool = True,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """The examples of `turns(conv_id, turn, role, text)`.

    Each has `conv_id`, the `n_turns` that it holds, its `text`, the loss mask from `loss_start` up to `loss_end` in
    code points from 0, and whether it `is_whole`, that is, holds all turns. If a conversation does not end with a
    reply, `keep_unanswered` adds a whole example with an empty mask, so that no turn is lost.

    A null text or role is empty, and no text is cut; the whole example of a conversation must fit in one row. Turns
    are ordered by `turn` with nulls last, and ties by role and text. A repeated row is a further turn. Rows with a
    null `conv_id` form one conversation. Other columns are ignored, and an empty table gives no rows.
    """
    short, long = build_chat_examples_by_length(
        turns, keep_unanswered, examples_per_task
    )
    return long.unionByName(short)


def build_chat_examples_by_length(
    turns: DataFrame,
    keep_unanswered: bool = True,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """The rows of `expand` as two tables: those of the short conversations, and those of the long ones.

    The first is still partitioned by `conv_id`, so grouping it by conversation takes no further shuffle.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    in_order = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", role, text))
    )

    scripts = (
        turns.groupBy("conv_id")
        .agg(in_order.alias("turns"))
        .withColumn("written", transform("turns", _render_turn))
        .withColumns(
            {
                "script": array_join("written", ""),
                "targets": _target_spans(keep_unanswered),
            }
        )
    )
    is_long = size("turns") > 2 * examples_per_task
    firsts = sequence(lit(1), greatest(size("targets"), lit(1)), lit(examples_per_task))
    dealt = (
        scripts.where(is_long)
        .select("conv_id", "script", "targets", explode(firsts).alias("first"))
        .withColumn("targets", F.slice("targets", col("first"), examples_per_task))
        .repartition("conv_id", "first")
        .drop("first")
    )
    return _explode_examples(scripts.where(~is_long)), _explode_examples(dealt)


def escape_special_tokens(text: Column) -> Column:
    """The text with no `<|` left in it."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape_special_tokens(text: Column) -> Column:
    """The inverse of `escape`."""
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def extract_target_text() -> Column:
    """The original text under an example's loss mask."""
    return unescape_special_tokens(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def parse(text: Column) -> Column:
    """The original `role` and `text` of each turn in the text of an example."""

    def turn(written: Column) -> Column:
        header = instr(written, "\n")
        body = substring(written, header + 1, length(written) - header - len(END))
        return struct(
            url_decode(left(written, header - 1)).alias("role"),
            unescape_special_tokens(body).alias("text"),
        )

    return transform(
        F.filter(split(text, re.escape(START)), lambda _, at: at > 0), turn
    )


def _explode_examples(scripts: DataFrame) -> DataFrame:
    """Cut each `script` at each of its `targets`."""
    loss_end = col("end") - len(END)
    return (
        scripts.select("conv_id", "script", inline_outer("targets"))
        .where(col("n_turns").isNotNull())
        .select(
            "conv_id",
            "n_turns",
            left("script", "end").alias("text"),
            (loss_end - col("trained")).alias("loss_start"),
            loss_end.alias("loss_end"),
            "is_whole",
        )
    )


def _render_turn(turn: Column) -> Column:
    return concat(
        lit(START),
        url_encode(turn["role"]),
        lit("\n"),
        escape_special_tokens(turn["text"]),
        lit(END),
    )


def _target_spans(keep_unanswered: bool) -> Column:
    """For each example of `turns`, as they are `written`: where it ends, and how much before the marker is trained."""

    def ending_at(ends: Column) -> Column:
        def target(turn: Column, at: Column) -> Column:
            is_reply = turn["role"] == TRAINED_ROLE
            is_whole = at + 1 == size(ends)
            trained = when(
                is_reply, length(escape_special_tokens(turn["text"]))
            ).otherwise(0)
            fields = {
                "n_turns": at + 1,
                "end": ends[at],
                "trained": trained,
                "is_whole": is_whole,
            }
            example = struct(*[value.alias(name) for name, value in fields.items()])
            return when(is_reply | (is_whole & keep_unanswered), example)

        return array_compact(transform("turns", target))

    return bind_once(
        prefix_scan(transform("written", lambda turn: length(turn)), operator.add),
        ending_at,
    )
