"""Mixing sources to target weights by hierarchical budgeting, with built-in functions only.

The token budget flows down a tree such as domain, language and source. Each node divides its budget among its
children by their weights, but gives none more than its subtree can supply. What a child cannot use goes to its
siblings, and only when they are all exhausted to the siblings of its parent. A leaf then reads its documents in
seeded order, epoch after epoch, until its budget is spent.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    posexplode,
    regexp_count,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfgap.llm.frames import lookup_join
from shelfgap.session import materialize

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """What to mix.

    `levels` names the columns of the tree from the top down. `weights` gives a node's weight among its siblings by
    its path, such as `("news",)` or `(ANY, "en")`; the last path that fits decides, and the default is 1. The budget
    is `tokens`, or else `corpus_share` of all tokens. No document is used more than `max_epochs` times.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or min(
                self.tokens or 0,
                self.corpus_share,
                self.max_epochs,
                *self.weights.values()
            )
            < 0
        ):
            raise ValueError(
                "A recipe needs a level, and its weights, budget and epochs must not be negative."
            )

    def weight(self, depth: int) -> Column:
        """The weight of the node at `depth` on a `path`."""
        weight = lit(1.0)
        for path, value in self.weights.items():
            if len(path) == depth:
                fits = [
                    col("path")[level].eqNullSafe(name)
                    for level, name in enumerate(path)
                    if name != WILDCARD
                ]
                weight = when(
                    reduce(operator.and_, fits, lit(True)), float(value)
                ).otherwise(weight)
        return weight


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space, as a stand-in for tokens; 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureConfig,
    tokens: Column | None = None,
    into: str = "epoch",
) -> DataFrame:
    """Each selected row of `docs(doc_id, text, levels...)` once for every epoch that uses it, numbered in `into`.

    `tokens` measures a document, by default in words. A leaf takes the prefix whose size is nearest to its budget.
    If all leaves together cannot fill the budget, each gives what it has.

    A null in a level is a node like any other. Documents without tokens, such as null and empty texts, are never
    selected, and a long one is taken whole or not at all. The order follows from the seed, the id and the text, so
    repeated rows tie, and are taken or left together. Other columns pass through, except an earlier `into`. An
    empty table gives no rows.
    """
    rows = _with_token_counts(docs.drop(into), recipe, tokens)
    sizes = materialize(rows.drop("doc")).where(col("tokens") > 0)
    leaves = materialize(_compute_leaf_budgets(sizes, recipe))
    plan = materialize(_compute_sampling_cutoffs(sizes, leaves, recipe))
    uses = when(
        col("tokens") > 0,
        col("epochs") + (_sampling_key(recipe) <= col("last_draw")).cast("int"),
    )
    return (
        lookup_join(rows, plan, "path", spread_by="key")
        .select("doc", posexplode(array_repeat(lit(True), uses.cast("int"))))
        .select("doc.*", col("pos").alias(into))
    )


def compute_token_budgets(
    docs: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """What `mix` would aim at: for each leaf's `path`, its `documents`, their `tokens` and its `budget`."""
    sizes = _with_token_counts(docs, recipe, tokens).where(col("tokens") > 0)
    return _compute_leaf_budgets(sizes, recipe)


def _with_token_counts(
    docs: DataFrame, recipe: MixtureConfig, tokens: Column | None
) -> DataFrame:
    return docs.select(
        struct("*").alias("doc"),
        array(*[col(level).cast("string") for level in recipe.levels]).alias("path"),
        xxhash64("doc_id", "text").alias("key"),
        (word_count(col("text")) if tokens is None else tokens.cast("long")).alias(
            "tokens"
        ),
    )


def _compute_leaf_budgets(sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    depths = range(1, len(recipe.levels) + 1)
    is_wanted = reduce(operator.and_, [recipe.weight(depth) > 0 for depth in depths])
    leaves = materialize(
        sizes.groupBy("path")
        .agg(count("*").alias("documents"), F.sum("tokens").alias("tokens"))
        .withColumn(
            "supply",
            when(is_wanted, floor(col("tokens") * recipe.max_epochs)).otherwise(0),
        )
    )
    total = (
        F.sum("tokens") * recipe.corpus_share
        if recipe.tokens is None
        else lit(float(recipe.tokens))
    )
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total.alias("budget")
    )
    for depth in depths:
        children = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("supply").alias("supply")
        )
        children = children.where(col("supply") > 0).withColumn(
            "parent", F.slice("path", 1, depth - 1)
        )
        nodes = _allocate_sibling_budgets(
            children.join(nodes.toDF("parent", "budget"), "parent"),
            recipe.weight(depth),
        )
    budget = coalesce(F.round("budget").cast("long"), lit(0))
    return leaves.join(nodes, "path", "left").select(
        "path", "documents", "tokens", budget.alias("budget")
    )


def _allocate_sibling_budgets(children: DataFrame, weight: Column) -> DataFrame:
    """Water filling: siblings get the same tokens per unit of weight, or their whole supply if that is less.

    Supposing any number of the scarcest siblings exhausted gives a rate for the others, and the greatest is true.
    """
    siblings = Window.partitionBy("parent")
    scarce_first = siblings.orderBy(col("supply") / weight, "path")
    scarce_last = siblings.orderBy(desc(col("supply") / weight), desc("path"))
    left = col("budget") - F.sum("supply").over(scarce_first) + col("supply")
    rated = children.withColumn("rate", left / F.sum(weight).over(scarce_last))
    return rated.select(
        "path", least("supply", F.max("rate").over(siblings) * weight).alias("budget")
    )


def _sampling_key(recipe: MixtureConfig) -> Column:
    """A document's place in the order of the epoch that follows its leaf's full `epochs`."""
    return xxhash64(lit(recipe.seed), "epochs", "key")


def _compute_sampling_cutoffs(
    sizes: DataFrame, leaves: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """For each leaf, its full `epochs` and the `last_draw` that the next epoch still takes.

    No leaf is sorted. Its tokens are summed over ranges of draws, and only the range where the budget ends is opened.
    A leaf of n documents has √n ranges of √n documents, which bounds both windows.
    """
    targets = leaves.select(
        "path",
        expr("budget div tokens").alias("epochs"),
        (col("budget") % col("tokens")).alias("rest"),
        ceil(sqrt("documents")).alias("buckets"),
    )
    drawn = (
        lookup_join(sizes, targets, "path", spread_by="key")
        .withColumn("draw", _sampling_key(recipe))
        .withColumn(
            "bucket",
            struct("path", floor((col("draw") / 2.0**64 + 0.5) * col("buckets"))),
        )
    )
    before = F.sum("tokens").over(
        Window.partitionBy("bucket.path").orderBy("bucket")
    ) - col("tokens")
    endings = materialize(
        drawn.groupBy("bucket", "rest")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("room", col("rest") - before)
        .where((col("room") >= 0) & (col("room") < col("tokens")))
        .select("bucket", "room")
    )
    middle = (
        F.sum("tokens").over(Window.partitionBy("path").orderBy("draw"))
        - col("tokens") / 2
    )
    return (
        lookup_join(drawn, endings, "bucket", spread_by="key")
        .groupBy("path", "epochs", "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("taken", when(middle < col("room"), col("draw")))
        .groupBy("path", "epochs")
        .agg(coalesce(F.max("taken"), F.min("draw") - 1).alias("last_draw"))
    )
