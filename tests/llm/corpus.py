"""Helpers for generating synthetic text and inspecting physical plans."""

import random
import re

from pyspark.sql import DataFrame

DOC_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, sentence_count: int = 8) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(sentence_count)
    )


def has_native_plan(df: DataFrame) -> bool:
    """Return whether the physical plan is free of Python operators, Cartesian products and nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
