"""Finding and redacting credentials, with built-in functions only.

A rule is run only on the documents that the trigram index names as its candidates. A rule whose matches need not
hold any particular trigram is run on every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from shelfgap.llm import trigrams
from shelfgap.llm.frames import unique_column_name, bind_once, lookup_join, prefix_scan
from shelfgap.session import materialize

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost, non-overlapping matches of `pattern` whose `group` is long enough.

    The pattern is a Java regular expression that cannot match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, min_length=12, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules, and the published formats of further credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    into: str = "spans",
) -> DataFrame:
    """`docs(doc_id, text)` with the secrets of each whole text in the column `into`, which replaces an earlier one.

    A span has `start` and exclusive `end` in code points from 0, its `kind`, and the place of its `rule`. Spans are
    ordered by start and then by rule, and those of different rules may overlap. `index` may be the stored
    `trigrams.postings` of the same documents.

    A null or empty text has no spans. Every row comes back with all its columns, also a repeated one or one with a
    null id, and an empty table gives no rows.
    """
    queries = {
        place: query
        for place, rule in enumerate(rules)
        if (query := trigrams.regex_to_query(rule.pattern)).terms
    }
    index = trigrams.build_trigram_index(docs) if index is None else index
    blocks = materialize(trigrams.find_candidate_blocks(index, list(queries.values())))
    key = trigrams.doc_key()
    text = coalesce(col("doc.text"), lit(""))
    rows = docs.drop(into).select(
        struct("*").alias("doc"),
        key.alias("key"),
        trigrams.block_id(key).alias("block"),
    )
    found = [_find_spans(text, rule, place) for place, rule in enumerate(rules)]
    for number, place in enumerate(queries):
        is_candidate = (
            col("bitmaps")[number].bitwiseAND(trigrams.bit_mask(col("key"))) != 0
        )
        found[place] = when(is_candidate, found[place]).otherwise(_empty_spans())
    marked = lookup_join(rows, blocks, "block", spread_by="key", how="left")
    verified = marked.select(
        "doc", sort_array(concat(_empty_spans(), *found)).alias("spans")
    )
    return verified.select("doc.*", col("spans").alias(into))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[SECRET]"
) -> DataFrame:
    """`docs` with each stretch of overlapping secrets replaced by `marker`. Other texts, also null, stay the same."""
    spans = unique_column_name(docs, "spans")
    redacted = when(size(spans) == 0, col("text")).otherwise(
        _redact_spans(col("text"), col(spans), marker)
    )
    return (
        find_secrets(docs, rules, into=spans).withColumn("text", redacted).drop(spans)
    )


def _empty_spans() -> Column:
    return array().cast(_SPANS_SCHEMA)


def _find_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """No built-in function gives the places of all matches, but the lengths of matches and gaps add up to them."""
    pattern = lit(rule.pattern)

    def span(match: Column, end: Column) -> Column:
        return struct(end - length(match), lit(place), end, lit(rule.kind))

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        spans = zip_with(matches, ends, span)
        groups = regexp_extract_all(text, pattern, rule.group)
        kept = zip_with(
            spans,
            groups,
            lambda own, group: when(length(group) >= rule.min_length, own),
        )
        return when(
            size(matches) > 0, array_compact(kept).cast(_SPANS_SCHEMA)
        ).otherwise(_empty_spans())

    return bind_once(regexp_extract_all(text, pattern, 0), located)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """The text is cut as UTF-32, where a code point is found without counting those before it."""
    covered_to = array_prepend(prefix_scan(spans["end"], greatest), 0)
    next_start = array_append(spans["start"], length(text))

    def gaps(points: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            cut = substring(points, 4 * start + 1, 4 * (end - start))
            return when(
                end >= start, decode(concat(lit(_BYTE_ORDER_MARK), cut), "UTF-32")
            )

        return zip_with(covered_to, next_start, gap)

    return array_join(bind_once(encode(text, "UTF-32"), gaps), marker)
