"""Trigram index for prefiltering the documents that a regular expression can match (based on Cox, 2012).

A regex is compiled to a Boolean query over the trigrams that any match must contain. Postings are stored as bitmaps
over blocks of 64 ids, so the query is evaluated per block with bitwise operations and no trigram's full posting list
is ever collected in one place. The index is case-insensitive.
"""

import re
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    xxhash64,
)

BLOCK_BITS = 6
# Texts are exploded in overlapping chunks of this many bytes to bound array sizes for very long documents.
CHUNK_BYTES = 4_096
# A subexpression with more alternatives than these limits is treated as unknown, which only adds false positives.
MAX_CLASS_SIZE, MAX_STRINGS = 6, 64


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR over `terms`, each of which is a trigram or a nested query."""

    terms: tuple["str | Query", ...] = ()
    needs_all: bool = True

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query. A query with no trigrams matches every document."""
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(self, get_bitmap: Callable[[str], Column]) -> Column:
        """Evaluate the query with bitwise AND/OR over the posting bitmaps returned by `get_bitmap`."""
        bitmaps = [
            get_bitmap(term) if isinstance(term, str) else term.evaluate(get_bitmap)
            for term in self.terms
        ]
        return reduce(
            Column.bitwiseAND if self.needs_all else Column.bitwiseOR, bitmaps
        )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build the trigram query that any match of `pattern` must satisfy. Java-only syntax yields a match-all query."""
    try:
        with warnings.catch_warnings(action="error"):
            return _analyse_sequence(regex_parser.parse(pattern, re.ASCII))[1]
    except (re.error, ValueError, Warning):
        return TrigramQuery()


def doc_key() -> Column:
    """Return the numeric key that a document is indexed under. Key collisions only add false positives."""
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def block_id(key: Column) -> Column:
    """Return the id of the block containing `key`."""
    return shiftright(key, BLOCK_BITS)


def bit_mask(key: Column) -> Column:
    """Return the bit mask for `key` within its block."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, 1 << BLOCK_BITS).cast("int")
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of `docs(doc_id, text)` with one document `bitmap` per `trigram` and `block`.

    The index can be persisted and reused across scans. When used directly, only the queried trigrams are shuffled.
    """
    encoded = docs.select(
        doc_key().alias("key"), F.lower("text").cast("binary").alias("data")
    )
    starts = sequence(lit(1), greatest(length("data"), lit(1)), lit(CHUNK_BYTES))
    chunks = transform(starts, lambda start: substring("data", start, CHUNK_BYTES + 2))
    return (
        encoded.select("key", explode(chunks).alias("chunk"))
        .where(length("chunk") >= 3)
        .withColumn("at", explode(sequence(lit(1), length("chunk") - 2)))
        .select("key", substring("chunk", col("at"), 3).cast("string").alias("trigram"))
        .groupBy("trigram", block_id(col("key")).alias("block"))
        .agg(bit_or(bit_mask(col("key"))).alias("bitmap"))
    )


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each `block` that contains a candidate, with its per-query `bitmaps`. Every query must have trigrams."""
    query_trigrams = sorted(set().union(*[query.trigrams() for query in queries]))
    bitmaps = [
        query.evaluate(lambda trigram: coalesce(col("lists")[trigram], lit(0)))
        for query in queries
    ]
    return (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("trigram", "bitmap"))).alias("lists"))
        .select("block", array(*bitmaps).cast("array<long>").alias("bitmaps"))
        .where(exists("bitmaps", lambda bitmap: bitmap != 0))
    )


# Analysis of a subexpression: its exact match set (None if unknown or too large) and the query its matches satisfy.
_RegexInfo = tuple[set[str] | None, TrigramQuery]


def _analyse_sequence(items) -> _RegexInfo:
    strings, is_exact, required = {""}, True, []
    for item in items:
        node_strings, query = _analyse_node(*item)
        if node_strings is not None and len(strings) * len(node_strings) <= MAX_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in node_strings}
        else:
            required += [_strings_to_query(strings), query]
            strings, is_exact = node_strings or {""}, False
    terms = tuple(
        dict.fromkeys(
            query for query in (*required, _strings_to_query(strings)) if query.terms
        )
    )
    return strings if is_exact else None, TrigramQuery(terms)


def _analyse_node(opcode, argument) -> _RegexInfo:
    match opcode.name:
        case "LITERAL":
            return _expand_character_class([(opcode, argument)]), TrigramQuery()
        case "IN":
            return _expand_character_class(argument), TrigramQuery()
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}, TrigramQuery()
        case "SUBPATTERN":
            return _analyse_sequence(argument[-1])
        case "BRANCH":
            strings, queries = zip(*map(_analyse_sequence, argument[1]))
            return None if None in strings else set().union(*strings), _any_of(queries)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            lower, upper, body = argument
            strings, query = _analyse_sequence(body)
            return strings | {""} if strings and (lower, upper) == (0, 1) else None, (
                query if lower else TrigramQuery()
            )
    return None, TrigramQuery()


def _expand_character_class(members) -> set[str] | None:
    """Expand a small class of printable ASCII characters to a lowercase set. Return None for any other class."""
    code_points = []
    for opcode, argument in members:
        if opcode.name not in ("LITERAL", "RANGE"):
            return None
        code_points += (
            [argument]
            if opcode.name == "LITERAL"
            else range(argument[0], argument[1] + 1)
        )
    can_expand = len(code_points) <= MAX_CLASS_SIZE and all(
        0x20 <= cp < 0x7F and cp != ord("[") for cp in code_points
    )
    return {chr(cp).lower() for cp in code_points} if can_expand else None


def _strings_to_query(strings: set[str]) -> TrigramQuery:
    clauses = {
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    }
    minimal_clauses = sorted(
        sorted(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    )
    return _any_of([TrigramQuery(tuple(clause)) for clause in minimal_clauses])


def _any_of(queries: Sequence[TrigramQuery]) -> TrigramQuery:
    return (
        TrigramQuery(tuple(queries), needs_all=False)
        if all(query.terms for query in queries)
        else TrigramQuery()
    )
