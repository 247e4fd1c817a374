"""Strict JSON parsing. By default Spark accepts single quotes, NaN and trailing garbage."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)

JSON_MAP_SCHEMA = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_END_SENTINEL = "_shelfgap_end_of_document"


def parse_json_object(text: Column, fields: str | None = None) -> Column:
    """Parse a single JSON object as a struct of `fields` (default: a map); null if invalid or on schema mismatch.

    Spark stops parsing after the first value. To detect trailing content, the document is wrapped in an array
    with a sentinel, which is parsed as the second element only if nothing else follows the document.
    """
    element_schema = (
        f"struct<{fields}, {_END_SENTINEL}: string>" if fields else JSON_MAP_SCHEMA
    )
    body = _escape_bracket_strings(text, only_in_arrays=bool(fields))
    wrapped = concat(lit('{"values":['), body, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    parsed = from_json(
        wrapped,
        f"values array<{element_schema}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        document = get(result["values"], 0)
        sentinel = get(result["values"], 1)
        return when(
            result["unreadable"].isNull() & sentinel[_END_SENTINEL].isNotNull(),
            document,
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def _escape_bracket_strings(text: Column, only_in_arrays: bool) -> Column:
    """Prepend a space to strings starting with `{` or `[` to distinguish them from nested values read as strings."""
    opening_quote = r'[\[,]\s*+"' if only_in_arrays else '"'

    def escape_brackets(json_text: Column) -> Column:
        escaped = regexp_replace(json_text, opening_quote + r"(?=[{\[])", "$0 ")
        return when(
            json_text.contains('"{') | json_text.contains('"['), escaped
        ).otherwise(json_text)

    return transform(array(text), escape_brackets)[0]


def quote_json_numbers(text: Column) -> Column:
    """Quote numeric member values that Spark would otherwise reformat, such as `1.50`, `1e3` or `-0`.

    In valid JSON a quote after a letter ends a string, so string contents are never modified.
    """
    number_pattern = (
        r"-?+(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?+\d++)?+|[eE][+-]?+\d++)|-0"
    )
    return regexp_replace(
        text, rf'("(?<=\w")\s*+:\s*+)({number_pattern})(?=\s*+[,}}])', '$1"$2"'
    )


def members(text: Column) -> Column:
    """Parse a value from a valid JSON document as a map of strings; null if it is not an object."""
    return when(is_object(text), from_json(text, JSON_MAP_SCHEMA))


def parse_json_array(text: Column) -> Column:
    """Parse a value from a valid JSON document as an array of strings; null if it is not an array."""
    return when(text.startswith("["), from_json(text, "array<string>"))


def is_object(text: Column) -> Column:
    """Check whether a value from a valid JSON document is an object."""
    return text.startswith('{"') | (text == "{}")
