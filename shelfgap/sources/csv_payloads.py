"""Parse CSV payloads stored in a column, each with its own header line.

Spark's CSV reader maps fields by position and would silently swap columns when payloads order them
differently. This module looks up the declared fields by name in each payload's header instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from shelfgap.functions.evaluation import evaluate_once

# Quotes are special only at the start of a field, where they may enclose commas, quotes and line breaks. An unclosed
# quote is treated as a literal, so it cannot consume later lines or let a truncated number parse as valid.
_FIELD = r'(?:"(?:[^"]++|"")*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
_LINE = rf"(?=[^\r\n\ufeff]){_FIELD}(?:,{_FIELD})*+"


def csv_records(bodies: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Explode `payload` into one row per data line, with the input columns, `line_index` and `fields` as strings.

    `fields` maps output columns to exact header names. A field missing from the header or line is null. A payload
    with no data lines yields one row with `body_state` set to `no_data`; only these rows retain `payload`.
    """
    passthrough_cols = [*bodies.columns, "body_state"]
    header = transform(_split_fields(get("_lines", 0)), _unquote)
    field_indices = {
        name: array_position("_header", label).cast("int") - 1
        for name, label in fields.items()
    }
    state = when(get("_lines", 1).isNull(), "no_data")
    data_lines = F.slice("_lines", 2, array_size("_lines"))
    return (
        bodies.withColumn(
            "_lines", evaluate_once(regexp_extract_all("payload", lit(_LINE), 0))
        )
        .withColumns(
            {
                "_header": header,
                "body_state": state,
                "payload": when(state.isNotNull(), col("payload")),
            }
        )
        .withColumns(field_indices)
        .select(
            *passthrough_cols,
            *fields,
            posexplode_outer(data_lines).alias("line_index", "_line"),
        )
        .withColumn("_values", evaluate_once(_split_fields(col("_line"))))
        .select(
            *passthrough_cols,
            "line_index",
            *[_unquote(get("_values", name)).alias(name) for name in fields],
        )
    )


def _split_fields(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
