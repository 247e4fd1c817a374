"""Parse a column of statistical XML messages, with `Series` elements at any depth containing `Obs` elements.

Spark's XML reader needs to know the depth of every element, so it is used to check well-formedness, not to find tags.
In well-formed XML, every `<` outside comments and similar sections opens a tag, so regexes can match tags exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_xml,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from shelfgap.functions.evaluation import evaluate_columns_once, evaluate_once

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_ATTRIBUTES = rf"""(?:[^>"']++|{_QUOTED})*+"""
_NAMESPACE_PREFIX = r"(?:[^\s:=<>/]++:)?+"
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_XML_MISC = rf"(?:\s++|{_COMMENT_OR_PI})*+"
_DOCTYPE = rf"""<!DOCTYPE\s(?:[^>\["']++|{_QUOTED}|\[(?:{_COMMENT_OR_PI}|{_QUOTED}|[^\]"'])*+\])*+>"""
_PROLOG = rf"(?s)\A\ufeff?({_XML_MISC})({_DOCTYPE})?+"
# Expand only short, plain-text entities to prevent entity expansion and external entity (XXE) attacks.
_ENTITY = r"""<!ENTITY\s++([\w.-]++)\s++(["'])([^"'<&%]{0,200}+)\2\s*+>"""

_OBS = rf"<{_NAMESPACE_PREFIX}Obs(?=[\s/>]){_ATTRIBUTES}>"
_BEFORE_SERIES_TAG = rf"(?=</?+{_NAMESPACE_PREFIX}Series[\s/>])"
_SERIES_START_TAG = rf"\A<{_NAMESPACE_PREFIX}Series(?=[\s>]){_ATTRIBUTES}(?<!/)>"
_SERIES_END_TAG = rf"\A</{_NAMESPACE_PREFIX}Series\s*+>"


def xml_observations(bodies: DataFrame) -> DataFrame:
    """Explode `payload` into one row per observation, with its position and `idbank`, `period` and `value` as strings.

    Other input columns pass through. Elements match by local name in any namespace, and an `Obs` belongs to its
    nearest enclosing `Series`. A body without observations yields a single row. Only these rows retain `payload` and
    have a `body_state`: `malformed` or `no_data`.
    """
    passthrough_cols = [*bodies.columns, "body_state"]
    xml = col("_text")
    stripped_xml = regexp_replace(xml, rf"(?s){_COMMENT_OR_PI}|<!\[CDATA\[.*?\]\]>", "")
    body_state = when(col("_series").isNull(), "malformed").when(
        size("_series") == 0, "no_data"
    )
    obs_attributes = {"period": "TIME_PERIOD", "value": "OBS_VALUE"}
    return (
        bodies.withColumn("_text", evaluate_once(_strip_doctype(col("payload"))))
        .withColumn(
            "_pieces",
            evaluate_once(
                when(_is_well_formed(xml), split(stripped_xml, _BEFORE_SERIES_TAG))
            ),
        )
        .withColumn("_series", evaluate_once(_series(col("_pieces"))))
        .withColumns(
            {
                "body_state": body_state,
                "payload": when(body_state.isNotNull(), col("payload")),
            }
        )
        .select(
            *passthrough_cols, posexplode_outer("_series").alias("series_index", "_one")
        )
        .select(
            *passthrough_cols,
            "series_index",
            "_one.idbank",
            posexplode_outer("_one.tags").alias("obs_index", "_tag"),
        )
        .select(
            "*",
            evaluate_columns_once(
                *[
                    _extract_attribute(col("_tag"), name).alias(column)
                    for column, name in obs_attributes.items()
                ]
            ),
        )
        .select(
            *passthrough_cols, "series_index", "obs_index", "idbank", *obs_attributes
        )
    )


def _strip_doctype(xml: Column) -> Column:
    """Remove the DOCTYPE declaration and expand the entities it defines."""

    def expand_entity(acc: Column, declaration: Column) -> Column:
        name, value = (regexp_extract(declaration, _ENTITY, group) for group in (1, 3))
        return replace(acc, concat(lit("&"), name, lit(";")), value)

    declarations = regexp_extract_all(regexp_extract(xml, _PROLOG, 2), lit(_ENTITY), 0)
    return aggregate(declarations, regexp_replace(xml, _PROLOG, "$1"), expand_entity)


def _is_well_formed(xml: Column) -> Column:
    """Check that the XML is well formed, including content after the root element, which Spark's parser ignores.

    The first and last tags are given a distinct name, so parsing fails unless they belong to the same element.
    """
    root_pattern = rf"(?s)\A({_XML_MISC}<)([^\s/>]++)({_ATTRIBUTES}(?<!/)>.*</)\2(\s*+>){_XML_MISC}\z"
    renamed_xml = regexp_replace(xml, root_pattern, "$1$2.root$3$2.root$4")
    parsed = from_xml(
        renamed_xml,
        "unused string, unreadable string",
        {"columnNameOfCorruptRecord": "unreadable"},
    )
    has_single_root = xml.rlike(root_pattern) | xml.rlike(
        rf"(?s)\A{_XML_MISC}<{_ATTRIBUTES}(?<=/)>{_XML_MISC}\z"
    )
    return has_single_root & parsed["unreadable"].isNull()


def _series(fragments: Column) -> Column:
    """Extract `idbank` and observation `tags` from fragments inside a Series. Each ends at the next Series tag."""

    def update_tag_stack(stack: Column, fragment: Column) -> Column:
        pushed = concat(regexp_extract_all(fragment, lit(_SERIES_START_TAG), 0), stack)
        return when(
            fragment.rlike(_SERIES_END_TAG), F.slice(stack, 2, size(stack))
        ).otherwise(pushed)

    def parse_fragment(fragment: Column, index: Column) -> Column:
        open_tags = aggregate(
            F.slice(fragments, 1, index + 1),
            array().cast("array<string>"),
            update_tag_stack,
        )
        series_tag = coalesce(
            regexp_substr(fragment, lit(_SERIES_START_TAG)), get(open_tags, 0)
        ).alias("series")
        return when(
            fragment.rlike(_OBS),
            struct(
                series_tag, regexp_extract_all(fragment, lit(_OBS), 0).alias("tags")
            ),
        )

    series_fragments = F.filter(
        transform(fragments, parse_fragment), lambda x: x["series"].isNotNull()
    )
    return transform(
        series_fragments,
        lambda x: x.withField("idbank", _extract_attribute(x["series"], "IDBANK")),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    """Return an attribute's value, or null. Only the rare values with references, tabs or line breaks are parsed."""

    def decode_value(quoted: Column) -> Column:
        element = concat(lit("<a v="), quoted, lit("/>"))
        parsed = from_xml(element, "_v string", {"ignoreSurroundingSpaces": "false"})[
            "_v"
        ]
        unquoted = substring(quoted, 2, length(quoted) - 2)
        return when(quoted.rlike(r"[&\t\n\r]"), parsed).when(quoted != "", unquoted)

    preceding_attrs = rf"(?:\s++[^\s=]++\s*+=\s*+(?:{_QUOTED}))*?"
    equals = r"\s*+=\s*+"
    raw_value = regexp_extract(
        tag,
        rf"\A[^\s>]++{preceding_attrs}\s++{_NAMESPACE_PREFIX}{name}{equals}({_QUOTED})",
        1,
    )
    return transform(array(raw_value), decode_value)[0]
