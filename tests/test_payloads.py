"""Compare the payload readers with Python's standard library parsers.

Inputs include the sample payloads and synthetic ones, corrupted at each position by truncation or character deletion.
"""

import csv
import io
import json
from functools import partial
from pathlib import Path
from xml.parsers import expat

import pyarrow.parquet as pq

from shelfgap.plans.quality.documents import PRODUCT_PAGE_KEYS, check_documents
from shelfgap.sources.csv_payloads import csv_records
from shelfgap.sources.json_payloads import product_entries
from shelfgap.sources.xml_payloads import xml_observations
from tests.compare import assert_rows_equal
from tests.tables import make_df

CSV = 'TITLE,"OBS_VALUE",TIME_PERIOD\r\n"a, ""b""",1.1,2024-01-02\r\n\r\n"c\nd","1.2","2024-01-03"\r\n'
XML = """<!-- release -->
<m:Data xmlns:m="urn:m"><m:Header><m:ID>é &amp; ü</m:ID></m:Header><m:DataSet>
<Series IDBANK="001"><Obs TIME_PERIOD="2024-01" OBS_VALUE="1.5"/><!-- <Obs/> --><m:Obs OBS_VALUE='2'></m:Obs></Series>
<Series><Obs TIME_PERIOD="2024-02"/></Series></m:DataSet></m:Data>
"""
NESTED_XML = """<!DOCTYPE E [<!ELEMENT E ANY><!-- ]> -->]><E><E><Group><Series T=' IDBANK="x">' IDBANK="&#48;1">
<Series IDBANK="2"><Obs OBS_VALUE="1"/></Series><Series/><Part><Obs OBS_VALUE="&lt;2 "/></Part></Series></Group></E>
<Obs/><![CDATA[</E><Obs/>]]><!-- </E> --><Series><Obs TIME_PERIOD=""/><Observer/></Series></E><!-- </E> -->"""
JSON = r'{"count": 10, "products": [{"_id": "0\"1", "origins": null, "x": {"_id": [-1.5]}}, true, "{}", {"_id": 2.50}]}'


def generate_corrupted_payloads(payload: str) -> list[str]:
    return [
        payload[:pos] + suffix
        for pos in range(len(payload) + 1)
        for suffix in ("", payload[pos + 1 :])
    ]


def check(
    spark, sample_dir, feed, synthetic_payloads, reader, columns, reference_parser
) -> None:
    payloads = (
        synthetic_payloads
        + pq.read_table(Path(sample_dir, f"{feed}.parquet"))["payload"].to_pylist()
    )
    actual = reader(
        make_df(spark, "id long, payload string", enumerate(payloads))
    ).select("id", "body_state", *columns)
    expected, misquoted_ids = [], []
    for payload_id, payload in enumerate(payloads):
        try:
            rows = [(None, *row) for row in reference_parser(payload or "")] or [
                ("no_data", *[None] * len(columns))
            ]
        except (ValueError, expat.ExpatError):
            rows = [("malformed", *[None] * len(columns))]
        except csv.Error:
            misquoted_ids.append(payload_id)
            continue
        expected += [(payload_id, *row) for row in rows]
    assert_rows_equal(actual.where(~actual["id"].isin(misquoted_ids)), expected)


def test_csv_reader_matches_stdlib_parser(spark, sample_dir):
    fields = {"period": "TIME_PERIOD", "value": "OBS_VALUE"}

    def parse(payload: str) -> list:
        records = csv.DictReader(io.StringIO(payload, newline=""), strict=True)
        return [map(record.get, fields.values()) for record in records]

    check(
        spark,
        sample_dir,
        "fx_responses",
        generate_corrupted_payloads(CSV),
        partial(csv_records, fields=fields),
        list(fields),
        parse,
    )


def test_unclosed_quote_affects_only_its_own_line(spark):
    payload_df = make_df(spark, "payload string", [('A\n"open\n"1.1"\n"1.2',)])
    assert_rows_equal(
        csv_records(payload_df, {"a": "A"}).select("a"),
        [('"open',), ("1.1",), ('"1.2',)],
    )


def test_xml_reader_matches_stdlib_parser(spark, sample_dir):
    def parse(payload: str) -> list:
        rows, open_elements = [], []

        def handle_start_element(tag: str, attributes: dict) -> None:
            open_elements.append((tag.rpartition(":")[2], attributes))
            series = [attrs for name, attrs in open_elements if name == "Series"]
            if series and open_elements[-1][0] == "Obs":
                rows.append(
                    (
                        series[-1].get("IDBANK"),
                        attributes.get("TIME_PERIOD"),
                        attributes.get("OBS_VALUE"),
                    )
                )

        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler = (
            handle_start_element,
            lambda tag: open_elements.pop(),
        )
        parser.Parse(payload, True)
        return rows

    doctype, _, root = NESTED_XML.partition("]><")
    payloads = generate_corrupted_payloads(XML) + [
        f"{doctype}]>{body}" for body in generate_corrupted_payloads(f"<{root}")
    ]
    payloads.append(
        '<!DOCTYPE Series [<!ENTITY id "007">]><Series IDBANK="&id;"><Obs/></Series>'
    )
    check(
        spark,
        sample_dir,
        "cpi_responses",
        payloads,
        xml_observations,
        ["idbank", "period", "value"],
        parse,
    )


def test_json_reader_matches_stdlib_parser(spark, sample_dir):
    def parse(payload: str) -> list:
        products = (
            json.loads(payload, parse_int=str, parse_float=str).get("products") or []
        )
        return [
            (i, item.get("_id"), item.get("origins"))
            for i, item in enumerate(products)
            if isinstance(item, dict)
        ]

    columns = ["entry_index", "_id", "origins"]
    check(
        spark,
        sample_dir,
        "product_responses",
        generate_corrupted_payloads(JSON),
        product_entries,
        columns,
        parse,
    )


def test_well_formed_flag_matches_stdlib_parser(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payloads = generate_corrupted_payloads(JSON) + [
        JSON[:pos] + char + JSON[pos:]
        for pos in range(len(JSON) + 1)
        for char in "'\",]}0\t"
    ]
    actual = check_documents(
        make_df(spark, "id long, payload string", enumerate(payloads)),
        PRODUCT_PAGE_KEYS,
    )
    assert_rows_equal(
        actual.select("id", "well_formed"),
        list(enumerate(map(is_json_object, payloads))),
    )
