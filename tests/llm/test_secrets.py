"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm import jobs, trigrams
from shelfgap.llm.secrets import RULES, SecretRule, find_secrets, redact_secrets
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOC_SCHEMA, has_native_plan
from tests.tables import make_df

ACCESS = "AKIA" + "X1" * 7
HEX = "0123456789abcdef"
TEXT_FRAGMENTS = [
    "Token",
    "passwd",
    "API_KEY",
    "secret",
    ": ",
    *'=" \né😀ſ',
    "abcdef",
    "AKIA",
    ACCESS,
    HEX,
]


def find_expected_spans(text: str | None) -> list[tuple]:
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_query(query: trigrams.TrigramQuery, text: str) -> bool:
    term_matches = [
        term in text if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    ]
    return all(term_matches) if query.needs_all else any(term_matches)


def test_find_secrets_matches_brute_force_scan(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)
    ]
    texts += [
        None,
        "token: password: abcdefghijklmnop",
        f"{HEX} " * 20_000,
        "z" * 1_000_000 + ACCESS,
    ]
    texts += [
        "é" * (trigrams.CHUNK_BYTES // 2 - 2) + " " * offset + ACCESS
        for offset in range(5)
    ]
    texts += [
        "ghp_" + "Z" * 36,
        "xoxb-" + "Z" * 10,
        "-----BEGIN RSA PRIVATE KEY-----\nZZ\n-----END RSA PRIVATE KEY-----",
    ]
    rows = [(n - 700, text, n) for n, text in enumerate(texts)] + [
        (None, ACCESS, -1),
        (0, ACCESS, -2),
        (0, ACCESS, -2),
    ]
    result_df = find_secrets(
        make_df(spark, f"{DOC_SCHEMA}, block long", rows).selectExpr(
            "*", "'old' AS spans"
        )
    )
    assert has_native_plan(result_df)
    assert sorted(
        (row.block, [tuple(span) for span in row.spans]) for row in result_df.collect()
    ) == sorted((case_id, find_expected_spans(text)) for _, text, case_id in rows)


def test_index_prefilters_candidates_except_for_rules_without_trigrams(spark):
    docs_df = make_df(
        spark, DOC_SCHEMA, [(1, f"{ACCESS} {HEX}"), (2, f"{ACCESS} {HEX}")]
    )
    result_df = find_secrets(
        docs_df, index=trigrams.build_trigram_index(docs_df.where("doc_id = 1"))
    )
    assert_rows_equal(
        result_df.select("doc_id", "spans.kind"), [(1, ["access", "hex"]), (2, ["hex"])]
    )
    assert_rows_equal(
        find_secrets(docs_df.limit(1), [SecretRule("digits", r"\d{10}")]).select(
            "spans.start"
        ),
        [([19],)],
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("ab[cd]e", {"abc", "bce", "abd", "bde"}),
        ("(abc)+.*(xyz)?", {"abc"}),
        ("abc|x", set()),
        ("[0-9a-f]{16,}", set()),
        (r"\p{L}abc", set()),
    ],
)
def test_regex_to_query_extracts_required_trigrams(pattern, expected):
    assert trigrams.regex_to_query(pattern).trigrams() == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    atoms = st.sampled_from(["a", "Bc", "def", "[gh]", "[^a]", ".", "é"])
    templates = st.sampled_from(
        [
            "{}{}",
            "(?:{}|{})",
            "(?:{})?{}",
            "{}(?:{})+",
            "(?:{}){{2}}{}",
            "(?i:{})(?:{})*",
        ]
    )
    pattern = data.draw(
        st.recursive(
            atoms,
            lambda children: st.builds(str.format, templates, children, children),
            max_leaves=8,
        )
    )
    assert matches_query(
        trigrams.regex_to_query(pattern),
        data.draw(st.from_regex(f"(?a){pattern}", fullmatch=True)).lower(),
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        f"😀 token={HEX}XY\ufeff and {ACCESS}": "😀 [SECRET]\ufeff and [SECRET]",
        f"{HEX}{ACCESS}": "[SECRET][SECRET]",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    docs_df = make_df(
        spark,
        f"{DOC_SCHEMA}, _spans long",
        [(n, text, n) for n, text in enumerate(cases)],
    )
    assert_rows_equal(
        redact_secrets(docs_df), [(n, text, n) for n, text in enumerate(cases.values())]
    )
    assert_rows_equal(redact_secrets(docs_df.limit(0)), [])


def test_secret_spans_job_counts_and_hashes_spans(spark, sample_dir, sample_sql):
    expected = []
    for doc_id, text in sample_sql("SELECT doc_id, text FROM documents"):
        spans = find_expected_spans(text)
        base_spans, all_spans = (
            ",".join(
                f"{kind}:{start}:{end}"
                for start, rule_index, end, kind in spans
                if rule_index < n
            )
            for n in (3, len(RULES))
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                all_spans,
            )
        )
    assert any("assign" in row[-1] and "hex" in row[-1] for row in expected)
    assert_rows_equal(jobs.secret_spans(spark, sample_dir), expected)
