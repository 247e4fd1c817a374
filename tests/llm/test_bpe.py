import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfgap.llm import bpe, jobs, policy
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOC_SCHEMA, generate_prose
from tests.tables import make_df

TEXT_FRAGMENTS = [
    *"'''sdtmvre  \n\ta1!é٣日😀\0\x1c\x85\xa0",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return policy.vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], policy.TOKENIZER_FILE))
    )


def get_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == [get_token_ids(library, text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == texts


def test_encode_matches_reference_tokenizer_on_unicode_and_long_words(
    vocabulary, library
):
    unicode_text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x33000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        unicode_text,
        "a" * 100_001,
        " " * 50_000,
        "".join(random.Random(0).choices("etaoinshr", k=100_000)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        get_token_ids(library, text) for text in texts
    ]


def test_chunking_long_text_preserves_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "PART_BYTES", 30)
    texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=5_000))
        for seed in range(3)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        get_token_ids(library, text) for text in texts
    ]


def test_round_trip_preserves_edge_case_rows_and_passthrough_columns(
    spark, vocabulary, library
):
    long_text = generate_prose(random.Random(0), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (5, "z"),
    ]
    encoded_df = bpe.encode(
        make_df(spark, DOC_SCHEMA, rows)
        .selectExpr("*", "'old' AS token_ids")
        .coalesce(1),
        vocabulary,
    )
    assert_rows_equal(
        encoded_df, [(doc_id, get_token_ids(library, text)) for doc_id, text in rows]
    )
    assert_rows_equal(
        bpe.decode(encoded_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_rows_equal(bpe.round_trip(make_df(spark, DOC_SCHEMA, []), vocabulary), [])


def test_decode_matches_reference_tokenizer_on_malformed_token_ids(
    spark, vocabulary, library
):
    truncated_ids = get_token_ids(library, "😀")[:1]
    decoded_df = bpe.decode(
        make_df(
            spark,
            "token_ids array<long>",
            [(truncated_ids,), ([64, None, 10**6, 65],), (None,)],
        ),
        vocabulary,
    )
    assert_rows_equal(decoded_df, [(library.decode(truncated_ids),), ("ab",), ("",)])


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_round_trip_job_hashes_token_ids_and_decoded_text(
    spark, sample_dir, sample_sql, library
):
    expected = []
    for doc_id, text in sample_sql("SELECT doc_id, text FROM documents"):
        token_ids = get_token_ids(library, text)
        hash_inputs = (
            ",".join(map(str, token_ids)),
            library.decode(token_ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert_rows_equal(jobs.token_round_trip(spark, sample_dir), expected)
