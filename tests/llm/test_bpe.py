"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as LibraryTokenizer

from redtag.errors import InvalidInputError, MissingInputError
from redtag.llm import queries
from redtag.llm.bpe import Tokenizer, decode_ids, encode_texts
from redtag.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \n\t'stmdrevlaA1!=é中😀 \u0085\x1ć²\U00013460",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return LibraryTokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    actual = encode_texts([text.encode() for text in texts], vocabulary)
    assert actual.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_ids(actual, vocabulary).to_pylist() == texts


@pytest.mark.parametrize("unit", ["a", "=", "ab", " ", "0", "\n", "é"])
def test_overlapping_pairs_merge_left_to_right(vocabulary, library, unit):
    texts = [unit * count for count in (*range(70), 50_001)]
    actual = encode_texts([text.encode() for text in texts], vocabulary).to_pylist()
    assert actual == [library.encode(text).ids for text in texts]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_400), max_size=12))
def test_decoding_invalid_and_unknown_ids_matches_reference(
    vocabulary, library, token_ids
):
    decoded = decode_ids(
        pa.array([token_ids, None, [None, -4]], pa.list_(pa.int32())), vocabulary
    )
    assert decoded.to_pylist() == [
        library.decode(token_ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_edge_case_rows_round_trip_with_small_index(spark, vocabulary, library):
    tokenizer = Tokenizer(spark, vocabulary)
    rows = make_edge_case_documents()
    encoded_df = tokenizer.encode(
        add_conflicting_columns(documents(spark, rows)), index_bytes=700
    )
    actual = encoded_df.select(
        "doc_id", "token_ids", tokenizer.decoded("token_ids"), "key"
    ).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, library.encode(text or "").ids, text or "", "mine")
        for doc_id, text in rows
    ]
    assert tokenizer.encode(documents(spark, [])).collect() == []


def compute_reference_digests(reference_tokenizer, text):
    token_ids = reference_tokenizer.encode(text).ids
    packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
    return (
        len(token_ids),
        hashlib.sha256(packed_ids).hexdigest(),
        hashlib.sha256(text.encode()).hexdigest(),
    )


def test_round_trip_report_computes_digests_in_one_udf_pass_without_shuffle(
    spark, small_dir, library
):
    report_df = queries.token_round_trip(spark, small_dir)
    plan = get_physical_plan(report_df)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert set(collect_multiset(report_df)) == {
        (doc_id, *compute_reference_digests(library, text))
        for doc_id, text in read_document_texts(small_dir)
    }


def test_returns_token_ids_and_digests_for_edge_case_rows(spark, library):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    actual = queries.encode_with_digests(
        add_conflicting_columns(documents(spark, make_edge_case_documents()))
    ).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, *compute_reference_digests(library, text), library.encode(text).ids)
        for doc_id, text in rows
    ]


def test_rejects_missing_or_invalid_vocabularies(tmp_path):
    with pytest.raises(MissingInputError):
        Vocabulary.load(str(tmp_path / "absent.json"))
    with pytest.raises(InvalidInputError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = {byte: bytes([byte]) for byte in range(256)} | {256: b"ab", 257: b"abc"}
    with pytest.raises(InvalidInputError, match="before using"):
        Vocabulary(tokens, [(256, 99, 257), (97, 98, 256)], {})
