"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import bpe
from ordermill.llm.bpe import Tokenizer, decode, encode, round_trip
from ordermill.llm.queries import token_digests
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_rows,
    sample_rows,
    with_colliding_columns,
)
from tests.support import make_df, rows_of

BYTES = [bytes([byte]) for byte in range(256)]


def encode_ids(tokenizer, text):
    return tokenizer.encode(pa.array([text]))[0].tolist()


@given(st.text(" \n\t\r\x1c\x85\u00a0\u2003\u200b'stlSé漢😀٣1.=<|>", max_size=60))
@settings(deadline=None, max_examples=300)
def test_edge_case_texts_match_tiktoken(tokenizer, library_tokenizer, text):
    assert encode_ids(tokenizer, text) == library_tokenizer.encode_ordinary(text)


def test_unicode_pretokenization_matches_tiktoken(tokenizer, library_tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    text = "".join(
        f"{chr(code_point)}'s{chr(code_point)}" for code_point in code_points
    )
    assert encode_ids(tokenizer, text) == library_tokenizer.encode_ordinary(text)


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("abc", max_size=40),
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_merge_ranks_match_tiktoken(merges, text):
    """Ranks are in arbitrary order and may include tokens that no merge can produce."""
    tokens = [*BYTES, *(merge.encode() for merge in merges)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "any", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert encode_ids(Tokenizer(tokens, ".+"), text) == reference.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", "ab", ".", " ", "漢", "0"])
def test_very_long_pretoken_matches_tiktoken(tokenizer, library_tokenizer, unit):
    assert encode_ids(tokenizer, unit * 20_001) == library_tokenizer.encode_ordinary(
        unit * 20_001
    )


def test_cache_eviction_does_not_change_token_ids(
    dice, tokenizer, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_STRETCH_BYTES", 500)
    monkeypatch.setattr(bpe, "_MEMO_PAIRS", 5)
    for _ in range(30):
        text = "".join(dice.choices("the ,é", k=300))
        assert encode_ids(tokenizer, text) == library_tokenizer.encode_ordinary(text)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(BYTES[1:])


def test_edge_case_rows_round_trip(odd_docs, tokenizer, library_tokenizer):
    docs = with_colliding_columns(odd_docs, "token_ids", "decoded")
    for result in (
        decode(encode(docs, tokenizer), tokenizer),
        round_trip(docs, tokenizer),
    ):
        assert_colliding_columns_preserved(result)
        rows = result.select("text", "token_ids", "decoded").collect()
        assert len(rows) == len(edge_case_rows())
        for text, ids, decoded in rows:
            assert ids == library_tokenizer.encode_ordinary(text or "")
            assert decoded == (text or "").encode()


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(
        spark, "token_ids ARRAY<INT>", [(None,), ([],), ([104, None, -1, 256, 105],)]
    )
    assert rows_of(decode(ids_df, Tokenizer(BYTES)), "decoded") == [
        (b"",),
        (b"",),
        (b"hi",),
    ]


def test_invalid_utf8_becomes_replacement_characters(spark):
    # The malformed text is synthetic.
    malformed_df = spark.sql("SELECT string(X'61FF') AS text")
    assert rows_of(round_trip(malformed_df, Tokenizer(BYTES)), "decoded") == [
        ("a\ufffd".encode(),)
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert round_trip(no_docs, Tokenizer(BYTES)).collect() == []


def test_sample_corpus_digests_match_tiktoken(spark, sample_data, library_tokenizer):
    def compute_digests(doc):
        ids = library_tokenizer.encode_ordinary(doc["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in contents),
        )

    expected = sorted(map(compute_digests, sample_rows(sample_data, "documents")))
    assert rows_of(token_digests(spark, sample_data)) == expected
