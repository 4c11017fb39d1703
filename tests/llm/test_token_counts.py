"""Tests for token attribution against a character-level reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm.queries import line_token_counts
from ordermill.llm.token_counts import (
    AllocationRule,
    columns_to_sections,
    split_lines,
    with_section_tokens,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    sample_rows,
    with_colliding_columns,
)
from tests.support import make_df, rows_of


def reference_token_counts(library_tokenizer, parts, rule):
    text = "".join(parts)
    char_to_section = [index for index, part in enumerate(parts) for _ in part]
    byte_to_char = [index for index, char in enumerate(text) for _ in char.encode()]
    token_counts, crossing_counts, offset = [0] * len(parts), [0] * len(parts), 0
    for token_bytes in library_tokenizer.decode_tokens_bytes(
        library_tokenizer.encode_ordinary(text)
    ):
        section_ids = [
            char_to_section[index]
            for index in sorted({*byte_to_char[offset : offset + len(token_bytes)]})
        ]
        offset += len(token_bytes)
        target_sections = {
            AllocationRule.FIRST: section_ids[:1],
            AllocationRule.LAST: section_ids[-1:],
            AllocationRule.MAJORITY: [max(section_ids, key=section_ids.count)],
            AllocationRule.PROPORTIONAL: section_ids,
        }[rule]
        for section in target_sections:
            token_counts[section] += 1 / len(target_sections)
        for section in set(section_ids):
            crossing_counts[section] += len(set(section_ids)) > 1
    return token_counts, crossing_counts


@pytest.mark.parametrize("rule", AllocationRule)
def test_allocation_matches_reference_for_random_section_boundaries(
    spark, dice, tokenizer, library_tokenizer, rule
):
    text = "International cooperation, déjà vu 😀😀 漢字です\n\n  and so on"
    split_offsets = [
        sorted(dice.choices(range(len(text) + 1), k=count)) for count in range(40)
    ]
    split_texts = [
        [text[start:end] for start, end in zip([0, *offsets], [*offsets, len(text)])]
        for offsets in split_offsets
    ]
    docs = make_df(spark, "parts ARRAY<STRING>", [(parts,) for parts in split_texts])
    for parts, total, sections in with_section_tokens(
        docs, tokenizer, docs.parts, rule
    ).collect():
        expected_tokens, expected_crossing = reference_token_counts(
            library_tokenizer, parts, rule
        )
        assert [text[section.start : section.end] for section in sections] == parts
        assert [section.tokens for section in sections] == pytest.approx(
            expected_tokens
        )
        assert [section.crossing for section in sections] == expected_crossing
        assert total == pytest.approx(sum(expected_tokens))


def test_token_spanning_separator_and_next_field_is_counted_once(spark, tokenizer):
    docs = make_df(
        spark, "title STRING, body STRING", [("hello", "world"), (None, "world")]
    )
    counts_df = with_section_tokens(
        docs, tokenizer, columns_to_sections(["title", "body"], " ")
    )
    assert rows_of(counts_df.select("n_tokens", "sections.tokens")) == [
        (1, [0, 1]),
        (3, [2, 1]),
    ]


def test_split_lines_preserves_line_endings(spark):
    docs = make_documents(spark, [None, "\n", "a\n\nb", "a\r\nb\n"])
    assert rows_of(docs.select("doc_id", split_lines("text"))) == [
        (0, [""]),
        (1, ["\n"]),
        (2, ["a\n", "\n", "b"]),
        (3, ["a\r\n", "b\n"]),
    ]


def test_null_parts_count_as_empty_and_null_array_has_no_sections(spark, tokenizer):
    docs = make_df(spark, "parts ARRAY<STRING>", [(None,), ([],), ([None, "a", ""],)])
    counts_df = with_section_tokens(docs, tokenizer, F.col("parts"))
    assert rows_of(counts_df.select("n_tokens", "sections.tokens")) == [
        (0, []),
        (0, []),
        (1, [0, 1, 0]),
    ]


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, tokenizer, library_tokenizer
):
    docs = with_colliding_columns(odd_docs, "n_tokens", "sections")
    counts_df = with_section_tokens(docs, tokenizer, split_lines("text"))
    assert_colliding_columns_preserved(counts_df)
    rows = counts_df.select("text", "n_tokens", "sections.tokens").collect()
    assert len(rows) == len(edge_case_rows())
    for text, total, token_counts in rows:
        assert (
            total
            == sum(token_counts)
            == len(library_tokenizer.encode_ordinary(text or ""))
        )
    assert with_section_tokens(no_docs, tokenizer, split_lines("text")).collect() == []


def test_line_token_counts_sum_to_document_totals(
    spark, sample_data, library_tokenizer
):
    totals = Counter()
    for doc_id, line_tokens in rows_of(
        line_token_counts(spark, sample_data), "doc_id", "line_tokens"
    ):
        totals[doc_id] += line_tokens
    docs = sample_rows(sample_data, "documents")
    assert totals == {
        doc["doc_id"]: len(library_tokenizer.encode_ordinary(doc["text"]))
        for doc in docs
    }
