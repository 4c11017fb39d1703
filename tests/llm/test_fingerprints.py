"""Tests for locally consistent parsing: substring guarantees and similarity estimates."""

import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.fingerprints import (
    compute_fingerprints,
    estimate_similarity,
    parse_phrase_levels,
    with_fingerprints,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support import make_df, rows_of


def random_text(rng, length):
    return "".join(rng.choices(string.ascii_lowercase + "  é", k=length))


def parse_levels(text):
    return [phrases for phrases, _ in parse_phrase_levels(pa.array([text]))]


@given(st.lists(st.text("ab\x00é", max_size=50), min_size=1, max_size=8))
@settings(deadline=None)
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batched = compute_fingerprints(pa.array(texts))
    assert batched == [compute_fingerprints(pa.array([text]))[0] for text in texts]
    assert len(set(batched)) == len(set(texts))


def test_levels_shrink_by_at_least_half_to_a_single_root(dice):
    lengths = [len(level) for level in parse_levels(random_text(dice, 50_000))]
    assert lengths[-1] == 1
    assert all(
        prev / 11 <= curr <= prev / 2 + 1 for prev, curr in zip(lengths, lengths[1:])
    )


@pytest.mark.parametrize("offset", [1, 2, 3, 777])
def test_embedded_passage_preserves_phrases_except_at_boundaries(dice, offset):
    passage = (
        random_text(dice, 10_000) + "a" * 500 + "ab" * 500 + random_text(dice, 10_000)
    )
    embedded = random_text(dice, offset) + passage + random_text(dice, 50)
    for passage_phrases, embedded_phrases in zip(
        parse_levels(passage), parse_levels(embedded)
    ):
        assert np.isin(passage_phrases[8:-4], embedded_phrases).all()


def test_similarity_approximates_phrase_jaccard_index(spark, dice):
    text = random_text(dice, 20_000)
    overlaps = [0, 5_000, 10_000, 15_000, 20_000]
    variants = [
        random_text(dice, 20_000 - length) + text[:length] for length in overlaps
    ]
    base_fp, *variant_fps = compute_fingerprints(pa.array([text, *variants]), names=512)
    pairs = make_df(
        spark,
        "n INT, a STRING, b STRING",
        [(n, base_fp, b) for n, b in enumerate(variant_fps)],
    )
    actual = [
        score
        for _, score in rows_of(
            pairs.select("n", estimate_similarity("a", "b", names=512))
        )
    ]
    base_set, *variant_sets = (
        set(np.concatenate(parse_levels(t)[1:])) for t in (text, *variants)
    )
    assert actual == pytest.approx(
        [len(base_set & s) / len(base_set | s) for s in variant_sets], abs=0.06
    )
    assert actual == pytest.approx(
        [length / (40_000 - length) for length in overlaps], abs=0.06
    )
    assert actual[-1] == 1


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = with_fingerprints(with_colliding_columns(odd_docs, "fingerprint"))
    assert_colliding_columns_preserved(result)
    rows = rows_of(
        result.select(
            "text", "fingerprint", estimate_similarity("fingerprint", "fingerprint")
        )
    )
    assert len(rows) == len(edge_case_rows())
    assert rows == [
        (text, *compute_fingerprints(pa.array([text or ""])), 1) for text, *_ in rows
    ]
    assert with_fingerprints(no_docs).collect() == []
