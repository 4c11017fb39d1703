"""Tests for vectorised word and shingle hashing against a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.arrays import iter_slices
from ordermill.llm.shingles import compute_shingle_sets
from ordermill.llm.words import word_hashes
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("aAbZ[@é É\t\n\r\x08\x0e\x00\u00a0", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert list(offsets[1:] - offsets[:-1]) == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_distinguishes_words_that_collide_under_polynomial_hashing():
    word = "".join("ab"[n.bit_count() % 2] for n in range(2**14))
    hashes, _ = word_hashes(pa.array([word, word.translate(str.maketrans("ab", "ba"))]))
    assert hashes[0] != hashes[1]


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_overlaps_match_reference(texts, width):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [list(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    assert list(map(len, actual)) == list(map(len, expected))
    overlaps = [len({*a} & {*b}) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


def test_iter_slices_preserves_all_rows_and_isolates_oversized_rows():
    texts = ["a" * 10] * 20 + ["b" * 1000] + ["c"] * 5
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts), 100)]
    assert sum(batches, []) == texts
    assert all(len(batch) == 1 or len("".join(batch)) <= 100 for batch in batches)
