"""Tests for the Bloom filter and its language model scores against exact counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ordermill.llm.bloom import LogFrequencyFilter, LogScale, build_shard
from ordermill.llm.language_model import (
    LanguageModelConfig,
    train_language_model,
    with_log_probabilities,
)
from ordermill.llm.queries import language_model_scores
from ordermill.llm.unigrams import count_tokens, with_unigram_scores
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    random_words,
    sample_rows,
    with_colliding_columns,
    words_of,
)
from tests.support import rows_of

END_TOKEN = " "


def extract_ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = (END_TOKEN, *words_of(text), END_TOKEN)
    for end in range(2, len(tokens) + 1):
        yield [tokens[end - length : end] for length in range(1, min(order, end) + 1)]


class ExactModel:
    """Reference model backed by exact n-gram counts, optionally rounded by ``quantize``."""

    def __init__(self, texts, order, quantize=float):
        ngrams = (
            ngram
            for text in texts
            for group in extract_ngrams(text, order)
            for ngram in group
        )
        self.counts = Counter(ngrams)
        self.order = order
        self.rounded = quantize
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.smoothed_total = self.total + 0.1 * (len(unigram_counts) + 1)

    def score(self, text, smoothing=None):
        score = 0
        for unigram, *higher_order in extract_ngrams(text, self.order):
            prob = (self.rounded(self.counts[unigram]) + 0.1) / self.smoothed_total
            for ngram in higher_order:
                context_count = self.rounded(self.counts[ngram[:-1]])
                weight = smoothing * max(context_count, 1) ** 0.75
                prob = (self.rounded(self.counts[ngram]) + weight * prob) / (
                    context_count + weight
                )
            score += math.log10(prob)
        return score

    def unigram_row(self, text):
        in_vocab = [self.counts[token,] > 0 for token in (*words_of(text), END_TOKEN)]
        return len(in_vocab), sum(in_vocab), pytest.approx(self.score(text), rel=1e-10)


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    levels = rng.geometric(0.5, len(keys)) - 1
    shards = (
        build_shard(keys[keys % 3 == n], levels[keys % 3 == n], 12) for n in range(3)
    )
    errors = LogFrequencyFilter.of_shards(shards).levels(keys, highest=99) - levels
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.015
    assert (errors > 1).mean() < 0.001


def test_quantization_error_is_bounded_by_sqrt_of_base():
    scale = LogScale(1.5)
    counts = np.append(np.arange(1, 5_000), 2**62)
    ratios = scale.counts(scale.levels(counts)) / counts
    assert np.abs(np.log(ratios)).max() <= math.log(1.5) / 2
    assert list(scale.counts(scale.levels(np.arange(4)))) == [0, 1, 2, 3]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_filter_scores_match_quantized_reference(spark, dice, order):
    texts = [
        " ".join(random_words(dice, dice.randrange(60), vocabulary=40))
        for _ in range(60)
    ]
    config = LanguageModelConfig(order, bits_per_entry=4_000, shard_ngrams=300)
    model = train_language_model(make_documents(spark, texts[:45]), config)
    exact = ExactModel(
        texts[:45], order, lambda n: config.scale.counts(config.scale.levels(n))
    )
    scored = rows_of(
        with_log_probabilities(make_documents(spark, texts), model), "doc_id", "score"
    )
    assert model.shard_count > 1
    assert [row[1] for row in scored] == pytest.approx(
        [exact.score(t, 8) for t in texts]
    )


@pytest.mark.parametrize("shard_ngrams", [1, 500])
def test_sharded_and_broadcast_lookups_give_same_scores(
    spark, odd_docs, dice, shard_ngrams
):
    train_docs = make_documents(
        spark, [" ".join(random_words(dice, 200)), "one two"] * 2
    )
    model = train_language_model(
        train_docs, LanguageModelConfig(order=3, shard_ngrams=shard_ngrams)
    )
    docs = with_colliding_columns(odd_docs, "score")
    sharded, broadcast = (
        with_log_probabilities(docs, model, "text", n) for n in (0, 2**20)
    )
    for scored in (sharded, broadcast):
        assert_colliding_columns_preserved(scored)
    scores = rows_of(sharded, "doc_id", "score")
    assert scores == rows_of(broadcast, "doc_id", "score")
    assert [-math.inf < score < 0 for _, score in scores] == [True] * len(
        edge_case_rows()
    )


@pytest.mark.parametrize("common_tokens", [0, 100, 10**6])
def test_unigram_scores_of_edge_case_rows_are_exact(odd_docs, common_tokens):
    counts = count_tokens(odd_docs.filter("NOT doc_id <=> 5"))
    exact = ExactModel(
        [text for doc_id, text, _ in edge_case_rows() if doc_id != 5], order=1
    )
    scored = with_unigram_scores(
        with_colliding_columns(odd_docs, "n_known"), counts, "text", common_tokens
    )
    assert_colliding_columns_preserved(scored)
    rows = rows_of(scored, "text", "n_tokens", "n_known", "base_score")
    assert (len(rows), counts.total) == (len(edge_case_rows()), exact.total)
    assert [row[1:] for row in rows] == [exact.unigram_row(row[0]) for row in rows]


def test_model_trained_on_empty_input_has_no_known_tokens(spark, no_docs):
    model = train_language_model(no_docs)
    for docs, expected in (
        (no_docs, []),
        (make_documents(spark, ["a b"]), [(3, 0, 0, 0)]),
    ):
        scored = with_unigram_scores(with_log_probabilities(docs, model), model.tokens)
        assert rows_of(scored, "n_tokens", "n_known", "base_score", "score") == expected


def test_held_out_text_scores_higher_than_shuffled_text(spark, dice):
    def random_walk():
        steps = np.cumsum(dice.choices([1, 2], k=200)) + dice.randrange(100)
        return [f"w{step % 100}" for step in steps]

    model = train_language_model(
        make_documents(spark, [" ".join(random_walk()) for _ in range(100)])
    )
    words = random_walk()
    docs = make_documents(
        spark, [" ".join(words), " ".join(dice.sample(words, len(words)))]
    )
    (_, ordered), (_, shuffled) = rows_of(
        with_log_probabilities(docs, model), "doc_id", "score"
    )
    assert ordered > shuffled + 100


def test_sample_corpus_scores(spark, sample_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in sample_rows(sample_data, "documents")
    }
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    exact = ExactModel([texts[doc_id] for doc_id in texts.keys() - held_out], order=1)
    rows = language_model_scores(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out, exact.total)
        assert (row.n_tokens, row.n_known, row.base_score) == exact.unigram_row(
            texts[row.doc_id]
        )
    score, baseline = (
        sum(row[n] for row in rows if row.held_out) for n in ("score", "base_score")
    )
    assert score > baseline
