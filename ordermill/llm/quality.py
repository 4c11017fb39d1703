"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

The words and character n-grams of a text are hashed to rows of an embedding table. Their vectors
are averaged, and a softmax layer turns the average into the probabilities of label 0 and label 1.
Both layers are trained by stochastic gradient descent on a bounded sample of labelled texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.frames import Columns, text_or_empty, with_computed_columns
from ordermill.llm.words import code_points, ngram_hashes, word_hashes

_SLICE_BYTES = 2**16

# Sentinel hashes for two special tokens. The end marker is appended to every text, so it has more
# weight in shorter texts. The repeat marker replaces a word identical to the previous word.
_END_MARK = 1
_REPEAT_MARK = 2


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing of words, word bigrams and character n-grams into ``2 ** bits`` rows."""

    char_widths: tuple[int, ...] = (3, 4)
    bits: int = 18

    def rows_of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the embedding row indices and per-text offsets for each feature type."""
        for hashes, offsets in self._hashes(texts):
            yield (hashes & (2**self.bits - 1)).view(np.int64), offsets

    def _hashes(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, offsets = word_hashes(texts, fold_case=False)
        is_run_start = arrays.run_start_mask(words, arrays.row_numbers(offsets))
        tokens = np.where(is_run_start, words, _REPEAT_MARK)
        yield tokens, offsets
        yield ngram_hashes(tokens, offsets, 2)
        yield np.full(len(texts), _END_MARK, np.uint64), np.arange(len(texts) + 1)
        characters = code_points(texts)
        for width in self.char_widths:
            yield ngram_hashes(*characters, width)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Whole labelled texts are sampled in hash order, up to ``max_examples`` texts and ``max_bytes``
    in total. The learning rate decays to zero over ``epochs`` passes. A large sample needs fewer
    epochs, so training stops after the epoch that reaches ``enough_steps``.
    """

    subwords: SubwordConfig = SubwordConfig()
    dimensions: int = 8
    max_examples: int = 4_000
    max_bytes: int = 16 * 2**20
    epochs: int = 50
    enough_steps: int = 16_000
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The ``embeddings`` of hashed features, and one row of ``output`` weights per label."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train on the documents whose ``key`` has a ``label`` of 0 or 1, using only text features.

    Other labels and null keys are ignored. Rows are deduplicated, and a document with both labels
    counts once for each. With no training examples, the model scores every text 0.5.
    """
    texts = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    texts = texts.withColumn("lot", F.xxhash64(F.lit(config.seed), "key", "text"))
    numeric_labels = labels.select(
        F.col(key).alias("key"), F.col(label).try_cast("double").alias("label")
    )
    candidates = (
        texts.select("key", "lot", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= config.max_bytes)
        .join(numeric_labels.filter("label IN (0, 1)").distinct(), "key")
        .select("lot", F.col("label").cast("int"), "bytes")
        .distinct()
        .orderBy("lot", "label")
        .take(config.max_examples)
    )
    cumulative_bytes = accumulate(row.bytes for row in candidates)
    sample = [
        row
        for row, total in zip(candidates, cumulative_bytes)
        if total <= config.max_bytes
    ]
    sample_hashes = pa.table({"lot": pa.array([row.lot for row in sample], pa.int64())})
    sample_texts = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(sample_hashes)),
        "lot",
        "left_semi",
    )
    text_by_hash = dict(
        sample_texts.select("lot", F.col("text").cast("binary")).distinct().collect()
    )
    examples = pa.array([text_by_hash[row.lot] for row in sample], pa.large_binary())
    return fit_quality_model(examples, [row.label for row in sample], config)


def fit_quality_model(
    texts: pa.Array, labels: Sequence[int], config: TrainingConfig
) -> QualityModel:
    """Minimise the cross-entropy loss on a sample with SGD, one text per step.

    Embedding updates are scaled so that the mean embedding moves equally far for long and short
    texts.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.subwords.bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions))
    output = output.astype(np.float32)
    feature_bags = [
        _bag_of_features(config.subwords, texts[i : i + 1]) for i in range(len(texts))
    ]
    epochs = min(
        config.epochs, math.ceil(config.enough_steps / max(len(feature_bags), 1))
    )
    example_order = [
        i for _ in range(epochs) for i in rng.permutation(len(feature_bags))
    ]
    for step, i in enumerate(example_order):
        learning_rate = config.learning_rate * (1 - step / len(example_order))
        feature_ids, frequencies = feature_bags[i]
        vectors = embeddings.take(feature_ids, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(output @ mean_embedding)
        error[labels[i]] -= 1
        vectors -= np.outer(
            frequencies, learning_rate / (frequencies @ frequencies) * (error @ output)
        )
        embeddings[feature_ids] = vectors
        output -= learning_rate * np.outer(error, mean_embedding)
    return QualityModel(config.subwords, embeddings, output)


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty text is scored on its end marker alone. Averaging commutes with the output layer,
    so that layer is applied before broadcasting. The broadcast size depends only on
    ``SubwordConfig.bits``.
    """
    subwords = model.subwords
    margins = model.embeddings.astype(float) @ (model.output[1] - model.output[0])
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(margins)

    def score_quality(texts: pa.Array) -> Columns:
        logits = np.zeros((len(texts), 2))
        feature_counts = np.zeros(len(texts))
        for feature_ids, offsets in subwords.rows_of(texts):
            logits[:, 1] += arrays.row_sums(
                broadcast_margins.value.take(feature_ids), offsets
            )
            feature_counts += np.diff(offsets)
        return {"score": _softmax(logits / feature_counts[:, None])[:, 1]}

    scored = with_computed_columns(
        docs, text_or_empty(text), score_quality, "score double", _SLICE_BYTES
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    wrapped = docs.select(F.col(text).alias("text"), F.struct("*").alias("row"))
    return (
        with_quality_scores(wrapped, model, threshold)
        .filter("predicted = 1")
        .select("row.*")
    )


def _bag_of_features(
    subwords: SubwordConfig, text: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's distinct embedding row indices and their relative frequencies."""
    features = np.concatenate(
        [feature_ids for feature_ids, _ in subwords.rows_of(text)]
    ).astype(np.int32)
    feature_ids, counts = np.unique(features, return_counts=True)
    return feature_ids, (counts / len(features)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
