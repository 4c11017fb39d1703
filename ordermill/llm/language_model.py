"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram of the training corpus is counted exactly and then stored in about two bytes, without
pruning. To score a text, each of its n-grams is probed level by level, and the resulting counts are
combined with Witten-Bell interpolation. Tokenization is shared with ``unigrams``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays, frames
from ordermill.llm.bloom import LogFrequencyFilter, LogScale, build_shard
from ordermill.llm.unigrams import (
    END_TOKEN,
    PSEUDOCOUNT,
    TokenCounts,
    count_tokens,
    iter_partial_counts,
    token_hashes,
)

BROADCAST_LIMIT_BYTES = 256 * 2**20

_EMPTY_SHARD = bytes(8)
_BLOCK_BYTES = 8 * 2**20
_SHARD_ROW_MARKER = -1


@dataclass(frozen=True)
class LanguageModelConfig:
    """The n-gram ``order``, the count quantization ``scale``, and the entry and shard sizes.

    Witten-Bell smoothing weights the shorter context by the number of distinct tokens that follow
    the longer one. That number is estimated by Heaps' law as ``novelty * count ** 0.75``, so it
    does not need to be stored.
    """

    order: int = 2
    scale: LogScale = LogScale(1.5)
    bits_per_entry: int = 12
    shard_ngrams: int = 4_000_000
    novelty: float = 8.0

    def __post_init__(self) -> None:
        if (
            min(self.order, self.bits_per_entry, self.shard_ngrams) < 1
            or self.novelty <= 0
        ):
            raise ValueError(
                "The order, bits per entry, shard size and novelty must be positive"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: filter ``shards`` (``bucket``, ``bits``, ``size``) and exact token counts."""

    shape: LanguageModelConfig
    shards: DataFrame
    shard_count: int
    filter_bytes: int
    tokens: TokenCounts


def train_language_model(
    docs: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
    text: str = "text",
) -> LanguageModel:
    """Count the n-grams of all rows, including duplicates, and build the filter shards in parallel.

    Counts are pre-aggregated before the shuffle, so each task sends even the most frequent n-gram
    only once.
    """
    tokens = count_tokens(docs, text)
    shard_count = max(math.ceil(tokens.total * config.order / config.shard_ngrams), 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_chunks = (
            _Ngrams.of(texts, config.order).all_keys()
            for texts in frames.iter_text_slices(batches)
        )
        for keys, counts in iter_partial_counts(key_chunks):
            yield arrays.pack_by_bucket(
                keys % shard_count, keys=keys, counts=counts.astype("i4")
            )

    def build_shard_row(partial_counts: pa.Table) -> pa.Table:
        keys = arrays.flatten_lists(partial_counts["keys"]).view(np.uint64)
        sort_idx = np.argsort(keys)
        offsets = arrays.run_offsets(keys[sort_idx])
        counts = arrays.row_sums(
            arrays.flatten_lists(partial_counts["counts"])[sort_idx].astype(np.int64),
            offsets,
        )
        levels = config.scale.levels(counts)
        bits = build_shard(keys[sort_idx[offsets[:-1]]], levels, config.bits_per_entry)
        return pa.table(
            {
                "bucket": partial_counts["bucket"][:1],
                "bits": [bits],
                "size": [len(bits)],
            }
        )

    shards = frames.materialize(
        docs.select(frames.text_or_empty(text))
        .mapInArrow(count_ngrams, "bucket long, keys array<long>, counts array<int>")
        .groupBy("bucket")
        .applyInArrow(build_shard_row, "bucket long, bits binary, size long")
    )
    filter_bytes = shards.agg(F.sum("size")).first()[0] or 0
    return LanguageModel(config, shards, shard_count, filter_bytes, tokens)


def with_log_probabilities(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of the text and its end token (finite and at most 0).

    A filter of up to ``broadcast_limit`` bytes is broadcast. A larger one stays sharded, and the
    lookup keys are shuffled to the shards. Both strategies give the same scores.
    """
    scorer = _Scorer(model.shape, model.tokens.total, model.tokens.smoothed_total)
    if model.filter_bytes > broadcast_limit:
        return frames.join_on_text_digest(
            docs, text, _score_with_sharded_filter(docs, model, scorer, text)
        )

    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))

    def score_texts(texts: pa.Array) -> frames.Columns:
        return {
            "score": scorer.scores(
                texts, lambda keys: broadcast_filter.value.levels(keys, scorer.top)
            )
        }

    return frames.with_computed_columns(
        docs, frames.text_or_empty(text), score_texts, "score double"
    )


@dataclass(frozen=True)
class _Ngrams:
    """Hash keys of the n-grams ending at each token in a batch of texts, one array per order.

    Each text is preceded by an end token. ``exists`` is false for n-grams that would start before it.
    """

    keys: list[np.ndarray]
    exists: list[np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "_Ngrams":
        tokens, offsets = token_hashes(texts)
        positions = np.append(0, arrays.concat_ranges(1, np.diff(offsets)))
        keys = [np.append(END_TOKEN, tokens)]
        for _ in range(1, order):
            keys.append(
                arrays.mix64((np.roll(keys[-1], 1) + 1) * arrays.GOLDEN_GAMMA + keys[0])
            )
        return cls(
            keys,
            [positions >= context_length for context_length in range(order)],
            offsets,
        )

    def all_keys(self) -> np.ndarray:
        return np.concatenate(
            [keys[1:][mask[1:]] for keys, mask in zip(self.keys, self.exists)]
        )


@dataclass(frozen=True)
class _Scorer:
    """Scores texts on executors. Holds the model parameters needed in addition to the filter."""

    shape: LanguageModelConfig
    total: int
    smoothed_total: float

    @property
    def top(self) -> int:
        return int(self.shape.scale.levels(self.total))

    def scores(
        self, texts: pa.Array, probe: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        ngrams = _Ngrams.of(texts, self.shape.order)
        scale = self.shape.scale

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse_idx = arrays.distinct(keys)
            return probe(unique_keys)[inverse_idx]

        levels = lookup_levels(ngrams.keys[0])
        probs = (
            np.minimum(scale.counts(levels), self.total) + PSEUDOCOUNT
        ) / self.smoothed_total
        for keys, exists in zip(ngrams.keys[1:], ngrams.exists[1:]):
            context_levels = np.roll(levels, 1) * exists
            # An n-gram cannot be more frequent than its sub-grams; capping removes many false positives.
            levels = np.minimum(lookup_levels(keys), np.minimum(levels, context_levels))
            context_counts = scale.counts(context_levels)
            backoff_weight = self.shape.novelty * np.maximum(context_counts, 1) ** 0.75
            probs = (scale.counts(levels) + backoff_weight * probs) / (
                context_counts + backoff_weight
            )
        return arrays.row_sums(np.log10(probs[1:]), ngrams.offsets)


def _fill_missing_shards(model: LanguageModel) -> DataFrame:
    buckets = model.shards.sparkSession.range(model.shard_count).toDF("bucket")
    shards = buckets.join(model.shards, "bucket", "left")
    return shards.withColumn("bits", F.coalesce("bits", F.lit(_EMPTY_SHARD)))


def _collect_filter(model: LanguageModel) -> LogFrequencyFilter:
    """Stream the shards into a preallocated filter, so that the driver holds only one copy."""
    lengths = np.ones(model.shard_count, np.int64)
    for bucket, size in model.shards.select("bucket", "size").collect():
        lengths[bucket] = size // 8
    bloom_filter = LogFrequencyFilter(
        np.zeros(lengths.sum(), np.uint64), arrays.lengths_to_offsets(lengths)
    )
    for bucket, bits in model.shards.select("bucket", "bits").toLocalIterator():
        bloom_filter.words[slice(*bloom_filter.offsets[bucket : bucket + 2])] = (
            np.frombuffer(bits, np.uint64)
        )
    return bloom_filter


def _score_with_sharded_filter(
    docs: DataFrame, model: LanguageModel, scorer: _Scorer, text: str
) -> DataFrame:
    """Return ``digest`` and ``score`` per distinct text, batching shard lookups by block of texts."""
    frames.configure_workers(docs.sparkSession)
    texts = docs.select(frames.text_digest(text), frames.text_or_empty(text)).toDF(
        "digest", "text"
    )
    block_count = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BLOCK_BYTES + 1
    block_id = F.pmod(F.xxhash64("digest"), F.lit(block_count))
    shard_count = model.shard_count
    texts = frames.materialize(texts.distinct().withColumn("block", block_id))

    def build_requests(block: pa.Table) -> pa.Table:
        chunks = frames.iter_text_slices(block.select(["text"]).to_batches())
        key_chunks = [
            _Ngrams.of(chunk, scorer.shape.order).all_keys() for chunk in chunks
        ]
        keys, _ = arrays.distinct(np.concatenate(key_chunks))
        requests = pa.table(arrays.pack_by_bucket(keys % shard_count, keys=keys))
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up each key's level. Rows must be sorted by bucket, with the shard before its requests."""
        shard = None
        for batch in batches:
            is_shard = batch["block"].to_numpy() == _SHARD_ROW_MARKER
            for start, end in pairwise(
                arrays.run_offsets(batch["bucket"].to_numpy(), is_shard)
            ):
                if is_shard[start]:
                    shard = LogFrequencyFilter.of_shards([batch["bits"][start].as_py()])
                    continue
                requests = batch[start:end].select(["block", "keys"])
                levels = shard.levels(
                    arrays.flatten_lists(requests["keys"]).view(np.uint64), scorer.top
                )
                offsets = arrays.lengths_to_offsets(
                    requests["keys"].value_lengths().to_numpy()
                )
                yield requests.append_column("levels", arrays.to_lists(levels, offsets))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = arrays.flatten_lists(responses["keys"]).view(np.uint64)
        sort_idx = np.argsort(keys)
        level_lookup = (
            keys[sort_idx],
            arrays.flatten_lists(responses["levels"])[sort_idx],
        )
        chunks = frames.iter_text_slices(block.select(["text"]).to_batches())
        scores = [
            scorer.scores(chunk, lambda keys: arrays.lookup_sorted(keys, *level_lookup))
            for chunk in chunks
        ]
        return pa.table({"digest": block["digest"], "score": np.concatenate(scores)})

    shards = _fill_missing_shards(model).select(
        "bucket", "bits", F.lit(_SHARD_ROW_MARKER).alias("block")
    )
    responses = (
        texts.groupBy("block")
        .applyInArrow(build_requests, "bucket long, keys array<long>, block long")
        .unionByName(shards, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(probe_shards, "block long, keys array<long>, levels array<int>")
    )
    cogrouped = texts.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_block, "digest binary, score double")
