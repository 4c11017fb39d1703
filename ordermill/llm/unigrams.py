"""Compute exact corpus token counts and unigram scores with additive smoothing.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. A null or
empty text therefore has one token. Tokens are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays, frames
from ordermill.llm.words import word_hashes

END_TOKEN = np.uint64(0)
PSEUDOCOUNT = 0.1

# Maximum number of frequent tokens to broadcast, at 16 bytes each.
MAX_COMMON_TOKENS = 2**20

_PARTIAL_COUNT_KEYS = 3_000_000


@dataclass(frozen=True)
class TokenCounts:
    """A ``table`` of ``token`` and ``count``, with the total and distinct token counts."""

    table: DataFrame
    total: int
    distinct: int

    @property
    def smoothed_total(self) -> float:
        """The total count plus a pseudocount for each distinct token and the unknown token."""
        return self.total + PSEUDOCOUNT * (self.distinct + 1)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. ``texts`` must not contain nulls."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END_TOKEN), offsets + np.arange(len(offsets))


def iter_partial_counts(
    key_batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct keys and counts every few million keys, to pre-aggregate before a shuffle."""
    buffer, num_buffered = [], 0
    for keys in key_batches:
        buffer.append(keys)
        num_buffered += len(keys)
        if num_buffered >= _PARTIAL_COUNT_KEYS:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def count_tokens(docs: DataFrame, text_col: str = "text") -> TokenCounts:
    """Count tokens across all rows, including duplicate rows."""
    frames.configure_workers(docs.sparkSession)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_partial_counts(
            token_hashes(texts)[0] for texts in frames.iter_text_slices(batches)
        ):
            yield pa.record_batch({"token": arrays.to_arrow(keys), "count": counts})

    partial_counts = docs.select(frames.text_or_empty(text_col)).mapInArrow(
        count_partition_tokens, "token long, count long"
    )
    table = frames.materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    return TokenCounts(
        table, *table.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    )


def with_unigram_scores(
    docs: DataFrame,
    counts: TokenCounts,
    text_col: str = "text",
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (the number of in-vocabulary tokens) and ``base_score``.

    The score sums ``log10((count + 0.1) / counts.smoothed_total)`` over a text's tokens. Up to
    ``max_common_tokens`` tokens are looked up in a broadcast table. The rest are joined with their
    counts, so the vocabulary can be any size and frequent words cannot skew the join.
    """
    common_tokens_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_most_frequent_tokens(counts.table, max_common_tokens)
    )

    def score_common_tokens(texts: pa.Array) -> frames.Columns:
        tokens, offsets = token_hashes(texts)
        unique_tokens, inverse_indices = arrays.distinct(tokens)
        common_counts = arrays.lookup_sorted(unique_tokens, *common_tokens_bc.value)
        is_rare = (common_counts == 0)[inverse_indices]
        return {
            "n_tokens": np.diff(offsets),
            "gain": arrays.row_sums(
                np.log10(1 + common_counts / PSEUDOCOUNT)[inverse_indices], offsets
            ),
            "rare": arrays.to_lists(
                tokens[is_rare], arrays.lengths_to_offsets(is_rare)[offsets]
            ),
        }

    schema = "n_tokens long, gain double, rare array<long>"
    inputs = docs.select(
        frames.text_digest(text_col), frames.text_or_empty(text_col)
    ).toDF("digest", "text")
    scored = frames.with_computed_columns(
        inputs, F.col("text"), score_common_tokens, schema
    )
    common_scores = frames.materialize(scored.drop("text").distinct())
    rare_scores = (
        common_scores.select("digest", F.explode("rare").alias("token"))
        .join(counts.table, "token")
        .groupBy("digest")
        .agg(F.count("*"), F.sum(F.log10(1 + F.col("count") / PSEUDOCOUNT)))
        .toDF("digest", "rare_known", "rare_gain")
    )
    all_unknown_score = F.col("n_tokens") * float(
        np.log10(PSEUDOCOUNT / counts.smoothed_total)
    )
    results = common_scores.join(rare_scores, "digest", "left").select(
        "digest",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.zeroifnull("rare_known")).alias(
            "n_known"
        ),
        (all_unknown_score + F.col("gain") + F.zeroifnull("rare_gain")).alias(
            "base_score"
        ),
    )
    return frames.join_on_text_digest(docs, text_col, results)


def _collect_most_frequent_tokens(
    table: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent tokens, sorted by hash, and their counts.

    Tokens are bucketed by log2 of their count, and only whole buckets are taken, up to ``limit``
    tokens in total.
    """
    frequency_bucket = F.floor(F.log2("count"))
    cumulative_tokens, selected_buckets = 0, []
    for bucket, tokens in sorted(
        table.groupBy(frequency_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_tokens += tokens
        if cumulative_tokens <= limit:
            selected_buckets.append(bucket)
    common_tokens = table.filter(frequency_bucket.isin(selected_buckets)).toArrow()
    tokens = common_tokens["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], common_tokens["count"].to_numpy()[order]
