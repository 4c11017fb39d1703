"""Resample the sources of a corpus to target weights, using only DataFrame functions.

Each source gets a target word count, which determines its sampling rate. Its documents are emitted
``floor(rate)`` times, plus once more with probability equal to the fractional part. Sampling uses a
hash of the document, so reruns, task retries and duplicate rows all get the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.draws import RandomColumnGenerator
from ordermill.llm.frames import text_or_empty, unique_column_name
from ordermill.llm.words import WORD_PATTERN
from ordermill.operators.running import (
    with_range_buckets,
    sum_before,
    with_running_aggregates,
)
from ordermill.operators.skew import lookup_join
from ordermill.session import checkpointed

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """A budget of ``volume`` times the corpus word count, split across sources by ``weights``.

    Each target is capped at ``max_rate`` times the source's size, and the excess is redistributed
    to the other sources by weight. If every source is capped, the mixture falls short of the
    budget. A weight of 0 excludes a source.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_rate <= 0:
            raise ValueError(
                "The volume must be at least 0 and the highest rate above 0"
            )


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)).cast("array<string>"),
            F.lit([float(weight) for weight in weights.values()]).cast("array<double>"),
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
        )

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_cols = ["is_null", "source"]
        bucketed = with_range_buckets(
            sources.withColumn("is_null", F.isnull("source")), order_cols
        )
        ranked = with_running_aggregates(
            bucketed, [], order_cols, F.col("range"), place=sum_before(F.lit(1))
        )
        weight_idx = (F.col("place") % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_idx)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def compute_sampling_rates(
    docs: DataFrame, mixture: Mixture, source: str = "source", text: str = "text"
) -> DataFrame:
    """Return ``source_size`` and ``target`` (in words), ``weight`` and ``rate`` per ``source``.

    Null is treated as its own source. A source with no words gets a target and rate of 0.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(_word_count(text)).alias("source_size")
    )
    sources = checkpointed(mixture.weights(checkpointed(sizes)))
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    target = F.least(
        size * float(mixture.max_rate),
        weight * _solve_words_per_weight(sources, mixture),
    )
    rate = F.least(
        F.zeroifnull(F.try_divide(target, size)), F.lit(float(mixture.max_rate))
    )
    return sources.withColumns({"target": target, "rate": rate})


def with_copy_counts(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` is the word count, or 0 for null text. The rates are broadcast if their measured size
    allows it. Otherwise a skew-aware join avoids shuffling the documents of large sources.
    """
    join_col, plan_col, stats_col = (
        unique_column_name(docs, prefix) for prefix in ("source_name", "plan", "own")
    )
    rates = compute_sampling_rates(docs, mixture, source, text).select(
        _null_safe_join_key("source").alias(join_col),
        F.struct("source_size", "target", "rate").alias(plan_col),
    )
    random_value = RandomColumnGenerator(mixture.seed, F.xxhash64(key, text)).uniform(
        "extra copy"
    )
    doc_stats = F.struct(_word_count(text).alias("size"), random_value.alias("draw"))
    joined = lookup_join(
        docs.withColumns({join_col: _null_safe_join_key(source), stats_col: doc_stats}),
        rates,
        join_col,
    )
    rate = F.col(plan_col)["rate"]
    extra_copy = (F.col(stats_col)["draw"] < rate - F.floor(rate)).cast("long")
    return joined.withColumns(
        {
            "size": F.col(stats_col)["size"],
            "source_size": F.col(plan_col)["source_size"],
            "target": F.col(plan_col)["target"],
            "copies": F.floor(rate) + extra_copy,
        }
    ).drop(join_col, plan_col, stats_col)


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Resample ``docs`` according to ``mixture``, emitting each row unchanged once per copy."""
    inputs = docs.select(key, source, text, F.struct("*")).toDF(
        "key", "source", "text", "row"
    )
    copy_counts = with_copy_counts(inputs, mixture, key="key")
    exploded = copy_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.expr("int(copies)")))
    )
    return exploded.select("row.*")


def _word_count(text: str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def _null_safe_join_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _solve_words_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Compute the words per unit of weight after redistributing the excess of capped sources.

    Each iteration runs one aggregation and caps at least one more source, usually most that remain.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(mixture.max_rate)
    budget = mixture.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        capped_count, capped_size, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(
                F.count_if(is_capped),
                F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
                F.sum(F.when(~is_capped, weight)),
            )
            .first()
        )
        if capped_count == prev_capped_count or uncapped_weight is None:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (budget - mixture.max_rate * capped_size) / uncapped_weight,
        )
        prev_capped_count = capped_count
