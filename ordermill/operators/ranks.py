"""Exact medians and percentiles of groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rank = Callable[[Column], Column]

# Values in one band differ by less than 0.025%, and all BIGINTs fit in fewer than 360,000 bands.
_BANDS_PER_E_FOLD = 4096


def ceiling_rank(numerator: int, denominator: int) -> Rank:
    """Return the rank function ``ceiling(n * numerator / denominator)``, in integer arithmetic."""
    return lambda n: F.call_function(
        "div", n * numerator + (denominator - 1), F.lit(denominator)
    )


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per group with the values of ``column`` at the given ascending ranks.

    ``ranks`` maps each output column name to a function from group size to 1-based rank. Keys and
    values must not be null. ``df`` is read twice: first to build a histogram of narrow log-scale
    bands and locate the band of each rank, then to sort only the distinct values in those bands.
    """
    band_keys = [*keys, "band"]
    magnitude = F.floor(
        F.log1p(F.abs(F.col(column).cast("double"))) * _BANDS_PER_E_FOLD
    )
    banded = df.select(
        *keys, column, (F.signum(column).cast("long") * magnitude).alias("band")
    )

    def has_rank(rank: Rank) -> Column:
        return rank(F.col("n")).between(
            F.col("below") + 1, F.col("below") + F.col("count")
        )

    def count_preceding(group_keys: Sequence[str], order: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*group_keys).orderBy(order)
        ) - F.col("count")

    target_bands = (
        banded.groupBy(band_keys)
        .count()
        .withColumn("below", count_preceding(keys, "band"))
        .withColumn("n", F.sum("count").over(Window.partitionBy(*keys)))
        .filter(F.array_contains(F.array(*map(has_rank, ranks.values())), True))
        .drop("count")
    )
    aggs = [
        F.max(F.when(has_rank(rank), F.col(column))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        banded.groupBy(*band_keys, column)
        .count()
        .join(target_bands, band_keys)
        .withColumn("below", F.col("below") + count_preceding(band_keys, column))
        .groupBy(*keys)
        .agg(*aggs)
    )
