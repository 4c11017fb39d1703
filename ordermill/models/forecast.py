"""Forecast daily demand per city from its level, trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import filter_valid_order_times
from ordermill.operators.skew import lookup_join
from ordermill.session import checkpointed

HALF_LIFE_WEEKS = 6
# Order count at which a city's own trend and seasonality get the same weight as the global prior.
_PRIOR_ORDERS = 5_000
# Variance of two consecutive, equally weighted weeks. Damps unstable slopes on shorter histories.
_MIN_WEEK_VARIANCE = 0.25


def forecast_city_demand(
    facts: DataFrame,
    cutoff: date,
    days: int = 14,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast distinct orders for ``days`` days from ``cutoff``, for each city seen before it.

    The model fits a least-squares trend to a city's weekly totals and distributes it by weekday.
    Both components are computed from sums, so days without orders need no rows. The trend and
    seasonality of small cities shrink towards the global ones. ``actual_orders`` is the observed
    count.

    All history is used. A week's weight halves every ``half_life_weeks`` and is proportional to its
    order count across all cities, so a few misdated orders do not imply years of empty weeks.
    """
    demand = checkpointed(
        filter_valid_order_times(facts)
        .groupBy("city", F.datediff("order_date", F.lit(cutoff)).alias("day"))
        .agg(F.count_distinct("order_id").alias("actual_orders"))
    )
    history = demand.filter("day < 0").withColumn("week", _week())
    weights = checkpointed(_week_weights(history, half_life_weeks))
    total_weight, first_moment, second_moment = weights.agg(
        *(F.sum(F.col("weight") * F.pow("week", power)) for power in range(3))
    ).first()
    if not total_weight:
        total_weight = 1
        first_moment = 0
        second_moment = 0
    mean_week = first_moment / total_weight
    week_variance = max(second_moment / total_weight - mean_week**2, _MIN_WEEK_VARIANCE)
    weighted_history = lookup_join(history, weights, "week")
    global_stats = weighted_history.agg(*_history_sums()).first()
    city_stats = weighted_history.groupBy("city").agg(*_history_sums())

    def smoothed_mean(city_sum: Column, global_sum: Column) -> Column:
        prior = _PRIOR_ORDERS * global_sum / max(global_stats.orders, 1)
        return (city_sum + prior) / (F.col("orders") + _PRIOR_ORDERS)

    growth = (
        smoothed_mean(F.col("week_sum"), F.lit(global_stats.week_sum)) - mean_week
    ) / week_variance
    week_total = F.col("orders") / total_weight * (1 + growth * (_week() - mean_week))
    day_share = smoothed_mean(
        F.col("by_weekday")[_weekday()], F.lit(global_stats.by_weekday)[_weekday()]
    )
    return (
        city_stats.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .join(demand, ["city", "day"], "left")
        .select(
            "city",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.greatest(week_total * day_share, F.lit(0.0)).alias("forecast_orders"),
            F.zeroifnull("actual_orders").alias("actual_orders"),
        )
    )


def _week_weights(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Return a ``weight`` for each ``week`` with orders, normalized to a maximum of 1."""
    log_weight = F.log2(F.sum("actual_orders")) + F.col("week") / half_life_weeks
    weeks = history.groupBy("week").agg(log_weight.alias("log_weight"))
    max_log_weight = weeks.agg(F.max("log_weight")).first()[0] or 0
    return weeks.select(
        "week", F.pow(2, F.col("log_weight") - max_log_weight).alias("weight")
    )


def _history_sums() -> list[Column]:
    weighted_orders = F.col("actual_orders") * F.col("weight")
    by_weekday = (
        F.zeroifnull(F.sum(F.when(_weekday() == day, weighted_orders)))
        for day in range(7)
    )
    return [
        F.zeroifnull(F.sum(weighted_orders)).alias("orders"),
        F.zeroifnull(F.sum(weighted_orders * _week())).alias("week_sum"),
        F.array(*by_weekday).alias("by_weekday"),
    ]


def _week() -> Column:
    """Return the week index relative to the cutoff. The last week of history is -1."""
    return F.floor(F.col("day") / 7)


def _weekday() -> Column:
    return F.pmod("day", F.lit(7))
