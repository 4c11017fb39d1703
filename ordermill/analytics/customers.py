"""Customer purchase behaviour over time. The shared guest account is treated as one customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import order_total_aggregates, revenue_kpis
from ordermill.functions.money import TOTAL_DECIMAL_TYPE, money_sum, to_double_or_zero
from ordermill.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    calendar_start,
    order_date,
    period_number,
    filter_valid_order_times,
)
from ordermill.operators.ranks import ceiling_rank, values_at_ranks
from ordermill.operators.running import max_before, with_running_aggregates
from ordermill.operators.skew import find_hot_keys
from ordermill.session import checkpointed

SCORE_LEVELS = 5


def compute_customer_activity(orders: DataFrame, period: str = "month") -> DataFrame:
    """Compute order count, spend and average order value per customer and period.

    ``period`` is ``day``, ``week`` or ``month``. ``order_<period>`` holds the period's start date,
    or null for unparseable timestamps.
    """
    period_col = f"order_{period}"
    return (
        orders.groupBy(
            "customer_id", calendar_start(order_date(), period).alias(period_col)
        )
        .agg(*order_total_aggregates())
        .select("customer_id", period_col, "order_count", *revenue_kpis())
        .withColumnRenamed("revenue", "spend")
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by week of first order."""
    cohort_week = F.min("week").over(Window.partitionBy("customer_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Everyone in a cohort is active in its first week, so the largest count is the cohort's size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        filter_valid_order_times(orders)
        .groupBy(
            "customer_id", calendar_start(F.col("order_date"), "week").alias("week")
        )
        .agg(money_sum("total_amount").alias("revenue"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            F.count("*").alias("active_customers"),
            to_double_or_zero(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "cohort_week",
            "weeks_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and exact spend per customer.

    Recency is the number of days from the customer's last order to the latest order overall.
    The result is checkpointed, since scoring and segmentation both read it several times.
    """
    customers = checkpointed(
        filter_valid_order_times(orders)
        .groupBy("customer_id")
        .agg(
            F.max(F.unix_date("order_date")).alias("last_day"),
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("spend"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).first()[0] or 0
    recency = (latest_day - F.col("last_day")).alias("recency_days")
    return customers.select("customer_id", recency, "order_count", "spend")


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend by quintile, from 1 (worst) to 5 (best).

    A customer strictly outranks at least k/5 of customers if and only if their value exceeds the
    k-th quintile cut point. Twelve exact cut points thus determine all scores with no global sort.
    """
    customers = compute_rfm_metrics(orders)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    unpivoted = customers.select(
        [
            metric.cast(TOTAL_DECIMAL_TYPE).alias(name)
            for name, metric in metrics.items()
        ]
    ).unpivot([], None, "score", "merit")
    ranks = {f"cut_{k}": ceiling_rank(k, SCORE_LEVELS) for k in range(1, SCORE_LEVELS)}
    cut_points = values_at_ranks(unpivoted, ["score"], "merit", ranks)
    cutoffs = {name: points for name, *points in cut_points.collect()}
    scores = {
        name: sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
            F.lit(1),
        )
        for name, metric in metrics.items()
    }
    return customers.withColumns({"spend": to_double_or_zero(F.col("spend")), **scores})


def compute_purchase_gap_stats(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum gap between each customer's distinct order times.

    Unskewed customers need a single shuffle. Hot keys, which have too many orders for one task,
    use a more expensive plan that distributes their rows across tasks.
    """
    is_hot_key = F.col("customer_id").isin(
        hot_keys := find_hot_keys(orders, "customer_id")
    )
    purchases = filter_valid_order_times(orders).select("customer_id", "order_ts")
    gap_stats = _compute_unskewed_gap_stats(purchases.filter(~is_hot_key))
    if hot_keys:
        gap_stats = gap_stats.unionByName(
            _compute_skewed_gap_stats(purchases.filter(is_hot_key))
        )
    return gap_stats.select(
        "customer_id",
        (F.col("gaps") + 1).alias("purchases"),
        (F.col("span") / F.col("gaps") / MICROS_PER_SECOND).alias("mean_gap_seconds"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_gap_seconds"),
        (F.col("longest") / MICROS_PER_SECOND).alias("max_gap_seconds"),
    )


def _compute_unskewed_gap_stats(purchases: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    gap_rank = F.row_number().over(customer_window.orderBy("gap"))
    is_median_row = F.abs(gap_rank * 2 - F.count("*").over(customer_window) - 1) <= 1
    return (
        purchases.withColumn(
            "previous", F.lag("order_ts").over(customer_window.orderBy("order_ts"))
        )
        .transform(_compute_gaps)
        .withColumn("middle", F.when(is_median_row, F.col("gap")))
        .groupBy("customer_id")
        .agg(*_gap_aggregates(), F.avg("middle").alias("median"))
    )


def _compute_skewed_gap_stats(purchases: DataFrame) -> DataFrame:
    with_previous_ts = with_running_aggregates(
        purchases.distinct(),
        keys=["customer_id"],
        order=["order_ts"],
        block=period_number("order_ts", MINUTE),
        previous=max_before(F.col("order_ts")),
    )
    gaps = checkpointed(_compute_gaps(with_previous_ts))
    lower_median_rank = ceiling_rank(1, 2)
    ranks = {"lower": lower_median_rank, "upper": lambda n: lower_median_rank(n + 1)}
    medians = values_at_ranks(gaps, ["customer_id"], "gap", ranks).select(
        "customer_id", ((F.col("lower") + F.col("upper")) / 2).alias("median")
    )
    return (
        gaps.groupBy("customer_id").agg(*_gap_aggregates()).join(medians, "customer_id")
    )


def _compute_gaps(linked: DataFrame) -> DataFrame:
    """Compute the microseconds since the ``previous`` purchase, skipping duplicate timestamps."""
    gap = F.unix_micros("order_ts") - F.unix_micros("previous")
    return linked.select("customer_id", gap.alias("gap")).filter(F.col("gap") > 0)


def _gap_aggregates() -> list[Column]:
    return [
        F.count("*").alias("gaps"),
        F.sum("gap").alias("span"),
        F.max("gap").alias("longest"),
    ]
