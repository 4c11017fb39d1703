"""Model tests: accuracy on held-out orders, data leakage, and exact results where applicable."""

import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import islice
from statistics import mean, variance

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.functions.times import order_date
from ordermill.models import recommendations
from ordermill.models.forecast import forecast_city_demand
from ordermill.models.logistic import fit_logistic_regression
from ordermill.models.payment_failures import score_payment_failures
from ordermill.models.prices import compute_clipped_price_stats
from ordermill.models.recommendations import recommend_products
from ordermill.models.repeat_purchases import score_repeat_purchases
from ordermill.models.segments import segment_customers
from ordermill.plans import models
from ordermill.plans.inputs import read_table, read_tables
from ordermill.schema import FACT_ORDERS, ORDERS_LIVE
from tests.support import (
    assert_same_result,
    timestamp_text,
    make_df,
    order,
    rows_of,
    run_sql,
)


@pytest.fixture(params=["sample_data", "large_sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def reference_clipped_stats(cents):
    prices = [Fraction(price) for price in cents]
    while len(prices) > 1:
        mean_price, threshold = mean(prices), 9 * variance(prices)
        inliers = [price for price in prices if (price - mean_price) ** 2 <= threshold]
        if len(inliers) == len(prices):
            break
        prices = inliers
    stddev = variance(prices) ** 0.5 / 100 if len(prices) > 1 else None
    return len(prices), len(cents) - len(prices), float(mean(prices) / 100), stddev


def test_clipped_price_stats_match_reference(spark):
    rng = random.Random(2)
    products = {
        "single": [999],
        "equal": [1010] * 30,
        "exactly on the limit": [1010] * 17 + [1000, 1020],
        "just past the limit": [1010] * 18 + [1000, 1020],
        "in layers": [rng.randrange(900, 1100) for _ in range(60)]
        + [10**4, 10**6, 10**17],
        "negative": [rng.randrange(-20, 20) for _ in range(40)] + [-900],
        "far apart": [-9 * 10**17, 9 * 10**17],
    }
    for step in (*range(50_000_000, 50_000_040), 3 * 10**17):
        products[f"on the limit by {step}"] = [2 * step] * 17 + [step, 3 * step]
    for number in range(300):
        products[f"close call {number}"] = rng.choices(
            range(-3, 4), [1, 1, 2, 40, 9, 1, 1], k=25
        )
    rows = [
        order(product_id=n, unit_price=c / 100)
        for n, cents in products.items()
        for c in cents
    ]
    actual = compute_clipped_price_stats(make_df(spark, FACT_ORDERS.ddl, rows))
    expected = [
        (name, *reference_clipped_stats(cents)) for name, cents in products.items()
    ]
    assert_same_result(
        actual, make_df(spark, actual.schema.toDDL().replace(" NOT NULL", ""), expected)
    )


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir):
    result = models.customer_segments(spark, data_dir).toArrow()
    features_sql = """
        SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
            count(*) AS order_count, {{revenue}} AS spend
        FROM {{timed_facts}} GROUP BY customer_id
    """
    assert_same_result(result.drop_columns("segment"), run_sql(data_dir, features_sql))

    customers = result.to_pandas()
    features = np.log1p(
        customers[["recency_days", "order_count", "spend"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sort_values("spend").index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert distances[customers.index, customers.segment].sum() <= 0.35 * features.size


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [([5], [0]), ([5, 5, 5], [0, 0, 0]), ([900, 5, 5, 70], [2, 0, 0, 1])],
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, amounts, segments
):
    rows = [
        order(customer_id=str(n), total_amount=amount)
        for n, amount in enumerate(amounts)
    ]
    actual = rows_of(segment_customers(make_df(spark, FACT_ORDERS.ddl, rows)))
    assert [row[-1] for row in actual] == segments


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    result = models.repeat_purchase_model(spark, data_dir).toArrow()
    labels_sql = """
        SELECT customer_id,
            count(DISTINCT order_id) FILTER (order_date < '2025-05-02') AS past_orders,
            bool_or(order_date BETWEEN '2025-05-02' AND '2025-05-29') AS did_return
        FROM {{timed_facts}} GROUP BY customer_id HAVING past_orders > 0
    """
    assert_same_result(
        result.drop_columns("return_probability"), run_sql(data_dir, labels_sql)
    )
    scored = result.to_pandas()
    assert scored.return_probability.between(0, 1).all()
    assert area_under_roc(scored.return_probability, scored.did_return) >= 0.75
    assert scored.return_probability.mean() == pytest.approx(
        scored.did_return.mean(), abs=0.1
    )


def test_forecast_outperforms_recent_city_mean_baseline(spark, data_dir):
    result = models.city_demand_forecast(spark, data_dir).toArrow()
    baseline = run_sql(
        data_dir,
        """
        WITH demand AS (
            SELECT city, order_date AS day, count(DISTINCT order_id) AS orders
            FROM {{timed_facts}} GROUP BY ALL
        ), wanted AS (
            SELECT city, DATE '2025-05-16' + unnest(range(14))::INT AS day,
                sum(if(demand.day >= '2025-04-18', orders, 0)) / 28 AS recent_mean
            FROM demand WHERE demand.day < '2025-05-16' GROUP BY city
        )
        SELECT city, day AS forecast_date, recent_mean, coalesce(orders, 0) AS actual_orders
        FROM wanted LEFT JOIN demand USING (city, day)
        """,
    )
    assert_same_result(
        result.drop_columns("forecast_orders"), baseline.drop_columns("recent_mean")
    )
    assert all(0 <= row[2] < float("inf") for row in rows_of(result))
    model_sse, baseline_sse = (
        sum((row[2] - row[3]) ** 2 for row in rows_of(t)) for t in (result, baseline)
    )
    assert model_sse < baseline_sse


def test_forecast_extrapolates_trend_per_weekday(spark):
    counts = {-21: 10, -14: 20, -7: 30}
    rows = [
        order(f"o{n}", order_timestamp=timestamp_text(days=d))
        for d in counts
        for n in range(counts[d])
    ]
    forecast = forecast_city_demand(
        make_df(spark, FACT_ORDERS.ddl, rows), date(2025, 5, 30), days=8
    )
    assert [row[2] for row in rows_of(forecast)] == pytest.approx(
        [40, 0, 0, 0, 0, 0, 0, 50]
    )


def test_forecast_uses_older_history(spark):
    def forecast(old_order_count):
        counts = {-7: 10, -14: 10, -140: old_order_count}
        rows = [
            order(f"o{n}", order_timestamp=timestamp_text(days=d))
            for d in counts
            for n in range(counts[d])
        ]
        facts = make_df(spark, FACT_ORDERS.ddl, rows)
        return (
            forecast_city_demand(facts, date(2025, 5, 30), days=1)
            .first()
            .forecast_orders
        )

    assert forecast(40) < 9 < 10 == pytest.approx(forecast(10))


def test_logistic_regression_fits_weight_for_rare_category(spark):
    train_df = spark.range(20_000).selectExpr(
        "if(id < 40, 'rare', 'usual') AS kind",
        "double(id % 3) AS x",
        "id < 40 OR id % 10 = 0 AS y",
    )
    probability = fit_logistic_regression(train_df, "y", ["x"], ["kind"])
    (_, rare_prob), (_, common_prob) = rows_of(
        train_df.groupBy("kind").agg(F.avg(probability))
    )
    assert rare_prob > 0.8 and common_prob == pytest.approx(0.1, abs=0.01)


def test_recommendations_are_independent_of_partition_count(spark, sample_data):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "400")
    expected, actual = (
        rows_of(models.product_recommendations(s, sample_data))
        for s in (spark, session)
    )
    assert expected == actual


def test_recommendations_exclude_past_purchases_and_outperform_best_sellers(
    spark, data_dir
):
    sql = "SELECT DISTINCT customer_id, product_id, order_date < '2025-05-02' FROM {{timed_facts}}"
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, is_train in rows_of(run_sql(data_dir, sql)):
        (train if is_train else holdout)[customer].add(product)
    for customer, rank, product in rows_of(
        models.product_recommendations(spark, data_dir)
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer]) <= 5

    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert recommended.keys() == train.keys()
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        assert (
            len(
                {
                    product
                    for product in recommended[customer]
                    if product in buyer_counts
                }
                - purchased
            )
            == 5
        )
        best_sellers = islice(
            (product for product in popular if product not in purchased), 5
        )
        hits += not holdout[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout[customer].isdisjoint(best_sellers)
    assert hits > 1.25 * baseline_hits


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    purchases = {"all": range(2500), "most": range(2, 2500)}
    rows = [
        order(customer_id=c, product_id=f"P{n}")
        for c in purchases
        for n in purchases[c]
    ]
    actual = recommend_products(make_df(spark, FACT_ORDERS.ddl, rows), date(2025, 6, 1))
    assert rows_of(actual, "customer_id", "product_id") == [
        ("most", "P0"),
        ("most", "P1"),
    ]


def test_exceeding_candidate_limit_adds_tasks_without_changing_recommendations(
    spark, monkeypatch
):
    rng = random.Random(5)
    rows = [
        order(
            customer_id=customer,
            product_id=product,
            order_timestamp=timestamp_text(hours=n // 3),
        )
        for customer in (None, *(f"C{n}" for n in range(40)))
        for n, product in enumerate(
            rng.sample([None, *(f"P{n}" for n in range(30))], 12)
        )
    ]
    facts = make_df(spark, FACT_ORDERS.ddl, rows)
    sc = spark.sparkContext
    expected = rows_of(recommend_products(facts, date(2025, 6, 1)))

    limits = {
        "_CANDIDATES_PER_TASK": 200,
        "_DEPTH_FOR_ONE_TASK": 10,
        "_RANKS_PER_ROW": 3,
    }
    for name, value in limits.items():
        monkeypatch.setitem(vars(recommendations), name, value)
    actual = recommend_products(facts, date(2025, 6, 1))
    sc.setLocalProperty("spark.jobGroup.id", "suggestions")
    try:
        assert rows_of(actual) == expected and len(expected) == 41 * 5
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("suggestions"))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) >= 30


def assert_same_predictions(left_df, right_df, label_col):
    pairs = zip(
        rows_of(left_df.drop(label_col)), rows_of(right_df.drop(label_col)), strict=True
    )
    assert [left == pytest.approx(right, abs=1e-9) for left, right in pairs].count(
        False
    ) == 0


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (score_repeat_purchases, "did_return"),
        (forecast_city_demand, "actual_orders"),
        (recommend_products, "none"),
    ],
)
def test_predictions_have_no_temporal_leakage(spark, sample_data, model, outcome):
    facts = read_table(spark, sample_data, FACT_ORDERS)
    cutoff = date(2025, 5, 2)
    train_df = facts.where(order_date() < cutoff)
    assert_same_predictions(model(facts, cutoff), model(train_df, cutoff), outcome)


def test_failure_scores_have_no_temporal_or_target_leakage(spark, sample_data):
    facts, live = read_tables(spark, sample_data, FACT_ORDERS, ORDERS_LIVE)
    cutoff = date(2025, 5, 10)
    masked_cols = dict.fromkeys(
        ("payment_status", "order_status", "raw_json"), F.lit("failed")
    )
    train_df = facts.where(order_date() < cutoff)
    assert_same_predictions(
        score_payment_failures(facts, live, cutoff),
        score_payment_failures(train_df, live.withColumns(masked_cols), cutoff),
        "is_failed",
    )
