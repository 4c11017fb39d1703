"""Tests that synthetic orders match the expected distributions and are deterministic per seed."""

import math
import uuid

import pandas as pd
import pytest

from ordermill.ingest.synthetic import generate_orders_from_ticks, generate_orders
from ordermill.plans.ingest import synthetic_orders
from tests.support import rows_of, run_sql

ORDER_COUNT = 50_000


@pytest.fixture(scope="module")
def orders(spark):
    return (
        generate_orders(spark, ORDER_COUNT, seed=5, cities="ABCD", country="E")
        .toArrow()
        .to_pandas()
    )


def assert_shares(values, expected_shares):
    actual_shares = values.value_counts(normalize=True)
    assert set(actual_shares.index) == set(expected_shares)
    for value, share in expected_shares.items():
        assert abs(actual_shares[value] - share) <= 5 * math.sqrt(
            share * (1 - share) / len(values)
        )


def test_ids_and_timestamps_are_valid(orders):
    assert not orders.isna().any(axis=None)
    assert orders.order_id.nunique() == ORDER_COUNT
    assert all(
        str(uuid.UUID(order_id, version=4)) == order_id for order_id in orders.order_id
    )
    assert orders.customer_id.str.fullmatch(r"CUST-[1-9]\d{3}").all()
    assert (
        pd.to_datetime(orders.order_timestamp).between("2025-01-01", "2025-01-31").all()
    )


@pytest.mark.parametrize(
    ("column", "shares"),
    [
        (
            "payment_type",
            {"credit_card": 0.45, "debit_card": 0.25, "paypal": 0.2, "cod": 0.1},
        ),
        ("payment_status", {"success": 0.93, "failed": 0.07}),
        ("order_status", {"delivered": 0.9, "cancelled": 0.1}),
        ("loyalty_tier", dict.fromkeys(("silver", "gold", "platinum"), 1 / 3)),
        ("country", {"E": 1}),
    ],
)
def test_categorical_columns_match_expected_distributions(orders, column, shares):
    assert_shares(orders[column], shares)


def test_cities_products_and_discounts_are_uniform_and_independent(orders):
    discount_pcts = (
        (100 * orders.discount / orders.unit_price).round().astype(int).astype(str)
    )
    combinations = [
        f"{city}P100{n}/{pct}"
        for city in "ABCD"
        for n in "1234"
        for pct in (0, 5, 10, 15)
    ]
    assert_shares(
        orders.city + orders.product_id + "/" + discount_pcts,
        dict.fromkeys(combinations, 1 / 64),
    )


def test_quantities_are_clamped_poisson(orders):
    prob_zero = math.exp(-2)
    assert_shares(
        orders.quantity.clip(upper=3),
        {1: 3 * prob_zero, 2: 2 * prob_zero, 3: 1 - 5 * prob_zero},
    )


@pytest.mark.parametrize(
    ("category", "mean", "deviation"),
    [
        ("Electronics", 1200, 300),
        ("Fashion", 80, 25),
        ("Home", 300, 70),
        ("Beauty", 60, 15),
    ],
)
def test_prices_match_category_distribution(orders, category, mean, deviation):
    prices = orders.unit_price[orders.category == category]
    assert prices.min() >= 5
    assert prices.mean() == pytest.approx(
        mean, abs=5 * deviation / math.sqrt(len(prices))
    )
    assert prices.std() == pytest.approx(deviation, rel=0.03)


def test_shipping_tax_and_total_follow_pricing_rules(orders):
    assert orders.shipping_cost.min() == 3
    assert orders.shipping_cost.mean() == pytest.approx(
        10.01, abs=5 * 3 / math.sqrt(ORDER_COUNT)
    )
    assert (orders.tax - 0.08 * orders.unit_price).abs().max() < 0.00501
    expected_total = orders.eval(
        "unit_price * quantity - discount + tax + shipping_cost"
    )
    assert (orders.total_amount == expected_total.round(2)).all()


def test_output_depends_on_seed_but_not_partitioning(spark):
    def generate_rows(seed, partitions):
        ticks_df = spark.range(0, 200, 1, partitions)
        ticks_df = ticks_df.selectExpr(
            "id AS value", "timestamp_seconds(id) AS timestamp"
        )
        return rows_of(generate_orders_from_ticks(ticks_df, seed))

    assert (
        generate_rows(1, partitions=1)
        == generate_rows(1, partitions=7)
        != generate_rows(2, partitions=1)
    )


def test_synthetic_orders_match_fact_table_row_count(spark, awkward_data):
    fact_count = run_sql(awkward_data, "FROM fact_orders").num_rows
    assert synthetic_orders(spark, awkward_data).count() == fact_count
