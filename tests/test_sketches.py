"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ordermill.plans.customers import approx_active_customers, approx_heavy_hitters
from ordermill.plans.kpis import approx_order_value_quantiles
from tests.support import rows_of, run_sql


@pytest.fixture(params=["awkward_data", "large_sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        WITH visits AS (SELECT DISTINCT country, order_date, customer_id FROM {{timed_facts}})
        SELECT country, days.order_date,
            count(DISTINCT customer_id) FILTER (days.order_date = visits.order_date) AS one,
            count(DISTINCT customer_id) FILTER (days.order_date - visits.order_date < 7) AS seven,
            count(DISTINCT customer_id) AS all_28
        FROM (SELECT DISTINCT country, order_date FROM visits) days JOIN visits USING (country)
        WHERE days.order_date - visits.order_date BETWEEN 0 AND 27
        GROUP BY ALL
        """,
    )
    estimates = rows_of(approx_active_customers(spark, data_dir))
    for actual, expected in zip(estimates, rows_of(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT city, list(total_amount ORDER BY total_amount) FROM fact_orders GROUP BY city"
    amounts = dict(rows_of(run_sql(data_dir, sql)))
    estimates = rows_of(approx_order_value_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        city: len(values) for city, values in amounts.items()
    }
    for city, order_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts[city], value) + 1
            max_rank = bisect_right(amounts[city], value)
            tolerance = 0.002 * order_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * order_count
                <= max_rank + tolerance
            )


def test_approx_heavy_hitters_are_complete_with_bounded_count_error(spark, data_dir):
    sql = """
        SELECT dimension, key_value, count(*)
        FROM fact_orders UNPIVOT (key_value FOR dimension IN (customer_id, product_id))
        GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in rows_of(run_sql(data_dir, sql))}
    order_count = sum(exact.values()) / 2
    estimates = {
        row[:2]: row[2] for row in rows_of(approx_heavy_hitters(spark, data_dir))
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * order_count
    } <= estimates.keys()
    for key, count in estimates.items():
        assert exact[key] >= 0.004 * order_count
        assert abs(count - exact[key]) <= 0.001 * order_count
