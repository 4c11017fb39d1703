"""Tests for star schema batch jobs and reports, using six orders with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordermill.analytics import dashboard, kpis, pricing
from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    KPI_CITY,
    ORDER_MESSAGES,
    ORDERS_LIVE,
    order_ddl,
)
from ordermill.star import dimensions, loading, serving, summaries, views
from tests.support import (
    NOON,
    timestamp_text,
    failing_writes,
    make_df,
    live_order,
    make_messages,
    order,
    rows_of,
)

FAILED = {"payment_status": "failed"}
CANCELLED = {"order_status": "cancelled"}
ORDERS = [
    order("o1", total_amount=2386.0, order_timestamp=timestamp_text(seconds=5)),
    order(
        "o2",
        total_amount=89.4,
        order_timestamp=timestamp_text(seconds=59.999999),
        **FAILED,
    ),
    order(
        "o3",
        total_amount=921.5,
        order_timestamp=timestamp_text(minutes=1),
        city="Bree",
        **CANCELLED,
    ),
    order(
        "o4",
        total_amount=7.65,
        order_timestamp=timestamp_text(hours=11),
        **FAILED,
        **CANCELLED,
    ),
    order(
        "o5",
        total_amount=407.0,
        order_timestamp=timestamp_text(hours=12),
        city="Cair",
        product_id="P2",
    ),
    order(
        "o6",
        total_amount=1091.0,
        order_timestamp=timestamp_text(hours=12),
        city="Bree",
        loyalty_tier="top",
    ),
]


@pytest.fixture
def orders(spark):
    rows = [
        {**row, "loaded_at": NOON + timedelta(hours=i)} for i, row in enumerate(ORDERS)
    ]
    return make_df(spark, f"{order_ddl()}, loaded_at TIMESTAMP", rows)


@pytest.fixture
def star(warehouse, orders):
    for spec in (FACT_ORDERS, DIM_CUSTOMERS, DIM_PRODUCTS):
        warehouse[spec].append(orders)
    return warehouse


def make_clean_backlog(spark, *payloads):
    return filter_clean_messages(
        parse_messages(make_df(spark, ORDER_MESSAGES.ddl, make_messages(payloads)))
    )


def test_refresh_city_kpis_overwrites_snapshot(spark, star):
    star[KPI_CITY].replace(make_df(spark, KPI_CITY.ddl, [("Gone", 1.0, 1.0, 0, 0)]))
    for _ in range(2):
        summaries.refresh_city_kpis(star)
        assert rows_of(star[KPI_CITY].read()) == [
            ("Avon", 2483.05, 2483.05 / 3, 2, 1),
            ("Bree", 2012.5, 1006.25, 0, 1),
            ("Cair", 407.0, 407.0, 0, 0),
        ]


def test_dashboard_tiles(orders):
    assert rows_of(dashboard.build_kpi_tiles(orders)) == [("$4,902.55", "6", "$817.09")]
    null_amounts_df = orders.replace([row["total_amount"] for row in ORDERS], None)
    assert rows_of(dashboard.build_kpi_tiles(null_amounts_df)) == [("$0.00", "6", None)]


@pytest.mark.parametrize(("minutes", "counts"), [(1, [2, 1, 1, 2]), (1440, [4, 2])])
def test_trend_buckets(orders, minutes, counts):
    trend = rows_of(kpis.compute_kpi_trend(orders, timedelta(minutes=minutes)))
    assert [row[1] for row in trend] == counts


def test_reprice_rounds_half_cents_away_from_zero(spark):
    rows = [order(unit_price=26.75), order(unit_price=-0.25), order(quantity=None)]
    repriced_df = pricing.reprice(
        make_df(spark, order_ddl(), rows), Decimal("0.10"), Decimal("0.02")
    )
    assert rows_of(repriced_df, "discount", "tax", "total_amount") == [
        (-0.03, -0.01, 4.52),
        (1.0, 0.2, None),
        (2.68, 0.54, 56.36),
    ]


def test_views_count_each_fact_once_with_current_tier(spark, star):
    views.register_views(star)
    assert spark.sql("SELECT count(*) FROM dim_customers").first()[0] == 6
    group_cols = ["loyalty_tier", "order_date"]
    sales_df = views.sales_by(
        spark, group_cols, where="city != 'Cair'", having="revenue > 1500"
    )
    assert rows_of(sales_df) == [("top", date(2025, 5, 30), 4, 3404.55, 3404.55 / 4)]


def test_merge_customers_is_idempotent(spark, star):
    updates_df = make_clean_backlog(
        spark, order(), order(customer_id="new"), order(customer_id="x", city=None)
    )
    dimensions.merge_customers(star, updates_df)
    merged_rows = rows_of(star[DIM_CUSTOMERS].read())
    assert [row[:2] for row in merged_rows] == [
        ("CUST-1", "gold"),
        ("CUST-1", "top"),
        ("new", "gold"),
    ]
    dimensions.merge_customers(star, updates_df)
    assert rows_of(star[DIM_CUSTOMERS].read()) == merged_rows


def test_upsert_categories_is_idempotent(spark, star):
    updates_df = make_clean_backlog(
        spark, order(category="Zoo"), order(category="Art"), order(product_id="P3")
    )
    for _ in range(2):
        dimensions.upsert_categories(star, updates_df)
        categories = rows_of(dimensions.get_or_init_current_products(star))
        assert categories == [("P1", "Art"), ("P2", "Home"), ("P3", "Home")]


def test_daily_kpis_deduplicate_repeated_and_overlapping_backlogs(spark, star):
    summaries.rebuild_daily_kpis(star)
    payloads = [
        order(),
        order(order_timestamp="?"),
        order(order_timestamp="?"),
        order(city="Dun"),
    ]
    for size in (2, 2, 4):
        summaries.add_to_daily_kpis(star, make_clean_backlog(spark, *payloads[:size]))
    summary_df = star[summaries.DAILY_KPIS].read().filter("city IN ('Avon', 'Dun')")
    assert rows_of(summary_df, "order_date", "city", "order_count", "new_orders") == [
        (date(2025, 5, 30), "Avon", 4, 1),
        (date(2025, 5, 30), "Dun", 1, 1),
        (None, "Avon", 2, 2),
    ]


def test_daily_kpis_match_recomputation_after_out_of_order_backlogs_and_failure(
    spark, star
):
    def get_total_order_count():
        return star[summaries.DAILY_KPIS].read().groupBy().sum("order_count").first()[0]

    messages_df = make_clean_backlog(spark, *[order()] * 6)
    summaries.add_to_daily_kpis(star, messages_df.filter("msg_offset IN (1, 5)"))
    with failing_writes(summaries.DAILY_KPIS.name):
        summaries.add_to_daily_kpis(star, messages_df)
    summaries.add_to_daily_kpis(star, messages_df.filter("msg_offset < 3"))
    assert get_total_order_count() == 6 + 4

    star[FACT_ORDERS].append(messages_df.filter("msg_offset IN (2, 4)"))
    summaries.rebuild_daily_kpis(star)
    summaries.add_to_daily_kpis(star, messages_df)
    assert get_total_order_count() == 6 + 6


def test_sync_store_completes_partially_synced_batch(spark, star, orders, tmp_path):
    store = serving.ServingStore("parquet", {"path": f"{tmp_path}/served/{{table}}"})
    star[FACT_ORDERS].append(orders)
    store[FACT_ORDERS].append(
        star[FACT_ORDERS].read().filter("order_id = 'o1'").limit(1)
    )
    sync_counts = [
        serving.sync_store(star, store, cutoff)
        for cutoff in (NOON + timedelta(hours=2), None, None)
    ]
    assert [list(counts.values()) for counts in sync_counts] == [
        [2, 2, 3, 1],
        [4, 4, 8, 3],
        [0, 0, 0, 3],
    ]
    summaries.refresh_city_kpis(star)
    for spec in (*serving.BATCHED_TABLES, KPI_CITY):
        assert rows_of(store[spec].read(spark, spec)) == rows_of(star[spec].read())


def test_deduplicate_facts_is_idempotent(star, orders):
    original_rows = rows_of(star[FACT_ORDERS].read())
    star[FACT_ORDERS].append(orders)
    for copies in (2, 1):
        assert rows_of(loading.deduplicate_facts(star), "copies") == [(copies,)] * 6
        assert rows_of(star[FACT_ORDERS].read()) == original_rows


def test_backfill_facts_is_idempotent(spark, star):
    live_orders = [
        live_order("o1"),
        live_order("lost"),
        live_order("partial", category=None),
    ]
    star[ORDERS_LIVE].append(make_df(spark, ORDERS_LIVE.ddl, live_orders))
    assert rows_of(loading.backfill_facts(star), "order_id") == [("lost",)]
    assert loading.backfill_facts(star).count() == 0
    assert star[FACT_ORDERS].read().count() == 7
