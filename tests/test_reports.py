"""Test named reports against hand-calculated results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from ordermill.plans.catalog import named_queries
from tests.support import (
    NOON,
    timestamp_text,
    live_order,
    make_messages,
    order,
    rows_of,
    write_data_folder,
)

FAILED = {"payment_status": "failed"}
CANCELLED = {"order_status": "cancelled"}
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
MONDAY = date(2025, 5, 26)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        return rows_of(
            named_queries()[name](spark, write_data_folder(tmp_path, **tables))
        )

    return run_report


def hour(offset):
    return datetime.fromisoformat(timestamp_text(hours=offset))


def week_start(offset):
    return MONDAY + timedelta(weeks=offset)


def loaded(hours=0, order_id="o1", **overrides):
    return order(order_id, loaded_at=NOON + timedelta(hours=hours), **overrides)


def archived_order(order_id, days_ago=1, **overrides):
    return order(order_id, archived_at=NOON - timedelta(days=days_ago), **overrides)


def make_timed_messages(*timed_payloads):
    rows = make_messages(payload for _, payload in timed_payloads)
    arrival_times = (NOON + timedelta(seconds=seconds) for seconds, _ in timed_payloads)
    return [
        row | {"arrived_at": arrived_at} for row, arrived_at in zip(rows, arrival_times)
    ]


def test_ingest_keeps_lowest_offset_regardless_of_arrival_time(report):
    messages = make_timed_messages(
        (3600, order("a")), (3599, order("a")), (0, "junk"), (7200, order(None))
    )
    assert report("ingest_outcome_counts", order_messages=messages) == [
        (hour(0), 0, 1, 1, 1),
        (hour(1), 1, 0, 0, 2),
        (hour(2), 0, 0, 1, 2),
    ]


def test_duplicate_messages_list_changed_fields(report):
    original = order("a", city=None)
    messages = make_messages(
        [original, original | {"gift": 1}, order("a", tax="?"), order("A"), order(None)]
    )
    assert report("duplicate_messages", order_messages=messages) == [
        (1, "a", 0, ""),
        (2, "a", 0, "city,tax"),
    ]


def test_arrival_lags_of_zero_and_sixty_seconds_are_on_time(report):
    timed_payloads = [
        (100, order(order_timestamp=timestamp_text(seconds=100 - lag)))
        for lag in (-1, 0, 60, 61)
    ]
    messages = make_timed_messages(
        *timed_payloads, (100, order(order_timestamp="?")), (100, order(city=None))
    )
    expected = [(hour(0), 4, 1, 1, 0, 61_000_000, 61_000_000)]
    assert report("arrival_lag_by_hour", order_messages=messages) == expected


def test_quality_profile_treats_tabs_as_non_blank_and_signed_zeros_as_equal(report):
    values = [(None, None), ("", 0.0), ("  ", -0.0), ("\t", -0.01), ("\t", 5.0)]
    live = [
        live_order(str(i), city=city, tax=tax) for i, (city, tax) in enumerate(values)
    ]
    profile = {
        field: counts
        for field, *counts in report("field_quality_profile", orders_live=live)
    }
    assert (len(profile), profile["city"], profile["tax"]) == (
        17,
        [5, 1, 2, 0, 3],
        [5, 1, 0, 1, 3],
    )


def test_batches_are_zero_indexed_and_include_zero_counts(report):
    facts = [
        loaded(5, total_amount=1.0, **FAILED),
        loaded(5, total_amount=2.0),
        loaded(2, city=""),
    ]
    assert report("batch_city_kpis", fact_orders=facts) == [
        (0, hour(2), "", 1, 24.8, 24.8, 0, 0),
        (1, hour(5), "Avon", 2, 3.0, 1.5, 1, 0),
    ]


def test_kpi_cube_distinguishes_null_city_from_grand_total(report):
    live = [
        live_order("a", city=None, total_amount=None, **FAILED),
        live_order("b", **CANCELLED),
    ]
    cube = report("kpi_cube", orders_live=live)
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (7, 15)] == [
        (7, "Avon", None, None, None, 1, 24.8, 24.8, 0, 1),
        (7, None, None, None, None, 1, None, None, 1, 0),
        (15, None, None, None, None, 2, 24.8, 24.8, 1, 1),
    ]


def test_failure_rates_do_not_double_count_failed_and_cancelled_order(report):
    live = [
        live_order("a", **FAILED, **CANCELLED),
        live_order("b", payment_status="FAILED"),
    ]
    live.append(live_order("c", city=None, payment_status=None))
    assert [
        row[1:] for row in report("failure_rates", orders_live=live) if row[0] == "city"
    ] == [
        ("Avon", 2, 1, 1, 0.5, 0.5, 24.8),
        (None, 1, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_revenue_components_use_per_order_discounts_and_utc_months(report):
    facts = [loaded(order_timestamp="2025-05-31T23:00:00-01:00")] * 2
    facts.append(loaded(order_timestamp="?", quantity=0))
    assert report("revenue_components", fact_orders=facts) == [
        ("Borealia", JUNE, 40.0, 2.0, 1.6, 10.0, 49.6, 0.05),
        ("Borealia", None, 0.0, 1.0, 0.8, 5.0, 24.8, None),
    ]


def test_product_uses_latest_category_with_ties_broken_by_max_value(report):
    products = [
        loaded(0, category="Zoo"),
        loaded(1, category="Art"),
        loaded(1, category="Toys"),
    ]
    facts = [loaded(), loaded(quantity=-3, total_amount=0.2), loaded(product_id="p1")]
    assert report("category_performance", fact_orders=facts, dim_products=products) == [
        ("Toys", 2, 1, -1, 25.0, 12.5),
        (None, 1, 1, 2, 24.8, 24.8),
    ]


def test_customer_activity_at_month_boundary(report):
    timestamps = [
        "2025-05-31T23:59:59.999999",
        "2025-06-01T00:00:00+00:01",
        "2025-06-01T00:00:00",
        "",
    ]
    facts = [
        loaded(customer_id="", order_timestamp=timestamp) for timestamp in timestamps
    ]
    assert report("customer_activity", fact_orders=facts) == [
        ("", MAY, 2, 49.6, 24.8),
        ("", JUNE, 1, 24.8, 24.8),
        ("", None, 1, 24.8, 24.8),
    ]


def test_cohort_weeks_start_on_monday_and_inactive_weeks_are_omitted(report):
    purchases = [("a", 0), ("b", 2), ("b", 3), ("b", 3), ("c", 3), ("a", 17)]
    facts = [
        loaded(customer_id=customer, order_timestamp=timestamp_text(days=days))
        for customer, days in purchases
    ]
    assert report("customer_cohort_retention", fact_orders=facts) == [
        (week_start(0), 0, 2, 2, 1.0, 49.6),
        (week_start(0), 1, 1, 2, 0.5, 49.6),
        (week_start(0), 3, 1, 2, 0.5, 24.8),
        (week_start(1), 0, 1, 1, 1.0, 24.8),
    ]


def test_rfm_scores_ties_equally_using_exact_cents(report):
    sales = [("a", 0, 0.1), ("a", -9, 0.2), ("b", 0, 0.3), ("c", -2, 0.29)]
    facts = [
        loaded(customer_id=c, order_timestamp=timestamp_text(days=d), total_amount=m)
        for c, d, m in sales
    ]
    assert report("customer_rfm_scores", fact_orders=facts) == [
        ("a", 0, 2, 0.3, 2, 4, 2),
        ("b", 0, 1, 0.3, 2, 1, 2),
        ("c", 2, 1, 0.29, 1, 1, 1),
    ]


def test_purchase_gaps_deduplicate_timestamps_and_interpolate_median(report):
    facts = [
        loaded(order_timestamp=timestamp_text(seconds=seconds))
        for seconds in (0, 0, 1, 3, 6, 16.5)
    ]
    facts += [loaded(customer_id="once")] * 2
    assert report("repeat_purchase_gaps", fact_orders=facts) == [
        ("CUST-1", 5, 4.125, 2.5, 10.5)
    ]


TIERS = [
    loaded(hours, loyalty_tier=tier)
    for hours, tier in [
        (1, "gold"),
        (2, "gold"),
        (3, "gold"),
        (3, "silver"),
        (5, "gold"),
    ]
]


def test_returning_to_previous_tier_starts_new_validity_period(report):
    assert report("customer_tier_history", dim_customers=TIERS) == [
        ("CUST-1", 1, "gold", hour(1), hour(3)),
        ("CUST-1", 2, "silver", hour(3), hour(5)),
        ("CUST-1", 3, "gold", hour(5), None),
    ]


def test_facts_join_to_tier_as_of_load_time(report):
    facts = [loaded(hours, total_amount=float(hours)) for hours in (0, 1, 3, 4, 5)]
    assert report(
        "revenue_by_tier_at_load", fact_orders=facts, dim_customers=TIERS
    ) == [
        ("gold", 2, 1, 6.0, 3.0),
        ("silver", 2, 1, 7.0, 3.5),
        (None, 1, 1, 0.0, 0.0),
    ]


def test_integrity_check_reports_first_matching_violation_per_key(report):
    customers = [
        loaded(customer_id=key) for key in ("fine", "twice", "twice", "idle", "both")
    ]
    customers += [
        loaded(customer_id=key, loyalty_tier="Gold") for key in ("idle", "both")
    ]
    facts = [loaded(customer_id=key) for key in ("fine", "twice", "both", "")]
    tables = {
        "fact_orders": facts,
        "dim_customers": customers,
        "dim_products": [loaded()],
    }
    assert report("star_integrity_check", **tables) == [
        ("dim_customers", "", "missing", 1, 0, 0),
        ("dim_customers", "both", "conflicting", 1, 2, 2),
        ("dim_customers", "idle", "unused", 0, 2, 2),
        ("dim_customers", "twice", "repeated", 1, 2, 1),
    ]


def test_reconciliation_assigns_first_matching_status_per_order(report):
    live = [live_order("same", category=None), live_order("twice"), live_order("alone")]
    live += [live_order("other", city=None), live_order("partial", total_amount=None)]
    facts = [
        loaded(0, key) for key in ("same", "twice", "twice", "other", "other", "lost")
    ]
    assert report("live_fact_reconciliation", orders_live=live, fact_orders=facts) == [
        ("differs", 1, 2, 24.8, 49.6),
        ("fact_only", 1, 1, 0.0, 24.8),
        ("incomplete", 1, 0, 0.0, 0.0),
        ("live_only", 1, 0, 24.8, 0.0),
        ("match", 1, 1, 24.8, 24.8),
        ("repeated", 1, 2, 24.8, 49.6),
    ]


def test_total_amount_rounding_tolerance_is_inclusive(report):
    facts = [
        loaded(quantity=3, total_amount=total) for total in (34.77, 34.78, 34.82, 34.83)
    ]
    assert report("total_amount_audit", fact_orders=facts) == [
        ("o1", hour(0), 34.77, 34.8, -0.03),
        ("o1", hour(0), 34.83, 34.8, 0.03),
    ]


def test_revenue_trend_uses_calendar_day_windows_and_earliest_order_version(report):
    archived = [
        archived_order("a", 2, total_amount=10.0),
        archived_order("a", 1, total_amount=99.0),
    ]
    live = [
        live_order("a"),
        live_order("b", order_timestamp=timestamp_text(days=6), total_amount=None),
    ]
    live += [
        live_order(str(d), order_timestamp=timestamp_text(days=d), total_amount=5.0)
        for d in (7, 13)
    ]
    assert report(
        "history_revenue_trend", orders_live=live, archived_orders=archived
    ) == [
        (date(2025, 5, 30), 1, 10.0, 10.0, 10.0, None),
        (date(2025, 6, 5), 1, 0.0, 10.0, 10.0, None),
        (date(2025, 6, 6), 1, 5.0, 5.0, 15.0, 0.5),
        (date(2025, 6, 12), 1, 5.0, 10.0, 20.0, None),
    ]


def test_demand_trend_treats_missing_weeks_as_zero_units(report):
    facts = [
        loaded(order_timestamp=timestamp_text(weeks=n), quantity=q)
        for n, q in [(0, 8), (1, -2), (4, 4)]
    ]
    assert report("product_demand_trend", fact_orders=facts) == [
        ("P1", week_start(0), 8, 24.8, 8, 2.0),
        ("P1", week_start(1), -2, 24.8, -10, 1.5),
        ("P1", week_start(4), 4, 24.8, 4, 0.5),
    ]


def test_regional_demand_excludes_orders_with_null_location_or_category(report):
    live = [
        live_order("a"),
        live_order("b", category="Toys"),
        live_order("x", category=None),
    ]
    archived = [archived_order(key, country="Austra") for key in "cd"] + [
        archived_order("y", city=None)
    ]
    assert report(
        "regional_category_demand", orders_live=live, archived_orders=archived
    ) == [
        ("Austra", "Avon", "Home", 2, 1.0, pytest.approx(4 / 3)),
        ("Borealia", "Avon", "Home", 1, 0.5, pytest.approx(2 / 3)),
        ("Borealia", "Avon", "Toys", 1, 0.5, 2.0),
    ]


def test_repeated_loads_exclude_first_batch_of_each_order(report):
    facts = [loaded(0, "a")] * 2 + [loaded(1, "a", total_amount=3.0), loaded(1, "b")]
    assert report("repeated_loads_by_batch", fact_orders=facts) == [
        (hour(0), 2, 0, 0.0, 0.0),
        (hour(1), 2, 1, 0.5, 3.0),
    ]


def test_city_matching_normalizes_case_spaces_and_unicode_but_preserves_accents(report):
    cities = ["Éze", "Éze", "E\u0301ze", " éze", "Eze"]
    facts = [loaded(city=city) for city in cities] + [
        loaded(city="éze", country="Austra")
    ]
    assert report("city_spelling_variants", fact_orders=facts) == [
        ("Borealia", " éze", "Éze", 1, 24.8),
        ("Borealia", "E\u0301ze", "Éze", 1, 24.8),
    ]
