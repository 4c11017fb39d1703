"""Tests for streaming jobs across micro-batch boundaries, restarts and replays."""

import os
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermill.ingest import landing
from ordermill.ingest.parsing import parse_messages
from ordermill.ingest.quarantine import QUARANTINE
from ordermill.lifecycle.cold import move_to_cold
from ordermill.lifecycle.history import restore_dates
from ordermill.lifecycle.snapshots import list_snapshot_names
from ordermill.lifecycle.totals import LIVE_KPIS, get_live_totals
from ordermill.plans import products, star
from ordermill.plans.inputs import stored_topic
from ordermill.schema import (
    DIM_TIME,
    FACT_ORDERS,
    KPI_CITY,
    KPI_LOG,
    ORDER_MESSAGES,
    ORDERS_LIVE,
    STAR_TABLES,
)
from ordermill.sources.tables import Table
from ordermill.sources.topics import FileTopic
from ordermill.sources.warehouse import Warehouse
from ordermill.star.dimensions import DIMENSION_FIELDS
from ordermill.streaming import customers, loaders, recent, retries, windows
from ordermill.streaming.cycle import run_cycle
from ordermill.streaming.runner import AVAILABLE_NOW
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    NOON,
    make_arrow_table,
    timestamp_text,
    make_df,
    live_order,
    make_messages,
    order,
    rows_of,
)

# Jobs whose output tables must not depend on micro-batch boundaries.
JOBS = {
    "star schema": (loaders.start_star_schema, [*DIMENSION_FIELDS, FACT_ORDERS]),
    "live kpis": (loaders.start_live_kpis, [ORDERS_LIVE, QUARANTINE, LIVE_KPIS]),
    "ingest": (loaders.start_ingest, [ORDERS_LIVE, FACT_ORDERS]),
    "time-limited landing": (
        recent.start_time_limited_landing,
        [recent.LANDED_ORDERS, recent.RECENT_ORDER_IDS],
    ),
    "minute kpis": (windows.start_minute_kpis, [windows.MINUTE_KPIS]),
    "payment alerts": (windows.start_payment_alerts, [windows.PAYMENT_ALERTS]),
    "trending products": (windows.start_trending_products, [windows.TRENDING_PRODUCTS]),
    "payment retries": (retries.start_payment_retries, [retries.PAYMENT_RETRIES]),
    "profiles": (customers.start_customer_profiles, [customers.CUSTOMER_PROFILES]),
    "sessions": (customers.start_customer_sessions, [customers.CUSTOMER_SESSIONS]),
}


class StreamHarness:
    """Run jobs on a file topic with one file per micro-batch, reopening the warehouse each run."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.root = folder / "warehouse"
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.sent = 0

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.root))

    def stream(self):
        return FileTopic(str(self.inbox), {"maxFilesPerTrigger": "1"}).stream(
            self.spark
        )

    def deliver(self, *payloads) -> None:
        file = self.inbox / f"{self.sent}.parquet"
        pq.write_table(
            make_arrow_table(ORDER_MESSAGES.ddl, make_messages(payloads, self.sent)),
            file,
        )
        self.sent += len(payloads)
        os.utime(file, (self.sent, self.sent))

    def run(self, start, **locations):
        query = start(
            self.stream(),
            Warehouse(self.spark, str(self.root), locations),
            AVAILABLE_NOW,
        )
        query.awaitTermination()
        return query

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after a batch's last write."""
        last_commit = max(
            self.root.glob("checkpoints/*/commits/[0-9]*"),
            key=lambda file: int(file.stem),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()

    def rows(self, spec, *columns):
        return rows_of(self.warehouse[spec].read().drop("loaded_at"), *columns)


@pytest.fixture
def shop(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def plan_text(df) -> str:
    """Return the formatted query plan. Unlike capturing printed output, this is thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def datetime_at(**offset):
    return datetime.fromisoformat(timestamp_text(**offset))


@pytest.mark.parametrize("job", JOBS)
def test_output_is_independent_of_batching_restarts_and_replays(
    spark, shop, awkward_data, tmp_path, job
):
    start, specs = JOBS[job]
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    single_batch_query = start(
        stored_topic(awkward_data).stream(spark), baseline_warehouse, AVAILABLE_NOW
    )

    payloads = [
        message["payload"] for message in generate_edge_case_tables()["order_messages"]
    ]
    shop.deliver(*payloads[:250])
    shop.deliver(*payloads[250:560])
    shop.run(start)
    shop.forget_last_commit()
    shop.deliver(*payloads[560:])
    assert [progress.batchId for progress in shop.run(start).recentProgress] == [1, 2]

    single_batch_query.awaitTermination()
    for spec in specs:
        assert (
            shop.rows(spec)
            == rows_of(baseline_warehouse[spec].read().drop("loaded_at"))
            != []
        )


@pytest.mark.parametrize("cut_off", ["dim_time", "fact_orders", "kpis"])
def test_partially_written_batch_is_completed_exactly_once(shop, cut_off):
    shop.deliver(order("a"), order("b", city="Bree", payment_status="failed"))
    shop.run(loaders.start_star_schema)
    shop.deliver(
        order("a", total_amount=1.2), order("c", loyalty_tier="silver"), order(None)
    )
    with pytest.raises(StreamingQueryException):
        shop.run(loaders.start_star_schema, **{cut_off: "unreachable://outage"})
    shop.run(loaders.start_star_schema)

    assert [len(shop.rows(spec)) for spec in STAR_TABLES] == [2, 1, 1, 2, 2, 4, 3]
    assert shop.rows(KPI_LOG) == [
        (0, "Avon", 1, 24.8, 24.8, 0, 0),
        (0, "Bree", 1, 24.8, 24.8, 1, 0),
        (1, "Avon", 2, 26.0, 13.0, 0, 0),
    ]
    fact_times, log_times = (
        rows_of(shop.warehouse[spec].read(), "loaded_at")
        for spec in (FACT_ORDERS, KPI_LOG)
    )
    assert set(fact_times) == set(log_times)


def test_extreme_dates_do_not_fail_load(shop):
    timestamps = ("0000-01-01T00:00:00", "9999-12-31T23:00:00-05:00")
    for _ in range(2):
        shop.deliver(*(order(order_timestamp=ts) for ts in timestamps))
    shop.run(loaders.start_star_schema)
    assert shop.rows(DIM_TIME, "order_timestamp", "hour") == [
        (timestamps[0], 0),
        (timestamps[1], 4),
    ]


def test_processing_time_job_stays_active_and_reports_message_counts(shop):
    query = loaders.start_live_orders(
        shop.stream(), shop.warehouse, every=timedelta(seconds=1)
    )
    try:
        shop.deliver(order("a"), order("a"), order("b", city=None), "not an order")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert shop.rows(ORDERS_LIVE, "order_id", "msg_offset") == [("a", 0), ("b", 2)]
    (progress,) = (
        progress for progress in query.recentProgress if progress.numInputRows
    )
    counts = progress.observedMetrics["messages"]
    assert counts.asDict() == {"received": 4, "storable": 3, "clean": 2}


@pytest.mark.parametrize("start", [loaders.start_live_orders, loaders.start_ingest])
def test_batch_runs_no_spark_jobs_before_first_write(spark, shop, monkeypatch, start):
    sc = spark.sparkContext
    jobs_before_write = {}
    original_append = Table.append

    def spy_append(table, *args):
        job_group_id = sc.getLocalProperty("spark.jobGroup.id")
        jobs_before_write[table.spec] = len(
            sc.statusTracker().getJobIdsForGroup(job_group_id)
        )
        original_append(table, *args)

    monkeypatch.setattr(Table, "append", spy_append)
    shop.deliver(order("a"), order("b"))
    shop.run(start)
    assert jobs_before_write[QUARANTINE] == 0 < jobs_before_write[landing.LANDING_LOG]


@pytest.mark.parametrize("start", [loaders.start_live_orders, loaders.start_ingest])
def test_messages_are_parsed_once_per_batch_and_once_per_replay(shop, start):
    shop.deliver(order("a"), order("a", city=None), order(None), None, "")
    for _ in ("batch", "replay"):
        (progress,) = shop.run(start).recentProgress
        counts = progress.observedMetrics["messages"]
        assert counts.asDict() == {"received": 5, "storable": 2, "clean": 1}
        assert shop.rows(ORDERS_LIVE, "order_id", "msg_offset") == [("a", 0)]
        assert shop.rows(QUARANTINE, "msg_offset") == [(1,), (2,), (3,), (4,)]
        shop.forget_last_commit()


def test_live_totals_are_initialized_from_hot_table_and_updated_by_either_job(
    spark, shop
):
    shop.warehouse[ORDERS_LIVE].append(
        make_df(spark, ORDERS_LIVE.ddl, [live_order("stored")])
    )
    shop.deliver(order("stored"), order("a", city=None))
    shop.run(loaders.start_live_kpis)
    shop.deliver(order("b"))
    shop.run(loaders.start_live_orders)
    assert shop.rows(LIVE_KPIS, "city", "order_count") == [("Avon", 2), (None, 3)]


def test_live_totals_count_merged_and_restored_orders_once(spark, shop):
    def get_total_order_count(totals_df):
        return totals_df.filter("scope = 'total'").first().order_count

    shop.deliver(order("old", order_timestamp=timestamp_text(days=-1)), order("new"))
    shop.run(loaders.start_live_kpis)
    move_to_cold(shop.warehouse, NOON, budget_mb=0)
    messages_df = make_df(
        spark, ORDER_MESSAGES.ddl, make_messages([order("merged")], first_offset=99)
    )
    landing.land_orders(shop.warehouse, parse_messages(messages_df))
    assert get_total_order_count(get_live_totals(shop.warehouse)) == 3
    restore_dates(shop.warehouse, date(2025, 5, 29), date(2025, 5, 29))
    shop.deliver(order("last"))
    shop.run(loaders.start_live_orders)
    assert get_total_order_count(shop.warehouse[LIVE_KPIS].read()) == 4
    assert all(
        LIVE_KPIS.name in file for file in get_live_totals(shop.warehouse).inputFiles()
    )


def test_replayed_batch_is_logged_once_with_original_outcomes(shop):
    shop.deliver(order("a"), order("a"), "not an order")
    shop.run(loaders.start_live_orders)
    shop.deliver(order("b"), order("a"))
    with pytest.raises(StreamingQueryException):
        shop.run(loaders.start_live_orders, landing_log="unreachable://outage")
    shop.run(loaders.start_live_orders)
    assert shop.rows(landing.LANDING_LOG) == [
        (0, 2, 1, 0, 1, 1, 1, 2),
        (1, 4, 1, 3, 1, 4, 0, None),
    ]
    assert shop.rows(landing.SKIPPED_DUPLICATES) == [(0, 1, "a"), (1, 4, "a")]


def test_landing_report_scans_landed_rows_once(spark, shop, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_write = Table.read_write

    def count_row():
        rows_read.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        Table,
        "read_write",
        lambda *args: original_read_write(*args).filter(count_row_udf()),
    )
    shop.deliver(order("a"), order("a"), order("b"), "not an order")
    shop.run(loaders.start_live_orders)
    assert shop.rows(landing.LANDING_LOG) == [(0, 3, 2, 2, 1, 1, 1, 3)]
    assert rows_read.value == 2


def test_batches_without_new_orders_are_logged(shop):
    shop.deliver(order(""), order("a"))
    # These malformed payloads are synthetic test data.
    shop.deliver(None, "", b"\xff", order(None), order(None))
    shop.deliver(order("a"), order(""), order("a", city=None))
    shop.run(loaders.start_live_orders)
    shop.deliver()
    shop.run(loaders.start_live_orders)
    assert shop.rows(landing.LANDING_LOG) == [
        (0, 2, 2, 1, 0, None, 0, None),
        (1, 2, 0, None, 0, None, 5, 6),
        (2, 5, 0, None, 3, 9, 0, None),
        (3, 5, 0, None, 0, None, 0, None),
    ]
    assert shop.rows(landing.SKIPPED_DUPLICATES) == [
        (2, 7, "a"),
        (2, 8, ""),
        (2, 9, "a"),
    ]


@pytest.mark.parametrize("missing", ["landing_log", "skipped_duplicates"])
def test_replay_writes_only_missing_report_table(shop, tmp_path, missing):
    shop.deliver(order("a"), order("a"), order(None))
    shop.run(loaders.start_live_orders, **{missing: str(tmp_path / "elsewhere")})
    shop.forget_last_commit()
    shop.run(loaders.start_live_orders)
    assert shop.rows(landing.LANDING_LOG) == [(0, 2, 1, 0, 1, 1, 1, 2)]
    assert shop.rows(landing.SKIPPED_DUPLICATES) == [(0, 1, "a")]


def test_reverted_tier_or_category_becomes_current_again(spark, shop):
    for tier, category in (("gold", "Home"), ("silver", "Toys"), ("gold", "Home")):
        shop.deliver(order(loyalty_tier=tier, category=category))
    shop.run(loaders.start_star_schema)

    def run_report(query, *columns, **options):
        return rows_of(query(spark, str(shop.root), **options), *columns)

    assert [len(shop.rows(spec)) for spec in STAR_TABLES[:2]] == [2, 2]
    assert (
        run_report(star.star_join, "loyalty_tier", "category") == [("gold", "Home")] * 3
    )
    assert run_report(products.category_performance, "category") == [("Home",)]
    assert run_report(star.net_revenue_sql, "category", having="true") == [("Home",)]
    tier_history = run_report(star.customer_tier_history, "version", "loyalty_tier")
    assert tier_history == [(1, "gold"), (2, "silver"), (3, "gold")]
    counts_by_tier = run_report(
        star.revenue_by_tier_at_load, "loyalty_tier", "order_count"
    )
    assert counts_by_tier == [("gold", 2), ("silver", 1)]


def test_profiles_include_facts_from_expired_messages(shop):
    shop.deliver(order(), order())
    shop.deliver(order(), order(customer_id="other", loyalty_tier="silver"))
    shop.run(loaders.start_star_schema)
    (shop.inbox / "0.parquet").unlink()
    shop.deliver(order())
    shop.run(customers.start_customer_profiles)
    profiles = shop.rows(
        customers.CUSTOMER_PROFILES, "order_count", "spend", "streamed_tier"
    )
    assert [
        (order_count, float(spend), tier) for order_count, spend, tier in profiles
    ] == [
        (1, 24.8, "silver"),
        (4, 99.2, "gold"),
    ]


BY_DAY, BY_BUCKET = (
    r"PartitionFilters: .*day#.*2025-05-30",
    r"PushedFilters: .*\(bucket,",
)


@pytest.mark.parametrize(
    ("job", "skips"),
    [
        ("ingest", {"orders_live": BY_BUCKET, "dim_customers": BY_BUCKET}),
        ("payment retries", {"payment_attempts": f"(?s){BY_BUCKET}.*{BY_DAY}"}),
        ("trending products", {"hourly_demand": BY_DAY}),
        ("profiles", {"customer_profiles": BY_BUCKET}),
        ("sessions", {"customer_sessions": BY_DAY}),
    ],
)
def test_batch_reads_use_partition_pruning_or_predicate_pushdown(
    shop, monkeypatch, job, skips
):
    plans = dict.fromkeys(skips, "")
    original_read = Table.read

    def spy_read(table, **options):
        df = original_read(table, **options)
        if table.spec.name in plans:
            plans[table.spec.name] += plan_text(df)
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    for order_id in "ab":
        shop.deliver(order(order_id))
    shop.run(JOBS[job][0])
    assert [name for name in skips if not re.search(skips[name], plans[name])] == []


def test_session_spans_midnight(shop):
    for minutes in (-10, 20):
        shop.deliver(order(order_timestamp=timestamp_text(hours=12, minutes=minutes)))
    shop.run(customers.start_customer_sessions)
    assert [
        row[1:4] for row in rows_of(customers.read_merged_sessions(shop.warehouse))
    ] == [(datetime_at(hours=12, minutes=-10), datetime_at(hours=12, minutes=20), 2)]


def test_minute_window_is_emitted_once_after_one_hour_and_never_updated(shop):
    shop.deliver(
        order(order_timestamp=timestamp_text()),
        order(order_timestamp=timestamp_text(minutes=60, seconds=59)),
    )
    shop.run(windows.start_closed_minutes)
    assert shop.rows(windows.CLOSED_MINUTES) == []

    shop.deliver(
        order(order_timestamp=timestamp_text(seconds=59)),
        order(order_timestamp=timestamp_text(minutes=61)),
    )
    shop.run(windows.start_closed_minutes)
    assert shop.rows(windows.CLOSED_MINUTES) == [(datetime_at(), 2, 49.6)]

    shop.forget_last_commit()
    shop.deliver(order(order_timestamp=timestamp_text(seconds=30)))
    shop.run(windows.start_closed_minutes)
    assert shop.rows(windows.CLOSED_MINUTES) == [(datetime_at(), 2, 49.6)]


def test_late_order_merges_two_sessions(shop):
    timestamps = (
        timestamp_text(),
        timestamp_text(minutes=60),
        timestamp_text(minutes=90, microseconds=1),
    )
    shop.deliver(*(order(order_timestamp=ts) for ts in timestamps))
    shop.deliver(order(order_timestamp=timestamp_text(minutes=30)))
    shop.run(customers.start_customer_sessions)
    assert shop.rows(customers.CUSTOMER_SESSIONS, "session_start", "order_count") == [
        (datetime_at(), 3),
        (datetime_at(minutes=90, microseconds=1), 1),
    ]


def test_product_return_promotes_unranked_product_to_top_five(shop):
    shop.deliver(*(order(product_id=f"P{n}", quantity=10 - n) for n in range(1, 7)))
    shop.deliver(order(product_id="P1", quantity=-9))
    shop.run(windows.start_trending_products)
    ranking = shop.rows(windows.TRENDING_PRODUCTS, "position", "product_id")
    assert ranking == [(n - 1, f"P{n}") for n in range(2, 7)]


def test_payment_retry_is_matched_regardless_of_arrival_order(shop):
    def make_attempt(order_id, status, **offset):
        return order(
            order_id, payment_status=status, order_timestamp=timestamp_text(**offset)
        )

    shop.deliver(
        make_attempt("s1", "success", minutes=60), make_attempt("f1", "failed", hours=5)
    )
    shop.deliver(
        make_attempt("f2", "failed"), make_attempt("f3", "failed", microseconds=-1)
    )
    shop.deliver(
        make_attempt("s2", "success", hours=5),
        make_attempt("s3", "success", hours=5, seconds=2),
    )
    shop.run(retries.start_payment_retries)
    assert shop.rows(
        retries.PAYMENT_RETRIES, "order_id", "retry_order_id", "wait_seconds"
    ) == [
        ("f1", "s3", 2.0),
        ("f2", "s1", 3600.0),
        ("f3", None, None),
    ]


def test_dedup_state_expires_after_one_hour_without_losing_orders(shop):
    late = order("late", order_timestamp=timestamp_text(days=-9))
    undated = order("undated", order_timestamp="")
    shop.deliver(order("a"), order("a", quantity=9))
    shop.deliver(order("b", order_timestamp=timestamp_text(minutes=60)), late, undated)
    shop.run(recent.start_time_limited_landing)
    shop.forget_last_commit()
    shop.deliver(
        order("a"), late, undated, order("c", order_timestamp=timestamp_text(hours=3))
    )
    shop.run(recent.start_time_limited_landing)
    assert shop.rows(recent.RECENT_ORDER_IDS, "order_id") == [("c",)]

    shop.deliver(order("a"))
    shop.run(recent.start_time_limited_landing)
    landed_rows = shop.rows(recent.LANDED_ORDERS, "msg_offset", "order_id")
    assert landed_rows == [
        (0, "a"),
        (2, "b"),
        (3, "late"),
        (4, "undated"),
        (8, "c"),
        (9, "a"),
    ]


@pytest.mark.parametrize("cuts", [[6], [1, 5], [1, 1, 2, 2]])
def test_dedup_ttl_applies_within_batch_and_to_undated_first_order(shop, cuts):
    undated = order("undated", order_timestamp="")
    later = order("c", order_timestamp=timestamp_text(hours=3))
    payloads = iter([undated, order("a"), undated, later, order("a"), order("a")])
    for batch_size in cuts:
        shop.deliver(*(next(payloads) for _ in range(batch_size)))
    shop.run(recent.start_time_limited_landing)
    assert shop.rows(recent.LANDED_ORDERS, "msg_offset") == [(0,), (1,), (3,), (4,)]


def test_run_cycle_resumes_from_checkpoint_and_archives_only_above_threshold(shop):
    shop.deliver(order("a"), order("a"), order("b", city=None))
    for _ in range(2):
        run_cycle(shop.stream(), shop.warehouse)
        assert shop.rows(KPI_CITY) == [("Avon", 49.6, 24.8, 0, 0)]
    assert list_snapshot_names(shop.warehouse) == []

    shop.deliver(order("c", total_amount=10.4))
    failing_warehouse = Warehouse(
        shop.spark, str(shop.root), {FACT_ORDERS.name: "unreachable://outage"}
    )
    with pytest.raises(StreamingQueryException):
        run_cycle(shop.stream(), failing_warehouse, threshold_mb=0)
    assert list_snapshot_names(shop.warehouse) == []

    run_cycle(shop.stream(), shop.warehouse, threshold_mb=0)
    assert shop.rows(KPI_CITY) == [("Avon", 60.0, 20.0, 0, 0)]
    assert shop.rows(ORDERS_LIVE, "order_id") == [("a",), ("b",), ("c",)]
    snapshot_files = set(shop.root.glob("snapshots/**/*.json.gz"))
    assert snapshot_files
    run_cycle(shop.stream(), shop.warehouse, threshold_mb=0)
    assert len(list_snapshot_names(shop.warehouse)) == 1
    assert set(shop.root.glob("snapshots/**/*.json.gz")) == snapshot_files
    with pytest.raises(ValueError, match="load the topic again"):
        shop.run(loaders.start_star_schema)
