"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import dashboard
from ordermill.ingest import landing, publishing, quarantine, repairs, synthetic
from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.lifecycle import (
    cold,
    history,
    imports,
    manifest,
    purge,
    snapshots,
    totals,
)
from ordermill.plans.catalog import named_queries
from ordermill.schema import DIMENSION_LOADS, KPI_CITY, ORDERS_LIVE, RETIRED_ORDER_IDS
from ordermill.session import cached
from ordermill.sources.connectors import ExternalTable
from ordermill.sources.folders import Folder
from ordermill.sources.parquet import table_path
from ordermill.sources.topics import FileTopic, KafkaTopic, Topic
from ordermill.sources.warehouse import Warehouse
from ordermill.star import dimensions, loading, serving, summaries, views
from ordermill.streaming import customers, cycle, loaders, recent, retries, windows
from ordermill.streaming.runner import AVAILABLE_NOW

STREAMING_JOBS = {
    "ingest": loaders.start_ingest,
    "star-schema": loaders.start_star_schema,
    "live-orders": loaders.start_live_orders,
    "live-kpis": loaders.start_live_kpis,
    "time-limited-landing": recent.start_time_limited_landing,
    "minute-kpis": windows.start_minute_kpis,
    "closed-minutes": windows.start_closed_minutes,
    "payment-alerts": windows.start_payment_alerts,
    "trending-products": windows.start_trending_products,
    "payment-retries": retries.start_payment_retries,
    "customer-profiles": customers.start_customer_profiles,
    "customer-sessions": customers.start_customer_sessions,
}
BATCH_JOBS = {
    "city-kpis": summaries.refresh_city_kpis,
    "kpi-log": summaries.rebuild_kpi_log,
    "daily-kpis": summaries.rebuild_daily_kpis,
    "repair-dimensions": dimensions.repair_dimensions,
    "deduplicate-facts": loading.deduplicate_facts,
    "backfill-facts": loading.backfill_facts,
    "replay-quarantine": repairs.replay_quarantine,
    "compact-archive": history.compact_all_archives,
}
# Maps each table to (backlog merge function, whether it accepts only clean messages).
MERGE_JOBS = {
    "orders_live": (landing.land_orders, False),
    "rejected_messages": (quarantine.quarantine_backlog, False),
    "dim_customers": (dimensions.merge_customers, True),
    "current_products": (dimensions.upsert_categories, True),
    "daily_kpis": (summaries.add_to_daily_kpis, True),
}
TABLES = {
    spec.name: spec
    for spec in (
        *views.SQL_TABLES,
        *DIMENSION_LOADS.values(),
        RETIRED_ORDER_IDS,
        landing.LANDING_LOG,
        landing.SKIPPED_DUPLICATES,
        quarantine.QUARANTINE,
        dimensions.CURRENT_PRODUCTS,
        summaries.DAILY_KPIS,
        summaries.SUMMARISED_MESSAGES,
        manifest.MANIFEST,
        cold.COLD_ORDERS,
        cold.COMPACTED_ARCHIVE,
        imports.IMPORTED_ORDERS,
        imports.CORRUPT_FILES,
        totals.LIVE_KPIS,
        recent.LANDED_ORDERS,
        recent.RECENT_ORDER_IDS,
        windows.MINUTE_KPIS,
        windows.CLOSED_MINUTES,
        windows.PAYMENT_ALERTS,
        windows.HOURLY_DEMAND,
        windows.TRENDING_PRODUCTS,
        retries.PAYMENT_ATTEMPTS,
        retries.PAYMENT_RETRIES,
        customers.CUSTOMER_PROFILES,
        customers.PROFILED_MESSAGES,
        customers.CUSTOMER_SESSIONS,
    )
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named, read-only query on a data folder or a warehouse."""
    _write_or_show(named_queries()[args.name](spark, args.data), args)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from the tables in a data folder, without copying them."""
    warehouse = _warehouse_from_args(spark, args)
    existing_names = Folder(spark, args.data).names()
    for name, spec in TABLES.items():
        if f"{name}.parquet" in existing_names:
            warehouse[spec].start_from(table_path(args.data, spec))
            print(f"Adopted {name}")


def generate(spark: SparkSession, args: Namespace) -> None:
    """Publish seeded synthetic orders with timestamps in the past hour."""
    span = timedelta(hours=1)
    orders = synthetic.generate_orders(
        spark, args.count, args.seed, datetime.now(UTC) - span, span
    )
    publishing.publish(orders, _topic_from_args(args))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it is stopped, or until the backlog is processed."""
    trigger_kwargs = {"every": timedelta(seconds=args.every)} if args.every else {}
    if args.until_done:
        trigger_kwargs = {"every": AVAILABLE_NOW}
    start_job = STREAMING_JOBS[args.job]
    start_job(
        _topic_from_args(args).stream(spark),
        _warehouse_from_args(spark, args),
        **trigger_kwargs,
    ).awaitTermination()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run one cycle: ingest, recompute city KPIs, and archive if the hot table is large."""
    cycle.run_cycle(
        _topic_from_args(args).stream(spark),
        _warehouse_from_args(spark, args),
        args.limit_mb,
    )


def batch(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a summary or repair a warehouse table."""
    BATCH_JOBS[args.job](_warehouse_from_args(spark, args))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of messages into the target tables in one idempotent batch."""
    warehouse = _warehouse_from_args(spark, args)
    with cached(parse_messages(FileTopic(args.folder).read(spark))) as parsed:
        for target in args.into:
            merge_job, clean_only = MERGE_JOBS[target]
            merge_job(
                warehouse, filter_clean_messages(parsed) if clean_only else parsed
            )
    _update_totals(warehouse)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish all hot and archived orders."""
    publishing.publish(
        history.read_merged_history(_warehouse_from_args(spark, args)),
        _topic_from_args(args),
    )


def show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard using all-time streaming totals, falling back to hot table totals."""
    warehouse = _warehouse_from_args(spark, args)
    if warehouse[totals.LIVE_KPIS].exists():
        current_totals = totals.get_live_totals(warehouse)
    else:
        current_totals = dashboard.build_totals_snapshot(warehouse[ORDERS_LIVE].read())
    with cached(current_totals):
        dashboard.format_kpi_tiles(current_totals.filter("scope = 'total'")).show(
            truncate=False
        )
        _write_or_show(
            dashboard.build_dashboard_metrics(current_totals).orderBy(
                "metric", "position"
            ),
            args,
        )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the warehouse tables and the wide_orders view."""
    warehouse = _warehouse_from_args(spark, args)
    views.register_views(warehouse, TABLES.values())
    customers.read_merged_sessions(warehouse).createOrReplaceTempView(
        customers.CUSTOMER_SESSIONS.name
    )
    _write_or_show(spark.sql(args.statement), args)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy the hot table to a JSON snapshot if it exceeds its size limit."""
    count = snapshots.snapshot_if_large(
        _warehouse_from_args(spark, args), datetime.now(UTC), args.limit_mb
    )
    print(f"Archived {count} records")


def move_cold(spark: SparkSession, args: Namespace) -> None:
    """Move the oldest order dates to the cold archive until the hot table fits its size limit."""
    dates = cold.move_to_cold(
        _warehouse_from_args(spark, args), datetime.now(UTC), args.limit_mb
    )
    print(f"Moved {len(dates)} order dates")


def purge_hot(spark: SparkSession, args: Namespace) -> None:
    """Delete fully archived orders from the hot table."""
    print(f"Deleted {purge.purge_archived(_warehouse_from_args(spark, args))} orders")


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore archived orders in a date range to the hot table."""
    warehouse = _warehouse_from_args(spark, args)
    restored = history.restore_dates(warehouse, args.first, args.last)
    _update_totals(warehouse)
    print(f"Restored {restored.count()} orders")


def import_files(spark: SparkSession, args: Namespace) -> None:
    """Import a folder of legacy snapshot files, each containing one JSON array of orders."""
    warehouse = _warehouse_from_args(spark, args)
    imports.import_files(warehouse, imports.read_snapshot_files(spark, args.folder))
    _update_totals(warehouse)


def load(spark: SparkSession, args: Namespace) -> None:
    """Append rows from an external table, such as a MongoDB collection, to a warehouse table."""
    warehouse = _warehouse_from_args(spark, args)
    spec = TABLES[args.table]
    warehouse[spec].append(
        ExternalTable(args.format, dict(args.option)).read(spark, spec)
    )
    _update_totals(warehouse)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export to an external table. Summary tables overwrite the target; other tables append."""
    spec = TABLES[args.table]
    target = ExternalTable(args.format, dict(args.option))
    is_summary = bool(spec.key) or spec in (KPI_CITY, totals.LIVE_KPIS)
    write = target.replace if is_summary else target.append
    write(_warehouse_from_args(spark, args)[spec].read())


def sync(spark: SparkSession, args: Namespace) -> None:
    """Sync missing fact and dimension rows and new city KPIs to an external serving store."""
    store = serving.ServingStore(args.format, dict(args.option))
    for spec, count in serving.sync_store(
        _warehouse_from_args(spark, args), store
    ).items():
        print(f"Sent {count} rows to {spec.name}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table and print the obsolete folders. Streams must be stopped first."""
    warehouse = _warehouse_from_args(spark, args)
    for table in (warehouse[spec] for spec in TABLES.values()):
        if args.rewrite and table.reads_origin():
            table.rewrite(lambda df: df)
        table.compact()
    obsolete(spark, args)


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that are no longer needed. Streams may keep running."""
    warehouse = _warehouse_from_args(spark, args)
    for spec in TABLES.values():
        for folder in warehouse[spec].obsolete_folders():
            print(folder)


def _update_totals(warehouse: Warehouse) -> None:
    if warehouse[totals.LIVE_KPIS].exists():
        totals.update_live_totals(warehouse)


def _warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, dict(args.location))


def _topic_from_args(args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, dict(args.option))
    return FileTopic(args.topic, dict(args.option))


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)
