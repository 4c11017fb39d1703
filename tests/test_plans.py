"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill.analytics.kpis import compute_city_kpis
from ordermill.lifecycle.cold import COLD_ORDERS, copy_to_cold
from ordermill.operators import skew
from ordermill.operators.dedup import filter_new_rows
from ordermill.operators.skew import lookup_join, skew_join, tiled_join
from ordermill.plans.catalog import named_queries
from ordermill.plans.inputs import (
    read_clean_backlog,
    read_parsed_backlog,
    read_table,
    create_working_copy,
)
from ordermill.schema import FACT_ORDERS, ORDER_MESSAGES, ORDERS_LIVE
from ordermill.sources.warehouse import Warehouse
from ordermill.star.summaries import DAILY_KPIS, rebuild_daily_kpis
from tests.support import NOON, make_df, rows_of

QUERIES = named_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_city_kpis_read_four_columns_and_shuffle_once(spark, sample_data, plan_of):
    plan = plan_of(compute_city_kpis(read_table(spark, sample_data, FACT_ORDERS)))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert sorted(columns) == ["city", "order_status", "payment_status", "total_amount"]
    assert plan.count(") Exchange") == 1
    assert "partial_sum" in plan


def test_status_filters_are_pushed_down(spark, sample_data, plan_of):
    plan = plan_of(QUERIES["failed_or_cancelled_orders"](spark, sample_data))
    assert re.search(
        r"PushedFilters: .*payment_status,failed.*order_status,cancelled", plan
    )


def test_filters_do_not_duplicate_parsing_expressions(spark, sample_data, plan_of):
    filtered = read_clean_backlog(spark, sample_data).filter(
        "city = 'Avon' AND quantity > 1"
    )
    unfiltered = read_parsed_backlog(spark, sample_data)
    expected_json_parses = 3  # One each for the typed, text and marked variants.
    for df in (filtered, unfiltered):
        assert plan_of(df).count("from_json(") == expected_json_parses
    assert plan_of(QUERIES["peak_hours"](spark, sample_data)).count("RLIKE(") == 1


@pytest.mark.parametrize("name", ["top_products_by_city", "product_recommendations"])
def test_rankings_use_partial_window_group_limit(spark, sample_data, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_data))
    )


def test_date_filter_prunes_daily_kpi_partitions(spark, sample_data, plan_of):
    warehouse = create_working_copy(spark, sample_data, FACT_ORDERS)
    rebuild_daily_kpis(warehouse)
    day_df = (
        warehouse[DAILY_KPIS].read().filter(F.col("order_date") == date(2025, 5, 1))
    )
    assert re.search(r"PartitionFilters: .*2025-05-01", plan_of(day_df))


def test_hot_table_size_check_reads_only_size_column(spark, warehouse, plan_of):
    warehouse[ORDERS_LIVE].append(spark.sql("SELECT 'a' AS order_id, '{}' AS raw_json"))
    plan = plan_of(QUERIES["archive_decision"](spark, warehouse.root))
    assert "ReadSchema: struct<size_bytes:int>" in plan


def test_single_large_message_file_is_split_across_all_cores(spark, large_sample_data):
    messages = read_table(spark, large_sample_data, ORDER_MESSAGES, for_json=True)
    num_partitions = messages.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_lookup_table_is_broadcast_only_within_size_limit(spark, plan_of):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS value")
    assert "Union" not in plan_of(lookup_join(df, lookup_df, "key"))
    assert "Union" in plan_of(lookup_join(df, lookup_df, "key", broadcast_limit=1000))


def test_fact_filters_are_pushed_down_when_dimension_exceeds_broadcast_limit(
    spark, sample_data, plan_of, monkeypatch
):
    monkeypatch.setattr(
        skew, "size_in_bytes", lambda _table: skew.BROADCAST_LIMIT_BYTES + 1
    )
    plan = plan_of(QUERIES["net_revenue_sql"](spark, sample_data))
    pushed_filters = re.findall(
        r"PushedFilters: .*payment_status,failed.*order_status,cancelled", plan
    )
    assert len(pushed_filters) == plan.count("fact_orders.parquet") == 2


def test_heavy_hitters_avoid_single_partition_shuffle(spark, sample_data, plan_of):
    assert "SinglePartition" not in plan_of(
        QUERIES["approx_heavy_hitters"](spark, sample_data)
    )


def test_small_batch_filters_existing_keys_before_shuffle(spark, plan_of):
    existing = spark.range(10**9).selectExpr("id % 99999999 AS key")
    tree = plan_of(
        filter_new_rows(spark.range(5).toDF("key"), existing, ["key"])
    ).split("\n\n")[0]
    assert "- Exchange" not in tree.partition("BroadcastHashJoin LeftSemi")[2] != ""


def test_filter_new_rows_computes_large_batch_once(spark, plan_of):
    existing = spark.range(10**9).selectExpr("id % 99999999 AS key")
    batch = spark.range(10**8).groupBy(F.expr("id div 2").alias("key")).count()
    tree = plan_of(filter_new_rows(batch, existing, ["key"])).split("\n\n")[0]
    assert [tree.count(node) for node in ("Range", "Exchange", "Join")] == [2, 2, 1]
    expected_aggregates = 4  # A partial and a final aggregate on each side of the join.
    assert tree.count("HashAggregate") == expected_aggregates


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_filter_new_rows_is_consistent_with_and_without_broadcast(
    spark, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def collect_new_rows(*inputs):
        dfs = (make_df(session, "id STRING, tier STRING", rows) for rows in inputs)
        return rows_of(filter_new_rows(*dfs, ["id", "tier"]))

    batch = [("", ""), ("a", "gold"), ("a", "silver"), ("b", None), (None, "gold")]
    existing = [
        ("", ""),
        ("a", "gold"),
        ("a", "gold"),
        ("A", "silver"),
        ("b", None),
        (None, "gold"),
    ]
    assert collect_new_rows(batch, existing) == [
        ("a", "silver"),
        ("b", None),
        (None, "gold"),
    ]
    assert collect_new_rows(batch, []) == batch
    assert collect_new_rows([], existing) == []


@pytest.fixture
def shuffling(spark):
    """Return a session that forces 16-partition shuffle joins to simulate a large job."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def rows_per_task(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_skew_join_distributes_identical_rows_across_partitions(shuffling):
    df = shuffling.range(0, 48_000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS key")
    row_counts = rows_per_task(
        skew_join(df, shuffling.range(48_000).toDF("key"), "key", hot=[0])
    )
    assert sum(row_counts) == 48_000
    assert max(row_counts) < 48_000 / 6


def test_tiled_join_distributes_single_key_across_partitions(shuffling):
    left, right = (
        shuffling.range(300).selectExpr("id div 300 AS key", f"id AS {n}") for n in "ab"
    )
    row_counts = rows_per_task(tiled_join(left, right, "key", tile_rows=30))
    assert sum(row_counts) == 300 * 300
    assert max(row_counts) < 300 * 300 / 6


def test_large_date_partition_is_archived_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    warehouse = Warehouse(session, str(tmp_path))
    orders = session.range(0, 20_000, 1, 4).selectExpr(
        "md5(string(id)) AS order_id", "'2025-05-30T12:00:00.' || id AS order_timestamp"
    )
    warehouse[ORDERS_LIVE].append(orders)
    copy_to_cold(warehouse, NOON)
    assert len(warehouse[COLD_ORDERS].read().inputFiles()) == 4
