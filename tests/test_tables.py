"""Tests for warehouse tables, topics and the cluster's shared folder."""

import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ordermill.ingest.landing import land_orders
from ordermill.ingest.parsing import parse_messages
from ordermill.ingest.publishing import publish
from ordermill.plans.ingest import publish_orders
from ordermill.schema import ORDERS_LIVE, TableSpec, order_ddl
from ordermill.session import CHECKPOINT_SETTING, new_work_folder, shared_folder
from ordermill.sources import tables, writes
from ordermill.sources.folders import Folder
from ordermill.sources.topics import FileTopic, KafkaTopic, from_kafka_records
from ordermill.sources.warehouse import Warehouse
from ordermill.star.dimensions import get_or_init_current_products, upsert_categories
from tests.support import NOON, make_df, order, rows_of

LOG = TableSpec("log", "name STRING, amount INT")
KEYED_TABLE = TableSpec("keyed", LOG.ddl, key=("name",))
PARTITIONED_TABLE = TableSpec("partitioned", LOG.ddl, partition_by=("amount",))
KAFKA_RECORD_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, LOG.ddl, values)


def make_failing_df(df_factory):
    return df_factory(("x", 1)).withColumn(
        "amount", F.raise_error(F.col("name")).cast("int")
    )


def test_new_table_is_empty_with_declared_schema(warehouse):
    assert not warehouse[LOG].exists()
    assert warehouse[LOG].read().dtypes == [("name", "string"), ("amount", "int")]
    assert warehouse[LOG].read().count() == 0


def test_labelled_write_is_idempotent_across_restarts(spark, warehouse, rows):
    warehouse[LOG].append(rows(("a", 1)), "batch-1")
    reopened_table = Warehouse(spark, warehouse.root)[LOG]
    reopened_table.append(rows(("a", 1)), "batch-1")
    reopened_table.append(rows(("a", 1)), "batch-2")
    assert rows_of(reopened_table.read()) == [("a", 1), ("a", 1)]
    assert rows_of(reopened_table.read_write("batch-1")) == [("a", 1)]


@pytest.mark.parametrize("operation", ["append", "replace"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    warehouse, rows, operation
):
    table = warehouse[LOG]
    table.append(rows(("a", 1)))
    write = getattr(table, operation)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(make_failing_df(rows).repartition(2), "attempt")
    assert rows_of(table.read()) == [("a", 1)]
    write(rows(("b", 2)), "attempt")
    assert rows_of(table.read()) == (
        [("a", 1), ("b", 2)] if operation == "append" else [("b", 2)]
    )


def test_read_ignores_files_without_success_marker(spark, warehouse, rows):
    warehouse[LOG].append(rows(("a", 1)))
    warehouse[LOG].replace(rows(("b", 2)))
    max(Path(warehouse.location(LOG.name)).glob("*/*/_SUCCESS")).unlink()
    assert rows_of(Warehouse(spark, warehouse.root)[LOG].read()) == [("a", 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, rows):
    warehouse[LOG].replace(rows(("a", 1)))
    snapshot_df = warehouse[LOG].read()
    warehouse[LOG].replace(rows(("b", 2)))
    assert rows_of(snapshot_df) == [("a", 1)]
    assert rows_of(warehouse[LOG].read()) == [("b", 2)]


def test_rewrite_preserves_concurrent_appends(warehouse, rows):
    table = warehouse[LOG]
    table.append(rows(("a", 1), ("b", 2)))

    def filter_with_concurrent_append(df):
        table.append(rows(("a", 3)))
        return df.filter("name != 'a'")

    table.rewrite(filter_with_concurrent_append)
    assert rows_of(table.read()) == [("a", 3), ("b", 2)]


def test_writes_to_cloned_table_leave_source_files_unchanged(warehouse, rows, tmp_path):
    source_dir = tmp_path / "origin"
    rows(("a", 1), ("b", 2)).write.parquet(str(source_dir))
    original_files = {file: file.read_bytes() for file in source_dir.iterdir()}
    table = warehouse[KEYED_TABLE]
    table.start_from(str(source_dir))
    table.upsert(rows(("b", 3)))
    assert rows_of(table.read()) == [("a", 1), ("b", 3)]
    table.replace(rows(("c", 4)))
    assert rows_of(table.read()) == [("c", 4)]
    assert {file: file.read_bytes() for file in source_dir.iterdir()} == original_files
    with pytest.raises(ValueError, match="already in use"):
        table.start_from(str(source_dir))


def test_upsert_replaces_all_rows_with_matching_keys(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table = warehouse[KEYED_TABLE]
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(rows(("a", 5), ("c", 6), ("c", 7)))
    table.upsert(rows((None, 8)))
    assert rows_of(table.read()) == [("a", 5), ("b", 3), ("c", 6), ("c", 7), (None, 8)]
    keys_df = rows(("b", 0), (None, 0)).select("name")
    assert rows_of(table.read(matching=keys_df)) == [("b", 3), (None, 8)]
    assert len(table.obsolete_folders()) == 2


def test_compaction_preserves_rows_and_latest_label(warehouse, rows):
    table = warehouse[LOG]
    for i in range(4):
        table.append(rows(("a", i)), f"batch-{i}")
        if i % 2:
            table.compact()
    assert rows_of(table.read()) == [("a", i) for i in range(4)]
    assert len(table.read().inputFiles()) == 1
    obsolete_suffixes = [path[-7:] for path in table.obsolete_folders()]
    assert obsolete_suffixes == ["batch-0", "batch-1", "-merge-", "batch-2"]


def test_appends_trigger_tiered_compaction(spark, warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(writes, "GENERATION_SIZE", 4)
    for i in range(14):
        warehouse[LOG].append(rows(("a", i)))
    stored_df = Warehouse(spark, warehouse.root)[LOG].read()
    assert rows_of(stored_df) == [("a", i) for i in range(14)]
    assert len(stored_df.inputFiles()) == len([9, 3, 1, 1])


def test_file_listing_skips_superseded_writes(spark, warehouse, rows, monkeypatch):
    root = Path(warehouse.location(LOG.name))
    for i in range(1, 8_641):
        (root / writes.Write(i, 1, writes.APPEND).path).mkdir(parents=True)
    rows(("a", 1)).write.parquet(
        str(root / writes.Write(8_640, 8_640, writes.MERGE).path)
    )
    listed_entries = set()
    original_names = Folder.names

    def spy_names(*args):
        listed_entries.update(entries := original_names(*args))
        return entries

    monkeypatch.setattr(Folder, "names", spy_names)
    warehouse[LOG].append(rows(("b", 2)), "batch-8640")
    assert rows_of(warehouse[LOG].read()) == [("a", 1), ("b", 2)]
    assert len(listed_entries) < 300


def test_concurrent_compaction_does_not_undo_rewrite(warehouse, rows):
    table = warehouse[LOG]
    table.append(rows(("a", 1), ("b", 2)))

    def filter_with_concurrent_compaction(df):
        table.append(rows(("a", 3)))
        table.compact()
        return df.filter("name != 'a'")

    table.rewrite(filter_with_concurrent_compaction)
    assert rows_of(table.read()) == [("a", 3), ("b", 2)]


def test_failed_compaction_can_be_retried(spark, warehouse, rows):
    for i in range(2):
        warehouse[LOG].append(rows(("a", i)))
    Path(warehouse.location(LOG.name), writes.Write(2, 2, writes.MERGE).path).mkdir()
    warehouse[LOG].compact()
    assert rows_of(warehouse[LOG].read()) == [("a", 0), ("a", 1)]
    assert len(warehouse[LOG].read().inputFiles()) == 1


def test_drop_partitions_is_durable_and_preserves_concurrent_appends(
    warehouse, rows, tmp_path
):
    rows(("adopted", 1), ("adopted", 2)).write.parquet(str(tmp_path / "origin"))
    table = warehouse[PARTITIONED_TABLE]
    archived_rows = []
    table.start_from(str(tmp_path / "origin"))
    table.append(rows(("early", 1), ("early", None)))

    def archive(dropped_df):
        archived_rows.extend(rows_of(dropped_df))
        table.append(rows(("meanwhile", 1)))

    table.drop_partitions(["1"], archive)
    assert archived_rows == [("adopted", 1), ("early", 1)]
    assert [Path(path).name for path in table.obsolete_folders()] == ["amount=1"]
    for operation in (
        table.exists,
        table.compact,
        lambda: table.rewrite(lambda df: df),
    ):
        operation()
        assert rows_of(table.read()) == [
            ("adopted", 2),
            ("early", None),
            ("meanwhile", 1),
        ]


def test_table_location_can_be_outside_warehouse_root(spark, rows, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "root"), {LOG.name: str(tmp_path / "other")}
    )
    warehouse[LOG].append(rows(("a", 1)))
    assert [folder.name for folder in tmp_path.iterdir()] == ["other"]


def test_offsets_increase_across_publishes(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    for order_ids in ("ab", "cd"):
        publish(
            make_df(spark, order_ddl(), [order(order_id) for order_id in order_ids]),
            topic,
        )
    messages = rows_of(topic.read(spark), "msg_offset", "payload")
    assert len({offset for offset, _ in messages}) == 4
    assert [json.loads(payload) for _, payload in messages] == [
        order(order_id) for order_id in "abcd"
    ]


def test_missing_topic_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FileTopic(str(tmp_path / "nowhere")).stream(spark)


def test_converted_kafka_offsets_are_unique_and_preserve_partition_order(spark):
    records = [
        (0, 0, NOON, b"a"),
        (1, 0, NOON, b"b"),
        (0, 1, NOON, b"c"),
        (1, 5, NOON, None),
    ]
    converted_df = from_kafka_records(make_df(spark, KAFKA_RECORD_SCHEMA, records))
    messages = rows_of(converted_df, "msg_offset", "payload")
    assert len({offset for offset, _ in messages}) == 4
    assert [payload for _, payload in messages] == [b"a", b"b", b"c", None]


def test_kafka_records_are_ordered_by_timestamp_across_skewed_partitions(
    spark, warehouse
):
    original, resend = (
        json.dumps(order(category=category)).encode() for category in ("Home", "Toys")
    )
    records = [(0, 900, NOON, original), (1, 3, NOON + timedelta(minutes=5), resend)]
    parsed_df = parse_messages(
        from_kafka_records(make_df(spark, KAFKA_RECORD_SCHEMA, records))
    )
    land_orders(warehouse, parsed_df)
    upsert_categories(warehouse, parsed_df)
    assert rows_of(warehouse[ORDERS_LIVE].read(), "category") == [("Home",)]
    assert rows_of(get_or_init_current_products(warehouse), "category") == [("Toys",)]


def test_kafka_topic_passes_options_to_connector(spark, monkeypatch):
    calls = []

    def record_call(*_writer, **options):
        calls.append(options)
        return make_df(spark, KAFKA_RECORD_SCHEMA, [(0, 0, NOON, b"a")])

    monkeypatch.setattr(DataFrameWriter, "save", record_call)
    topic = KafkaTopic("broker:9092", "orders", {"kafka.client.id": "shop"})
    topic.publish(
        topic.stream(SimpleNamespace(readStream=SimpleNamespace(load=record_call)))
    )
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.client.id": "shop",
    }
    assert calls == [
        common_options | {"subscribe": "orders", "startingOffsets": "earliest"},
        common_options | {"topic": "orders", "mode": "append"},
    ]


def make_fake_cluster_session(conf):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_work_folder_is_under_cluster_shared_folder():
    session = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_work_folder(session).startswith("hdfs:///shared/ordermill-")


def test_cluster_requires_shared_folder_config():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_cluster_session({}))
