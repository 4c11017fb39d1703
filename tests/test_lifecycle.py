"""Tests for the raw order lifecycle: snapshots, cold storage, restores, imports and purges."""

import gzip
import json
import re
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from ordermill.ingest.landing import land_orders
from ordermill.ingest.parsing import parse_messages
from ordermill.lifecycle import cold, history, imports, manifest, purge, snapshots
from ordermill.lifecycle.sizing import MIB
from ordermill.schema import ARCHIVED_ORDERS, ORDER_FIELDS, ORDER_MESSAGES, ORDERS_LIVE
from ordermill.sources.folders import Folder
from ordermill.sources.writes import SUCCESS_MARKER
from ordermill.star.views import register_views
from tests.support import (
    timestamp_text,
    failing_writes,
    make_df,
    live_order,
    make_messages,
    order,
    rows_of,
)

SNAPSHOT_TIME = datetime(2025, 6, 3, 4, 5, 6, tzinfo=UTC)
ROW_MB = 100 / MIB
FULL_ROW_FIELDS = (*ORDER_FIELDS, "raw_json")


@pytest.fixture
def hot(spark, warehouse):
    """Five 100-byte hot orders: two on the oldest date, two later, one with an invalid timestamp."""
    timestamps = {
        "a": timestamp_text(days=-2),
        "b": timestamp_text(days=-2, hours=1),
        "c": timestamp_text(days=-1),
        "d": timestamp_text(),
        "u": "?",
    }
    rows = [
        live_order(order_id, order_timestamp=ts, raw_json="é" * 50)
        for order_id, ts in timestamps.items()
    ]
    warehouse[ORDERS_LIVE].append(make_df(spark, ORDERS_LIVE.ddl, rows))
    return warehouse[ORDERS_LIVE].read()


def read_order_ids(warehouse, spec):
    return "".join(
        order_id for (order_id,) in rows_of(warehouse[spec].read(), "order_id")
    )


def read_manifest_rows(warehouse):
    return rows_of(warehouse[manifest.MANIFEST].read(), "archive_name", "record_count")


def test_snapshot_is_skipped_at_size_threshold(warehouse, hot):
    assert snapshots.snapshot_if_large(warehouse, SNAPSHOT_TIME, 5 * ROW_MB) == 0
    assert snapshots.list_snapshot_names(warehouse) == []


def test_snapshot_is_skipped_for_empty_table(warehouse):
    assert snapshots.snapshot_if_large(warehouse, SNAPSHOT_TIME, threshold_mb=-1) == 0


def test_snapshot_overwrites_same_name_and_preserves_hot_table(spark, warehouse, hot):
    assert snapshots.snapshot_if_large(warehouse, SNAPSHOT_TIME, 499 / MIB) == 5
    warehouse[ORDERS_LIVE].append(
        make_df(spark, ORDERS_LIVE.ddl, [live_order("z", city=None)])
    )
    assert snapshots.snapshot_if_large(warehouse, SNAPSHOT_TIME, 0) == 6
    snapshot_df = snapshots.get_snapshot_table(
        warehouse, "archive_20250603040506"
    ).read()
    assert rows_of(snapshot_df, *FULL_ROW_FIELDS) == rows_of(
        warehouse[ORDERS_LIVE].read(), *FULL_ROW_FIELDS
    )
    assert read_manifest_rows(warehouse) == [("archive_20250603040506", 6)]


def test_snapshot_is_compressed_and_preserves_raw_json(spark, warehouse):
    rows = [live_order(f"o{n}", total_amount=n / 4) for n in range(500)]
    warehouse[ORDERS_LIVE].append(make_df(spark, ORDERS_LIVE.ddl, rows))
    assert snapshots.snapshot_if_large(warehouse, SNAPSHOT_TIME, 0) == 500

    files = list(Path(warehouse.root).glob("snapshots/**/part-*"))
    documents = sorted(row["raw_json"] for row in rows)
    assert sum(file.stat().st_size for file in files) < sum(map(len, documents)) / 4
    lines = (
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    )
    assert sorted(json.loads(line)["raw_json"] for line in lines) == documents


def test_uncompressed_snapshot_is_still_readable(warehouse, hot):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            snapshots, "SNAPSHOTS", replace(snapshots.SNAPSHOTS, gzipped=False)
        )
        snapshots.snapshot_if_large(warehouse, SNAPSHOT_TIME, 0)
    assert list(Path(warehouse.root).glob("snapshots/**/*.json"))
    snapshot_df = snapshots.get_snapshot_table(
        warehouse, "archive_20250603040506"
    ).read()
    assert rows_of(snapshot_df, *FULL_ROW_FIELDS) == rows_of(hot, *FULL_ROW_FIELDS)


def test_copy_to_cold_is_idempotent(warehouse, hot):
    for hours in (0, 1):
        cold.copy_to_cold(warehouse, SNAPSHOT_TIME + timedelta(hours=hours))
    assert rows_of(warehouse[cold.COLD_ORDERS].read(), *FULL_ROW_FIELDS) == rows_of(
        hot, *FULL_ROW_FIELDS
    )
    (file,) = Path(warehouse.root).glob("cold_orders/*/*/order_date=2025-05-29/*.json")
    assert json.loads(file.read_text())["order_id"] == "c"


@pytest.mark.parametrize(
    ("rows", "days"), [(4, []), (3.99, [28]), (2, [28]), (0, [28, 29])]
)
def test_retains_partitions_within_size_limit_and_always_keeps_latest(hot, rows, days):
    assert cold.select_dates_to_move(hot, rows * ROW_MB) == [
        f"2025-05-{day}" for day in days
    ]


@contextmanager
def failing_drop():
    def create_text_or_fail(folder, name, text):
        if name.endswith(SUCCESS_MARKER):
            raise OSError("disk gone")
        original_create_text(folder, name, text)

    original_create_text = Folder.create_text
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk gone"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield


@pytest.mark.parametrize(
    "stop_at",
    [None, "cold_orders", "archive_manifest", "retired_order_ids", "orders_live"],
)
def test_failed_move_completes_on_retry_without_data_loss(warehouse, hot, stop_at):
    if stop_at:
        with failing_drop() if stop_at == ORDERS_LIVE.name else failing_writes(stop_at):
            cold.move_to_cold(warehouse, SNAPSHOT_TIME, ROW_MB)
        assert read_order_ids(warehouse, ORDERS_LIVE) == "abcdu"

    assert (
        len(cold.move_to_cold(warehouse, SNAPSHOT_TIME + timedelta(hours=1), ROW_MB))
        == 2
    )
    assert (
        read_order_ids(warehouse, ORDERS_LIVE),
        read_order_ids(warehouse, cold.COLD_ORDERS),
    ) == ("du", "abc")
    assert [count for _, count in read_manifest_rows(warehouse)] == [3]
    assert (
        cold.move_to_cold(warehouse, SNAPSHOT_TIME + timedelta(hours=2), ROW_MB) == []
    )


def test_move_does_not_rewrite_retained_partitions(warehouse, hot):
    table_dir = Path(warehouse.location(ORDERS_LIVE.name))
    files_before = set(table_dir.rglob("*.parquet"))
    cold.move_to_cold(warehouse, SNAPSHOT_TIME, ROW_MB)
    assert set(table_dir.rglob("*.parquet")) == files_before
    obsolete_partitions = sorted(
        Path(path).name for path in warehouse[ORDERS_LIVE].obsolete_folders()
    )
    assert obsolete_partitions == ["order_date=2025-05-28", "order_date=2025-05-29"]


def test_move_preserves_hot_table_when_archive_is_incomplete(
    warehouse, hot, monkeypatch
):
    archive = warehouse[cold.COLD_ORDERS]
    original_append = archive.append
    monkeypatch.setattr(
        archive, "append", lambda df: original_append(df.filter("order_id != 'b'"))
    )
    with pytest.raises(snapshots.ArchiveMismatch):
        cold.move_to_cold(warehouse, SNAPSHOT_TIME, ROW_MB)
    assert read_order_ids(warehouse, ORDERS_LIVE) == "abcdu"


def test_moved_orders_are_still_deduplicated_and_fully_restorable(
    spark, warehouse, hot
):
    snapshots.snapshot_if_large(warehouse, SNAPSHOT_TIME, 0)
    cold.move_to_cold(warehouse, SNAPSHOT_TIME + timedelta(hours=1), ROW_MB)
    assert rows_of(history.read_merged_history(warehouse), *ORDER_FIELDS) == rows_of(
        hot, *ORDER_FIELDS
    )

    redelivered_df = make_df(
        spark, ORDER_MESSAGES.ddl, make_messages([order("a"), order("d"), order("n")])
    )
    for _ in range(2):
        land_orders(warehouse, parse_messages(redelivered_df))
        assert read_order_ids(warehouse, ORDERS_LIVE) == "dnu"

    date_range = (date(2025, 5, 28), date(2025, 5, 30))
    assert [
        history.restore_dates(warehouse, *date_range).count() for _ in range(2)
    ] == [3, 0]
    restored_df = warehouse[ORDERS_LIVE].read().filter("order_id != 'n'")
    assert rows_of(restored_df, *FULL_ROW_FIELDS) == rows_of(hot, *FULL_ROW_FIELDS)


def test_import_is_idempotent_and_records_corrupt_files(spark, warehouse, tmp_path):
    # The corrupt files are synthetic test data.
    archive_json = json.dumps(
        [order("a", tax=float("nan")), order(None, quantity="2")], indent=2
    )
    file_contents = {
        "archive_20250412093000.json": archive_json,
        "archive_20251399000000.json": "[{}]",
        "none.json": "[]",
        "blank.json": " \n",
        "absent.json": "",
        "cut.json": archive_json[:-5],
        "object.json": json.dumps(order()),
        "trailing.json": f"{archive_json} and more",
        "twice.json": f"{archive_json},{archive_json}",
    }
    (input_dir := tmp_path / "files").mkdir()
    for name, text in file_contents.items():
        (input_dir / name).write_text(text)
    for _ in range(2):
        imports.import_files(
            warehouse, imports.read_snapshot_files(spark, str(input_dir))
        )

    archived_at = datetime(2025, 4, 12, 9, 30)
    imported_df = warehouse[imports.IMPORTED_ORDERS].read()
    assert rows_of(
        imported_df, "archived_at", "position", "order_id", "quantity", "tax"
    ) == [
        (archived_at, 1, "a", 2, None),
        (archived_at, 2, None, None, 0.8),
        (None, 1, None, None, None),
    ]
    assert rows_of(warehouse[imports.CORRUPT_FILES].read(), "file_name", "reason") == [
        ("absent.json", "empty"),
        ("blank.json", "empty"),
        *(
            (f"{name}.json", "malformed")
            for name in ("cut", "object", "trailing", "twice")
        ),
    ]


def test_imported_orders_are_deduplicated_and_in_history_even_without_archived_at(
    spark, warehouse
):
    files = [
        ("notes.json", json.dumps([order("a", quantity=9), order("b")])),
        ("archive_20250412093000.json", json.dumps([order("a")])),
    ]
    imports.import_files(
        warehouse, make_df(spark, "file_name STRING, file_text STRING", files)
    )
    redelivered_df = make_df(
        spark, ORDER_MESSAGES.ddl, make_messages(map(order, "abc"))
    )
    land_orders(warehouse, parse_messages(redelivered_df))
    history_rows = rows_of(history.read_merged_history(warehouse, ["quantity"]))
    assert history_rows == [("a", 2, False, 2), ("b", 2, False, 1), ("c", 2, True, 0)]
    register_views(warehouse)
    assert spark.table(ARCHIVED_ORDERS.name).count() == 3
    assert (
        history.restore_dates(warehouse, date(2025, 5, 30), date(2025, 5, 30)).count()
        == 2
    )


def test_history_reads_compacted_archive_and_later_snapshots(warehouse, hot, capsys):
    def take_snapshot(hours):
        snapshots.snapshot_if_large(
            warehouse, SNAPSHOT_TIME + timedelta(hours=hours), 0
        )

    for hours in range(2):
        take_snapshot(hours)
        history.compact_all_archives(warehouse)
    take_snapshot(2)
    with failing_writes(cold.COMPACTED_ARCHIVE.name):
        history.compact_all_archives(warehouse)
    history_df = history.read_merged_history(warehouse)
    assert rows_of(history_df, "order_id", "archive_copies") == [
        (order_id, 3) for order_id in "abcdu"
    ]
    scanned_snapshots = {
        name
        for file in history_df.inputFiles()
        for name in re.findall(r"archive_\d+", file)
    }
    assert scanned_snapshots == {"archive_20250603060506"}

    cold.move_to_cold(warehouse, SNAPSHOT_TIME + timedelta(hours=3), ROW_MB)
    history.read_archived_history(warehouse).filter(
        "order_date = DATE '2025-05-29'"
    ).explain("formatted")
    assert (
        len(re.findall(r"PartitionFilters: .*2025-05-29", capsys.readouterr().out)) == 2
    )
    history.restore_dates(warehouse, date(2025, 5, 1), date(2025, 5, 31))
    assert rows_of(warehouse[ORDERS_LIVE].read(), *FULL_ROW_FIELDS) == rows_of(
        hot, *FULL_ROW_FIELDS
    )


def test_restore_skips_order_whose_earliest_copy_is_outside_date_range(
    spark, warehouse, hot
):
    earliest_copy = order(
        "c",
        order_timestamp=timestamp_text(days=-9),
        archived_at=SNAPSHOT_TIME - timedelta(days=1),
    )
    warehouse[ARCHIVED_ORDERS].append(
        make_df(spark, ARCHIVED_ORDERS.ddl, [earliest_copy])
    )
    history.compact_all_archives(warehouse)
    cold.move_to_cold(warehouse, SNAPSHOT_TIME, ROW_MB)
    history.restore_dates(warehouse, date(2025, 5, 28), date(2025, 5, 29))
    assert read_order_ids(warehouse, ORDERS_LIVE) == "abdu"


def test_purge_deletes_only_orders_restorable_from_earliest_copy(spark, warehouse):
    live_rows = [
        live_order("same", city=None, tax=-0.0),
        live_order("new"),
        live_order("changed"),
        live_order("extra", gift=None),
        live_order("list", raw_json="[{}]"),
    ]
    later_ts = SNAPSHOT_TIME + timedelta(hours=1)
    archived_rows = [
        order(order_id, archived_at=later_ts)
        for order_id in ("same", "changed", "extra", "list")
    ]
    archived_rows += [
        order(order_id, archived_at=SNAPSHOT_TIME, city=None, tax=0.0)
        for order_id in ("same", "changed")
    ]
    warehouse[ORDERS_LIVE].append(make_df(spark, ORDERS_LIVE.ddl, live_rows))
    warehouse[ARCHIVED_ORDERS].append(
        make_df(spark, ARCHIVED_ORDERS.ddl, archived_rows)
    )
    with failing_writes(ORDERS_LIVE.name):
        purge.purge_archived(warehouse)
    assert [purge.purge_archived(warehouse) for _ in range(2)] == [1, 0]
    retained_df = purge.with_keep_reasons(
        *(warehouse[spec].read() for spec in (ORDERS_LIVE, ARCHIVED_ORDERS))
    )
    assert dict(rows_of(retained_df, "order_id", "keep_reason")) == {
        "new": "not_archived",
        "changed": "differs",
        "extra": "extra_content",
        "list": "extra_content",
    }
