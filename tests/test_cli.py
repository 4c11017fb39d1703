"""End-to-end tests for the CLI, from order generation to archiving."""

import re

import pytest

from ordermill.cli import main
from ordermill.commands import MERGE_JOBS
from ordermill.ingest.quarantine import QUARANTINE
from ordermill.lifecycle.cold import COLD_ORDERS, COMPACTED_ARCHIVE
from ordermill.schema import DIM_CUSTOMERS, FACT_ORDERS, KPI_CITY, ORDERS_LIVE
from ordermill.star.summaries import DAILY_KPIS
from tests.support import rows_of, run_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_order_generation_to_reports(run, warehouse, tmp_path):
    topic_args = ("--topic", tmp_path / "topic")
    warehouse_args = ("--warehouse", warehouse.root)
    run("generate", *topic_args, "--count", 300)
    run("stream", "star-schema", *topic_args, *warehouse_args, "--until-done")
    run("generate", *topic_args, "--count", 200, "--seed", 1)
    run("refresh", *topic_args, *warehouse_args)
    assert warehouse[KPI_CITY].read().count() == 4
    assert re.search(
        r"(?s)\|\$[\d,]+\.\d\d *\|500 .*500\.0", run("dashboard", *warehouse_args)
    )
    assert (
        "fact_orders/generation="
        in run("compact", *warehouse_args)
        == run("obsolete", *warehouse_args)
    )
    assert "|500|" in run(
        "sql", "SELECT count(category) AS n FROM wide_orders", *warehouse_args
    )
    assert "Lahore" in run("query", "dim_location_build", "--data", warehouse.root)
    assert run("snapshot", *warehouse_args) == "Archived 0 records\n"
    assert run("snapshot", *warehouse_args, "--limit-mb", 0) == "Archived 500 records\n"

    export_args = ("--format", "json", "--option", f"path={tmp_path / 'kpi_city'}")
    for _ in range(2):
        run("export", "kpi_city", *export_args, *warehouse_args)
    assert warehouse.spark.read.json(str(tmp_path / "kpi_city")).count() == 4
    sync_args = ("--format", "json", "--option", f"path={tmp_path}/served/{{table}}")
    for expected_count in (500, 0):
        assert f"Sent {expected_count} rows to fact_orders" in run(
            "sync", *sync_args, *warehouse_args
        )
    assert run("purge", *warehouse_args) == "Deleted 500 orders\n"


def test_export_and_load_round_trip(run, warehouse, awkward_data, tmp_path):
    storage_args = ("--format", "orc", "--option", f"path={tmp_path / 'outside'}")
    run("adopt", "--data", awkward_data, "--warehouse", tmp_path / "first")
    run("export", "dim_customers", *storage_args, "--warehouse", tmp_path / "first")
    run("load", "dim_customers", *storage_args, "--warehouse", warehouse.root)
    original = run_sql(awkward_data, "FROM dim_customers")
    assert rows_of(warehouse[DIM_CUSTOMERS].read()) == rows_of(original)


def test_query_prints_or_writes_results_without_overwriting(
    spark, run, empty_data, tmp_path
):
    query_args = ("query", "dashboard_tiles", "--data", empty_data)
    assert "N/A" in run(*query_args)
    run(*query_args, "--output", tmp_path / "tiles")
    assert rows_of(spark.read.parquet(str(tmp_path / "tiles"))) == [("N/A",) * 3]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*query_args, "--output", tmp_path / "tiles")


@pytest.mark.parametrize(
    "words",
    [
        ("query", "unknown", "--data", "x"),
        ("compact", "--warehouse", "x", "--location", "y"),
    ],
)
def test_rejects_invalid_arguments(run, words):
    with pytest.raises(SystemExit):
        run(*words)
