"""Readers for query inputs. A data directory holds ``<name>.parquet`` tables or is a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.lifecycle.history import (
    ARCHIVE_TABLES,
    read_archived_copies,
    merge_history,
    read_merged_history,
)
from ordermill.lifecycle.snapshots import SNAPSHOTS
from ordermill.schema import (
    ARCHIVED_ORDERS,
    DIMENSION_LOADS,
    FACT_ORDERS,
    ORDER_MESSAGES,
    ORDERS_LIVE,
    RETIRED_ORDER_IDS,
    TableSpec,
)
from ordermill.session import new_work_folder
from ordermill.sources.folders import Folder
from ordermill.sources.parquet import repartition_for_json, table_path
from ordermill.sources.topics import FileTopic
from ordermill.sources.warehouse import Warehouse
from ordermill.star.dimensions import read_dimension_loads

# Maps a warehouse table to the companion table that is copied with it.
_COMPANION_TABLES = {**DIMENSION_LOADS, ARCHIVED_ORDERS: RETIRED_ORDER_IDS}


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, for_json: bool = False
) -> DataFrame:
    """Read a table with its declared schema. ``for_json`` repartitions for costly per-row work."""
    if _is_in_warehouse(spark, data_dir, spec):
        warehouse = Warehouse(spark, data_dir)
        if spec == ARCHIVED_ORDERS:
            return read_archived_copies(warehouse)
        return warehouse[spec].read()
    path = table_path(data_dir, spec)
    df = spark.read.schema(spec.ddl).parquet(path)
    return repartition_for_json(df, path) if for_json else df


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_dimension_history(
    spark: SparkSession, data_dir: str, dimension: TableSpec
) -> DataFrame:
    """Read the customer or product dimension with one row for each load that contained a pair."""
    if _is_in_warehouse(spark, data_dir, dimension):
        return read_dimension_loads(Warehouse(spark, data_dir), dimension)
    return read_table(spark, data_dir, dimension)


def read_live_orders_with_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hot table, including its derived size and date columns if it is in a warehouse."""
    if _is_in_warehouse(spark, data_dir, ORDERS_LIVE):
        return Warehouse(spark, data_dir)[ORDERS_LIVE].read(derived=True)
    return read_table(spark, data_dir, ORDERS_LIVE)


def create_working_copy(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a warehouse with copies of the given tables. Plain Parquet tables are copy-on-write.

    Warehouse archives are read in place rather than copied, since no query writes to them.
    """
    source = Warehouse(spark, str(data_dir))
    source_specs = {spec for spec in specs if _is_in_warehouse(spark, data_dir, spec)}
    shared_specs = (
        (*ARCHIVE_TABLES, SNAPSHOTS) if ARCHIVED_ORDERS in source_specs else ()
    )
    shared_locations = {spec.name: source.location(spec.name) for spec in shared_specs}
    warehouse = Warehouse(spark, new_work_folder(spark), shared_locations)
    for spec in {*specs} - source_specs:
        warehouse[spec].start_from(table_path(data_dir, spec))
    companions = {
        _COMPANION_TABLES[spec] for spec in source_specs if spec in _COMPANION_TABLES
    }
    for spec in (source_specs | companions) - {ARCHIVED_ORDERS}:
        warehouse[spec].replace(source[spec].read())
    return warehouse


def stored_topic(data_dir: str) -> FileTopic:
    """Return the ``order_messages`` table as a topic."""
    return FileTopic(table_path(data_dir, ORDER_MESSAGES))


def read_parsed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all stored messages."""
    return parse_messages(stored_topic(data_dir).read(spark))


def read_clean_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored messages that pass validation."""
    return filter_clean_messages(read_parsed_backlog(spark, data_dir))


def read_hot_and_archived_orders(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Read the given fields of all hot and archived orders, deduplicated to one row per order."""
    if _is_in_warehouse(spark, data_dir, ORDERS_LIVE):
        return read_merged_history(Warehouse(spark, data_dir), fields)
    return merge_history(
        *read_tables(spark, data_dir, ORDERS_LIVE, ARCHIVED_ORDERS), fields
    )


def _is_in_warehouse(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    folder = Folder(spark, str(data_dir))
    if folder.holds(f"{spec.name}.parquet"):
        return False
    return folder.holds(FACT_ORDERS.name) or folder.holds(ORDERS_LIVE.name)
