"""Helpers for building test inputs and comparing results. All orders built here are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill import schema
from ordermill.plans.catalog import expand_sql
from ordermill.sources.tables import Table

INPUT_TABLES = (
    schema.ORDER_MESSAGES,
    schema.ORDERS_LIVE,
    schema.FACT_ORDERS,
    schema.DIM_CUSTOMERS,
    schema.DIM_PRODUCTS,
    schema.ARCHIVED_ORDERS,
    schema.ARCHIVE_FILES,
)
NOON = datetime(2025, 5, 30, 12, tzinfo=UTC)


def timestamp_text(**offset: float) -> str:
    """Return an ISO timestamp string offset from ``NOON``, e.g. ``timestamp_text(minutes=5)``."""
    return (NOON + timedelta(**offset)).replace(tzinfo=None).isoformat()


def order(order_id: str | None = "o1", **changes) -> dict:
    """Build a complete order, overriding or adding the fields in ``changes``."""
    return {
        "order_id": order_id,
        "order_timestamp": timestamp_text(),
        "customer_id": "CUST-1",
        "product_id": "P1",
        "category": "Home",
        "quantity": 2,
        "unit_price": 10.0,
        "discount": 1.0,
        "tax": 0.8,
        "shipping_cost": 5.0,
        "total_amount": 24.8,
        "payment_type": "wallet",
        "payment_status": "success",
        "city": "Avon",
        "country": "Borealia",
        "loyalty_tier": "gold",
        "order_status": "delivered",
        **changes,
    }


def live_order(order_id: str, **changes) -> dict:
    """Build a hot table row containing the order fields and their raw JSON."""
    fields = order(order_id, **changes)
    return {"raw_json": json.dumps(fields), **fields}


def make_messages(
    payloads: Iterable[dict | str | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build message rows with consecutive offsets, arriving a day after ``NOON``, a minute apart."""

    def encode_payload(payload):
        serialized = json.dumps(payload) if isinstance(payload, dict) else payload
        return serialized.encode() if isinstance(serialized, str) else serialized

    return [
        {
            "msg_offset": offset,
            "arrived_at": NOON + timedelta(days=1, minutes=offset),
            "payload": encode_payload(payload),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_arrow_table(ddl: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Dict rows may have extra or missing keys."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, ddl: str, rows: Sequence[dict | tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables, empty where no rows are given, and return the folder's path."""
    folder.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec.ddl, tables.get(spec.name, []))
        if spec in (schema.ORDERS_LIVE, schema.FACT_ORDERS):
            table = table.drop_columns("msg_offset")
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return str(folder)


@contextmanager
def failing_writes(table_name: str) -> Iterator[None]:
    """Inject a write failure for the given table and assert that the block raises it."""
    original_save = Table._save

    def save_or_fail(table: Table, *args) -> None:
        if table.spec.name == table_name:
            raise OSError("disk gone")
        original_save(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk gone"
    ):
        patch.setattr(Table, "_save", save_or_fail)
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Expand shared SQL fragments and run the query in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(expand_sql(sql)).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        _strip_timezone(table[name]).to_pylist()
        for name in columns or table.column_names
    ]
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, allowing a small floating-point tolerance."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(name, _strip_timezone(table[name]).type) for name in table.column_names]


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
