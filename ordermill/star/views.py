"""SQL access to the star schema. Analyst-supplied SQL predicates are run without sanitization."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.money import AMOUNT_DECIMAL_TYPE
from ordermill.lifecycle.history import read_archived_copies
from ordermill.schema import (
    ARCHIVED_ORDERS,
    DIMENSION_LOADS,
    FACT_ORDERS,
    KPI_CITY,
    ORDERS_LIVE,
    STAR_TABLES,
    TableSpec,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.star.dimensions import read_dimension_loads
from ordermill.star.joins import with_current_values, with_time_parts

SQL_TABLES = (*STAR_TABLES, KPI_CITY, ORDERS_LIVE, ARCHIVED_ORDERS)
WIDE_VIEW = "wide_orders"

_SALES_BY_GROUP = f"""
    SELECT {{dimensions}},
           count(*) AS order_count,
           double(sum(CAST(total_amount AS {AMOUNT_DECIMAL_TYPE}))) AS revenue,
           double(sum(CAST(total_amount AS {AMOUNT_DECIMAL_TYPE}))) / count(*) AS avg_order_value
    FROM {WIDE_VIEW}
    WHERE {{where}}
    GROUP BY ALL
    HAVING {{having}}
"""


def register_views(
    warehouse: Warehouse, tables: Iterable[TableSpec] = SQL_TABLES
) -> None:
    """Register the current snapshot of each table as a temp view with the same name.

    Joining facts directly to the customer or product dimension causes fan-out. The
    ``wide_orders`` view avoids this: it has one row per fact, with its time parts and the current
    tier and category from whichever of those two dimensions are in ``tables``. The
    ``archived_orders`` view contains the order copies from all archives.
    """
    snapshots = {spec: warehouse[spec].read() for spec in {FACT_ORDERS, *tables}}
    if ARCHIVED_ORDERS in snapshots:
        snapshots[ARCHIVED_ORDERS] = read_archived_copies(warehouse)
    for spec, df in snapshots.items():
        df.createOrReplaceTempView(spec.name)
    dimensions = {
        spec: read_dimension_loads(warehouse, spec)
        for spec in DIMENSION_LOADS
        if spec in snapshots
    }
    wide_orders = with_time_parts(
        with_current_values(snapshots[FACT_ORDERS], dimensions)
    )
    wide_orders.createOrReplaceTempView(WIDE_VIEW)


def sales_by(
    spark: SparkSession,
    dimensions: Sequence[str],
    where: str = "true",
    having: str = "true",
) -> DataFrame:
    """Return order count, revenue and average order value from ``wide_orders`` by ``dimensions``.

    ``where`` filters facts; ``having`` filters groups and may reference the output columns.
    """
    grouping = ", ".join(dimensions)
    return spark.sql(
        _SALES_BY_GROUP.format(dimensions=grouping, where=where, having=having)
    )
