"""Hot table size reports. A row's size is the UTF-8 byte length of its ``raw_json``.

If the input includes the table's derived columns, the reports use the precomputed sizes and dates
and avoid reading ``raw_json``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import order_date

MIB = 2**20
HOT_LIMIT_MB = 300


def check_size_threshold(
    live_orders: DataFrame, threshold_mb: float = HOT_LIMIT_MB
) -> DataFrame:
    """Return one row with the table size and whether it is non-empty and exceeds the threshold."""
    size_mb = F.col("size_bytes") / MIB
    should_archive = (F.col("row_count") > 0) & (size_mb > threshold_mb)
    return live_orders.agg(*_size_aggregates(live_orders)).withColumns(
        {"size_mb": size_mb, "should_archive": should_archive}
    )


def compute_size_by_date(live_orders: DataFrame) -> DataFrame:
    """Compute rows and bytes per order date, plus the cumulative size from newest to oldest.

    Rows without a valid timestamp are grouped under a null date and excluded from ``retained_mb``.
    The window processes only one row per date.
    """
    newest_first = Window.orderBy(F.desc_nulls_last("order_date"))
    retained_bytes = F.when(
        F.col("order_date").isNotNull(), F.sum("size_bytes").over(newest_first)
    )
    date_col = "order_date" if "order_date" in live_orders.columns else order_date()
    return (
        live_orders.groupBy(date_col)
        .agg(*_size_aggregates(live_orders))
        .withColumn("retained_mb", retained_bytes / MIB)
    )


def _size_aggregates(live_orders: DataFrame) -> list[Column]:
    row_bytes = (
        "size_bytes"
        if "size_bytes" in live_orders.columns
        else F.octet_length("raw_json")
    )
    size_bytes = F.zeroifnull(F.sum(row_bytes))
    return [F.count("*").alias("row_count"), size_bytes.alias("size_bytes")]
