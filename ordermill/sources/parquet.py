"""Helpers for locating plain Parquet inputs and repartitioning small ones for parallelism."""

from pyspark.sql import DataFrame

from ordermill.schema import TableSpec
from ordermill.sources.folders import Folder

_READ_TASK_BYTES = 128 * 2**20
_JSON_TASK_BYTES = 256 * 2**10


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's ``<name>.parquet`` file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def repartition_for_json(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small input by its first column before expensive JSON processing.

    Spark sizes input partitions by compressed bytes, so one task could parse millions of documents
    while the other cores sit idle. An input that already has enough parallelism is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = Folder(df.sparkSession, path).files_and_bytes()
    read_partitions = max(file_count, total_bytes // _READ_TASK_BYTES, 1)
    max_partitions = total_bytes // _JSON_TASK_BYTES
    target_partitions = min(parallelism, max_partitions)
    return (
        df.repartition(target_partitions, df.columns[0])
        if target_partitions >= 2 * read_partitions
        else df
    )
