"""DataFrame helpers of the corpus operators: Arrow functions of a text, and working tables."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.arrays import iter_slices
from ordermill.session import new_work_folder

Columns = Mapping[str, pa.Array | np.ndarray]

SLICE_BYTES = 2**19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def configure_workers(spark: SparkSession) -> None:
    """Ready a session for Python tasks over long texts.

    Arrow batches are kept small, unless the session states a size itself. The workers of a local
    session are told where this package is; a cluster gets it by installation or ``--py-files``.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    context = spark.sparkContext
    if context.master.partition("[")[0] == "local":
        known = context.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys([*filter(None, known), str(Path(__file__).parents[2])])
        context.environment["PYTHONPATH"] = os.pathsep.join(paths)


def text_or_empty(column: str) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_digest(column: str) -> Column:
    """Thirty-two bytes that stand for a text in shuffles."""
    return F.unhex(F.sha2(text_or_empty(column), 256))


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that no column of ``rows`` has, in any case."""
    taken = {name.lower() for name in rows.columns}
    while stem in taken:
        stem += "_"
    return stem


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them from there, safe from executor loss.

    Unlike a checkpoint the table is compressed, is read by column, and has a true size.
    """
    path = new_work_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The first column of a task's batches, in parts whose working arrays stay small."""
    for batch in batches:
        yield from iter_slices(batch.column(0), limit)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from slices of ``source``.

    Only ``source`` is sent to Python, so the other columns may be of any type and are still pruned.
    """
    configure_workers(rows.sparkSession)

    def over_slices(values: pa.Array) -> pa.Array:
        parts = (
            pa.record_batch(dict(compute(part)))
            for part in iter_slices(values, slice_bytes)
        )
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    over_slices.__name__ = compute.__name__
    result = unique_column_name(rows, "result")
    return _flatten_struct(
        rows.withColumn(result, F.arrow_udf(over_slices, schema)(source)), result
    )


def join_on_text_digest(rows: DataFrame, text: str, results: DataFrame) -> DataFrame:
    """Add the columns of ``results``, which has one row per text ``digest``.

    The results are stored first. That leaves a plain left join of two scans, in which Spark splits
    the partition of a much-copied text over many tasks.
    """
    digest = unique_column_name(rows, "digest")
    result = unique_column_name(rows, "result")
    packed = materialize(results).select(
        F.col("digest").alias(digest),
        F.struct(*results.drop("digest").columns).alias(result),
    )
    keyed = rows.withColumn(digest, text_digest(text))
    return _flatten_struct(keyed.join(packed, digest, "left").drop(digest), result)


def _flatten_struct(rows: DataFrame, struct: str) -> DataFrame:
    fields = rows.schema[struct].dataType.names
    return rows.withColumns({name: F.col(struct)[name] for name in fields}).drop(struct)
