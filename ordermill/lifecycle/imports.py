"""Import legacy snapshot files, each expected to contain a single JSON array of orders."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.documents import mark_strings, parse_json_object
from ordermill.functions.times import parse_iso_time
from ordermill.ingest.parsing import MARKED_DDL, TEXTS_DDL, extract_valid_fields
from ordermill.lifecycle.manifest import NAME_PREFIX
from ordermill.schema import IMPORTED_ORDERS, TableSpec
from ordermill.session import cached
from ordermill.sources.warehouse import Warehouse

CORRUPT_FILES = TableSpec(
    "broken_archive_files",
    "file_name STRING, reason STRING, file_bytes INT",
    key=("file_name",),
)

_TIMESTAMPED_NAME_PATTERN = (
    rf"^{NAME_PREFIX}(\d{{4}})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\.json\z"
)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a directory as one row of ``file_name`` and ``file_text``.

    Spark lists zero-byte files but returns no rows for them, so their names are taken from the
    file listing.
    """
    files = spark.read.text(path, wholetext=True)
    file_names = pa.array(
        [file.rpartition("/")[2] for file in files.inputFiles()], pa.string()
    )
    non_empty_files = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_name")
    )
    empty_files = spark.createDataFrame(pa.table({"file_name": file_names})).subtract(
        non_empty_files
    )
    contents = files.select("_metadata.file_name", F.col("value").alias("file_text"))
    return contents.union(empty_files.withColumn("file_text", F.lit("")))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``records``, or set ``reason`` if it isn't a valid array of objects."""
    # The parser accepts a single object as an array and ignores trailing content after an array.
    # Wrapping the text in an envelope makes both errors detectable.
    envelope = parse_json_object(
        F.concat(F.lit('{"arrays": ['), "file_text", F.lit('], "is_closed": true}')),
        f"arrays ARRAY<ARRAY<STRUCT<{TEXTS_DDL}>>>, is_closed BOOLEAN",
    )
    texts = F.get("arrays", 0)
    marked = F.from_json(mark_strings("file_text"), f"ARRAY<STRUCT<{MARKED_DDL}>>")
    records = F.arrays_zip(texts.alias("texts"), marked.alias("marked"))
    is_valid = (
        F.col("is_closed")
        & F.col("unparsed").isNull()
        & (F.size("arrays") == 1)
        & F.forall(texts, F.isnotnull)
    )
    reason = (
        F.when(is_valid, None)
        .when(F.size("arrays") == 0, "empty")
        .otherwise("malformed")
    )
    return files.select("file_name", "file_text", F.inline(F.array(envelope))).select(
        "file_name",
        F.octet_length("file_text").alias("file_bytes"),
        reason.alias("reason"),
        F.when(is_valid, records).alias("records"),
    )


def explode_file_records(parsed_files: DataFrame) -> DataFrame:
    """Explode valid files into typed rows, each with its position and file name timestamp."""
    return (
        parsed_files.withColumn(
            "archived_at", _parse_file_name_timestamp(F.col("file_name"))
        )
        .select(
            "file_name", "archived_at", F.posexplode("records").alias("index", "record")
        )
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            "archived_at",
            *extract_valid_fields(F.col("record.texts"), F.col("record.marked")),
        )
    )


def import_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append records from files not yet imported, and track corrupt files in ``CORRUPT_FILES``."""
    imported_table = warehouse[IMPORTED_ORDERS]
    new_files = files.join(
        imported_table.read().select("file_name").distinct(), "file_name", "left_anti"
    )
    with cached(parse_files(new_files)) as parsed_files:
        imported_table.append(explode_file_records(parsed_files))
        warehouse[CORRUPT_FILES].upsert(
            parsed_files.filter(F.col("reason").isNotNull())
        )


def _parse_file_name_timestamp(file_name: Column) -> Column:
    iso_timestamp = F.regexp_replace(
        file_name, _TIMESTAMPED_NAME_PATTERN, "$1-$2-$3T$4:$5:$6"
    )
    return F.when(
        file_name.rlike(_TIMESTAMPED_NAME_PATTERN), parse_iso_time(iso_timestamp)
    )
