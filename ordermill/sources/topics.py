"""The order topic, backed by Kafka or Parquet files.

Both backends expose messages as rows of ``msg_offset``, ``arrived_at`` and ``payload``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schema import ORDER_MESSAGES
from ordermill.sources.folders import Folder
from ordermill.sources.parquet import repartition_for_json

MAX_KAFKA_PARTITIONS = 2**16
ARRIVAL = "STRUCT<time: BIGINT, partition: INT, offset: BIGINT>"


class Topic(Protocol):
    """A log of unkeyed messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish one message per value of the binary ``payload`` column."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed through."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest offset."""
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(self, payloads: DataFrame) -> None:
        """Publish the payloads without a message key."""
        records = payloads.select(F.col("payload").alias("value"))
        records.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Partition offsets are interleaved to make ``msg_offset`` unique within the topic. It does not
    order records across partitions; use ``arrival`` (time, partition, offset) for that.
    """
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
        _arrival(F.unix_micros("timestamp"), F.col("partition"), F.col("offset")),
    )


def with_arrival(messages: DataFrame) -> DataFrame:
    """Add an ``arrival`` sort key if it is missing and can be derived from ``msg_offset``."""
    if "arrival" in messages.columns or "msg_offset" not in messages.columns:
        return messages
    return messages.select("*", _arrival(F.lit(0), F.lit(0), F.col("msg_offset")))


def split_by_offset_range(messages: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a backlog into ``num_splits`` equal-width offset ranges, earliest first."""
    offset = F.col("msg_offset")
    first, last = messages.agg(
        F.zeroifnull(F.min(offset)), F.zeroifnull(F.max(offset))
    ).first()
    bounds = [
        first + (last - first) * i // num_splits for i in range(1, num_splits + 1)
    ]
    rest = (
        messages.filter((offset > start) & (offset <= end))
        for start, end in pairwise(bounds)
    )
    return [messages.filter(offset <= bounds[0]), *rest]


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a single Parquet file or a landing folder of Parquet files.

    Each micro-batch reads all unprocessed files, which preserves offset order however the backlog
    is spread across them. If files arrive in offset order, the ``maxFilesPerTrigger`` and
    ``maxBytesPerTrigger`` options can split a large backlog into several batches.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, oldest file first."""
        reader = spark.readStream.schema(ORDER_MESSAGES.ddl).options(**self.options)
        source = self.path
        if Folder(spark, source).is_file():
            # The file source accepts only folders and globs, so match a single file with a glob.
            parent, sep, filename = source.rpartition("/")
            source = f"{parent}{sep}{{{filename}}}"
        return repartition_for_json(reader.parquet(source), self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""
        return repartition_for_json(
            spark.read.schema(ORDER_MESSAGES.ddl).parquet(self.path), self.path
        )

    def publish(self, payloads: DataFrame) -> None:
        """Append messages with offsets above the existing ones. Offsets may have gaps."""
        offset = F.monotonically_increasing_id() + self._next_offset(
            payloads.sparkSession
        )
        messages = payloads.select(
            offset.alias("msg_offset"),
            F.current_timestamp().alias("arrived_at"),
            "payload",
        )
        messages.write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not Folder(spark, self.path).names():
            return 0
        return self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0


def _arrival(time: Column, partition: Column, offset: Column) -> Column:
    return F.struct(time, partition, offset).cast(ARRIVAL).alias("arrival")
