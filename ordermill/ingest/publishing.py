"""Publish new or replayed orders to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.schema import ORDER_FIELDS
from ordermill.sources.topics import Topic


def encode_orders(orders: DataFrame) -> DataFrame:
    """Serialize each row's non-null order fields to a single-line UTF-8 JSON ``payload``."""
    return orders.select(
        F.to_json(F.struct(*ORDER_FIELDS)).cast("binary").alias("payload")
    )


def publish(orders: DataFrame, topic: Topic) -> None:
    """Publish each row of ``orders`` as one message."""
    topic.publish(encode_orders(orders))
