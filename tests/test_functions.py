"""Tests for timestamp and money column expressions."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import money, times
from tests.support import make_df, rows_of

VALID_TIMESTAMPS = {
    "2025-05-30T12:00:00": datetime(2025, 5, 30, 12),
    "2025-05-30T12:00:00.5Z": datetime(2025, 5, 30, 12, 0, 0, 500000),
    "2025-05-30T02:00:59.999999+05:30": datetime(2025, 5, 29, 20, 30, 59, 999999),
    "2025-05-31T20:00:00-08:00": datetime(2025, 6, 1, 4),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2024-02-29T00:00:00": datetime(2024, 2, 29),
    "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
}
INVALID_TIMESTAMPS = (
    None,
    "",
    "2025",
    "2025-05-30",
    "2025-05-30 12:00:00",
    "2025-05-30T12:00",
    "2025-5-30T12:00:00",
    " 2025-05-30T12:00:00",
    "2025-05-30T12:00:00\n",
    "2025-05-30T12:00:00.",
    "2025-05-30T12:00:00.1234567",
    "2025-05-30T12:00:00+0530",
    "2025-05-30T12:00:00+05:61",
    "2025-05-30T12:00:00UTC",
    "2025-02-29T12:00:00",
    "2025-13-01T12:00:00",
    "2025-05-30T24:00:00",
    "2025-05-30T12:60:00",
    "2025-05-30T12:00:60",
)


def make_timestamp_df(spark, timestamps):
    return make_df(spark, "order_timestamp STRING", [(text,) for text in timestamps])


def test_parses_only_iso_timestamps_and_extracts_utc_components(spark):
    parsed_df = times.filter_valid_order_times(
        make_timestamp_df(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])
    ).select(
        "*",
        times.utc_hour("order_ts").alias("hour"),
        times.utc_minute("order_ts").alias("minute"),
        times.format_utc_iso("order_ts").alias("text"),
    )
    assert rows_of(parsed_df) == sorted(
        (text, ts, ts.date(), ts.hour, ts.minute, ts.isoformat(timespec="microseconds"))
        for text, ts in VALID_TIMESTAMPS.items()
    )


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("day", date(2025, 6, 8)),
        ("week", date(2025, 6, 2)),
        ("month", date(2025, 6, 1)),
    ],
)
def test_calendar_start_truncates_date_to_period(spark, period, start):
    sunday_df = make_timestamp_df(spark, ["2025-06-08T23:59:59"])
    assert rows_of(
        sunday_df.select(times.calendar_start(times.order_date(), period))
    ) == [(start,)]


@pytest.mark.parametrize(
    "length", [timedelta(0), timedelta(hours=-1), timedelta(seconds=1.5)]
)
def test_to_seconds_rejects_non_positive_or_fractional_durations(length):
    with pytest.raises(ValueError, match="whole seconds"):
        times.to_seconds(length)


def test_money_sum_is_exact(spark):
    rng = random.Random(1)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 16)
        for _ in range(200)
    ]
    amounts_df = make_df(
        spark, "amount DOUBLE", [(value / 100,) for value in cents]
    ).repartition(5)
    assert (
        amounts_df.agg(money.money_sum("amount")).first()[0]
        == Decimal(sum(cents)) / 100
    )


def test_money_sum_does_not_overflow_on_large_amounts(spark):
    amounts_df = make_df(spark, "amount DOUBLE", [(9e15,)] * 1000 + [(0.01,), (None,)])
    assert amounts_df.agg(money.money_sum("amount")).first()[0] == Decimal(
        "9000000000000000000.01"
    )


def test_format_dollars(spark):
    expected = {
        "1234.5": "$1,234.50",
        "-1234567.891": "$-1,234,567.89",
        "-0.001": "$0.00",
    }
    formatted_df = spark.range(1).select(
        [money.format_dollars(F.lit(Decimal(amount))) for amount in expected]
    )
    assert list(formatted_df.first()) == list(expected.values())
