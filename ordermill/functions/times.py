"""Date and timestamp helpers that always use UTC, regardless of the session time zone."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000

# Spark's cast also accepts bare dates, years and zone names, so validate the format first.
_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def to_seconds(duration: timedelta) -> int:
    """The length of a period, which must be a positive number of whole seconds."""
    if duration <= timedelta(0) or duration.microseconds:
        raise ValueError(f"Expected a positive number of whole seconds, got {duration}")
    return int(duration.total_seconds())


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_seconds(duration)} seconds"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no zone. Return null if it is invalid."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned_text = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIME_PATTERN), zoned_text.try_cast("timestamp"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(instant, HOUR), F.lit(24)).cast("int")


def utc_minute(instant: Column | str) -> Column:
    """Return the UTC minute of a timestamp, from 0 to 59."""
    return F.pmod(period_number(instant, MINUTE), F.lit(60)).cast("int")


def format_utc_iso(instant: Column | str) -> Column:
    """Format a timestamp as UTC ISO-8601, with six fractional digits and no zone suffix."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch).cast(
        "string"
    )
    # The cast drops trailing fractional zeros, so overlay the result on a zero-filled template.
    return F.overlay(
        F.lit(f"{'0' * 19}.000000"), F.replace(utc_text, F.lit(" "), F.lit("T")), 1
    )


def period_number(instant: Column | str, duration: timedelta) -> Column:
    """Return the number of whole ``duration`` periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(instant) / to_seconds(duration))


def period_start(instant: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its ``duration`` period."""
    return F.timestamp_seconds(period_number(instant, duration) * to_seconds(duration))


def calendar_start(date: Column, period: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week`` (Monday) or ``month``."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"The period must be day, week or month, not {period!r}")
    return date if period == "day" else F.trunc(date, period)


def is_in_dates(date: Column, days: Iterable[str]) -> Column:
    """Check if a date is in ``days``, passed as strings because Python dates cover fewer years."""
    return date.isin([F.lit(day).cast("date") for day in days])


def order_time() -> Column:
    """Parse ``order_timestamp``, returning null if it is invalid."""
    return parse_iso_time(F.col("order_timestamp"))


def order_date() -> Column:
    """Return the UTC order date, or null if ``order_timestamp`` is invalid."""
    return utc_date(order_time()).alias("order_date")


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add ``order_ts`` and ``order_date``, both null where the timestamp is invalid.

    Exploding a single-element array blocks predicate pushdown on the parsed timestamp.
    Otherwise, Catalyst would inline the parsing expression into every filter that uses it.
    """
    parsed = orders.withColumn("order_ts", F.explode(F.array(order_time())))
    return parsed.withColumn("order_date", utc_date("order_ts"))


def filter_valid_order_times(orders: DataFrame) -> DataFrame:
    """Return orders with a valid timestamp, adding ``order_ts`` and ``order_date``."""
    return with_order_time(orders).filter(F.col("order_ts").isNotNull())
