"""Timestamps and calendar fields in UTC.

Everything is derived from epoch seconds, so the session time zone has no effect.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.values import to_indicator

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Morning and evening peak hours.
PEAK_HOURS = (7, 8, 9, 18, 19, 20, 21)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for other formats and invalid dates."""
    # A zone suffix doubles the cost of the cast. Spark decides at planning time if it is needed.
    is_utc_session = F.expr(
        "date_format(timestamp_seconds(0), 'VV') IN ('UTC', 'Etc/UTC')"
    )
    utc_text = F.when(is_utc_session, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def to_iso_string(valid_text: Column) -> Column:
    """Reformat a valid timestamp string as ISO 8601, e.g. ``2019-12-06T05:00:00.000Z``."""
    return F.concat(F.overlay(valid_text, F.lit("T"), 11), F.lit(".000Z"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def from_epoch_hour(hour: Column) -> Column:
    """Return the timestamp at the start of the given epoch hour."""
    return F.timestamp_seconds(hour * HOUR_SECONDS)


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour of the timestamp (0-23)."""
    return F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int")


def format_date(timestamp: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return utc_date(timestamp).cast("string")


def format_hour(timestamp: Column) -> Column:
    """Format the hour as ``HH``."""
    return F.lpad(hour_of_day(timestamp).cast("string"), 2, "0")


def is_peak_hour(hour: Column) -> Column:
    """Return 1 for morning and evening peak hours, otherwise 0."""
    return to_indicator(hour.isin(*PEAK_HOURS))


def month_day(month: Column, day: Column) -> Column:
    """Encode a month and day as an MMDD integer, e.g. 229 for 29 February."""
    return month * 100 + day


def calendar_fields(timestamp: Column, holidays: Collection[int]) -> dict[str, Column]:
    """Return the four calendar feature columns. ``holidays`` contains :func:`month_day` values."""
    date = utc_date(timestamp)
    weekday = F.weekday(date) + 1
    return {
        "hour_of_day": hour_of_day(timestamp),
        "day_of_week": weekday,
        "is_weekend": to_indicator(weekday >= 6),
        "is_holiday_state": to_indicator(
            month_day(F.month(date), F.day(date)).isin(*holidays)
        ),
    }
