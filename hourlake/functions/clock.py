"""Date and hour helpers for epoch-millisecond timestamps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake.functions.basics import integer_divide

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_HOUR_SECONDS = HOUR_MS // SECOND_MS
_DAY_SECONDS = DAY_MS // SECOND_MS


def epoch_ms(timestamp: str) -> int:
    """Convert an ISO date or timestamp job parameter to epoch milliseconds, defaulting to UTC."""
    parsed = datetime.fromisoformat(timestamp)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return since_epoch // timedelta(milliseconds=1)


# Timestamps outside this range cannot be formatted as yyyy-MM-dd and get a null date and hour.
MIN_TIMESTAMP_MS = epoch_ms("0001-01-01")
MAX_TIMESTAMP_MS = epoch_ms("9999-12-31 23:59:59.999")


def epoch_seconds(millis: Column) -> Column:
    """Convert to epoch seconds, truncating toward zero: -1 ms becomes second 0, on 1970-01-01."""
    return integer_divide(millis, SECOND_MS)


def period_start(millis: Column, period_ms: int) -> Column:
    """Round the timestamp down to a multiple of ``period_ms``."""
    return millis - F.pmod(millis, F.lit(period_ms))


def format_epoch_day(epoch_day: Column) -> Column:
    """Format a count of days since 1970-01-01 as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(epoch_day.cast("int")).cast("string")


def utc_date(millis: Column) -> Column:
    """Return the UTC date as ``yyyy-MM-dd``."""
    return format_epoch_day(
        F.floor(epoch_seconds(_null_if_out_of_range(millis)) / _DAY_SECONDS)
    )


def utc_hour(millis: Column) -> Column:
    """Return the UTC hour as ``00`` to ``23``."""
    second_of_day = F.pmod(
        epoch_seconds(_null_if_out_of_range(millis)), F.lit(_DAY_SECONDS)
    )
    return F.lpad(integer_divide(second_of_day, _HOUR_SECONDS).cast("string"), 2, "0")


def partition_keys(millis: Column) -> tuple[Column, Column]:
    """Derive the ``dt`` and ``hr`` partition columns from a timestamp."""
    return utc_date(millis).alias("dt"), utc_hour(millis).alias("hr")


def wall_clock_ms(millis: Column, time_zone: str) -> Column:
    """Shift the timestamp so that its UTC date and hour match local time in ``time_zone``."""
    return F.unix_millis(
        F.from_utc_timestamp(
            F.timestamp_millis(_null_if_out_of_range(millis)), time_zone
        )
    )


def _null_if_out_of_range(millis: Column) -> Column:
    return F.when(millis.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), millis)
