"""Lenient parsing of numbers and timestamps from log text.

Input is validated with regexes, because Spark's casts are too permissive (``1d``, ``2024-3``) and
slow to reject invalid values. Common formats then need only a cast.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake.functions.basics import bind
from hourlake.functions.clock import MINUTE_MS, SECOND_MS
from hourlake.schemas import BAD_TIME_MS, NO_ID

# Strings treated as missing, matching the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# The largest offset from the epoch, in either direction, that fits a 64-bit nanosecond timestamp.
MAX_TIME_MS = 9223372036854

_PLAIN_INTEGER = r"\A-?\d{1,9}\z"
# Groups: sign, integer digits, fractional digits, exponent.
_DECIMAL = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
_INT32_OVERFLOW_DIGITS = 11

# Fast path: the common format, limited to years that are always in range.
_PLAIN_TIME = r"\A(?:19|20)\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d\d\d)?)?\z"
_DAY = r"\d{4}(?:-\d\d-|/\d\d/)\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"[ T]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,9}})?"
# Groups: day, time of day, offset.
_TIME = rf"\A\s*+({_DAY})(?:({_TIME_OF_DAY})(?:Z|([+-]{_HOUR_MINUTE}))?)?\s*+\z"


def is_missing(text: Column) -> Column:
    """Check for null, an empty string or a missing-value marker. Case- and whitespace-sensitive."""
    return null_if_missing(text).isNull()


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(_marker_literals()), text)


def parse_int(text: Column) -> Column:
    """Parse a decimal such as ``12.7``, ``.5`` or ``1e3`` as an integer, truncating toward zero.

    Returns null for invalid input or 32-bit overflow. Truncation operates on the digit string,
    since a double would round 0.99999999999999999 to 1.
    """

    def truncate_to_int(digits: Column) -> Column:
        digit_count = F.least(
            _count_integer_digits(text, digits), F.lit(_INT32_OVERFLOW_DIGITS)
        ).cast("int")
        sign = F.regexp_extract(text, _DECIMAL, 1)
        return F.concat(sign, F.lit("0"), F.rpad(digits, digit_count, "0")).try_cast(
            "int"
        )

    return F.when(text.rlike(_PLAIN_INTEGER), text.cast("int")).when(
        text.rlike(_DECIMAL), bind(_significant_digits(text), truncate_to_int)
    )


def has_fraction(text: Column) -> Column:
    """Check whether valid ``parse_int`` input has a nonzero fractional part."""

    def has_fractional_digits(digits: Column) -> Column:
        return F.length(F.rtrim(digits, F.lit("0"))) > _count_integer_digits(
            text, digits
        )

    return ~text.rlike(_PLAIN_INTEGER) & bind(
        _significant_digits(text), has_fractional_digits
    )


def parse_time(text: Column) -> Column:
    """Parse a date with an optional time and UTC offset to epoch milliseconds, rounding down.

    The date is ``yyyy-MM-dd`` or ``yyyy/MM/dd``. The time follows a space or ``T`` as
    ``HH:mm:ss``, with up to nine fractional digits. Without ``Z`` or an offset, UTC is assumed.
    Returns null for other formats, invalid dates and timestamps beyond ``MAX_TIME_MS``.
    """
    local_time = F.translate(F.regexp_replace(text, _TIME, "$1$2"), "/", "-")
    offset = F.nullif(F.regexp_extract(text, _TIME, 3), F.lit("")).cast(
        "interval hour to minute"
    )
    fallback_ms = bind(
        _to_utc_millis(local_time)
        - F.coalesce(offset.cast("int"), F.lit(0)) * MINUTE_MS,
        lambda millis: F.when(F.abs(millis) <= MAX_TIME_MS, millis),
    )
    return F.when(text.rlike(_PLAIN_TIME), _to_utc_millis(text)).when(
        text.rlike(_TIME), fallback_ms
    )


def has_sub_millisecond(text: Column) -> Column:
    """Check whether valid ``parse_time`` input has nonzero sub-millisecond digits."""
    return text.rlike(r"\.\d{3}0*[1-9]")


def parse_int_or_sentinel(text: Column) -> Column:
    """Apply ``parse_int``, returning -1 for missing or invalid input."""
    return F.coalesce(parse_int(text), F.lit(NO_ID))


def parse_time_or_sentinel(text: Column) -> Column:
    """Apply ``parse_time``, returning -9223372036855 for missing or invalid input."""
    return F.coalesce(parse_time(text), F.lit(BAD_TIME_MS))


@cache
def _marker_literals() -> list[Column]:
    return [F.lit(marker) for marker in MISSING_MARKERS]


def _significant_digits(decimal: Column) -> Column:
    return F.ltrim(F.regexp_replace(decimal, _DECIMAL, "$2$3"), F.lit("0"))


def _count_integer_digits(decimal: Column, digits: Column) -> Column:
    """Count the digits before the decimal point after applying the exponent."""
    fraction = F.regexp_extract(decimal, _DECIMAL, 3)
    exponent = F.nullif(F.regexp_extract(decimal, _DECIMAL, 4), F.lit("")).cast(
        "double"
    )
    digit_count = F.length(digits) - F.length(fraction) + F.coalesce(exponent, F.lit(0))
    return F.greatest(digit_count, F.lit(0))


def _to_utc_millis(naive_timestamp: Column) -> Column:
    """Convert a naive timestamp to epoch milliseconds as UTC, ignoring the session time zone."""
    since_epoch = naive_timestamp.try_cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return F.floor(since_epoch.cast("decimal(18, 6)") * SECOND_MS).cast("bigint")
