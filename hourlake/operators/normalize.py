"""Convert raw string records to typed actions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.coercion import (
    parse_int_or_sentinel,
    null_if_missing,
    parse_time_or_sentinel,
)
from hourlake.operators.log_scan import first_record_lines, scan_lines
from hourlake.schemas import ACTION_FIELDS, INT_FIELDS, TEXT_FIELDS, TIME_FIELDS


def normalize(raw: DataFrame) -> DataFrame:
    """Convert the 13 string fields to their message types; other columns pass through.

    No record is rejected: missing or unparseable values become the sentinel -1 for numbers and
    -9223372036855 for times. Id lists remain unparsed strings.
    """
    return raw.withColumns(_conversions())


def preview(lines: DataFrame, records_per_file: int = 10) -> DataFrame:
    """Return the first records of each log file, normalized as they would be published.

    ``lines`` must have ``file_name``, ``line_no`` and ``line``. Only the selected records are converted.
    """
    first_lines = first_record_lines(lines, records_per_file)
    record_no = F.col("place").alias("record_no")
    normalized = normalize(scan_lines(first_lines))
    return normalized.select(
        "file_name", "line_no", record_no, *ACTION_FIELDS, "file_path"
    )


@cache
def _conversions() -> dict[str, Column]:
    return {
        **{name: parse_time_or_sentinel(F.col(name)) for name in TIME_FIELDS},
        **{name: parse_int_or_sentinel(F.col(name)) for name in INT_FIELDS},
        **{name: null_if_missing(F.col(name)) for name in TEXT_FIELDS},
    }
