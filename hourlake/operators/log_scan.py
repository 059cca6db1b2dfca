"""Parse log lines into records of 13 string fields."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.coercion import null_if_missing
from hourlake.functions.tsv import may_be_malformed, split_fields
from hourlake.operators.frames import (
    broadcast_if_few_rows,
    union_by_name,
    with_column_evaluated_once,
)
from hourlake.operators.ranking import top_per_group
from hourlake.schemas import ACTION_FIELDS
from hourlake.session import cut_lineage

RECORD = "record"
BLANK = "blank"
BROKEN_QUOTING = "broken_quoting"
TOO_MANY_FIELDS = "too_many_fields"

# Number of lines to scan per requested record when looking for the first records of a file.
LINES_PER_RECORD = 10


def scan_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into an ``outcome`` and 13 string fields, without dropping any rows.

    The outcome is ``record``, ``blank`` (empty or only spaces), ``broken_quoting`` or
    ``too_many_fields``. Absent trailing fields and missing-value markers become null. ``line`` is
    set to null for records to avoid carrying the same data twice.
    """
    return _with_fields(lines).withColumn("line", F.when(~is_record(), F.col("line")))


def first_record_lines(lines: DataFrame, records_per_file: int) -> DataFrame:
    """Return the raw lines of each file's first records, with a 1-based rank in ``place``.

    ``lines`` must have ``file_name``, ``line_no`` and ``line``. Only the head of a file is parsed,
    unless it contains too few records and the file has more lines.
    """
    lines, in_head = (
        with_file_path(lines),
        F.col("line_no") <= records_per_file * LINES_PER_RECORD,
    )

    def filter_record_lines(df: DataFrame) -> DataFrame:
        return _with_fields(df).filter(is_record()).select(*lines.columns)

    found = filter_record_lines(lines.filter(in_head))
    candidates = union_by_name(
        df.select("file_path", "line_no") for df in (found, lines.filter(~in_head))
    )
    needs_full_scan = (F.count_if(in_head) < records_per_file) & ~F.every(in_head)
    by_file = candidates.groupBy("file_path").agg(needs_full_scan.alias("is_short"))
    pending_files = cut_lineage(
        by_file.filter("is_short").select(F.xxhash64("file_path").alias("id"))
    )
    if count := pending_files.count():
        is_pending = F.xxhash64("file_path") == F.col("id")
        tail = lines.filter(~in_head).join(
            broadcast_if_few_rows(pending_files, count), is_pending, "semi"
        )
        found = found.union(filter_record_lines(tail))
    return top_per_group(found, ["file_path"], ["line_no"], records_per_file)


def is_record() -> Column:
    """Return whether a scanned line contains an action record."""
    return F.col("outcome") == RECORD


def is_blank() -> Column:
    """Return whether a scanned line is skipped as blank."""
    return F.col("outcome") == BLANK


def is_rejected() -> Column:
    """Return whether a scanned line cannot be split into the declared fields."""
    return F.col("outcome").isin(BROKEN_QUOTING, TOO_MANY_FIELDS)


def records(scanned: DataFrame) -> DataFrame:
    """Return the scanned lines that are neither blank nor rejected."""
    return scanned.filter(is_record()).drop("line", "outcome")


def select_rejected_lines(scanned: DataFrame) -> DataFrame:
    """Return the unparseable lines with their file, line number and rejection reason."""
    reason = F.col("outcome").alias("reason")
    rejected = with_file_path(scanned).filter(is_rejected())
    return rejected.select("file_name", "line_no", reason, "line", "file_path")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Like ``select_rejected_lines``, but take raw lines and parse only those that may be malformed."""
    candidates = lines.filter(may_be_malformed(F.col("line"), len(ACTION_FIELDS)))
    return select_rejected_lines(scan_lines(candidates))


def with_file_path(lines: DataFrame) -> DataFrame:
    """Ensure a ``file_path`` column identifies each file, falling back to ``file_name`` for tables."""
    has_paths = "file_path" in lines.columns
    return lines if has_paths else lines.withColumn("file_path", F.col("file_name"))


def _with_fields(lines: DataFrame) -> DataFrame:
    split = with_column_evaluated_once(lines, "fields", split_fields(F.col("line")))
    return split.withColumns(_scanned_columns()).drop("fields")


@cache
def _scanned_columns() -> dict[str, Column]:
    fields = F.col("fields")
    outcome = (
        F.when(fields.isNull(), BROKEN_QUOTING)
        .when(F.size(fields) > len(ACTION_FIELDS), TOO_MANY_FIELDS)
        .when(F.ltrim("line") == "", BLANK)
        .otherwise(RECORD)
    )
    field_columns = {
        name: null_if_missing(F.get(fields, i)) for i, name in enumerate(ACTION_FIELDS)
    }
    return {"outcome": outcome, **field_columns}
