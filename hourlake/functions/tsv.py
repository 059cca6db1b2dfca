"""Parsing of tab-separated lines.

Spark's CSV reader tolerates malformed quoting and drops extra fields. Malformed lines must be
detected and rejected instead, so lines are read as text and split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^\t]*+'
_WELL_QUOTED_LINE = rf"\A(?:{_FIELD})(?:\t(?:{_FIELD}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, or return null if its quoting is malformed.

    A field that starts with a double quote must end with one, may contain tabs and escapes inner
    quotes by doubling them. Other quotes and all backslashes are treated as literal text.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(rf"({_FIELD})\t"), 1
    )
    return F.when(~line.contains('"'), F.split(line, "\t")).when(
        line.rlike(_WELL_QUOTED_LINE), F.transform(raw_fields, _unquote)
    )


def may_be_malformed(line: Column, max_fields: int) -> Column:
    """Cheaply check for malformed quoting or over ``max_fields`` fields. Allows false positives."""
    return line.contains('"') | (F.substring_index(line, "\t", max_fields) != line)


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.regexp_replace(content, '""', '"')
    ).otherwise(field)
