"""Explicit schemas for each stage of the pipeline, from log lines to the lake.

This library never infers schemas: inferred types would change with the data, and would turn the
partition value ``hr='05'`` into the number 5.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Sentinel values for missing or unparseable integers and timestamps.
NO_ID = -1
BAD_TIME_MS = -9223372036855


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target schema."""


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def require_schema(df: DataFrame, expected: StructType) -> None:
    """Raise unless ``df`` has exactly the expected column names and types, in order."""
    actual_schema = df.schema.simpleString()
    expected_schema = expected.simpleString()
    if actual_schema != expected_schema:
        raise SchemaMismatchError(f"expected {expected_schema}, found {actual_schema}")


def bind_by_position(df: DataFrame, expected: StructType) -> DataFrame:
    """Rename columns by position to match ``expected``. Raise if the column count or types differ."""
    if len(df.columns) == len(expected):
        df = df.toDF(*expected.names)
    require_schema(df, expected)
    return df


# The typed action payload of a topic message. Fields are in the same order as in a log line.
WIRE_SCHEMA = build_schema(
    date=BIGINT,
    user_id=INT,
    session_id=STRING,
    page_id=INT,
    action_time=BIGINT,
    search_keyword=STRING,
    click_category_id=INT,
    click_product_id=INT,
    order_category_ids=STRING,
    order_product_ids=STRING,
    pay_category_ids=STRING,
    pay_product_ids=STRING,
    city_id=INT,
)
ACTION_FIELDS = tuple(WIRE_SCHEMA.names)
TIME_FIELDS = tuple(field.name for field in WIRE_SCHEMA if field.dataType == BIGINT)
INT_FIELDS = tuple(field.name for field in WIRE_SCHEMA if field.dataType == INT)
TEXT_FIELDS = tuple(field.name for field in WIRE_SCHEMA if field.dataType == STRING)
NUMBER_FIELDS = TIME_FIELDS + INT_FIELDS

# A log record split into string fields, before type casting.
RAW_SCHEMA = build_schema(**dict.fromkeys(ACTION_FIELDS, STRING))

# An action as stored in the lake. The last two columns are the partition keys.
LAKE_SCHEMA = build_schema(
    user_id=INT,
    session_id=STRING,
    page_id=INT,
    action_time_ms=BIGINT,
    search_keyword=STRING,
    click_category_id=INT,
    click_product_id=INT,
    order_category_ids=STRING,
    order_product_ids=STRING,
    pay_category_ids=STRING,
    pay_product_ids=STRING,
    city_id=INT,
    dt=STRING,
    hr=STRING,
)
PARTITION_KEYS = ("dt", "hr")
# Actions have no unique id, so these columns together form the deduplication key.
EVENT_COLUMNS = tuple(name for name in LAKE_SCHEMA.names if name not in PARTITION_KEYS)

LOG_LINES_SCHEMA = build_schema(file_name=STRING, line_no=BIGINT, line=STRING)
REJECTED_LINES_SCHEMA = build_schema(
    file_name=STRING, line_no=BIGINT, reason=STRING, line=STRING
)
MESSAGES_SCHEMA = build_schema(
    partition_id=BIGINT, msg_offset=BIGINT, sent_at=TIMESTAMP, value=STRING
)
LAKE_COMMITS_SCHEMA = build_schema(
    commit_id=BIGINT, dt=STRING, hr=STRING, row_count=INT, committed_at=TIMESTAMP
)
LAKE_MARKERS_SCHEMA = build_schema(dt=STRING, hr=STRING)
CITIES_SCHEMA = build_schema(city_id=BIGINT, city_name=STRING, area=STRING)
PRODUCTS_SCHEMA = build_schema(
    product_id=BIGINT, product_name=STRING, seller_type=STRING
)

# Uniquely identifies a log file. ``file_name`` is display-only, as it can repeat across directories.
FILE_PATH_FIELD = StructField("file_path", STRING)

# Schema evolution: fields that producers added to the original 13. They precede the partition keys.
AddedFields = tuple[StructField, ...]
_FIELD_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)
_RESERVED_NAMES = {
    *ACTION_FIELDS,
    *LAKE_SCHEMA.names,
    *MESSAGES_SCHEMA.names,
    "status",
    "misfits",
    "proc_time",
}


def extend_lake_schema(added: AddedFields) -> StructType:
    """Extend the lake schema. Each added field needs a valid, unused name and a supported type."""
    used_names = set(_RESERVED_NAMES)
    for field in added:
        if (
            not _FIELD_NAME_PATTERN.fullmatch(field.name)
            or field.name.lower() in used_names
        ):
            raise ValueError(f"a field cannot be called {field.name!r}")
        if field.dataType not in (INT, BIGINT, STRING):
            raise ValueError(f"{field.name} must be int, bigint or string")
        used_names.add(field.name.lower())
    return StructType(
        [*LAKE_SCHEMA[: len(EVENT_COLUMNS)], *added, *LAKE_SCHEMA[len(EVENT_COLUMNS) :]]
    )
