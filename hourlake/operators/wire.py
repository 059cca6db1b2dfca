"""Serialize typed actions to JSON messages and deserialize them."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hourlake.functions.basics import bind
from hourlake.functions.coercion import parse_int_or_sentinel, parse_time_or_sentinel
from hourlake.functions.json_text import (
    ERROR_FIELD,
    is_single_json_object,
    may_have_reformatted_numbers,
    parse_raw_json_fields,
    parse_json_fields,
)
from hourlake.operators.frames import with_column_evaluated_once
from hourlake.schemas import (
    ACTION_FIELDS,
    NUMBER_FIELDS,
    STRING,
    TIME_FIELDS,
    WIRE_SCHEMA,
    AddedFields,
)

VALID = "valid"
TOMBSTONE = "tombstone"
MALFORMED = "malformed"

Fields = tuple[StructField, ...]


def encode(actions: DataFrame) -> DataFrame:
    """Add ``value``: the 13 fields serialized as single-line JSON, with explicit nulls."""
    value = F.to_json(F.struct(*ACTION_FIELDS), {"ignoreNullFields": "false"})
    return actions.withColumn("value", value)


def decode(
    messages: DataFrame, numbers_only: bool = False, added: AddedFields = ()
) -> DataFrame:
    """Add each message's ``status`` and its 13 fields, which are null unless it is valid.

    A null ``value`` is a ``tombstone``. A message is ``valid`` if it is exactly one standard JSON
    object whose numeric fields are absent, null or in-range integer literals, and ``malformed``
    otherwise. Keys are case-sensitive, unknown keys are ignored and duplicate keys take the last
    value. A non-string value in a string field becomes compact JSON text, with its original number
    formatting. The same rules apply to the ``added`` fields, which follow the 13.

    String fields never affect the status, and ``numbers_only`` skips parsing them.
    """
    fields = (*WIRE_SCHEMA, *added)
    typed, action = _build_decode_expressions(
        _numeric_fields(fields) if numbers_only else fields
    )
    status = (
        F.when(F.col("_action").isNotNull(), VALID)
        .when(F.col("value").isNull(), TOMBSTONE)
        .otherwise(MALFORMED)
    )
    decoded = with_column_evaluated_once(
        messages.withColumn("_typed", typed), "_action", action
    )
    return decoded.select(*messages.columns, status.alias("status"), "_action.*").drop(
        ERROR_FIELD
    )


def is_valid() -> Column:
    """Return whether a decoded message contains a valid action."""
    return F.col("status") == VALID


def is_malformed() -> Column:
    """Return whether a decoded message is neither a valid action nor a tombstone."""
    return F.col("status") == MALFORMED


def decode_valid_actions(
    messages: DataFrame, numbers_only: bool = False, added: AddedFields = ()
) -> DataFrame:
    """Return the valid messages, with their decoded fields in place of ``value``."""
    return (
        decode(messages, numbers_only, added).filter(is_valid()).drop("status", "value")
    )


def filter_malformed_messages(
    messages: DataFrame, added: AddedFields = ()
) -> DataFrame:
    """Return the malformed messages unchanged."""
    decoded = decode(messages, numbers_only=True, added=added)
    return decoded.filter(is_malformed()).select(*messages.columns)


def repair_messages(messages: DataFrame, added: AddedFields = ()) -> DataFrame:
    """Decode messages leniently, coercing invalid numeric fields with the rules used for log text.

    Adds the 13 fields and ``misfits``, the names of the coerced fields. That list is empty for a
    valid message, and null for one that cannot be repaired because it is not a standard JSON object.
    A time may also be a string of epoch milliseconds.
    """
    raw, columns = _build_repair_expressions((*WIRE_SCHEMA, *added))
    return (
        with_column_evaluated_once(messages, "_loose", raw)
        .withColumns(columns)
        .drop("_loose")
    )


@cache
def _build_decode_expressions(fields: Fields) -> tuple[Column, Column]:
    """Build the typed parse expression and the resulting action struct, which is null if invalid."""
    value, typed = F.col("value"), F.col("_typed")

    def cast_if_valid(raw: Column) -> Column:
        columns = (_try_cast_integer(raw, field).alias(field.name) for field in fields)
        action = F.struct(*columns, raw[ERROR_FIELD].alias(ERROR_FIELD))
        return F.when(F.size(_invalid_numeric_fields(raw, fields)) == 0, action)

    # The typed parse rejects a bad value even if a duplicate key overrides it, and reformats decimals
    # in string fields. Reparse the few messages that it rejects or may have altered.
    needs_reparse = typed[ERROR_FIELD].isNotNull()
    if string_columns := [
        typed[field.name] for field in fields if field.dataType == STRING
    ]:
        needs_reparse |= may_have_reformatted_numbers(value, string_columns)
    reparsed = bind(
        parse_raw_json_fields(value, [field.name for field in fields]), cast_if_valid
    )
    action = F.when(needs_reparse, reparsed).when(is_single_json_object(value), typed)
    return parse_json_fields(value, StructType(list(fields))), action


@cache
def _build_repair_expressions(fields: Fields) -> tuple[Column, dict[str, Column]]:
    """Build a parse expression that accepts any value per field, and the columns derived from it."""
    raw = F.col("_loose")
    columns = {field.name: _try_cast_integer(raw, field) for field in fields}
    for name in (field.name for field in _numeric_fields(fields)):
        text = raw[name]["text"]
        coerced = (
            _parse_time_leniently(raw[name])
            if name in TIME_FIELDS
            else parse_int_or_sentinel(text)
        )
        columns[name] = F.coalesce(columns[name], F.when(text.isNotNull(), coerced))
    parsed = parse_raw_json_fields(F.col("value"), list(columns))
    return parsed, {"misfits": _invalid_numeric_fields(raw, fields), **columns}


def _numeric_fields(fields: Fields) -> Fields:
    added = (field for field in fields if field.name not in ACTION_FIELDS)
    declared = (WIRE_SCHEMA[name] for name in NUMBER_FIELDS)
    return (*declared, *(field for field in added if field.dataType != STRING))


def _invalid_numeric_fields(raw: Column, fields: Fields) -> Column:
    """List non-null numeric fields that are not in-range integers; null if not a JSON object."""
    names = (
        F.when(
            raw[field.name]["text"].isNotNull()
            & _try_cast_integer(raw, field).isNull(),
            field.name,
        )
        for field in _numeric_fields(fields)
    )
    is_object = raw[ERROR_FIELD].isNull() & is_single_json_object(F.col("value"))
    return F.when(is_object, F.array_compact(F.array(*names)))


def _try_cast_integer(raw: Column, field: StructField) -> Column:
    raw_field = raw[field.name]
    if field.dataType == STRING:
        return raw_field["text"]
    is_integer = raw_field["is_number"] & raw_field["text"].rlike(r"\A-?\d++\z")
    return F.when(is_integer, raw_field["text"].try_cast(field.dataType))


def _parse_time_leniently(raw_field: Column) -> Column:
    text = F.when(~raw_field["is_number"], raw_field["text"])
    is_epoch_ms = text.rlike(r"\A-?\d{1,18}\z")
    return F.when(is_epoch_ms, text.cast("bigint")).otherwise(
        parse_time_or_sentinel(text)
    )
