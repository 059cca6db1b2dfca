"""Strict parsing of JSON objects.

``from_json`` does the parsing, but it ignores trailing content after the first value. When it
reads a field as a string, it cannot distinguish ``12`` from ``"12"``, and it round-trips decimals
through a double. These expressions work around those limitations.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hourlake.functions.basics import bind

ERROR_FIELD = "_error"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": ERROR_FIELD,
}

_IN_BRACES = r"(?s)\A[ \t\r\n]*+\{(.*)\}[ \t\r\n]*+\z"
_ALL_BUT_BRACES = r'"(?:[^"\\]++|\\.)*+"?|[^"{}]++'

_NAME = r' ?"\w++": ?'
_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_INTEGER = r"-?(?:0|[1-9]\d*+)(?=[,}])"
# Anchored at the end of the previous match, so it can never start inside a string.
_NEXT_PLAIN_VALUE = rf'\G(?<before>[{{,]{_NAME}(?:null,{_NAME})*+)(?:(?<quote>"){_STRING_CONTENT}"|{_INTEGER})'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches the next number that is neither in a string nor a key. Groups: preceding text, number.
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-])*+)({_NUMBER})(?!\s*+:)'
_INEXACT_NUMBER = r"[:,\[]\s*+(?:-?\d++[.eE]|-0)"


def parse_json_fields(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of ``schema`` plus ``_error``, set on syntax or type errors."""
    schema_with_error = StructType([*schema, StructField(ERROR_FIELD, StringType())])
    return F.from_json(text, schema_with_error, _STRICT_JSON_OPTIONS)


def parse_raw_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse JSON into a struct of the named fields plus ``_error``, set on syntax errors.

    Each field is a struct of ``is_number`` and ``text``. The latter holds a string's content, or
    the compact JSON of any other value, with the original number formatting preserved.
    """

    def parse(marker: Column) -> Column:
        quoted = F.regexp_replace(
            text, _NEXT_NUMBER, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
        )
        string_schema = StructType(
            [StructField(name, StringType()) for name in field_names]
        )
        marked_number_pattern = F.concat(F.lit('"?'), marker, F.lit('([^"]++)"?'))

        def restore_field(field: Column) -> Column:
            unmarked = F.when(
                field.contains(marker),
                F.regexp_replace(field, marked_number_pattern, "$1"),
            )
            is_number = field.startswith(marker)
            raw_text = unmarked.otherwise(field)
            return F.struct(is_number.alias("is_number"), raw_text.alias("text"))

        def build_struct(parsed: Column) -> Column:
            fields = (restore_field(parsed[name]).alias(name) for name in field_names)
            return F.struct(*fields, parsed[ERROR_FIELD].alias(ERROR_FIELD))

        return bind(parse_json_fields(quoted, string_schema), build_struct)

    # Parse numbers as strings prefixed with the input's hash, which will not occur in the input.
    return bind(F.md5(text), parse)


def may_have_reformatted_numbers(
    text: Column, string_fields: Sequence[Column]
) -> Column:
    """Cheaply check whether ``parse_json_fields`` reformatted a number. Allows false positives."""
    parsed_text = F.concat_ws("", *string_fields)
    is_candidate = (
        parsed_text.contains(".")
        | parsed_text.contains("Infinity")
        | text.contains("-0")
    )
    return is_candidate & text.rlike(_INEXACT_NUMBER)


def is_single_json_object(text: Column) -> Column:
    """Check for one object with no trailing content. Assumes the first JSON value is valid."""
    first_close_offset = F.octet_length(F.substring_index(text, "}", 1))
    is_flat = text.startswith("{") & (first_close_offset == F.octet_length(text) - 1)

    # Nesting depth must never reach 0 inside the outer braces. If it does, keep it at 0.
    inner_braces = F.regexp_replace(
        F.regexp_extract(text, _IN_BRACES, 1), _ALL_BUT_BRACES, ""
    )
    final_depth = F.aggregate(
        F.split(inner_braces, ""),
        F.lit(1),
        lambda depth, brace: F.when(depth == 0, 0).otherwise(
            depth + (brace == "{").cast("int") - (brace == "}").cast("int")
        ),
    )
    return is_flat | (text.rlike(_IN_BRACES) & (final_depth == 1))


def normalize_json_values(text: Column) -> Column:
    """Replace simple string and integer values with zero, stopping at the first unsupported field.

    Validity, field names and types are preserved, while most messages reduce to shared templates.
    """
    return F.regexp_replace(text, _NEXT_PLAIN_VALUE, "${before}${quote}0${quote}")


def infer_field_types(text: Column) -> Column:
    """Return each field's ``name`` and ``type`` in order, or null unless the text is one object.

    A type is ``null``, ``string``, ``array``, ``object``, ``boolean``, ``integer`` or ``decimal``.
    """
    # Adding a space after every quote preserves JSON validity and marks the strings: they are the
    # only values that then start with a space.
    marked = F.from_json(
        F.regexp_replace(text, '"', '" '), "map<string, string>", _STRICT_JSON_OPTIONS
    )
    fields = F.zip_with(
        F.json_object_keys(text),
        F.map_values(marked),
        lambda name, value: F.struct(
            name.alias("name"), _infer_marked_value_type(value).alias("type")
        ),
    )
    return F.when(is_single_json_object(text), fields)


def _infer_marked_value_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )
