"""Audits of the values that are replaced, truncated or dropped when converting log records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.basics import integer_divide
from hourlake.functions.clock import DAY_MS, utc_date
from hourlake.functions.coercion import (
    has_fraction,
    has_sub_millisecond,
    is_missing,
    parse_int,
    parse_time,
)
from hourlake.schemas import NUMBER_FIELDS, TIME_FIELDS

_COERCION_OUTCOMES = ("missing", "unreadable", "truncated", "clean")


def count_coercion_outcomes(raw_records: DataFrame) -> DataFrame:
    """Count the missing, unreadable, truncated and clean values of each coerced field.

    Type coercion never fails, so this is the only place where a faulty log producer is detected.
    """
    outcomes = raw_records.select(
        *(_classify_coercion(name).alias(name) for name in NUMBER_FIELDS)
    )
    field_counts = (
        F.struct(
            F.lit(name).alias("field_name"),
            *(
                F.count_if(F.col(name) == outcome).alias(f"{outcome}_count")
                for outcome in _COERCION_OUTCOMES
            ),
        )
        for name in NUMBER_FIELDS
    )
    return outcomes.agg(F.array(*field_counts).alias("fields")).select(
        F.inline("fields")
    )


def count_date_mismatches(actions: DataFrame) -> DataFrame:
    """Compare ``date``, which the lake drops, with the event date and count outcomes per ``dt``."""
    date = F.col("date")
    event_time = F.col("action_time")
    is_invalid_date = date.isNull() | (date < 0)
    is_invalid_time = event_time.isNull() | (event_time < 0)
    outcome = (
        F.when(is_invalid_date & is_invalid_time, "both_bad")
        .when(is_invalid_time, "bad_time")
        .when(is_invalid_date, "bad_date")
        .when(
            integer_divide(date, DAY_MS) == integer_divide(event_time, DAY_MS),
            "same_day",
        )
        .when(date < event_time, "date_earlier")
        .otherwise("date_later")
    )
    actions_by_outcome = actions.groupBy(
        utc_date(event_time).alias("dt"), outcome.alias("verdict")
    )
    return actions_by_outcome.agg(F.count("*").alias("row_count"))


def _classify_coercion(field_name: str) -> Column:
    raw_value = F.col(field_name)
    if field_name in TIME_FIELDS:
        parsed = parse_time(raw_value)
        is_truncated = has_sub_millisecond(raw_value)
    else:
        parsed = parse_int(raw_value)
        is_truncated = has_fraction(raw_value)
    return (
        F.when(is_missing(raw_value), "missing")
        .when(parsed.isNull(), "unreadable")
        .when(is_truncated, "truncated")
        .otherwise("clean")
    )
