"""Builders for synthetic test input rows."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourlake.functions.clock import epoch_ms
from hourlake.operators.frames import create_small_dataframe
from hourlake.schemas import (
    ACTION_FIELDS,
    LAKE_SCHEMA,
    MESSAGES_SCHEMA,
    STRING,
    build_schema,
)
from hourlake.sinks.commits import new_commit_id
from hourlake.sources.topics import FolderTopic

NOON_MS = epoch_ms("2024-03-05T12:00")


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name. Omitted columns are null."""
    return create_small_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def action(time: int | None = NOON_MS, **fields) -> dict:
    """Build a typed action that defaults to a page view, with ``fields`` as overrides."""
    return {"user_id": 1, "session_id": "s", "page_id": 1, "action_time": time} | fields


def hour_partition_values(time: int | None) -> dict:
    """Compute the ``dt`` and ``hr`` partition values of a timestamp without Spark."""
    if time is None:
        return {"dt": None, "hr": None}
    timestamp = datetime(1970, 1, 1) + timedelta(seconds=int(time / 1000))
    return {"dt": timestamp.date().isoformat(), "hr": f"{timestamp.hour:02}"}


def lake_row(time: int | None = NOON_MS, **fields) -> dict:
    """Build the lake row for ``action(time, **fields)``."""
    return (
        action(time) | {"action_time_ms": time} | hour_partition_values(time) | fields
    )


def make_lake_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, LAKE_SCHEMA, rows)


def make_message(time: int | None = NOON_MS, **fields) -> str:
    return json.dumps(action(time, **fields))


def make_messages_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of messages in a single topic partition, with offsets starting at 0."""
    sent_at = datetime(2024, 3, 5, 12)
    return create_small_dataframe(
        spark,
        ((0, i, sent_at, value) for i, value in enumerate(values)),
        MESSAGES_SCHEMA,
    )


def send(topic: FolderTopic, *values: str | None) -> None:
    df = create_small_dataframe(
        topic.spark, ([value] for value in values), build_schema(value=STRING)
    )
    topic.publish(df.coalesce(1), new_commit_id("send"))


def make_log_line(time: str = "2024-03-05 12:00:00", **fields) -> str:
    record = action(time, **fields)
    return "\t".join(str(record.get(name, "")) for name in ACTION_FIELDS)


def write_log(path: Path, *lines: str) -> None:
    """Write a log file atomically."""
    temp_path = path.with_name("_draft")
    temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    temp_path.rename(path)
