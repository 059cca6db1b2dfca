"""Convert between typed actions and lake rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import action_time, has_time
from hourlake.functions.clock import DAY_MS, partition_keys, period_start
from hourlake.schemas import ACTION_FIELDS, EVENT_COLUMNS, PARTITION_KEYS, AddedFields


def to_lake_rows(
    actions: DataFrame, *passthrough_cols: str, added: AddedFields = ()
) -> DataFrame:
    """Convert each action to a lake row, placing any ``passthrough_cols`` first.

    ``dt`` and ``hr`` are derived only from event time, so a late action goes to its original
    partition and no watermark is needed. The ``date`` field is dropped.
    """
    events = actions.withColumnRenamed("action_time", "action_time_ms")
    columns = (*passthrough_cols, *EVENT_COLUMNS, *(field.name for field in added))
    return events.select(*columns, *partition_keys(action_time()))


def recompute_partition_columns(events: DataFrame) -> DataFrame:
    """Recompute ``dt`` and ``hr`` from event time, replacing any stored values."""
    return events.drop(*PARTITION_KEYS).select("*", *partition_keys(action_time()))


def to_actions(lake_df: DataFrame) -> DataFrame:
    """Convert lake rows back to typed actions.

    The lake does not store the ``date`` field, so it is rebuilt as the start of the action's UTC
    day. A null or negative event time is copied to ``date`` unchanged.
    """
    date = F.when(has_time(), period_start(action_time(), DAY_MS)).otherwise(
        action_time()
    )
    actions = lake_df.withColumns({"date": date, "action_time": action_time()})
    return actions.select(*ACTION_FIELDS)


def with_processing_time(actions: DataFrame) -> DataFrame:
    """Add the batch processing time (``proc_time_ms``) and its lag behind event time (``lag_ms``).

    The lag is null where the action has no valid event time.
    """
    processing_time = F.unix_millis(F.current_timestamp())
    event_time = F.col("action_time")
    return actions.withColumns(
        {
            "proc_time_ms": processing_time,
            "lag_ms": F.when(event_time >= 0, processing_time - event_time),
        }
    )
