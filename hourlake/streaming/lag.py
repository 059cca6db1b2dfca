"""Monitoring of the lag between event time and processing time."""

from pyspark.sql.streaming import StreamingQuery

from hourlake.operators.etl import with_processing_time
from hourlake.operators.wire import decode_valid_actions
from hourlake.schemas import BIGINT, build_schema
from hourlake.sinks.table import ParquetTable
from hourlake.sources.topics import LATEST, Topic
from hourlake.streaming.runner import EVERY_MINUTE, Batch, Trigger, for_each_batch

LAG_SCHEMA = build_schema(
    partition_id=BIGINT,
    msg_offset=BIGINT,
    action_time=BIGINT,
    proc_time_ms=BIGINT,
    lag_ms=BIGINT,
)


def record_lag(
    topic: Topic,
    table: ParquetTable,
    checkpoint: str,
    *,
    start: str = LATEST,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Record each valid message's processing time and its lag behind event time."""

    def process_batch(batch: Batch) -> None:
        lag_df = with_processing_time(decode_valid_actions(batch.rows))
        table.append(lag_df.select(*LAG_SCHEMA.names), batch.commit_id)

    return for_each_batch(
        topic.stream(checkpoint, start), process_batch, checkpoint, trigger
    )
