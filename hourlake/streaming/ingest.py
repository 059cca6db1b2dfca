"""Streaming ingestion into the lake from a topic, a log folder or any stream of typed actions.

Every job derives its commit IDs from the checkpoint's query ID and the batch number. This makes
replaying a batch after a crash idempotent, and lets jobs with separate checkpoints share a lake.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourlake.jobs.load import ingest_lines
from hourlake.jobs.merge import merge_new_events
from hourlake.jobs.quarantine import quarantine_table
from hourlake.operators.etl import to_lake_rows
from hourlake.operators.frames import cached, union_by_name
from hourlake.operators.wire import (
    MALFORMED,
    VALID,
    decode,
    is_malformed,
    is_valid,
    filter_malformed_messages,
    decode_valid_actions,
)
from hourlake.schemas import MESSAGES_SCHEMA, bind_by_position
from hourlake.sinks.catalog import CatalogLake, register_source
from hourlake.sinks.lake import Lake
from hourlake.sources.logs import FILES_PER_BATCH, add_line_sequence, stream_logs
from hourlake.sources.topics import EARLIEST, LATEST, Topic
from hourlake.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_MINUTE,
    Batch,
    Trigger,
    for_each_batch,
)

# Writes the valid rows of a batch under the given commit ID.
BatchWriter = Callable[[DataFrame, str], object]


class MalformedMessageError(ValueError):
    """Raised in strict mode when a message does not match the declared schema."""


def ingest_topic(
    topic: Topic,
    lake: Lake,
    checkpoint: str,
    *,
    start: str = LATEST,
    strict: bool = False,
    drop_repeats: bool = False,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Write every valid message in the topic to its event-time partition.

    Tombstones are skipped. Malformed messages are quarantined or, if ``strict``, fail the job
    before their batch writes anything. ``start`` only applies to a new checkpoint.
    See ``ingest_actions`` for ``drop_repeats``. Fields added to the lake's schema are also decoded,
    and existing checkpoints remain compatible when fields are added.

    Each batch's progress report includes the observed metrics ``messages`` for monitoring.
    """

    def write_batch(actions_df: DataFrame, commit_id: str) -> None:
        _write_actions(actions_df, lake, commit_id, drop_repeats)

    return _start_ingestion(
        topic.stream(checkpoint, start), write_batch, lake, checkpoint, strict, trigger
    )


def replay_topic(
    topic: Topic, lake: Lake, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Recover from a lost checkpoint by replaying the whole topic and inserting missing events.

    Afterwards ``ingest_topic`` can resume from the new ``checkpoint``.
    """

    def write_batch(actions_df: DataFrame, commit_id: str) -> None:
        merge_new_events(
            to_lake_rows(actions_df, added=lake.added_fields), lake, commit_id
        )

    messages_df = topic.stream(checkpoint, EARLIEST)
    return _start_ingestion(
        messages_df, write_batch, lake, checkpoint, strict=False, trigger=trigger
    )


def ingest_query(
    topic: Topic,
    source_name: str,
    query: str,
    sink: CatalogLake,
    checkpoint: str,
    *,
    start: str = LATEST,
    strict: bool = False,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Like ``ingest_topic``, but write a SQL query's result as a continuous ``INSERT INTO``.

    The stream of valid messages is registered as ``source_name``. The query is planned on that
    stream, so its result is independent of batch boundaries. It fails fast if Spark cannot append
    the result, as with ``DISTINCT``, or if its column types do not match the sink's by position.
    A batch's partitions become visible in the sink's catalog table once they are committed.
    """
    messages_df = topic.stream(checkpoint, start)
    added_fields = sink.lake.added_fields
    actions_df = decode_valid_actions(
        _observe_message_metrics(messages_df), added=added_fields
    ).drop(*MESSAGES_SCHEMA.names)
    register_source(actions_df, source_name, added_fields)
    result_df = bind_by_position(sink.spark.sql(query), sink.lake.schema)
    # Union valid and malformed rows into one stream so that they share a checkpoint.
    dfs_by_status = {
        VALID: result_df,
        MALFORMED: filter_malformed_messages(messages_df, added_fields),
    }
    classified_df = union_by_name(
        df.withColumn("status", F.lit(status)) for status, df in dfs_by_status.items()
    )

    def process_batch(batch: Batch) -> None:
        _write_or_quarantine(
            batch.rows, batch.commit_id, sink.append, sink.lake, strict
        )

    return for_each_batch(classified_df, process_batch, checkpoint, trigger)


def ingest_actions(
    actions_df: DataFrame,
    lake: Lake,
    checkpoint: str,
    *,
    drop_repeats: bool = False,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Write a stream of typed actions to the lake.

    With ``drop_repeats``, events are deduplicated no matter how far apart duplicates arrive. Each
    batch is checked against its target partitions in the lake, so no streaming state accumulates.
    """

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) if drop_repeats else nullcontext():
            _write_actions(batch.rows, lake, batch.commit_id, drop_repeats)

    return for_each_batch(actions_df, process_batch, checkpoint, trigger)


def ingest_log_folder(
    folder: str,
    lake: Lake,
    checkpoint: str,
    *,
    max_files_per_batch: int | None = FILES_PER_BATCH,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Ingest each log file that appears in ``folder`` exactly once."""
    return for_each_batch(
        stream_logs(lake.spark, folder, max_files_per_batch),
        lambda batch: ingest_lines(
            add_line_sequence(batch.rows), lake, batch.commit_id
        ),
        checkpoint,
        trigger,
    )


def _write_actions(
    actions_df: DataFrame, lake: Lake, commit_id: str, drop_repeats: bool
) -> None:
    added_fields = (
        lake.added_fields if {*lake.added_fields} <= {*actions_df.schema} else ()
    )
    lake_df = to_lake_rows(actions_df, added=added_fields)
    if drop_repeats:
        merge_new_events(lake_df, lake, commit_id, trust_partitions=True)
    else:
        lake.append(lake_df, commit_id)


def _start_ingestion(
    messages_df: DataFrame,
    write_batch: BatchWriter,
    lake: Lake,
    checkpoint: str,
    strict: bool,
    trigger: Trigger,
) -> StreamingQuery:
    """Start decoding messages, routing valid ones to ``write_batch`` and malformed ones to quarantine."""

    def process_batch(batch: Batch) -> None:
        decoded_df = decode(batch.rows, added=lake.added_fields)
        # The raw payload is only needed for malformed messages, so set it to null for the rest.
        classified_df = decoded_df.withColumn(
            "value", F.when(is_malformed(), F.col("value"))
        )
        _write_or_quarantine(classified_df, batch.commit_id, write_batch, lake, strict)

    return for_each_batch(
        _observe_message_metrics(messages_df), process_batch, checkpoint, trigger
    )


def _write_or_quarantine(
    classified_df: DataFrame,
    commit_id: str,
    write_batch: BatchWriter,
    lake: Lake,
    strict: bool,
) -> None:
    """Write the rows whose ``status`` is valid and quarantine the malformed ones."""
    with cached(classified_df):
        malformed_df = classified_df.filter(is_malformed()).select(
            *MESSAGES_SCHEMA.names
        )
        if strict and (
            malformed_row := malformed_df.select("partition_id", "msg_offset").first()
        ):
            partition, offset = malformed_row
            raise MalformedMessageError(
                f"message in partition {partition} at offset {offset}"
            )
        write_batch(
            classified_df.filter(is_valid()).drop("status", *MESSAGES_SCHEMA.names),
            commit_id,
        )
        quarantine_table(lake).append(malformed_df, commit_id)


def _observe_message_metrics(messages_df: DataFrame) -> DataFrame:
    return messages_df.observe(
        "messages",
        F.count("*").alias("received"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.max(F.unix_millis("sent_at")).alias("last_sent_ms"),
    )
