"""Topics of keyless JSON messages, backed by Kafka or, when there is no broker, by a folder.

Both produce the columns ``partition_id``, ``msg_offset``, ``sent_at`` and ``value``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.folder import Folder
from hourlake.functions.basics import integer_divide
from hourlake.schemas import MESSAGES_SCHEMA
from hourlake.sinks.commits import parse_file_span
from hourlake.sinks.table import METADATA_DIR, ParquetTable
from hourlake.sources.files import stream_parquet

LATEST = "latest"
EARLIEST = "earliest"
START_POSITIONS = (LATEST, EARLIEST)

# Limits the batch size when catching up on a backlog, such as after an outage.
MESSAGES_PER_BATCH = 20_000_000
# Without a limit, each topic partition is read by a single task regardless of its size.
_MESSAGES_PER_TASK = 500_000
_BACKLOG_FILE = "backlog.json"
_LATEST_PUBLISH = f"{METADATA_DIR}/latest_publish.json"
# Each producer task writes one file, which is split only if it exceeds this size.
_SEGMENT_BYTES = 1 << 30


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, checkpoint: str, start: str = LATEST) -> DataFrame:
        """Stream the messages. ``start`` applies only when ``checkpoint`` is new."""

    def publish(self, messages: DataFrame, commit_id: str) -> int | None:
        """Publish the ``value`` of each row, blocking until all are durably stored.

        Return the number of messages stored, or None if the topic cannot count them.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    ``options``, such as security settings, are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    group_id: str | None = None
    max_messages_per_batch: int | None = MESSAGES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, start: str) -> dict[str, str]:
        """Return the connector options for reading from the given start position."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if self.group_id:
            options["kafka.group.id"] = self.group_id
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options | dict(self.options)

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing with acks from all in-sync replicas."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        return options | dict(self.options)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options(EARLIEST))
        return from_kafka_records(reader.load())

    def stream(self, checkpoint: str, start: str = LATEST) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, commit_id: str) -> None:
        """Publish the messages, failing unless the broker acknowledges all of them.

        Delivery is at-least-once, because a retried task resends its rows.
        """
        messages.select("value").write.save(
            format="kafka", mode="append", **self.write_options()
        )


class FolderTopic:
    """A Parquet-backed topic with idempotent commits. Supports one producer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 8,
        max_files_per_batch: int | None = 1000,
    ):
        self.spark = spark
        self.table = ParquetTable(
            spark,
            path,
            MESSAGES_SCHEMA,
            max_file_bytes=_SEGMENT_BYTES,
            span_column="msg_offset",
        )
        self.partitions = partitions
        self.max_files_per_batch = max_files_per_batch

    def last_offsets(self) -> dict[int, int]:
        """Return the highest offset in each topic partition."""
        return dict(self.read().groupBy("partition_id").max("msg_offset").collect())

    def read(self) -> DataFrame:
        return self.table.read()

    def stream(self, checkpoint: str, start: str = LATEST) -> DataFrame:
        folder = self.table.folder
        if not folder.exists():
            folder.make()
        messages = stream_parquet(
            self.spark, folder.root, MESSAGES_SCHEMA, self.max_files_per_batch
        )
        if not (backlog := self._backlog(checkpoint, start)):
            return messages
        end_offsets = F.map_from_arrays(
            F.lit(list(backlog)), F.lit(list(backlog.values()))
        )
        backlog_end = F.try_element_at(
            end_offsets.cast("map<bigint, bigint>"), "partition_id"
        )
        return messages.filter(
            backlog_end.isNull() | (F.col("msg_offset") > backlog_end)
        )

    def publish(self, messages: DataFrame, commit_id: str) -> int:
        """Append the messages and return their count.

        Tasks assign offsets independently, so offsets increase but may have gaps.
        """
        self.table.recover()
        first_offset = self._next_offset()
        row_id = F.col("serial")
        self.table.folder.make(METADATA_DIR)
        self.table.folder.overwrite(
            _LATEST_PUBLISH, json.dumps([commit_id, first_offset])
        )
        records_df = messages.withColumn(
            "serial", F.monotonically_increasing_id()
        ).select(
            (row_id % self.partitions).alias("partition_id"),
            (integer_divide(row_id, self.partitions) + first_offset).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("sent_at"),
            "value",
        )
        return self.table.append(records_df, commit_id, balance=False).rows_added

    def _next_offset(self) -> int:
        """Return the first offset after the latest commit.

        Fall back to a full scan only if the latest publish metadata is missing or invalid.
        """
        try:
            commit_id, first_offset = json.loads(
                self.table.folder.read_text(_LATEST_PUBLISH) or ""
            )
        except ValueError:
            return max(self.last_offsets().values(), default=-1) + 1
        files = (
            latest_commit.added
            if (latest_commit := self.table.finish(commit_id))
            else ()
        )
        return max(
            [first_offset, *(parse_file_span(file.path)[1] + 1 for file in files)]
        )

    def _backlog(self, checkpoint: str, start: str) -> dict[int, int]:
        """Return the last offset to skip per partition, as saved on the consumer's first start."""
        checkpoint_dir = Folder(self.spark, checkpoint)
        if not checkpoint_dir.exists(_BACKLOG_FILE):
            end_offsets = (
                self.last_offsets() if _validate_start_position(start) == LATEST else {}
            )
            checkpoint_dir.write_once(
                _BACKLOG_FILE, json.dumps(list(end_offsets.items()))
            )
        return dict(json.loads(checkpoint_dir.read_text(_BACKLOG_FILE)))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka connector to the message schema."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string"),
    )


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
    return start
