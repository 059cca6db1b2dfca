"""Orchestration of the producer and ingestion, as a one-off run or as long-running services."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from hourlake.jobs.publish import Producer
from hourlake.sinks.lake import Lake
from hourlake.sources.logs import FILES_PER_BATCH, add_line_sequence, stream_logs
from hourlake.sources.topics import EARLIEST, Topic
from hourlake.streaming.ingest import ingest_topic
from hourlake.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_MINUTE,
    Trigger,
    for_each_batch,
)


def publish_log_folder(
    folder: str,
    producer: Producer,
    checkpoint: str,
    *,
    max_files_per_batch: int | None = FILES_PER_BATCH,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Publish the records of each log file that appears in ``folder``."""
    return for_each_batch(
        stream_logs(producer.spark, folder, max_files_per_batch),
        lambda batch: producer.send(add_line_sequence(batch.rows), batch.commit_id),
        checkpoint,
        trigger,
    )


@dataclass(frozen=True)
class LogToLakePipeline:
    """End-to-end pipeline that publishes log files to a topic and ingests the topic into the lake.

    ``state`` is a durable directory for both checkpoints and the producer's journal. Ingestion
    starts from the earliest offset, so it cannot miss the producer's first messages.
    """

    logs: str
    topic: Topic
    lake: Lake
    state: str

    def start_producer(self, trigger: Trigger = EVERY_MINUTE) -> StreamingQuery:
        """Start publishing the log files that have not been published yet."""
        producer = Producer(self.lake.spark, self.topic, f"{self.state}/journal")
        return publish_log_folder(
            self.logs, producer, f"{self.state}/producer", trigger=trigger
        )

    def start_ingestion(self, trigger: Trigger = EVERY_MINUTE) -> StreamingQuery:
        """Start ingesting unprocessed messages into the lake."""
        checkpoint = f"{self.state}/ingestion"
        return ingest_topic(
            self.topic, self.lake, checkpoint, start=EARLIEST, trigger=trigger
        )

    def run_once(self) -> None:
        """Publish new log files, ingest all available messages, and return."""
        self.start_producer(AVAILABLE_NOW).awaitTermination()
        self.start_ingestion(AVAILABLE_NOW).awaitTermination()

    @contextmanager
    def running(
        self, trigger: Trigger = EVERY_MINUTE
    ) -> Iterator[list[StreamingQuery]]:
        """Run the producer and ingestion concurrently for the duration of a ``with`` block."""
        queries = []
        try:
            queries.append(self.start_producer(trigger))
            queries.append(self.start_ingestion(trigger))
            yield queries
        finally:
            for query in queries:
                query.stop()

    def serve(self, trigger: Trigger = EVERY_MINUTE) -> None:
        """Run both queries until one terminates, stopping the other before propagating any error."""
        with self.running(trigger) as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass
