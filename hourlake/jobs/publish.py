"""Publish log lines as JSON messages and record delivery statistics covering every line."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.jobs.journal import FileJournal
from hourlake.operators.etl import to_actions
from hourlake.operators.frames import cached
from hourlake.operators.log_scan import (
    is_blank,
    is_record,
    is_rejected,
    records,
    select_rejected_lines,
    scan_lines,
    with_file_path,
)
from hourlake.operators.normalize import normalize
from hourlake.operators.wire import encode
from hourlake.schemas import (
    BAD_TIME_MS,
    BIGINT,
    FILE_PATH_FIELD,
    NO_ID,
    REJECTED_LINES_SCHEMA,
    STRING,
    build_schema,
)
from hourlake.sinks.commits import new_commit_id
from hourlake.sinks.table import ParquetTable, RowCountError
from hourlake.sources.files import list_files
from hourlake.sources.logs import FILES_PER_BATCH, add_line_numbers, read_logs
from hourlake.sources.topics import Topic

log = logging.getLogger(__name__)

DELIVERIES_SCHEMA = build_schema(
    file_name=STRING,
    line_count=BIGINT,
    skipped_count=BIGINT,
    failed_count=BIGINT,
    sent_count=BIGINT,
    bad_time_count=BIGINT,
    no_user_count=BIGINT,
    first_time_ms=BIGINT,
    last_time_ms=BIGINT,
    run_id=STRING,
    file_path=STRING,
)
_REJECTED_SCHEMA = StructType([*REJECTED_LINES_SCHEMA, FILE_PATH_FIELD])


@dataclass(frozen=True)
class DeliveryReport:
    """Result of a producer run: total counts and the persisted per-file statistics (``by_file``)."""

    sent: int
    failed: int
    by_file: DataFrame


class Producer:
    """Publishes log records to ``topic`` and persists its state in the ``journal`` directory.

    ``files`` tracks published log files by path.
    ``rejected`` stores each unparsable line with its file, line number and rejection reason.
    ``deliveries`` stores sent, failed and skipped line counts per run and file.
    """

    def __init__(self, spark: SparkSession, topic: Topic, journal: str):
        self.spark = spark
        self.topic = topic
        self.files = FileJournal(spark, f"{journal}/files")
        self.rejected = ParquetTable(spark, f"{journal}/rejected", _REJECTED_SCHEMA)
        self.deliveries = ParquetTable(
            spark, f"{journal}/deliveries", DELIVERIES_SCHEMA
        )

    def publish_logs(
        self, location: str, files_per_run: int = FILES_PER_BATCH
    ) -> DeliveryReport:
        """Publish the files at ``location`` (a file, directory or glob) not yet in the journal.

        After a crash, the interrupted run resumes with the same files and run ID. Completed runs
        are not resent.
        """
        run_ids = []
        listing = list_files(self.spark, location)
        for run_id, paths in self.files.batches(listing, "publish", files_per_run):
            self.send(read_logs(self.spark, paths), run_id)
            self.files.finish(run_id)
            run_ids.append(run_id)
        return self._delivery(run_ids)

    def publish_lines(
        self, lines_df: DataFrame, run_id: str | None = None
    ) -> DeliveryReport:
        """Publish the lines with ``send`` and return the delivery report."""
        self.send(lines_df, run_id := run_id or new_commit_id("publish"))
        return self._delivery([run_id])

    def send(self, lines_df: DataFrame, run_id: str) -> None:
        """Publish one message per record, unless ``run_id`` is already committed to ``deliveries``.

        Delivery statistics are committed last, after all messages have reached the topic.
        """
        if self.deliveries.finish(run_id):
            return
        with (
            cached(normalize(scan_lines(lines_df))) as normalized_df,
            cached(
                _summarize_deliveries(normalized_df, run_id).select(
                    *DELIVERIES_SCHEMA.names
                )
            ) as stats_df,
        ):
            sent_count, failed_count = _sum_delivery_counts(stats_df)
            _publish_all(records(normalized_df), sent_count, self.topic, run_id)
            if failed_count:
                self.rejected.append(
                    select_rejected_lines(add_line_numbers(normalized_df)), run_id
                )
            self.deliveries.append(stats_df, run_id)
        log.info(
            "%s: %d records sent, %d lines failed", run_id, sent_count, failed_count
        )

    def _delivery(self, run_ids: list[str]) -> DeliveryReport:
        stats_df = self.deliveries.read_added(run_ids)
        return DeliveryReport(*_sum_delivery_counts(stats_df), stats_df)


def republish(lake_df: DataFrame, topic: Topic) -> int:
    """Replay lake rows to a topic to backfill a new consumer. Returns the number of rows sent."""
    count = lake_df.count()
    _publish_all(to_actions(lake_df), count, topic, new_commit_id("republish"))
    return count


def _publish_all(actions_df: DataFrame, count: int, topic: Topic, run_id: str) -> None:
    if (delivered_count := topic.publish(encode(actions_df), run_id)) not in (
        None,
        count,
    ):
        raise RowCountError(
            f"{run_id} has {count} records, but {delivered_count} were delivered"
        )


def _sum_delivery_counts(stats_df: DataFrame) -> tuple[int, int]:
    return stats_df.agg(F.sum("sent_count"), F.sum("failed_count")).fillna(0).first()


def _summarize_deliveries(normalized_df: DataFrame, run_id: str) -> DataFrame:
    event_time = F.when(is_record(), F.col("action_time"))
    user_id = F.when(is_record(), F.col("user_id"))
    valid_time = F.nullif(event_time, F.lit(BAD_TIME_MS))
    return (
        with_file_path(normalized_df)
        .groupBy("file_name", "file_path")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_blank()).alias("skipped_count"),
            F.count_if(is_rejected()).alias("failed_count"),
            F.count_if(is_record()).alias("sent_count"),
            F.count_if(event_time == BAD_TIME_MS).alias("bad_time_count"),
            F.count_if(user_id == NO_ID).alias("no_user_count"),
            F.min(valid_time).alias("first_time_ms"),
            F.max(valid_time).alias("last_time_ms"),
            F.lit(run_id).alias("run_id"),
        )
    )
