"""Tests for Producer, FolderTopic and KafkaTopic. Addresses and malformed lines are synthetic."""

import json
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from hourlake.jobs.publish import Producer, republish
from hourlake.schemas import MESSAGES_SCHEMA, require_schema
from hourlake.sinks.table import RowCountError
from hourlake.sources.logs import read_logs
from hourlake.sources.topics import KafkaTopic, from_kafka_records
from tests.support.compare import sorted_column_values, local_table_path
from tests.support.faults import crashing
from tests.support.rows import (
    NOON_MS,
    lake_row,
    make_lake_df,
    make_log_line,
    send,
    write_log,
)


@pytest.fixture
def producer(spark, topic, logs, tmp_path) -> Producer:
    write_log(
        logs / "a.txt",
        make_log_line(),
        "",
        '"open',
        make_log_line(),
        make_log_line("soon", user_id="x"),
    )
    return Producer(spark, topic, str(tmp_path / "journal"))


def test_every_line_is_sent_failed_or_skipped(producer, topic, logs):
    delivery = producer.publish_logs(str(logs))

    assert (delivery.sent, delivery.failed) == (3, 1)
    (file_stats,), (rejected_row,) = (
        delivery.by_file.collect(),
        producer.rejected.read().collect(),
    )
    assert file_stats[:9] == ("a.txt", 5, 1, 1, 3, 1, 1, NOON_MS, NOON_MS)
    assert rejected_row == ("a.txt", 3, "broken_quoting", '"open', f"file:{logs}/a.txt")
    user_ids = [
        json.loads(value)["user_id"]
        for value in sorted_column_values(topic.read(), "value")
    ]
    assert sorted(user_ids) == [-1, 1, 1]


def test_partial_publish_raises_and_records_no_delivery(producer, topic, logs):
    with mock.patch.object(topic, "publish", return_value=2), pytest.raises(
        RowCountError
    ):
        producer.publish_logs(str(logs))

    assert producer.deliveries.read().isEmpty()


def test_resumed_run_does_not_publish_duplicates(spark, producer, topic, logs):
    with crashing(producer.deliveries, "append"):
        producer.publish_lines(read_logs(spark, str(logs)), "run-1")

    delivery = producer.publish_lines(read_logs(spark, str(logs)), "run-1")

    assert delivery.sent == topic.read().count() == 3
    assert producer.rejected.read().count() == producer.deliveries.read().count() == 1


def test_completed_run_is_not_republished(spark, producer, topic, logs):
    producer.publish_lines(read_logs(spark, str(logs)), "run-1")

    with mock.patch.object(topic, "publish") as mock_publish:
        assert producer.publish_lines(read_logs(spark, str(logs)), "run-1").sent == 3
    mock_publish.assert_not_called()


def test_files_are_batched_into_multiple_runs(producer, topic, logs):
    write_log(logs / "b.txt", make_log_line())

    delivery = producer.publish_logs(str(logs), files_per_run=1)

    assert delivery.sent == topic.read().count() == 4
    assert len(set(sorted_column_values(delivery.by_file, "run_id"))) == 2


def test_producer_skips_completed_runs_after_crash(producer, topic, logs):
    write_log(logs / "b.txt", make_log_line())
    crash_flags = iter([False, True])
    with crashing(topic, "publish", lambda *_: next(crash_flags)):
        producer.publish_logs(str(logs), files_per_run=1)

    with mock.patch.object(topic, "publish", wraps=topic.publish) as publish_spy:
        assert producer.publish_logs(str(logs), files_per_run=1).sent == 1
    assert publish_spy.call_count == 1 and topic.read().count() == 4


def test_files_with_same_name_have_separate_delivery_stats(producer, logs):
    for host, count in (("east", 1), ("west", 2)):
        (logs / host).mkdir()
        write_log(logs / host / "access.txt", *[make_log_line()] * count)

    delivery = producer.publish_logs(f"{logs}/*/access.txt")

    assert sorted_column_values(delivery.by_file, "sent_count") == [1, 2]


def test_publish_does_not_read_retained_messages(topic):
    send(topic, "a", "b", "c")
    (retained_file,) = local_table_path(topic.table).glob("*.parquet")
    retained_file.write_bytes(b"damaged on purpose, so that opening it fails")

    send(topic)
    send(topic, "d")

    retained_file.unlink()
    assert sorted_column_values(topic.read(), "msg_offset") == [2]


def test_kafka_limits_offsets_per_trigger_by_default(spark):
    assert "maxOffsetsPerTrigger" in KafkaTopic(spark, "broker:9092", "a").read_options(
        "earliest"
    )


def test_folder_topic_offsets_increase_across_commits(topic):
    send(topic, "a", "b", "c")
    send(topic, "d", "e")

    sorted_messages = topic.read().orderBy("partition_id", "msg_offset").collect()
    assert [row.value for row in sorted_messages] == ["a", "c", "d", "b", "e"]
    assert len({row[:2] for row in sorted_messages}) == 5


def test_kafka_stream_uses_configured_options(spark):
    mock_spark = mock.MagicMock()
    security_options = {"kafka.security.protocol": "SSL"}
    topic = KafkaTopic(
        mock_spark, "broker:9092", "actions", "landing", 1000, security_options
    )

    topic.stream("unused")

    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert (
        mock_spark.readStream.format().options.call_args.kwargs
        == security_options
        | {
            "kafka.bootstrap.servers": "broker:9092",
            "kafka.group.id": "landing",
            "subscribe": "actions",
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": "1000",
            "maxRecordsPerPartition": "500000",
        }
    )


def test_kafka_publish_uses_acks_all(spark):
    topic = KafkaTopic(spark, "broker:9092", "actions")

    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        assert republish(make_lake_df(spark, lake_row(), lake_row()), topic) == 2

    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "topic": "actions",
    }


def test_converts_kafka_records_to_message_schema(spark):
    sent_at = datetime(2024, 3, 5)
    kafka_df = spark.createDataFrame(
        [
            (None, "é".encode(), "actions", 3, 7, sent_at),
            (None, None, "actions", 3, 8, sent_at),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )

    require_schema(from_kafka_records(kafka_df), MESSAGES_SCHEMA)
    assert from_kafka_records(kafka_df).collect() == [
        (3, 7, sent_at, "é"),
        (3, 8, sent_at, None),
    ]


def test_rejects_invalid_starting_offsets(topic, checkpoint):
    with pytest.raises(ValueError, match="start must be"):
        topic.stream(checkpoint, "yesterday")
