"""Tests for streaming ingestion. The malformed messages and log lines are synthetic."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from hourlake.audits.partitions import audit_ledger
from hourlake.functions.clock import DAY_MS
from hourlake.jobs.load import file_counts_table, rejected_table
from hourlake.jobs.quarantine import quarantine_table
from hourlake.plans.ingestion import rolling_file_sink, stream_processing_time
from hourlake.plans.sql import expand_template
from hourlake.sinks.lake import Lake
from hourlake.sinks.table import ParquetTable
from hourlake.sources.topics import EARLIEST, FolderTopic
from hourlake.streaming.ingest import ingest_log_folder, ingest_topic, replay_topic
from hourlake.streaming.runner import AVAILABLE_NOW, EVERY_MINUTE, Trigger
from hourlake.streaming.services import LogToLakePipeline
from tests.support.compare import assert_matches_sql, sorted_column_values
from tests.support.faults import crashing, into_the_ledger
from tests.support.rows import NOON_MS, make_log_line, make_message, send, write_log


@pytest.fixture
def drain(topic, lake, checkpoint):
    """Return a function that ingests all available messages from the topic."""

    def run_ingestion(start=EARLIEST, **options):
        query = ingest_topic(
            topic, lake, checkpoint, start=start, trigger=AVAILABLE_NOW, **options
        )
        query.awaitTermination()
        return query

    return run_ingestion


def test_default_trigger_interval_is_one_minute():
    assert EVERY_MINUTE.options() == {"processingTime": "60000 milliseconds"}


def test_ingests_valid_messages_quarantines_malformed_and_skips_tombstones(
    topic, lake, drain
):
    send(topic, make_message(), None, "{", make_message())

    metrics = drain().lastProgress.observedMetrics["messages"]

    assert (metrics.received, metrics.tombstones) == (4, 1)
    assert lake.read().count() == 2
    assert quarantine_table(lake).read().drop("sent_at").collect() == [(0, 1, "{")]


def test_late_event_recommits_its_hourly_partition(topic, lake, drain):
    send(topic, make_message(NOON_MS), make_message(NOON_MS + 400 * DAY_MS))
    drain()
    send(topic, make_message(NOON_MS))
    drain()

    assert sorted_column_values(lake.ledger(), "dt") == [
        "2024-03-05",
        "2024-03-05",
        "2025-04-09",
    ]


def test_checkpoint_overrides_starting_offsets(topic, lake, checkpoint, drain):
    send(topic, make_message(user_id=1))
    ingest_topic(topic, lake, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    send(topic, make_message(user_id=2), make_message(user_id=3))
    ingest_topic(topic, lake, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    drain(start=EARLIEST)

    assert sorted_column_values(lake.read(), "user_id") == [2, 3]


def test_strict_mode_fails_on_malformed_message_without_committing_batch(
    topic, lake, drain
):
    send(topic, make_message(user_id=1), None)
    drain(strict=True)
    send(topic, make_message(user_id=2), make_message(user_id="3"))

    with pytest.raises(StreamingQueryException, match="partition 1 at offset 1"):
        drain(strict=True)
    assert sorted_column_values(lake.read(), "user_id") == [1]

    drain()
    assert sorted_column_values(lake.read(), "user_id") == [1, 2]


@pytest.mark.parametrize("point", ["within the commit", "before the quarantine"])
def test_ingests_exactly_once_after_crash(topic, lake, drain, point):
    send(topic, make_message(user_id=1), make_message(user_id=1), "{")
    if point == "within the commit":
        crash = crashing(lake.folder, "move", into_the_ledger)
    else:
        crash = crashing(ParquetTable, "append", lambda table, *_: table is not lake)
    with crash:
        drain()
    assert lake.read().count() == 2
    send(topic, make_message(user_id=2))

    drain()
    drain()

    assert sorted_column_values(lake.read(), "user_id") == [1, 1, 2]
    assert quarantine_table(lake).read().count() == 1
    assert sorted_column_values(lake.ledger(), "row_count") == [1, 2]
    assert sorted_column_values(audit_ledger(lake), "sound") == [True]


def test_stream_recovers_from_crash_on_hadoop_filesystem(spark, hadoop_folder):
    topic = FolderTopic(spark, f"{hadoop_folder}/topic")
    lake = Lake(spark, f"{hadoop_folder}/lake")

    def run_ingestion():
        checkpoint = f"{hadoop_folder}/checkpoint"
        ingest_topic(
            topic, lake, checkpoint, start=EARLIEST, trigger=AVAILABLE_NOW
        ).awaitTermination()

    send(topic, make_message(user_id=1), make_message(None, user_id=2), "{")
    with crashing(lake.folder, "move", lambda _, target: "hr=12" in target):
        run_ingestion()
    send(topic, make_message(user_id=3))
    run_ingestion()

    assert sorted_column_values(lake.read(), "user_id") == [1, 2, 3]
    assert quarantine_table(lake).read().count() == 1
    assert sorted_column_values(audit_ledger(lake), "sound") == [True, True]


def test_deduplicates_across_restarts(topic, lake, drain):
    send(topic, make_message(date=1), make_message(date=2), make_message(None))
    drain(drop_repeats=True)
    send(topic, make_message(), make_message(None), make_message(city_id=-1))
    drain(drop_repeats=True)

    assert sorted_column_values(lake.read(), "action_time_ms") == [
        None,
        NOON_MS,
        NOON_MS,
    ]


def test_replay_adds_missing_events_and_ingestion_resumes(topic, lake, drain, tmp_path):
    send(topic, make_message(user_id=1), make_message(user_id=1))
    drain()
    send(topic, make_message(user_id=2), make_message(user_id=2))

    for checkpoint_name in ("second", "third"):
        replay_topic(topic, lake, str(tmp_path / checkpoint_name)).awaitTermination()
    send(topic, make_message(user_id=3))
    ingest_topic(
        topic, lake, str(tmp_path / "third"), trigger=AVAILABLE_NOW
    ).awaitTermination()

    assert sorted_column_values(lake.read(), "user_id") == [1, 1, 2, 3]


def test_ingests_each_log_file_once_regardless_of_mtime(lake, logs, checkpoint):
    write_log(logs / "new.txt", make_log_line(), '"open')
    ingest_log_folder(
        str(logs), lake, checkpoint, trigger=AVAILABLE_NOW
    ).awaitTermination()
    write_log(logs / "restored.txt", make_log_line(), make_log_line())
    os.utime(logs / "restored.txt", (1e9, 1e9))
    ingest_log_folder(
        str(logs), lake, checkpoint, trigger=AVAILABLE_NOW
    ).awaitTermination()

    assert lake.read().count() == 3
    assert sorted(file_counts_table(lake).read().drop("file_path").collect()) == [
        ("new.txt", "2024-03-05", "12", 1),
        ("restored.txt", "2024-03-05", "12", 2),
    ]
    rejected_df = rejected_table(lake).read().drop("file_path")
    assert rejected_df.collect() == [("new.txt", 2, "broken_quoting", '"open')]


def test_streams_with_same_batch_ids_can_write_to_same_partition(
    topic, lake, logs, drain, tmp_path
):
    for user_id in (1, 3):
        send(topic, make_message(user_id=user_id))
        write_log(logs / f"{user_id}.txt", make_log_line(user_id=user_id + 1))
        log_query = ingest_log_folder(
            str(logs), lake, str(tmp_path / "other"), trigger=AVAILABLE_NOW
        )
        drain()
        log_query.awaitTermination()

    assert sorted_column_values(lake.read(), "user_id") == [1, 2, 3, 4]
    assert sorted_column_values(audit_ledger(lake), "sound") == [True]


def test_running_pipeline_ingests_new_log_file(topic, lake, logs, tmp_path):
    pipeline = LogToLakePipeline(str(logs), topic, lake, str(tmp_path / "state"))

    with pipeline.running(Trigger(interval_seconds=0.2)) as queries:
        write_log(logs / "a.txt", make_log_line(user_id=5))
        deadline = time.monotonic() + 120
        while not lake.commit_ids() and time.monotonic() < deadline:
            queries[-1].awaitTermination(0.2)
        for query in queries:
            query.processAllAvailable()

    assert sorted_column_values(lake.read(), "user_id") == [5]
    assert not any(query.isActive for query in queries)


def test_pipeline_stops_all_queries_when_one_fails(spark, topic, lake, logs, tmp_path):
    write_log(logs / "a.txt", make_log_line())

    with crashing(topic, "publish"):
        LogToLakePipeline(str(logs), topic, lake, str(tmp_path / "state")).serve()

    assert spark.streams.active == []


def test_processing_times_fall_between_run_start_and_end(spark, odd_tables):
    start_ms = time.time_ns() // 10**6
    timestamped_df = stream_processing_time(spark, odd_tables)
    end_ms = time.time_ns() // 10**6

    expected_sql = expand_template(
        "SELECT partition_id, msg_offset, action_time FROM {{valid_messages}}"
    )
    assert_matches_sql(
        timestamped_df.drop("proc_time_ms", "lag_ms"), odd_tables, expected_sql
    )
    for _, _, event_ms, proc_ms, lag_ms in timestamped_df.collect():
        assert start_ms <= proc_ms <= end_ms
        assert lag_ms == (
            None if event_ms is None or event_ms < 0 else proc_ms - event_ms
        )


def test_rolling_file_sink_preserves_row_counts(spark, odd_tables):
    hourly_stats_df = rolling_file_sink(spark, odd_tables, max_file_bytes=3600)

    expected_sql = expand_template(
        "SELECT dt, hr, count(*) AS row_count FROM {{etl_events}} GROUP BY ALL"
    )
    assert_matches_sql(
        hourly_stats_df.select("dt", "hr", "row_count"), odd_tables, expected_sql
    )
    assert max(sorted_column_values(hourly_stats_df, "file_count")) > 1
    assert (
        max(sorted_column_values(hourly_stats_df, "largest_file_bytes")) <= 3600 * 1.25
    )
