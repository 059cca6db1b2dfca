"""Tests for schema evolution: adding fields to a live lake. All messages are synthetic."""

import pytest

from hourlake.jobs.compaction import compact
from hourlake.jobs.load import load_logs
from hourlake.jobs.quarantine import quarantine_table, repair_quarantine
from hourlake.schemas import INT, STRING, TIMESTAMP, SchemaMismatchError, build_schema
from hourlake.sinks.lake import Lake
from hourlake.sources.topics import EARLIEST
from hourlake.streaming.ingest import ingest_topic, replay_topic
from hourlake.streaming.runner import AVAILABLE_NOW
from tests.support.compare import row_multiset, sorted_column_values, data_file_mtimes
from tests.support.rows import (
    lake_row,
    make_lake_df,
    make_log_line,
    make_message,
    send,
    write_log,
)

ADDED_FIELDS_SCHEMA = build_schema(device=STRING, build=INT)


def read_users_and_fields(lake: Lake) -> list[tuple]:
    reopened = Lake(lake.spark, lake.folder.root)
    return sorted(
        row_multiset(reopened.read(), "user_id", *ADDED_FIELDS_SCHEMA.names).elements()
    )


def test_restarted_ingestion_writes_added_fields_and_preserves_existing_rows(
    topic, lake, checkpoint
):
    def ingest_available():
        ingest_topic(
            topic, lake, checkpoint, start=EARLIEST, trigger=AVAILABLE_NOW
        ).awaitTermination()

    send(topic, make_message(user_id=1, device="tv", build="new"), "{")
    ingest_available()
    mtimes_before = data_file_mtimes(lake)
    send(
        topic,
        make_message(user_id=2, device=1.50, build=3),
        make_message(user_id=3),
        make_message(build="4"),
    )

    lake.add_fields(ADDED_FIELDS_SCHEMA)
    lake.add_fields(ADDED_FIELDS_SCHEMA)
    ingest_available()

    assert read_users_and_fields(lake) == [
        (1, None, None),
        (2, "1.5", 3),
        (3, None, None),
    ]
    assert mtimes_before.items() < data_file_mtimes(lake).items()
    assert sorted_column_values(quarantine_table(lake).read(), "value") == [
        "{",
        make_message(build="4"),
    ]


def test_other_jobs_preserve_added_fields(topic, lake, logs, checkpoint):
    lake.add_fields(ADDED_FIELDS_SCHEMA)
    write_log(logs / "a.txt", make_log_line(user_id=1))
    send(
        topic, make_message(user_id=2, device="tv"), make_message(user_id=3, build="4")
    )

    load_logs(str(logs), lake)
    replay_topic(topic, lake, checkpoint).awaitTermination()
    repair_quarantine(lake)
    compact(Lake(lake.spark, lake.folder.root))

    assert read_users_and_fields(lake) == [
        (1, None, None),
        (2, "tv", None),
        (3, None, 4),
    ]


def test_rewrite_with_stale_schema_is_rejected(spark, lake):
    for _ in range(2):
        lake.append(make_lake_df(spark, lake_row()))
    Lake(spark, lake.folder.root).add_fields(ADDED_FIELDS_SCHEMA)

    with pytest.raises(SchemaMismatchError, match="gained fields"):
        compact(lake)


@pytest.mark.parametrize(
    "field",
    [
        {"build": STRING},
        {"DT": STRING},
        {"value": INT},
        {"a.b": INT},
        {"at": TIMESTAMP},
    ],
)
def test_add_fields_rejects_invalid_names_and_unsupported_types(lake, field):
    lake.add_fields(ADDED_FIELDS_SCHEMA)

    with pytest.raises(ValueError):
        lake.add_fields(build_schema(**field))
