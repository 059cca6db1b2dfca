import uuid
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from hourlake.audits.partitions import audit_ledger
from hourlake.functions.clock import DAY_MS, HOUR_MS
from hourlake.jobs.maintenance import expire_partitions
from hourlake.jobs.quarantine import quarantine_table
from hourlake.schemas import ACTION_FIELDS, WIRE_SCHEMA, SchemaMismatchError
from hourlake.sinks.catalog import (
    CatalogLake,
    ingest_statement,
    lake_rows_query,
    register_source,
)
from hourlake.sinks.lake import Lake
from hourlake.sources.topics import EARLIEST
from hourlake.streaming.ingest import ingest_query
from hourlake.streaming.runner import AVAILABLE_NOW
from tests.support.compare import sorted_column_values
from tests.support.faults import crashing, into_the_ledger
from tests.support.rows import (
    NOON_MS,
    action,
    make_df,
    lake_row,
    make_lake_df,
    make_message,
    send,
)


@pytest.fixture
def sink(spark, lake):
    lake.append(make_lake_df(spark, lake_row()))
    catalog_lake = CatalogLake(lake, f"lake_{uuid.uuid4().hex}")
    yield catalog_lake
    catalog_lake.unregister()


@pytest.fixture
def source(spark):
    register_source(
        make_df(
            spark, WIRE_SCHEMA, map(action, [NOON_MS, NOON_MS - 7 * HOUR_MS, None])
        ),
        "actions",
    )
    return "actions"


def test_source_has_action_fields_and_processing_time(spark, source):
    assert spark.table(source).columns == [*ACTION_FIELDS, "proc_time"]


def test_insert_appends_to_existing_and_new_partitions(source, sink):
    commit = sink.insert(ingest_statement(source, sink.name))

    assert commit.rows_added == 3
    assert sorted_column_values(sink.read(), "hr") == [None, "05", "12", "12"]
    assert sorted_column_values(audit_ledger(sink.lake), "sound") == [True] * 3


@pytest.mark.parametrize(
    "old, new",
    [
        ("user_id, ", ""),
        ("user_id, session_id", "session_id, user_id"),
        ("page_id", "date"),
    ],
    ids=["too few columns", "text for a number", "64 bits for 32"],
)
def test_insert_rejects_schema_mismatch(source, sink, old, new):
    with pytest.raises(AnalysisException):
        sink.insert(ingest_statement(source, sink.name).replace(old, new))
    assert sink.read().count() == 1


@pytest.mark.parametrize(
    "method, when", [("write_once", None), ("move", into_the_ledger)]
)
def test_insert_retried_after_crash_commits_exactly_once(source, sink, method, when):
    with crashing(sink.lake.folder, method, when):
        sink.insert(ingest_statement(source, sink.name), "insert-1")

    sink.lake.recover()
    sink.insert(ingest_statement(source, sink.name), "insert-1")

    assert sink.read().count() == 4
    assert sorted_column_values(audit_ledger(sink.lake), "sound") == [True] * 3


def test_insert_respects_file_size_limit_and_lists_only_staged_files(spark, sink):
    actions = (action(session_id=uuid.UUID(int=n**9).hex) for n in range(2000))
    register_source(make_df(spark, WIRE_SCHEMA, actions), "actions")
    sink.lake.max_file_bytes = 8000

    with mock.patch.object(
        sink.lake, "read_paths", wraps=sink.lake.read_paths
    ) as read_paths_spy:
        commit = sink.insert(ingest_statement("actions", sink.name))

    assert (
        commit.rows_added == 2000 and max(file.size for file in commit.added) <= 10_000
    )
    assert all(
        "_hourlake/staging" in str(call) for call in read_paths_spy.call_args_list
    )


def test_insert_rejects_overwrite_statement(source, sink):
    with pytest.raises(ValueError, match="INSERT INTO"):
        sink.insert(ingest_statement(source, sink.name).replace("INTO", "OVERWRITE"))


def test_streaming_insert_rejects_batch_dependent_query_before_start(
    topic, sink, checkpoint
):
    with pytest.raises(AnalysisException, match="(?i)append"):
        distinct_query = f"SELECT DISTINCT * FROM ({lake_rows_query('live')})"
        ingest_query(
            topic, "live", distinct_query, sink, checkpoint, trigger=AVAILABLE_NOW
        )


def test_streaming_insert_makes_each_batch_visible_in_catalog_table(
    topic, sink, checkpoint
):
    def ingest_available():
        query = (
            lake_rows_query("live") + " WHERE user_id >= 0 AND proc_time IS NOT NULL"
        )
        ingest_query(
            topic,
            "live",
            query,
            sink,
            checkpoint,
            start=EARLIEST,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()

    send(
        topic,
        make_message(NOON_MS - 7 * HOUR_MS),
        make_message(None),
        make_message(user_id=-1),
    )
    ingest_available()
    assert sorted_column_values(sink.read(), "hr") == [None, "05", "12"]

    send(topic, make_message(NOON_MS), make_message(user_id="not a number"))
    ingest_available()
    assert sorted_column_values(sink.read(), "hr") == [None, "05", "12", "12"]
    assert quarantine_table(sink.lake).read().count() == 1


def test_streaming_insert_rejects_schema_mismatch_before_start(topic, sink, checkpoint):
    with pytest.raises(SchemaMismatchError):
        ingest_query(topic, "live", "SELECT * FROM live", sink, checkpoint)


def test_refresh_picks_up_changes_from_other_jobs(spark, sink):
    sink.lake.append(make_lake_df(spark, lake_row(NOON_MS + DAY_MS)))
    expire_partitions(sink.lake, "2024-03-06")

    sink.refresh()

    assert sorted_column_values(sink.read(), "dt") == ["2024-03-06"]


def test_rejects_name_registered_to_another_table(spark, sink, tmp_path):
    with pytest.raises(ValueError, match="is taken"):
        CatalogLake(Lake(spark, str(tmp_path / "other")), sink.name)
