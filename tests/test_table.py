"""Tests for the commit protocol on mounted and Hadoop-only file systems."""

import threading
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hourlake.audits.partitions import summarize_commits, summarize_files, audit_ledger
from hourlake.folder import map_concurrently
from hourlake.functions.clock import DAY_MS, HOUR_MS
from hourlake.schemas import LAKE_SCHEMA, SchemaMismatchError, require_schema
from hourlake.sinks.lake import Hour, Lake
from hourlake.sinks.table import (
    PENDING_DIR,
    STAGING_DIR,
    ConcurrentRewriteError,
    RowCountError,
)
from tests.support.compare import (
    row_multiset,
    sorted_column_values,
    data_file_mtimes,
    local_table_path,
)
from tests.support.faults import crashing, into_the_ledger
from tests.support.rows import NOON_MS, lake_row, make_lake_df


@pytest.fixture(params=["mounted", "hadoop"])
def any_lake(request, spark, tmp_path):
    if request.param == "mounted":
        return Lake(spark, str(tmp_path / "a lake [100%]"))
    return Lake(spark, f"{request.getfixturevalue('hadoop_folder')}/lake")


@pytest.fixture
def three_hours(spark):
    return make_lake_df(
        spark, lake_row(), lake_row(), lake_row(NOON_MS - 7 * HOUR_MS), lake_row(None)
    )


def make_incompressible_df(spark, count):
    """Build a DataFrame of incompressible rows in a single hourly partition."""
    columns = {
        field.name: F.lit(lake_row().get(field.name)).cast(field.dataType)
        for field in LAKE_SCHEMA
    }
    columns["session_id"] = F.sha2(F.col("id").cast("string"), 512)
    return spark.range(0, count, 1, 4).withColumns(columns).drop("id")


def test_new_table_is_empty(any_lake):
    require_schema(any_lake.read(), LAKE_SCHEMA)
    assert any_lake.read().isEmpty() and any_lake.files() == []


def test_append_writes_hourly_partitions_with_success_markers(any_lake, three_hours):
    any_lake.append(three_hours)

    assert row_multiset(any_lake.read()) == row_multiset(three_hours)
    assert any_lake.folder.read_text("dt=2024-03-05/hr=05/_SUCCESS") == ""
    assert set(any_lake.marked_hours()) == set(row_multiset(three_hours, "dt", "hr"))
    assert (
        any_lake.folder.names(STAGING_DIR) == any_lake.folder.names(PENDING_DIR) == []
    )


def test_table_is_readable_as_plain_parquet(spark, lake, three_hours):
    lake.append(three_hours)

    parquet_df = spark.read.parquet(lake.folder.root)
    assert parquet_df.columns == LAKE_SCHEMA.names and parquet_df.count() == 4


def test_append_is_idempotent_per_commit_id(spark, lake, three_hours):
    first_commit = lake.append(three_hours, "batch-0")
    assert lake.append(three_hours, "batch-0") == first_commit
    lake.append(make_lake_df(spark, lake_row()), "batch-1")

    assert set(row_multiset(summarize_commits(lake))) == {
        ("2024-03-05", "05", 1, 1, True),
        ("2024-03-05", "12", 3, 2, True),
        (None, None, 1, 1, True),
    }
    assert lake.ledger().filter(F.col("committed_at").isNull()).isEmpty()


def test_retried_tasks_write_each_row_exactly_once(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("injected loss of a task")

    lake.append(
        make_incompressible_df(spark, 400).mapInArrow(fail_first_attempt, LAKE_SCHEMA),
        balance=False,
    )

    assert row_multiset(lake.read()) == row_multiset(make_incompressible_df(spark, 400))


def test_crash_before_commit_point_leaves_no_visible_rows(any_lake, three_hours):
    with crashing(any_lake.folder, "write_once"):
        any_lake.append(three_hours, "batch-0")
    assert any_lake.read().isEmpty()

    any_lake.append(three_hours, "batch-0")
    assert row_multiset(any_lake.read()) == row_multiset(three_hours)


@pytest.mark.parametrize(
    "method, when",
    [
        ("move", lambda _, target: "hr=05" in target),
        ("touch", None),
        ("move", into_the_ledger),
    ],
    ids=["between files", "before the markers", "before the ledger"],
)
def test_retry_recovers_from_crash_after_commit_point(
    any_lake, three_hours, method, when
):
    with crashing(any_lake.folder, method, when):
        any_lake.append(three_hours, "batch-0")

    any_lake.append(three_hours.limit(0), "batch-0")

    assert row_multiset(any_lake.read()) == row_multiset(three_hours)
    assert sorted_column_values(audit_ledger(any_lake), "sound") == [True] * 3


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("city_id"),
        lambda df: df.withColumnRenamed("city_id", "town_id"),
        lambda df: df.withColumn("hr", F.col("hr").cast("int")),
    ],
)
def test_append_rejects_schema_mismatch(lake, three_hours, change):
    with pytest.raises(SchemaMismatchError):
        lake.append(change(three_hours))


def test_append_rejects_path_traversal_in_commit_id(lake, three_hours):
    with pytest.raises(ValueError, match="file name"):
        lake.append(three_hours, "../elsewhere")


def test_rewrite_with_row_count_mismatch_leaves_table_unchanged(lake, three_hours):
    files = lake.append(three_hours).added
    mtimes_before = data_file_mtimes(lake)

    with pytest.raises(RowCountError):
        lake.replace(files, three_hours.limit(3), expected_rows=4, purpose="test")

    assert (
        data_file_mtimes(lake) == mtimes_before and lake.folder.names(STAGING_DIR) == []
    )


def test_replaced_files_are_retained_and_cannot_be_replaced_twice(
    any_lake, three_hours
):
    files = any_lake.append(three_hours).added
    rewrite = any_lake.replace(files, three_hours, expected_rows=4, purpose="test")

    with pytest.raises(ConcurrentRewriteError):
        any_lake.replace(files, three_hours, expected_rows=4, purpose="test")

    assert row_multiset(any_lake.read()) == row_multiset(three_hours)
    for file in files:
        assert any_lake.folder.is_file(
            f"{any_lake.retired}/{rewrite.commit_id}/{file.path}"
        )
    assert not any_lake.folder.uri(any_lake.retired).startswith(any_lake.folder.root)


def test_recovery_from_partial_rename_does_not_duplicate_rows(lake, three_hours):
    files = lake.append(three_hours).added
    content = (local_table_path(lake) / files[0].path).read_bytes()
    with crashing(lake.folder, "move", into_the_ledger):
        lake.replace(files, three_hours, expected_rows=4, purpose="test")
    (local_table_path(lake) / files[0].path).write_bytes(content)

    lake.recover()

    assert row_multiset(lake.read()) == row_multiset(three_hours)


def test_pending_append_completes_after_its_files_are_rewritten(lake, three_hours):
    with crashing(lake.folder, "move", into_the_ledger):
        lake.append(three_hours, "batch-0")
    lake.replace(lake.files(), three_hours, expected_rows=4, purpose="test")

    lake.append(three_hours, "batch-0")

    assert row_multiset(lake.read()) == row_multiset(three_hours)


def test_large_partition_is_split_by_max_file_size(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), max_file_bytes=100_000)

    lake.append(make_incompressible_df(spark, 8000))

    partition_stats = summarize_files(lake).first()
    assert partition_stats.row_count == lake.read().distinct().count() == 8000
    assert 50_000 < partition_stats.largest_file_bytes <= 125_000


def test_partition_within_size_limit_is_one_file_regardless_of_parallelism(spark, lake):
    (file,) = lake.append(make_incompressible_df(spark, 260_000)).added
    assert file.size > 32_000_000


def test_partition_above_size_limit_is_written_by_multiple_tasks(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), max_file_bytes=400_000)

    staged_paths = [
        file.staged_as
        for file in lake.append(make_incompressible_df(spark, 8000)).added
    ]

    assert (
        len({path.split("/part-")[1][:5] for path in staged_paths if "/0/" in path}) > 1
    )


def test_concurrent_appends_do_not_modify_session_config(spark, lake, three_hours):
    conf_before = spark.conf.getAll
    conf_snapshots = []
    original_write = DataFrameWriter.parquet
    write_barrier = threading.Barrier(
        2, action=lambda: conf_snapshots.append(spark.conf.getAll)
    )

    def write_after_barrier(writer, path):
        write_barrier.wait(60)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", write_after_barrier):
        map_concurrently(lake.append, [three_hours] * 2)

    assert (
        conf_snapshots == [conf_before]
        and spark.conf.getAll == conf_before
        and lake.read().count() == 8
    )


def test_read_between_prunes_partitions_outside_range(spark, lake):
    timestamps = [NOON_MS + hours * HOUR_MS for hours in (-1, 0, 11, 17, 18)]
    lake.append(
        make_lake_df(
            spark,
            *map(lake_row, [*timestamps, None]),
            lake_row(NOON_MS + DAY_MS, hr=None),
        )
    )

    result_df = lake.read_between(
        Hour.parse("2024-03-05T12"), Hour.parse("2024-03-06T05")
    )

    assert sorted_column_values(result_df, "hr") == ["05", "12", "23"]
    assert len(result_df.inputFiles()) == 3


def test_audit_detects_rows_that_bypassed_ledger(spark, lake, three_hours):
    lake.append(three_hours)
    untracked_df = make_lake_df(spark, lake_row(), lake_row(NOON_MS + HOUR_MS))
    untracked_df.write.partitionBy("dt", "hr").parquet(lake.folder.root, mode="append")

    failures_df = audit_ledger(lake).filter("NOT sound").drop("dt", "sound")

    assert sorted(failures_df.collect()) == [("12", 2, 3, True), ("13", 0, 1, False)]


def test_audit_detects_missing_files_and_markers(spark, lake, three_hours):
    _, noon_file, null_partition_file = lake.append(three_hours).added
    lake.append(make_lake_df(spark, lake_row()))
    for path in (
        noon_file.path,
        null_partition_file.path,
        "dt=2024-03-05/hr=05/_SUCCESS",
    ):
        (local_table_path(lake) / path).unlink()

    assert set(row_multiset(audit_ledger(lake).drop("dt"))) == {
        ("05", 1, 1, False, False),
        ("12", 3, 1, True, False),
        (None, 1, 0, True, False),
    }
