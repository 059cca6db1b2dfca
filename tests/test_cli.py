import pytest

from hourlake.cli import build_parser, main
from hourlake.cli.options import open_topic, build_trigger
from hourlake.sources.topics import KafkaTopic
from hourlake.streaming.hourly import HourlyAudience, HourlyCounts
from hourlake.streaming.runner import EVERY_MINUTE
from hourlake.streaming.views import UserStates
from tests.support.compare import sorted_column_values, data_file_mtimes
from tests.support.rows import (
    lake_row,
    make_lake_df,
    make_log_line,
    make_message,
    send,
    write_log,
)

FROM_EARLIEST_ARGS = "--checkpoint ~/checkpoint --start earliest --once"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_logs_are_previewed_published_and_ingested(run, logs, lake):
    write_log(
        logs / "a.txt", make_log_line(user_id=4), '"open', make_log_line(user_id=5)
    )

    (preview_line,) = run("preview --logs ~/logs --records 1").splitlines()
    report = run("publish --logs ~/logs --topic ~/topic --journal ~/journal")
    run(f"ingest --topic ~/topic --lake ~/lake {FROM_EARLIEST_ARGS}")

    assert (
        "'user_id': 4" in preview_line and report == "2 records sent, 1 lines failed\n"
    )
    assert sorted_column_values(lake.read(), "user_id") == [4, 5]


def test_partial_file_publish_is_rejected(run):
    with pytest.raises(SystemExit):
        run("publish --logs ~/logs --topic ~/topic --journal ~/journal --first 1")


def test_insert_loads_topic_into_catalog_table(spark, run, topic):
    send(topic, make_message(user_id=6))

    run(f"insert --topic ~/topic --lake ~/lake --table shop {FROM_EARLIEST_ARGS}")

    assert spark.sql("SELECT user_id FROM shop WHERE hr = '12'").collect() == [(6,)]

    send(topic, make_message(user_id=7, device="tv"))
    run("add-fields --lake ~/lake device:string")
    run(f"insert --topic ~/topic --lake ~/lake --table shop {FROM_EARLIEST_ARGS}")

    assert sorted_column_values(spark.table("shop"), "device") == [None, "tv"]


def test_erase_deletes_accounts_listed_in_file(spark, run, lake, tmp_path):
    lake.append(
        make_lake_df(
            spark, lake_row(user_id=1), lake_row(user_id=2), lake_row(user_id=-1)
        )
    )
    write_log(tmp_path / "accounts", "2", "3")

    assert run("erase --lake ~/lake --accounts ~/accounts") == "2 rows erased\n"
    assert sorted_column_values(lake.read(), "user_id") == [1]


def test_maintenance_jobs_repair_lake_loaded_by_three_ingestion_paths(run, logs, lake):
    write_log(logs / "a.txt", make_log_line(user_id=1), make_log_line("2020-01-01"))
    run("run --logs ~/logs --topic ~/topic --lake ~/lake --state ~/state --once")
    run("watch --logs ~/logs --lake ~/lake --checkpoint ~/checkpoint --once")
    assert run("load --logs ~/logs/*.txt --lake ~/lake") == "2 rows loaded\n"
    assert lake.read().count() == 6
    write_log(logs / "b.txt", make_log_line(user_id=2))

    for job in (
        "deduplicate --between 2024-03-05T00 2024-03-05T23",
        "backfill --logs ~/logs",
        "replay --topic ~/topic --checkpoint ~/replay",
        "repair",
        "refile",
        "expire --before 2024-01-01",
        "compact",
        "verify",
    ):
        run(f"{job} --lake ~/lake")

    assert (
        sorted_column_values(lake.read(), "user_id") == [1, 2]
        and len(data_file_mtimes(lake)) == 1
    )
    assert run("republish --lake ~/lake --topic ~/history") == "2 messages sent\n"


def test_verify_fails_on_rows_missing_from_ledger(spark, run, lake):
    make_lake_df(spark, lake_row()).write.partitionBy("dt", "hr").parquet(
        lake.folder.root
    )

    with pytest.raises(SystemExit, match="1 hours disagree"):
        run("verify --lake ~/lake")


def test_builds_derived_tables_from_lake(spark, run, lake, tmp_path):
    lake.append(make_lake_df(spark, lake_row(city_id=1, order_product_ids="7")))
    write_log(tmp_path / "cities", "1 Åby north")
    write_log(tmp_path / "products", "7\ttea\town")

    run("enrich --lake ~/lake --cities ~/cities --products ~/products --output ~/wide")
    run("product-lines --lake ~/lake --products ~/products --output ~/lines")
    run("local-time --lake ~/lake --zone Asia/Tokyo --output ~/local")
    run("refresh --lake ~/lake --output ~/audience --once")

    assert spark.read.parquet(str(tmp_path / "wide")).first().area == "north"
    assert spark.read.parquet(str(tmp_path / "lines")).first().seller_type == "own"
    assert (tmp_path / "local/dt=2024-03-05/hr=21/_SUCCESS").exists()
    assert (
        HourlyAudience(lake, str(tmp_path / "audience")).read().first().user_count == 1
    )


def test_follow_updates_view_from_topic(spark, run, topic, tmp_path):
    send(topic, make_message(user_id=3))

    run("follow user-states --topic ~/topic --output ~/users --start earliest --once")

    assert sorted_column_values(
        UserStates(spark, str(tmp_path / "users")).read(), "user_id"
    ) == [3]


def test_hourly_counts_can_bootstrap_from_lake(spark, run, topic, lake, tmp_path):
    lake.append(make_lake_df(spark, lake_row(), lake_row()))
    send(topic, make_message())

    for start in ("--start earliest", ""):
        run(
            f"follow hourly-counts --lake ~/lake --topic ~/topic --output ~/n {start} --once"
        )

    assert sorted_column_values(
        HourlyCounts(spark, str(tmp_path / "n")).read(), "row_count"
    ) == [3]


def test_query_accepts_only_declared_parameters(spark, run, odd_tables, tmp_path):
    period_args = "--set first=2030-01-01T22 --set last=2030-01-02T01"
    run(f"query lake_missing_hours --data {odd_tables} {period_args} --output ~/gaps")

    gaps = spark.read.parquet(str(tmp_path / "gaps")).collect()
    assert gaps == [("2030-01-01", "22", "2030-01-02", "01", 4)]
    with pytest.raises(SystemExit, match="zone"):
        run(f"query lake_missing_hours --data {odd_tables} --set zone=UTC")


def test_reads_broker_and_bucket_from_args_file(spark, tmp_path):
    args_file = tmp_path / "shop.args"
    write_log(
        args_file,
        "# These addresses are made up.",
        "--servers broker:9092 --topic actions --group landing",
        "--kafka-option kafka.security.protocol=SSL",
        "--lake s3a://shop/actions",
    )

    args = build_parser().parse_args(
        ["ingest", f"@{args_file}", "--checkpoint", "s3a://shop/state"]
    )

    ssl_options = {"kafka.security.protocol": "SSL"}
    expected = KafkaTopic(
        spark, "broker:9092", "actions", "landing", options=ssl_options
    )
    assert open_topic(spark, args) == expected
    assert (args.start, args.max_file_mb, build_trigger(args)) == (
        "latest",
        100,
        EVERY_MINUTE,
    )
