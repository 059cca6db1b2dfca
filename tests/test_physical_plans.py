"""Test physical plan properties that query results alone cannot verify."""

import re

import pytest

from hourlake.operators.etl import to_lake_rows
from hourlake.operators.frames import broadcast_if_small
from hourlake.operators.log_scan import records, scan_lines
from hourlake.operators.normalize import normalize
from hourlake.operators.wire import decode, encode, decode_valid_actions
from hourlake.plans import audits, ingestion, reports
from hourlake.session import using_settings
from hourlake.sources.tables import read_table
from tests.support.session import sample_tables_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_log_to_lake_transform_has_no_shuffle_or_python_udf(spark, odd_tables, plan_of):
    encoded_df = encode(
        normalize(records(scan_lines(read_table(spark, odd_tables, "log_lines"))))
    )
    plan = plan_of(to_lake_rows(decode_valid_actions(encoded_df.select("value"))))

    assert not re.search("Exchange|Python", plan)


def test_filters_on_decoded_fields_do_not_reparse_json(spark, odd_tables, plan_of):
    messages_df = read_table(spark, odd_tables, "topic_messages")
    filtered_plan = plan_of(
        decode_valid_actions(messages_df).filter("user_id > 0 AND partition_id = 1")
    )

    assert filtered_plan.count("from_json") == plan_of(decode(messages_df)).count(
        "from_json"
    )
    assert "EqualTo(partition_id,1)" in filtered_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, plan_of):
    retention_plan = plan_of(reports.user_retention(spark, odd_tables))
    reconciliation_plan = plan_of(audits.reconcile_topic_with_lake(spark, odd_tables))

    assert "ReadSchema: struct<user_id:int,action_time_ms:bigint>" in retention_plan
    assert (
        "LessThan(action_time_ms," in retention_plan
        and "LessThan(action_time_ms," in reconciliation_plan
    )


@pytest.mark.parametrize(
    "ranking", [ingestion.preview_action_log, reports.top_search_keywords]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, odd_tables, plan_of, ranking
):
    assert re.search("WindowGroupLimit .* Partial", plan_of(ranking(spark, odd_tables)))


def test_session_summary_uses_partial_aggregation_and_one_shuffle(
    spark, odd_tables, plan_of
):
    plan = plan_of(reports.session_summary(spark, odd_tables))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


@pytest.mark.parametrize("stage", [ingestion.normalize_actions, ingestion.wire_decode])
def test_parsing_has_no_shuffle_at_any_scale(spark, plan_of, stage):
    for scale in ("sf0.001", "sf0.1"):
        assert "Exchange" not in plan_of(stage(spark, sample_tables_dir(scale)))


def test_only_small_lookups_are_broadcast(spark, plan_of):
    small_df = spark.range(100_000)
    large_df = spark.range(10**9)

    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(large_df.join(broadcast_if_small(small_df), "id"))
        assert "Broadcast" not in plan_of(
            small_df.join(broadcast_if_small(large_df), "id")
        )
