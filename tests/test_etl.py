import time

from hourlake.functions.actions import folded_keyword, mentioned_ids
from hourlake.functions.clock import HOUR_MS, epoch_ms
from hourlake.operators.enrich import explode_product_lines
from hourlake.operators.etl import to_actions, to_lake_rows, with_processing_time
from hourlake.schemas import (
    BAD_TIME_MS,
    LAKE_SCHEMA,
    PRODUCTS_SCHEMA,
    WIRE_SCHEMA,
    require_schema,
)
from hourlake.sinks.catalog import lake_rows_query, register_source
from tests.support.compare import row_multiset, evaluate
from tests.support.rows import NOON_MS, action, make_df, lake_row, make_lake_df

HOUR_PARTITION_CASES = {
    1600000000000: ("2020-09-13", "12"),
    epoch_ms("2024-03-05 05:59:59.999"): ("2024-03-05", "05"),
    0: ("1970-01-01", "00"),
    -999: ("1970-01-01", "00"),
    -1000: ("1969-12-31", "23"),
    BAD_TIME_MS: ("1677-09-21", "00"),
    epoch_ms("9999-12-31 23:59:59.999"): ("9999-12-31", "23"),
    2**63 - 1: (None, None),
    -(2**63): (None, None),
    None: (None, None),
}


def test_partitions_by_utc_hour_with_seconds_truncated_toward_zero(spark):
    lake_df = to_lake_rows(
        make_df(
            spark,
            WIRE_SCHEMA,
            [action(ts, date=NOON_MS) for ts in HOUR_PARTITION_CASES],
        )
    )

    require_schema(lake_df, LAKE_SCHEMA)
    assert {
        row.action_time_ms: (row.dt, row.hr) for row in lake_df.collect()
    } == HOUR_PARTITION_CASES


def test_lake_rows_query_matches_dataframe_transform(spark):
    actions_df = make_df(
        spark,
        WIRE_SCHEMA,
        [action(ts, search_keyword="") for ts in HOUR_PARTITION_CASES],
    )
    register_source(actions_df, "some_actions")

    assert row_multiset(spark.sql(lake_rows_query("some_actions"))) == row_multiset(
        to_lake_rows(actions_df)
    )


def test_to_actions_sets_date_to_midnight_or_propagates_invalid_time(spark):
    actions_df = to_actions(
        make_lake_df(spark, lake_row(NOON_MS), lake_row(-5), lake_row(None))
    )

    require_schema(actions_df, WIRE_SCHEMA)
    dates = dict(actions_df.select("action_time", "date").collect())
    assert dates == {NOON_MS: NOON_MS - 12 * HOUR_MS, -5: -5, None: None}


def test_lag_is_null_without_valid_event_time(spark):
    start_ms = time.time_ns() // 10**6
    rows = with_processing_time(
        make_df(spark, WIRE_SCHEMA, map(action, [NOON_MS, -1, None]))
    ).collect()

    assert all(start_ms <= row.proc_time_ms <= time.time() * 1000 for row in rows)
    assert [row.lag_ms for row in rows] == [rows[0].proc_time_ms - NOON_MS, None, None]


def test_mentioned_ids_keeps_only_entries_of_one_to_nine_digits(spark):
    expected = {
        None: None,
        "": [],
        "3,1,3": [3, 1, 3],
        " 012 ,,7": [12, 7],
        "12.0,-1,+1,x1,1 2,\t5,１": [],
        "999999999,1000000000": [999999999],
        "5\n": [],
    }
    assert evaluate(spark, mentioned_ids, expected) == expected


def test_folded_keyword_normalizes_only_case_and_ascii_whitespace(spark):
    expected = {" Green\t\n TEA ": "green tea", "É　É": "é　é", " \t": ""}
    assert evaluate(spark, folded_keyword, expected) == expected


def test_product_lines_count_mentions_and_preserve_duplicate_actions(spark):
    order = lake_row(order_product_ids="7,2,07,x", pay_product_ids="2")
    products_df = make_df(
        spark, PRODUCTS_SCHEMA, [{"product_id": 2, "seller_type": "own"}]
    )

    lines_df = explode_product_lines(
        make_lake_df(spark, order, order, lake_row(order_product_ids="")), products_df
    )

    assert row_multiset(
        lines_df, "stage", "product_id", "mention_count", "seller_type"
    ) == {
        ("order", 7, 2, None): 2,
        ("order", 2, 1, "own"): 2,
        ("pay", 2, 1, "own"): 2,
    }
