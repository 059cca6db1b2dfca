"""Compare each plan's output with its reference SQL query."""

import pytest

from hourlake.plans.index import PLANS
from hourlake.plans.sql import render_statement, list_statement_names
from tests.support.compare import assert_matches_sql
from tests.support.odd_tables import write_tables
from tests.support.session import sample_tables_dir

# These plans salt hot keys or choose between a broadcast join and a shuffle join.
SIZE_DEPENDENT = [
    "backfill_log_into_lake",
    "lake_deduplicate",
    "linked_user_groups",
    "orphan_lookup_ids",
    "purchase_funnel",
    "search_click_attribution",
    "strict_ingest_check",
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-tables"), {})


@pytest.mark.parametrize("name", list_statement_names())
def test_matches_sql_on_sample_tables(spark, name):
    data_dir = sample_tables_dir("sf0.001")
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, render_statement(name))


@pytest.mark.parametrize("name", list_statement_names())
def test_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    assert_matches_sql(
        PLANS[name](spark, odd_tables), odd_tables, render_statement(name)
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_on_large_table_code_paths(
    spark, odd_tables, everything_is_large, name
):
    assert_matches_sql(
        PLANS[name](spark, odd_tables), odd_tables, render_statement(name)
    )


@pytest.mark.parametrize("name", PLANS)
def test_handles_empty_tables(spark, empty_tables, name):
    result_df = PLANS[name](spark, empty_tables)
    if name in list_statement_names():
        assert_matches_sql(result_df, empty_tables, render_statement(name))
    else:
        assert result_df.count() == (72 if name == "hourly_volume_forecast" else 0)
