"""Hourly and daily site traffic reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import (
    ACTION_TYPES,
    action_time,
    folded_keyword,
    has_time,
    is_search,
    action_type_counts,
    session_id_or_null,
    user_id_or_null,
)
from hourlake.functions.clock import utc_date
from hourlake.operators.frames import with_column_evaluated_once
from hourlake.operators.ranking import top_per_group
from hourlake.schemas import PARTITION_KEYS


def hourly_traffic(actions: DataFrame) -> DataFrame:
    """Count rows, exact distinct users and sessions, and actions by type per hourly partition."""
    # Two distinct counts expand their input threefold, so pre-aggregate by user and session.
    visitor_counts = actions.groupBy(*PARTITION_KEYS, "user_id", "session_id").agg(
        F.count("*").alias("row_count"), *action_type_counts()
    )
    return visitor_counts.groupBy(*PARTITION_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct(user_id_or_null()).alias("user_count"),
        F.count_distinct(session_id_or_null()).alias("session_count"),
        *(
            F.sum(f"{action_type}_count").alias(f"{action_type}_count")
            for action_type in ACTION_TYPES
        ),
    )


def top_keywords(actions: DataFrame, per_day: int = 20) -> DataFrame:
    """Return the most searched keywords per UTC day, with search and distinct user counts.

    Keywords are normalised for case and whitespace.
    """
    searches = with_column_evaluated_once(
        actions.filter(is_search() & has_time()),
        "keyword",
        folded_keyword(F.col("search_keyword")),
    )
    keyword_counts = (
        searches.filter(F.col("keyword") != "")
        .groupBy(utc_date(action_time()).alias("dt"), "keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct(user_id_or_null()).alias("user_count"),
        )
    )
    ranked = top_per_group(
        keyword_counts, ["dt"], [F.desc("search_count"), "keyword"], per_day
    )
    return ranked.select("dt", "place", "keyword", "search_count", "user_count")
