"""Reports on browser sessions.

A bot session can account for a large share of all rows. To avoid data skew, these reports never
process a whole session in one task. See ``operators.sequences`` and ``operators.salting``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.actions import (
    action_time,
    has_page,
    has_session,
    has_user,
    in_session_timeline,
    is_click,
    is_order,
    is_payment,
    is_search,
    action_type_counts,
)
from hourlake.functions.clock import utc_date
from hourlake.operators.salting import key_totals, salted_join
from hourlake.operators.sequences import TIME_BUCKET_MS, as_of_join, count_transitions
from hourlake.session import cut_lineage

_SAMPLE_BUCKETS = 1_000_000_000


def session_summary(actions: DataFrame) -> DataFrame:
    """Return each session's user, time range, entry and exit pages, and action counts by type.

    A session is attributed to its first signed-in user.
    """
    user_event = F.when(has_user(), F.struct("action_time_ms", "user_id"))
    page_view = F.when(has_page(), F.struct("action_time_ms", "page_id"))
    return (
        actions.filter(in_session_timeline())
        .groupBy("session_id")
        .agg(
            F.min(user_event)["user_id"].alias("user_id"),
            F.min(action_time()).alias("start_ms"),
            F.max(action_time()).alias("end_ms"),
            F.count("*").alias("row_count"),
            F.min(page_view)["page_id"].alias("entry_page"),
            F.max(page_view)["page_id"].alias("exit_page"),
            *action_type_counts(),
        )
    )


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions reaching each funnel stage (search, click, order, pay) by start date.

    The funnel is evaluated from both ends, which takes two passes instead of four: it is complete
    if the first click after the first search is no later than the last order before the last
    payment. Tied timestamps count as in sequence. Only sessions with an order need the second pass.
    """
    event_time = action_time()
    events = actions.filter(in_session_timeline())
    sessions = cut_lineage(
        key_totals(
            events,
            ["session_id"],
            utc_date(F.min(event_time)).alias("start_dt"),
            F.min(F.when(is_search(), event_time)).alias("first_search"),
            F.max(F.when(is_click(), event_time)).alias("last_click"),
            F.max(F.when(is_order(), event_time)).alias("last_order"),
            F.max(F.when(is_payment(), event_time)).alias("last_payment"),
        )
    )
    first_search = F.col("first_search")
    clicked_after_search = F.col("last_click") >= first_search
    upper_funnel = sessions.select(
        "start_dt",
        F.lit(True).alias("session_count"),
        first_search.isNotNull().alias("searched"),
        clicked_after_search.alias("clicked"),
    )

    order_sessions = sessions.filter(
        clicked_after_search & (F.col("last_order") >= first_search)
    )
    first_click = F.min(F.when(is_click() & (event_time >= first_search), event_time))
    last_paid_order = F.max(
        F.when(is_order() & (event_time <= F.col("last_payment")), event_time)
    )
    lower_funnel = (
        salted_join(
            events.filter(is_click() | is_order()),
            order_sessions,
            ["session_id"],
            sizes=order_sessions,
        )
        .groupBy("session_id", "start_dt")
        .agg(
            (F.max("last_order") >= first_click).alias("ordered"),
            (last_paid_order >= first_click).alias("paid"),
        )
    )

    stages = ("session_count", "searched", "clicked", "ordered", "paid")
    return (
        upper_funnel.unionByName(lower_funnel, allowMissingColumns=True)
        .groupBy(F.col("start_dt").alias("dt"))
        .agg(*(F.count_if(stage).alias(stage) for stage in stages))
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions between consecutive page views within a session.

    ``move_rate`` is relative to all views of ``from_page``, including those that end a session.
    """
    page_views = actions.filter(in_session_timeline() & has_page())
    transitions = count_transitions(
        page_views, "session_id", "action_time_ms", "page_id", TIME_BUCKET_MS
    )
    total_views = F.sum("move_count").over(Window.partitionBy("from_page"))
    return (
        transitions.toDF("from_page", "to_page", "move_count")
        .withColumn("move_rate", F.col("move_count") / total_views)
        .filter(F.col("to_page").isNotNull())
    )


def click_attribution(actions: DataFrame) -> DataFrame:
    """Attribute each product click to the session's latest search at or before it, if any.

    Ties between searches with the same timestamp go to the lexicographically greatest keyword.
    """
    events = actions.filter(in_session_timeline())
    clicks = events.filter(is_click()).select(
        "session_id", "action_time_ms", "click_product_id"
    )
    searches = (
        events.filter(is_search())
        .groupBy("session_id", "action_time_ms")
        .agg(F.max("search_keyword").alias("search_keyword"))
    )
    return as_of_join(
        clicks, searches, "session_id", "action_time_ms", TIME_BUCKET_MS
    ).select(
        *clicks.columns,
        "latest.search_keyword",
        F.col("latest.action_time_ms").alias("search_time_ms"),
    )


def sample_sessions(actions: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample approximately ``share`` of the sessions and return all of their rows.

    Sampling hashes the session id and ``seed``, so it needs no shuffle and is stable as rows are
    added. For a given seed, a larger sample is a superset of every smaller one.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), "session_id"), F.lit(_SAMPLE_BUCKETS)
    )
    return actions.filter(has_session() & (bucket < int(share * _SAMPLE_BUCKETS)))
