"""Who the users are: how many, how loyal, how fast, and which accounts belong together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.actions import (
    action_time,
    happened_between,
    has_session,
    has_time,
    has_user,
)
from hourlake.functions.basics import integer_divide
from hourlake.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    format_epoch_day,
    epoch_ms,
    period_start,
    utc_date,
)
from hourlake.operators.frames import merge_group_key
from hourlake.operators.graphs import connected_components
from hourlake.operators.salting import key_totals, salted_join, with_key_totals
from hourlake.session import cut_lineage

_WINDOWS_PER_BUCKET = 10
# A sketch is exact up to 2^15 users; beyond that its standard error is about 0.55 percent.
_SKETCH_SIZE_LOG2 = 15


def cohort_retention(actions: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """For each day's cohort of first-seen users, how many are active on each later day.

    Only actions from ``first_day`` to ``last_day`` count, which keeps wrong clocks out.
    """
    in_period = happened_between(epoch_ms(first_day), epoch_ms(last_day) + DAY_MS)
    day = F.floor(action_time() / DAY_MS).cast("int").alias("day")
    # From here on a user, like a cohort below, has at most one row per day of the period.
    active_days = (
        actions.filter(has_user() & in_period).select("user_id", day).distinct()
    )
    cohorts = (
        active_days.withColumn(
            "cohort", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", (F.col("day") - F.col("cohort")).alias("day_offset"))
        .agg(F.count("*").alias("user_count"))
    )
    cohort_size = F.max("user_count").over(Window.partitionBy("cohort"))
    return cohorts.select(
        format_epoch_day(F.col("cohort")).alias("cohort_dt"),
        "day_offset",
        "user_count",
        (F.col("user_count") / cohort_size).alias("retained_share"),
    )


def detect_burst_users(
    actions: DataFrame, window_ms: int = MINUTE_MS, min_peak: int = 30
) -> DataFrame:
    """The users who act at ``min_peak`` or more distinct moments within some ``window_ms``.

    A user's moments are counted in slices of time. Each slice also borrows the first window's worth
    of the next one, so every window is complete in the slice where it starts.
    """
    span = window_ms * _WINDOWS_PER_BUCKET
    borrowed = F.col("borrowed")
    into_slice = action_time() % span
    is_lent = (into_slice < window_ms).cast("int")
    moments = (
        actions.filter(has_user() & has_time())
        .select("user_id", "action_time_ms")
        .distinct()
        .withColumn("borrowed", F.explode(F.sequence(F.lit(0), is_lent)))
        .withColumn("slice", integer_divide(action_time(), span) - borrowed)
        .withColumn("position", into_slice + borrowed * span)
    )

    # A sliding frame is counted anew for each row; the difference of two growing ones is not.
    in_slice = Window.partitionBy("user_id", "slice").orderBy("position")
    to_window_end = in_slice.rangeBetween(Window.unboundedPreceding, window_ms - 1)
    in_window = F.count("*").over(to_window_end) - F.row_number().over(in_slice) + 1
    by_count = (
        moments.withColumn("in_window", in_window)
        .filter(borrowed == 0)
        .groupBy("user_id", "in_window")
        .agg(F.min(action_time()).alias("start_ms"), F.count("*").alias("moments"))
    )
    peaks = by_count.groupBy("user_id").agg(
        F.max("in_window").alias("peak_count"),
        F.max_by("start_ms", "in_window").alias("peak_start_ms"),
        F.sum("moments").alias("moment_count"),
    )
    return peaks.filter(F.col("peak_count") >= min_peak)


def daily_user_sketches(actions: DataFrame) -> DataFrame:
    """Per UTC day, the rows of signed-in users and a theta sketch of those users."""
    days = (
        actions.filter(has_user() & has_time())
        .withColumns(
            {"day_ms": period_start(action_time(), DAY_MS), "group": merge_group_key()}
        )
        .groupBy("day_ms", "group")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("users"),
        )
        .groupBy("day_ms")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_union_agg("users", _SKETCH_SIZE_LOG2).alias("users"),
        )
    )
    return days.select(utc_date(F.col("day_ms")).alias("dt"), "row_count", "users")


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimated users per day and per trailing week, from ``daily_user_sketches`` alone.

    A day may have several sketches, as when late rows were summarised separately.
    """

    def estimate(users: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(users, _SKETCH_SIZE_LOG2))

    is_own_day = F.col("days_ahead") == 0
    weeks = (
        sketches.withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("dt", "days_ahead").cast("string").alias("dt"))
        .agg(
            F.sum(F.when(is_own_day, F.col("row_count"))).alias("row_count"),
            estimate(F.when(is_own_day, F.col("users"))).alias("daily_users"),
            estimate(F.col("users")).alias("weekly_users"),
        )
    )
    return weeks.filter(F.col("row_count").isNotNull())


def find_linked_accounts(actions: DataFrame) -> DataFrame:
    """Each user's group of accounts that share sessions, directly or through other accounts.

    A group is named by its smallest user id. The users of a session are linked to its smallest one,
    which connects them just as well as linking every two of them.
    """
    signed_in = actions.filter(has_user()).select("session_id", "user_id")
    sessions = key_totals(
        signed_in.filter(has_session()),
        ["session_id"],
        F.min("user_id").alias("smallest"),
        F.max("user_id").alias("largest"),
    )
    shared = cut_lineage(sessions.filter(F.col("smallest") < F.col("largest")))
    sharers = salted_join(signed_in, shared, ["session_id"], sizes=shared)
    links = sharers.select("smallest", "user_id").toDF("a", "b")

    members = cut_lineage(connected_components(links).toDF("user_id", "component"))
    groups = with_key_totals(members, ["component"], F.min("user_id").alias("group_id"))
    return (
        signed_in.select("user_id")
        .distinct()
        .join(groups, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("key_rows", F.lit(1)).alias("group_size"),
        )
    )
