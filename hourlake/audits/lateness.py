"""Metrics for late-arriving and out-of-order actions in a topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    partition_keys,
    period_start,
    utc_date,
    utc_hour,
)
from hourlake.operators.frames import broadcast_if_few_rows
from hourlake.operators.sequences import running_max
from hourlake.operators.wire import decode_valid_actions
from hourlake.session import cut_lineage

_OFFSETS_PER_SLICE = 50_000
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (50, 95, 99)
# Quantiles are estimated as doubles, which can lose integer precision above this value.
_MAX_SAFE_INTEGER = 2**53 - 1


def summarize_late_arrivals(messages: DataFrame) -> DataFrame:
    """For each hourly partition, summarize the rows sent after the hour ended.

    Partitions are committed once a minute, so ``reopen_count`` is the number of distinct minutes in
    which late rows were sent.
    """
    send_time = F.col("sent_ms")
    event_time = F.col("action_time")
    late_minute = F.when(
        period_start(send_time, HOUR_MS) > event_time,
        period_start(send_time, MINUTE_MS),
    )
    return (
        _filter_timestamped_messages(messages)
        .groupBy(*partition_keys(event_time))
        .agg(
            F.count("*").alias("row_count"),
            F.count(late_minute).alias("late_count"),
            F.count_distinct(late_minute).alias("reopen_count"),
            F.max(send_time - event_time).alias("max_delay_ms"),
        )
    )


def count_watermark_drops(
    messages: DataFrame, thresholds_seconds: Sequence[int] = (0, 60, 600, 3600, 86400)
) -> DataFrame:
    """Count the messages a watermark would drop, per topic partition and delay threshold.

    Actions timestamped after their send time (clock skew) are excluded, since they would advance
    the watermark prematurely.
    """
    event_time = F.col("action_time")
    valid_messages = cut_lineage(
        _filter_timestamped_messages(messages)
        .filter(event_time <= F.col("sent_ms"))
        .drop("sent_ms")
    )
    is_dropped = (
        F.col("running_max") - event_time
        > F.col("limit_seconds").cast("bigint") * SECOND_MS
    )
    return (
        running_max(
            valid_messages,
            "partition_id",
            "msg_offset",
            "action_time",
            _OFFSETS_PER_SLICE,
        )
        .withColumn("limit_seconds", F.explode(F.lit(sorted(set(thresholds_seconds)))))
        .groupBy("partition_id", "limit_seconds")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_dropped).alias("lost_count"),
        )
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delay from event time to send time, per send hour.

    Each estimate is a delay actually observed in that hour.
    """
    send_time = F.col("sent_ms")
    hour = F.col("hour_ms")
    quantile_names = [f"p{percentile}_ms" for percentile in _PERCENTILES]
    delays = _filter_timestamped_messages(messages).select(
        period_start(send_time, HOUR_MS), send_time - F.col("action_time")
    )
    delays = delays.toDF("hour_ms", "delay")
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    estimates = F.percentile_approx("delay", probabilities, _QUANTILE_ACCURACY)
    quantiles = (estimates[i].alias(name) for i, name in enumerate(quantile_names))
    hourly_stats = delays.groupBy(hour).agg(
        F.count("*").alias("message_count"), *quantiles
    )
    return _snap_to_observed_delays(
        cut_lineage(hourly_stats), delays, quantile_names
    ).select(
        utc_date(hour).alias("sent_dt"),
        utc_hour(hour).alias("sent_hr"),
        "message_count",
        *quantile_names,
    )


def _snap_to_observed_delays(
    hourly_stats: DataFrame, delays: DataFrame, quantile_names: Sequence[str]
) -> DataFrame:
    """Replace estimates that may have lost precision as doubles with the nearest observed delay."""
    is_exact = (F.least(*quantile_names) >= -_MAX_SAFE_INTEGER) & (
        F.greatest(*quantile_names) <= _MAX_SAFE_INTEGER
    )
    inexact_stats = hourly_stats.filter(~is_exact)
    if not (inexact_count := inexact_stats.count()):
        return hourly_stats

    def find_nearest_delay(name: str) -> Column:
        distance = F.abs(F.col("delay").cast("decimal(20)") - F.col(name))
        return F.min_by("delay", F.struct(distance, "delay")).alias(name)

    joined = delays.join(broadcast_if_few_rows(inexact_stats, inexact_count), "hour_ms")
    corrected_stats = joined.groupBy("hour_ms", "message_count").agg(
        *map(find_nearest_delay, quantile_names)
    )
    return hourly_stats.filter(is_exact).unionByName(corrected_stats)


def _filter_timestamped_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages that have a non-negative event time."""
    actions = decode_valid_actions(messages, numbers_only=True).filter(
        F.col("action_time") >= 0
    )
    sent_ms = F.unix_millis("sent_at").alias("sent_ms")
    return actions.select("partition_id", "msg_offset", "action_time", sent_ms)
