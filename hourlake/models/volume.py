"""Forecast hourly row counts from daily seasonality, scaled for weekdays and weekends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.actions import action_time, happened_between
from hourlake.functions.clock import HOUR_MS, epoch_ms, partition_keys, period_start

_SATURDAY = 5


def forecast_volume(
    actions: DataFrame, start: str, cutoff: str, end: str, alert_ratio: float = 0.25
) -> DataFrame:
    """Return actual and expected row counts for each hour from ``cutoff`` up to ``end``.

    The forecast is trained on the hours from ``start`` up to ``cutoff``. Seasonal factors use
    medians to be robust to past outages and spikes. An hour is flagged ``too_low`` if its count is
    below ``alert_ratio`` times the expected count.
    """
    start_ms, cutoff_ms, end_ms = boundaries = (
        epoch_ms(start),
        epoch_ms(cutoff),
        epoch_ms(end),
    )
    if not start_ms < cutoff_ms < end_ms or any(
        boundary % HOUR_MS for boundary in boundaries
    ):
        raise ValueError("start, cutoff and end must be full hours, in that order")

    # There is only one row per hour, which bounds the size of the window partitions below.
    hourly_counts = _count_hourly_rows(actions, start_ms, end_ms)
    training_count = F.when(F.col("hour_ms") < cutoff_ms, F.col("actual_rows"))
    day_type_window = Window.partitionBy(F.weekday("dt") >= _SATURDAY)
    mean_count = F.avg(training_count)
    level = F.coalesce(
        mean_count.over(day_type_window), mean_count.over(Window.partitionBy())
    )
    seasonality = F.median(F.try_divide(training_count, F.col("level"))).over(
        Window.partitionBy("hr")
    )
    is_too_low = F.col("actual_rows") < F.col("expected_rows") * alert_ratio
    return (
        hourly_counts.withColumn("level", level)
        .withColumn("expected_rows", F.col("level") * F.coalesce(seasonality, F.lit(1)))
        .filter(F.col("hour_ms") >= cutoff_ms)
        .select("dt", "hr", "actual_rows", "expected_rows", is_too_low.alias("too_low"))
    )


def _count_hourly_rows(actions: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Count ``actual_rows`` for every hour in the period, filling empty hours with 0."""
    counts = (
        actions.filter(happened_between(start_ms, end_ms))
        .groupBy(period_start(action_time(), HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("actual_rows"))
    )
    all_hours = actions.sparkSession.range(start_ms, end_ms, HOUR_MS, 1).toDF("hour_ms")
    hourly_counts = all_hours.join(counts, "hour_ms", "left").fillna(0, "actual_rows")
    return hourly_counts.select("*", *partition_keys(F.col("hour_ms")))
