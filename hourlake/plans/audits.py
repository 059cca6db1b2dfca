"""Data quality checks on the tables in the data directory."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hourlake.audits import columns, lateness, partitions, records, topic
from hourlake.plans.working import (
    create_empty_lake,
    read_lookup_tables,
    new_checkpoint_path,
    raw_actions,
    open_retained_topic,
    topic_messages,
    user_actions,
)
from hourlake.sinks.lake import Hour
from hourlake.sources.tables import read_table
from hourlake.sources.topics import EARLIEST
from hourlake.streaming.ingest import MalformedMessageError, ingest_topic
from hourlake.streaming.runner import AVAILABLE_NOW

log = logging.getLogger(__name__)


def coercion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, truncated and clean values per coerced field."""
    return records.count_coercion_outcomes(raw_actions(spark, data_dir))


def date_field_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the dropped date field matches the action's time, per day."""
    return records.count_date_mismatches(read_table(spark, data_dir, "wire_events"))


def strict_ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run strict ingestion and report where each partition fails and the messages it blocks."""
    source = open_retained_topic(spark, data_dir)
    lake = create_empty_lake(spark)
    query = ingest_topic(
        source,
        lake,
        new_checkpoint_path(spark),
        start=EARLIEST,
        strict=True,
        trigger=AVAILABLE_NOW,
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if MalformedMessageError.__name__ not in str(exc):
            raise
        log.info("strict ingestion halted after %d rows", lake.read().count())
    return topic.find_strict_mode_failures(topic_messages(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined messages by reason and field, with counts and time ranges."""
    return topic.summarize_malformed_messages(topic_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, tombstones and resent messages per topic partition."""
    return topic.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types that producers actually send."""
    return topic.detect_schema_drift(topic_messages(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per hourly partition and how often they reopen it."""
    return lateness.summarize_late_arrivals(topic_messages(spark, data_dir))


def lateness_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each candidate watermark delay would drop, per topic partition."""
    return lateness.count_watermark_drops(topic_messages(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delay from event time to send time, per send hour."""
    return lateness.estimate_delay_quantiles(topic_messages(spark, data_dir))


def reconcile_topic_with_lake(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-10T12",
    end: str = "2024-03-11T00",
) -> DataFrame:
    """Count hourly events in the topic, in the lake and in only one, over a period both cover."""
    messages = topic_messages(spark, data_dir)
    actions = user_actions(spark, data_dir)
    return topic.reconcile(messages, actions, start, end)


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, sentinels, distinct values and maximum string length per day and column."""
    return columns.profile_columns(user_actions(spark, data_dir))


def lake_missing_hours(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-02-26T00",
    last: str = "2024-03-10T23",
) -> DataFrame:
    """Find the ranges of hours in a period for which the lake has no data."""
    period = Hour.parse(first), Hour.parse(last)
    return partitions.find_missing_hours(user_actions(spark, data_dir), *period)


def lake_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hour against the commit ledger and its marker for lost files and untracked writes."""
    metadata_tables = (
        read_table(spark, data_dir, name) for name in ("lake_commits", "lake_markers")
    )
    return partitions.compare_with_ledger(
        user_actions(spark, data_dir), *metadata_tables
    )


def orphan_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced city and product ids that are missing from the lookup tables."""
    return columns.find_orphan_ids(
        user_actions(spark, data_dir), *read_lookup_tables(spark, data_dir)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, sessions, products and keywords with a disproportionate share of the rows."""
    return columns.find_hot_keys(user_actions(spark, data_dir))
