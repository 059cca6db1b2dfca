"""Plans that read, maintain and derive tables from a lake of the actions in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.audits.partitions import compute_partition_growth, outer_join_by_hour
from hourlake.jobs import derive, maintenance
from hourlake.jobs.erasure import erase_users
from hourlake.jobs.merge import backfill
from hourlake.jobs.quarantine import quarantine_table, repair_quarantine
from hourlake.operators.enrich import LOOKUP_COLUMNS
from hourlake.operators.etl import to_lake_rows
from hourlake.operators.wire import filter_malformed_messages
from hourlake.plans import working
from hourlake.reports.users import detect_burst_users
from hourlake.schemas import LAKE_SCHEMA, PARTITION_KEYS
from hourlake.session import new_work_dir
from hourlake.sinks.lake import Hour
from hourlake.sources.tables import read_table
from hourlake.streaming.hourly import HourlyAudience
from hourlake.streaming.ingest import replay_topic


def lake_partition_read(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-03-04T22",
    last: str = "2024-03-06T09",
) -> DataFrame:
    """Read the rows in a range of hours, scanning only the matching partitions."""
    return working.create_working_lake(spark, data_dir).read_between(
        Hour.parse(first), Hour.parse(last)
    )


def backfill_log_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill log events missing from the lake and report the growth of each hourly partition."""
    lake = working.create_working_lake(spark, data_dir)
    backfill(working.log_lines(spark, data_dir), lake)
    return compute_partition_growth(working.user_actions(spark, data_dir), lake.read())


def replay_topic_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into the lake and return the inserted rows."""
    topic = working.open_retained_topic(spark, data_dir)
    lake = working.create_working_lake(spark, data_dir)
    query = replay_topic(topic, lake, working.new_checkpoint_path(spark))
    query.awaitTermination()
    return lake.read().filter(F.col("_metadata.file_name").startswith(str(query.id)))


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's malformed messages, then ingest and return the repairable ones."""
    lake = working.create_empty_lake(spark)
    quarantine_table(lake).append(
        filter_malformed_messages(working.topic_messages(spark, data_dir))
    )
    return repair_quarantine(lake).drop("sent_at")


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake and return the remaining rows with their original occurrence counts."""
    lake = working.create_working_lake(spark, data_dir)
    duplicates = maintenance.deduplicate(lake)
    return maintenance.with_duplicate_counts(lake.read(), duplicates)


def lake_refile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced rows to the correct hourly partition and count the rows moved."""
    return maintenance.refile(working.create_working_lake(spark, data_dir))


def lake_expire_partitions(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-04"
) -> DataFrame:
    """Drop partitions older than ``cutoff`` and report daily row counts before and after."""
    lake = working.create_working_lake(spark, data_dir)
    maintenance.expire_partitions(lake, cutoff)
    hourly_counts = compute_partition_growth(
        working.user_actions(spark, data_dir), lake.read()
    )
    return hourly_counts.groupBy("dt").agg(
        F.count("*").alias("partition_count"),
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
    )


def lake_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users with bot-like activity bursts and report the rows deleted per hourly partition."""
    lake = working.create_working_lake(spark, data_dir)
    erased_counts = erase_users(lake, detect_burst_users(lake.read()))
    remaining_counts = (
        lake.read().groupBy(*PARTITION_KEYS).agg(F.count("*").alias("rows_after"))
    )
    return outer_join_by_hour(erased_counts, remaining_counts).fillna(0)


def refresh_changed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed actions to an already summarised lake and return the recomputed hours."""
    lake = working.create_working_lake(spark, data_dir)
    summary = HourlyAudience(lake, new_work_dir(spark, "hourly-audience"))
    summary.refresh()
    lake.append(to_lake_rows(read_table(spark, data_dir, "wire_events")))
    return summary.refresh()


def lake_local_time_partitions(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Copy the actions into local-time partitions and report each one's row count and time range."""
    source_path = working.actions_path(data_dir)
    local_actions = derive.write_in_zone(
        spark, source_path, zone, new_work_dir(spark, "local-time")
    ).read()
    return local_actions.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("row_count"),
        F.min("action_time_ms").alias("first_time_ms"),
        F.max("action_time_ms").alias("last_time_ms"),
    )


def enrich_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actions enriched with city, area, product name and seller type, and read them back."""
    source_path = working.actions_path(data_dir)
    lookups = working.read_lookup_tables(spark, data_dir)
    enriched_table = derive.write_enriched(
        spark, source_path, *lookups, new_work_dir(spark, "enriched")
    )
    return enriched_table.read().select(*LAKE_SCHEMA.names, *LOOKUP_COLUMNS)


def order_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one line item per ordered or paid product, and read them back."""
    source_path = working.actions_path(data_dir)
    target_path = new_work_dir(spark, "product-lines")
    products = read_table(spark, data_dir, "product_info")
    return derive.write_product_lines(spark, source_path, products, target_path).read()
