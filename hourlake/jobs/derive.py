"""Tables derived from ingested actions, stored in the lake's ``dt=/hr=`` partition layout.

``source`` is a lake, or any Parquet file or directory with the same columns. Each job processes
source files incrementally in bounded commits and records them in a journal. A rerun completes any
interrupted commit, appends new and late-arriving data, and rebuilds commits whose source files
were rewritten or expired.
"""

from collections.abc import Callable
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.actions import action_time, has_time
from hourlake.functions.clock import partition_keys, wall_clock_ms
from hourlake.jobs.journal import FileJournal
from hourlake.operators.enrich import explode_product_lines, with_lookups
from hourlake.schemas import PARTITION_KEYS
from hourlake.sinks.lake import Lake
from hourlake.sinks.table import METADATA_DIR
from hourlake.sources.files import list_files

SOURCE_FILES_PER_COMMIT = 1000

_TRANSFORM_SPEC_PATH = f"{METADATA_DIR}/recipe.txt"


def write_copy(spark: SparkSession, source: str, target: str) -> Lake:
    """Copy actions, keeping their date and hour partitions, e.g. to import a table into a lake."""
    return _sync_derived_lake(spark, source, target, "copy", lambda df: df)


def write_in_zone(
    spark: SparkSession, source: str, time_zone: str, target: str
) -> Lake:
    """Copy actions, partitioned by local date and hour in ``time_zone``.

    An hour skipped by daylight saving has no partition, and a repeated hour maps to a single one.
    Actions without a valid event time get null partition keys.
    """
    local_ms = wall_clock_ms(F.when(has_time(), action_time()), ZoneInfo(time_zone).key)

    def with_local_partition_keys(actions_df: DataFrame) -> DataFrame:
        local_df = actions_df.drop(*PARTITION_KEYS).withColumn("local_ms", local_ms)
        return local_df.select("*", *partition_keys(F.col("local_ms"))).drop("local_ms")

    return _sync_derived_lake(
        spark, source, target, f"local time in {time_zone}", with_local_partition_keys
    )


def write_enriched(
    spark: SparkSession,
    source: str,
    cities_df: DataFrame,
    products_df: DataFrame,
    target: str,
) -> Lake:
    """Write actions enriched with city, area, product name and seller type."""
    return _sync_derived_lake(
        spark,
        source,
        target,
        "wide",
        lambda df: with_lookups(df, cities_df, products_df),
    )


def write_product_lines(
    spark: SparkSession, source: str, products_df: DataFrame, target: str
) -> Lake:
    """Explode the order and payment id lists and write one row per product."""
    return _sync_derived_lake(
        spark,
        source,
        target,
        "lines",
        lambda df: explode_product_lines(df, products_df),
    )


def _sync_derived_lake(
    spark: SparkSession,
    source: str,
    target: str,
    transform_spec: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Lake:
    """Incrementally sync ``target`` from ``source`` using ``transform``, which must be row-wise."""
    source_lake = Lake(spark, source)

    def read_and_transform(paths: list[str]) -> DataFrame:
        df = transform(source_lake.read_addresses(paths))
        return df.select(*df.drop(*PARTITION_KEYS).columns, *PARTITION_KEYS)

    target_lake = Lake(spark, target, read_and_transform([]).schema)
    if (existing_spec := target_lake.folder.read_text(_TRANSFORM_SPEC_PATH)) is None:
        target_lake.folder.write_once(_TRANSFORM_SPEC_PATH, transform_spec)
    elif existing_spec != transform_spec:
        raise ValueError(f"{target} holds another table: {existing_spec}")

    source_lake.recover()
    journal = FileJournal(spark, target_lake.folder.uri(f"{METADATA_DIR}/sources"))
    for commit_id, _ in journal.unfinished():
        (journal.finish if target_lake.finish(commit_id) else journal.abandon)(
            commit_id
        )

    files_df = list_files(spark, source_lake.folder.root, literal=True)
    stale_commit_ids = journal.outdate(files_df)
    for commit_id, paths in journal.batches(
        files_df, "derive", SOURCE_FILES_PER_COMMIT
    ):
        target_lake.append(read_and_transform(paths), commit_id)
        journal.finish(commit_id)
    for commit_id in stale_commit_ids:
        target_lake.retire(target_lake.finish(commit_id).added, f"{commit_id}-outdated")
        journal.forget(commit_id)
    return target_lake
