"""Insert-only merge of new events into the lake."""

from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import action_time
from hourlake.operators.etl import to_lake_rows, recompute_partition_columns
from hourlake.operators.frames import is_broadcastable, cached, union_by_name
from hourlake.operators.log_scan import records, scan_lines
from hourlake.operators.normalize import normalize
from hourlake.schemas import EVENT_COLUMNS, PARTITION_KEYS
from hourlake.sinks.commits import SPAN_NULL_SENTINEL, Commit, Span, new_commit_id
from hourlake.sinks.lake import Hour, Lake

# Above this limit, the closest time ranges are merged to keep the filter cheap.
_MAX_TIME_RANGES = 12


def merge_new_events(
    batch_df: DataFrame,
    lake: Lake,
    commit_id: str | None = None,
    trust_partitions: bool = False,
) -> Commit:
    """Append the distinct events in ``batch_df`` (lake schema) that are not already in the lake.

    Existing rows are never modified. Only files whose time ranges overlap the batch are scanned, so
    cost scales with batch size rather than lake size. Existing events are detected even in the
    wrong partition, unless ``trust_partitions`` is set.

    ``batch_df`` is evaluated up to three times, so cache it if it is expensive to compute.
    """
    commit_id = commit_id or new_commit_id("merge")
    lake.recover()
    if existing_commit := lake.finish(commit_id):
        return existing_commit

    event_time = F.coalesce(action_time(), F.lit(SPAN_NULL_SENTINEL))
    partition_stats = (
        batch_df.groupBy(*PARTITION_KEYS)
        .agg(F.min(event_time), F.max(event_time), F.count("*"))
        .collect()
    )
    spans = {
        Hour(dt, hr): (min_time, max_time)
        for dt, hr, min_time, max_time, _ in partition_stats
    }
    existing_df = lake.read_times(spans, misfiled_too=not trust_partitions)
    existing_df = existing_df.filter(_build_time_range_filter(spans.values()))
    missing_df = find_missing_events(
        batch_df, existing_df, sum(row_count for *_, row_count in partition_stats)
    )
    return lake.append(missing_df, commit_id)


def backfill(lines_df: DataFrame, lake: Lake) -> Commit:
    """Backfill missing events from the raw log lines."""
    with cached(to_lake_rows(normalize(records(scan_lines(lines_df))))) as batch_df:
        return merge_new_events(batch_df, lake, new_commit_id("backfill"))


def find_missing_events(
    batch_df: DataFrame, existing_df: DataFrame, batch_row_count: int
) -> DataFrame:
    """Return one lake row per distinct event in ``batch_df`` that is not in ``existing_df``.

    Both sides are unioned and aggregated, which treats nulls as equal and collapses duplicates
    before the shuffle, so even an event with millions of duplicates causes no skew.
    """
    if is_broadcastable(batch_row_count):
        # Existing rows far outnumber a small batch, so prefilter them to reduce the shuffle.
        event_hash = F.xxhash64(*EVENT_COLUMNS)
        hashes_df = F.broadcast(batch_df.select(event_hash.alias("batch_hash")))
        existing_df = existing_df.join(
            hashes_df, event_hash == F.col("batch_hash"), "left_semi"
        )
    # Added fields are not part of the deduplication key. If duplicates disagree, take the maximum.
    non_key_columns = (
        "is_stored",
        *batch_df.drop(*EVENT_COLUMNS, *PARTITION_KEYS).columns,
    )
    existing_df = existing_df.select(*EVENT_COLUMNS, F.lit(True).alias("is_stored"))
    grouped_events = union_by_name([batch_df, existing_df]).groupBy(*EVENT_COLUMNS)
    events_df = grouped_events.agg(
        *(F.max(name).alias(name) for name in non_key_columns)
    )
    return recompute_partition_columns(
        events_df.filter(F.col("is_stored").isNull()).drop("is_stored")
    )


def compute_covering_ranges(spans: Collection[Span], most: int) -> list[Span]:
    """Merge ``spans`` into no more than ``most`` covering ranges, splitting at the widest gaps."""
    if not spans:
        return []
    spans = sorted(spans)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    boundaries = [0, *sorted(indices_by_gap[: most - 1]), len(spans)]
    return [
        (spans[lo][0], max(end for _, end in spans[lo:hi]))
        for lo, hi in pairwise(boundaries)
    ]


def _build_time_range_filter(spans: Collection[Span]) -> Column:
    """Build a Parquet pushdown predicate that matches a superset of the times in ``spans``."""
    has_null = any(start == SPAN_NULL_SENTINEL for start, _ in spans)
    predicate = action_time().isNull() if has_null else F.lit(False)
    for start, end in compute_covering_ranges(spans, _MAX_TIME_RANGES):
        predicate |= action_time().between(start, end)
    return predicate
