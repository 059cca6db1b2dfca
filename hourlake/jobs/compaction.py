"""Compaction of the small files produced by frequent commits."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import functions as F

from hourlake.operators.frames import create_small_dataframe
from hourlake.schemas import INT, STRING, build_schema
from hourlake.sinks.commits import FILES_PER_COMMIT, Commit, DataFile
from hourlake.sinks.lake import HourRange, Lake
from hourlake.sources.files import source_file_name

_FILE_TASKS_SCHEMA = build_schema(
    file_dt=STRING, file_hr=STRING, file_name=STRING, task=INT
)

MergeGroup = Sequence[DataFile]


def compact(lake: Lake, between: HourRange | None = None) -> list[str]:
    """Compact each partition's small files into files close to the lake's maximum file size.

    Large files are skipped. Merging reduces total size, so the output is merged again until no two
    files in a partition fit within the limit. Compaction can run concurrently with ingestion and
    is safe to rerun after an interruption. Returns the commit ids.
    """
    batches = map(set, lake.file_batches(between))
    return [commit.commit_id for files in batches for commit in _compact(lake, files)]


def plan_merges(files: Iterable[DataFile], max_bytes: int) -> list[MergeGroup]:
    """Bin-pack files by partition into groups of two or more that fit in ``max_bytes``."""
    groups: list[list[DataFile]] = []
    sorted_files = sorted(files, key=lambda file: (file.folder, file.size, file.name))
    for _, partition_files in groupby(sorted_files, key=lambda file: file.folder):
        remaining_bytes = 0
        for file in partition_files:
            if file.size > remaining_bytes or len(groups[-1]) == FILES_PER_COMMIT:
                groups.append([])
                remaining_bytes = max_bytes
            groups[-1].append(file)
            remaining_bytes -= file.size
    return [group for group in groups if len(group) > 1]


def _compact(lake: Lake, files: set[DataFile]) -> Iterator[Commit]:
    while groups := _next_merge_batch(plan_merges(files, lake.max_file_bytes)):
        yield (commit := _merge_files(lake, groups))
        files -= set(commit.retired)
        if len(commit.added) < len(commit.retired):
            files |= set(commit.added)


def _next_merge_batch(groups: Sequence[MergeGroup]) -> list[MergeGroup]:
    """Take as many merge groups as fit in one commit, which also bounds the broadcast size."""
    batch, file_count = [], 0
    for group in groups:
        file_count += len(group)
        if file_count > FILES_PER_COMMIT:
            break
        batch.append(group)
    return batch


def _merge_files(lake: Lake, groups: Sequence[MergeGroup]) -> Commit:
    """Rewrite each group of files as one file.

    A task writes one file per partition, so it can process several groups as long as they belong
    to different partitions. Round-robin assignment guarantees this.
    """
    files = [file for group in groups for file in group]
    num_tasks = max(
        lake.spark.sparkContext.defaultParallelism,
        math.ceil(sum(file.size for file in files) / lake.max_file_bytes),
        *Counter(group[0].folder for group in groups).values(),
    )
    assignments = (
        (*file.partition, file.name, group_index % num_tasks)
        for group_index, group in enumerate(groups)
        for file in group
    )
    join_condition = [
        F.col("dt").eqNullSafe(F.col("file_dt")),
        F.col("hr").eqNullSafe(F.col("file_hr")),
        F.col("source") == F.col("file_name"),
    ]
    compacted_df = (
        lake.read_files(files)
        .withColumn("source", source_file_name())
        .join(
            F.broadcast(
                create_small_dataframe(lake.spark, assignments, _FILE_TASKS_SCHEMA)
            ),
            join_condition,
        )
        .repartitionById(num_tasks, "task")
        .select(*lake.schema.names)
    )
    return lake.replace(
        files, compacted_df, sum(file.rows for file in files), "compact"
    )
