"""Tracking of a job's processed input files, so that reruns can skip them.

Files are processed in bounded batches. A batch's manifest is written before any of its files are
read and is moved when the batch finishes. Manifests of finished batches are read only by Spark.
"""

import json
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.folder import Folder
from hourlake.sinks.commits import new_commit_id
from hourlake.sources.files import literal_path

_UNFINISHED = "_unfinished"
_OUTDATED = "_outdated"
_FORGOTTEN = "_forgotten"


class FileBatch(NamedTuple):
    """A batch of input files and the commit id used for all of its output."""

    commit_id: str
    paths: list[str]


class FileJournal:
    """Journal of one job's batches, stored under ``root``. Not safe for concurrent runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def batches(
        self, files_df: DataFrame, operation: str, batch_size: int
    ) -> Iterator[FileBatch]:
        """Yield unfinished batches, then batches of unprocessed ``path`` values in ``files_df``.

        Call ``finish`` on each batch before requesting the next.
        """
        yield from self.unfinished()
        if self.folder.exists():
            files_df = files_df.join(self._finished(), "path", "left_anti")
        paths = (row.path for row in files_df.orderBy("path").toLocalIterator())
        while batch_paths := list(islice(paths, batch_size)):
            commit_id = new_commit_id(operation)
            self.folder.write_once(
                f"{_UNFINISHED}/{commit_id}.json", json.dumps(batch_paths)
            )
            yield FileBatch(commit_id, batch_paths)

    def unfinished(self) -> Iterator[FileBatch]:
        """Yield the batches left unfinished by an interrupted run."""
        for name in self.folder.names(_UNFINISHED):
            paths = json.loads(self.folder.read_text(f"{_UNFINISHED}/{name}"))
            yield FileBatch(name.removesuffix(".json"), paths)

    def finish(self, commit_id: str) -> None:
        """Mark a batch as fully committed."""
        self.folder.move(f"{_UNFINISHED}/{commit_id}.json", f"{commit_id}.json")

    def abandon(self, commit_id: str) -> None:
        """Abort an unfinished batch with no committed output, so its files can be reprocessed."""
        self.folder.move(
            f"{_UNFINISHED}/{commit_id}.json", f"{_FORGOTTEN}/{commit_id}.json"
        )

    def outdate(self, files_df: DataFrame) -> list[str]:
        """Mark batches with a file missing from ``files_df`` as stale and return their commit ids.

        Their remaining files count as unprocessed. A batch stays stale until ``forget`` is called.
        """
        if self.folder.exists():
            stale_manifests_df = (
                self._finished().join(files_df, "path", "left_anti").select("list")
            )
            for (name,) in stale_manifests_df.distinct().toLocalIterator():
                self.folder.move(name, f"{_OUTDATED}/{name}")
        return [name.removesuffix(".json") for name in self.folder.names(_OUTDATED)]

    def forget(self, commit_id: str) -> None:
        """Record that all output of a stale batch has been retired."""
        self.folder.move(
            f"{_OUTDATED}/{commit_id}.json", f"{_FORGOTTEN}/{commit_id}.json"
        )

    def _finished(self) -> DataFrame:
        """Return each ``path`` in the finished batches, with its manifest file name as ``list``."""
        return self.spark.read.text(literal_path(self.folder.root)).select(
            F.col("_metadata.file_name").alias("list"),
            F.explode(F.from_json("value", "array<string>")).alias("path"),
        )
