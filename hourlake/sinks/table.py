"""A table of plain Parquet files with exactly-once writes.

Spark's batch writer duplicates a replayed batch, and its streaming file sink supports only one
writer and no success markers. Each write is therefore a *commit* with an ID, made in three steps:

1. Spark writes the rows to a dedicated, hidden staging folder.
2. A record of the staged files is saved as *pending*. This is the commit point.
3. The files are renamed into place, success markers are written and the record moves to the ledger.

A failure before step 2 leaves the table unchanged. After it, a retry repeats step 3 without
recomputing the rows. Any Parquet reader can read the table without knowing this protocol.

Replaced files are retired rather than deleted: they move to ``_retired/<table>/<commit>`` next to
the table, where rewrites can be inspected and a single storage retention policy can clean up after
all tables.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.folder import Folder, map_concurrently
from hourlake.operators.frames import create_small_dataframe
from hourlake.schemas import require_schema
from hourlake.session import with_settings
from hourlake.sinks.commits import (
    SPAN_NULL_SENTINEL,
    Commit,
    DataFile,
    Span,
    data_file_name,
    new_commit_id,
)
from hourlake.sinks.sizing import balanced, write_settings
from hourlake.sources.files import use_bulk_listing, literal_path

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
DEFAULT_FILE_BYTES = 100 * 1024 * 1024
# A file is split only if it is larger than this multiple of the size limit.
SIZE_TOLERANCE = 1.15

METADATA_DIR = "_hourlake"
STAGING_DIR = f"{METADATA_DIR}/staging"
PENDING_DIR = f"{METADATA_DIR}/pending"
LEDGER_DIR = f"{METADATA_DIR}/ledger"
RETIRED_DIR = "_retired"

_COMMIT_ID_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)


class RowCountError(RuntimeError):
    """A write did not produce the expected number of rows."""


class ConcurrentRewriteError(RuntimeError):
    """Another job has replaced files that this one was about to replace."""


class ParquetTable:
    """A table at ``root``. Concurrent appends are safe; only one job at a time may replace files.

    If ``span_column`` names an integer column, its min/max values are encoded in each file name.
    ``retired`` is the folder for replaced files, relative to ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_keys: Sequence[str] = (),
        max_file_bytes: int = DEFAULT_FILE_BYTES,
        span_column: str | None = None,
        retired: str | None = None,
    ):
        if max_file_bytes <= 0:
            raise ValueError("max_file_bytes must be positive")
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.partition_keys = tuple(partition_keys)
        self.max_file_bytes = max_file_bytes
        self.span_column = span_column
        self.retired = (
            retired or f"../{RETIRED_DIR}/{posixpath.basename(self.folder.root)}"
        )

    def read(self) -> DataFrame:
        """Read the whole table. The result is empty if nothing has been written yet."""
        return self.read_paths([""] if self.folder.exists() else [])

    def read_paths(self, paths: Iterable[str], base: str = "") -> DataFrame:
        """Read the given files or partition folders without listing the rest of the table."""
        return self.read_addresses(map(self.folder.uri, paths), base)

    def read_addresses(self, uris: Iterable[str], base: str = "") -> DataFrame:
        """Like ``read_paths``, but for fully qualified paths."""
        if not (escaped_uris := list(map(literal_path, uris))):
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_keys and not self.folder.is_file(base):
            reader = reader.option("basePath", self.folder.uri(base))
        with use_bulk_listing(self.spark):
            return reader.parquet(*escaped_uris)

    def read_files(self, files: Iterable[DataFile]) -> DataFrame:
        """Read the given data files."""
        return self.read_paths(file.path for file in files)

    def read_added(self, commit_ids: Iterable[str]) -> DataFrame:
        """Read the rows added by the given commits. Their files must not have been replaced."""
        return self.read_files(
            file for commit_id in commit_ids for file in self.finish(commit_id).added
        )

    def files(self, paths: Sequence[str] = ("",)) -> list[DataFile]:
        """List the data files at or below ``paths``. Executors read row counts from the footers."""
        return list(self._described(paths)) if paths and self.folder.exists() else []

    def path_of(self, uri: str) -> str:
        """Extract the partition folders and file name from a data file URI reported by Spark."""
        return "/".join(unquote(uri).split("/")[-len(self.partition_keys) - 1 :])

    def commit_ids(self) -> list[str]:
        """Return all completed commit IDs. This lists the whole ledger, so no job uses it."""
        return [name.removesuffix(".json") for name in self.folder.names(LEDGER_DIR)]

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for fewer files: small partitions share a task, large ones are split."""
        return balanced(df, self.partition_keys)

    def append(
        self, df: DataFrame, commit_id: str | None = None, balance: bool = True
    ) -> Commit:
        """Append ``df``, unless ``commit_id`` has already been committed.

        Pass ``balance=False`` to skip the shuffle if ``df`` is already suitably partitioned.
        """
        return self.append_by(
            self._writer(self.balanced(df) if balance else df), commit_id
        )

    def append_by(
        self, write_fn: Callable[[str], object], commit_id: str | None = None
    ) -> Commit:
        """Like ``append``, but ``write_fn`` writes the rows to a given URI in the table's layout."""
        commit_id = commit_id or new_commit_id("append")
        return self.finish(commit_id) or self._commit(commit_id, write_fn)

    def replace(
        self, files: Sequence[DataFile], df: DataFrame, expected_rows: int, purpose: str
    ) -> Commit:
        """Replace ``files`` with the contents of ``df``, without rebalancing.

        The table is unchanged unless the new files contain ``expected_rows``. New files are added
        before old ones are removed, so a concurrent reader may see duplicates but never misses rows.
        """
        return self._commit(
            new_commit_id(purpose), self._writer(df), files, expected_rows
        )

    def retire(self, files: Sequence[DataFile], commit_id: str) -> Commit:
        """Remove ``files`` from the table, unless ``commit_id`` has already been committed."""
        if existing_commit := self.finish(commit_id):
            return existing_commit
        self._require_replaceable(files)
        return self._apply(self._decide(commit_id, (), files))

    def finish(self, commit_id: str) -> Commit | None:
        """Return the commit, completing it if it was interrupted, or None if it has no record."""
        if not _COMMIT_ID_PATTERN.fullmatch(commit_id):
            raise ValueError(f"{commit_id!r} cannot be part of a file name")
        # Check pending first, so a record concurrently moved to the ledger is still found.
        pending = self._record(PENDING_DIR, commit_id)
        completed = self._record(LEDGER_DIR, commit_id)
        return self._apply(pending) if pending and not completed else completed

    def recover(self) -> None:
        """Complete all interrupted commits. Jobs that read before writing call this first."""
        for name in self.folder.names(PENDING_DIR):
            self.finish(name.removesuffix(".json"))

    def _commit(
        self,
        commit_id: str,
        write_fn: Callable[[str], object],
        retired: Sequence[DataFile] = (),
        expected_rows: int | None = None,
    ) -> Commit:
        staging_dir = self.folder.new_scratch(STAGING_DIR)
        try:
            staged = self._stage(write_fn, f"{staging_dir}/0")
            rows_written = sum(file.rows for file in staged)
            if expected_rows not in (None, rows_written):
                raise RowCountError(
                    f"{commit_id} wrote {rows_written} rows, not {expected_rows}"
                )
            self._require_replaceable(retired)
        except Exception:
            self.folder.discard_scratch(staging_dir)
            raise
        added = [
            self._named(file, data_file_name(f"{commit_id}-{index:05}", span))
            for index, (file, span) in enumerate(staged.items())
        ]
        commit = self.finish(commit_id) or self._apply(
            self._decide(commit_id, added, retired)
        )
        self.folder.discard_scratch(staging_dir)
        return commit

    def _writer(self, df: DataFrame, rows_per_file: int = 0) -> Callable[[str], None]:
        """Return a function that writes ``df`` to a URI, with settings isolated from other jobs."""
        require_schema(df, self.schema)
        configured_df = with_settings(
            df, write_settings(self.partition_keys, self.max_file_bytes)
        )
        options = {**self.folder.writer_options, "maxRecordsPerFile": rows_per_file}
        return (
            configured_df.write.partitionBy(*self.partition_keys)
            .options(**options)
            .parquet
        )

    def _stage(
        self, write_fn: Callable[[str], object], target: str
    ) -> dict[DataFile, Span | None]:
        """Write staged files to ``target``, keeping them within the size limit.

        Tasks are sized so that their files fit. Any file that still exceeds the limit is split.
        """
        write_fn(self.folder.uri(target))
        staged = self._described([target], target, self.span_column)
        size_limit = self.max_file_bytes * SIZE_TOLERANCE
        if oversized := {
            file for file in staged if file.size > size_limit and file.rows > 1
        }:
            rows_per_file = min(
                file.rows * self.max_file_bytes // file.size for file in oversized
            )
            oversized_df = self.read_paths(
                (file.path for file in oversized), base=target
            )
            split_files = self._stage(
                self._writer(oversized_df, max(rows_per_file, 1)),
                f"{target}-{rows_per_file}",
            )
            return {
                file: span for file, span in staged.items() if file not in oversized
            } | split_files
        return staged

    def _described(
        self, paths: Sequence[str], base: str = "", span_column: str | None = None
    ) -> dict[DataFile, Span | None]:
        """Map the files at or below ``paths``, sorted by path, to their min/max ``span_column``."""
        group_keys = (
            *self.partition_keys,
            "_metadata.file_path",
            "_metadata.file_size",
        )
        span_aggs = []
        if span_column:
            value = F.coalesce(span_column, F.lit(SPAN_NULL_SENTINEL))
            span_aggs = [F.min(value), F.max(value)]
        file_stats_df = (
            self.read_paths(paths, base)
            .groupBy(*group_keys)
            .agg(F.count("*"), F.array(*span_aggs))
        )
        file_spans = {
            DataFile(
                posixpath.join(base, self.path_of(uri)),
                tuple(partition),
                row_count,
                size,
            ): span
            for *partition, uri, size, row_count, span in file_stats_df.collect()
        }
        return {
            file: tuple(file_spans[file]) or None
            for file in sorted(file_spans, key=lambda f: f.path)
        }

    def _named(self, staged: DataFile, name: str) -> DataFile:
        partition_folders = staged.path.split("/")[-len(self.partition_keys) - 1 : -1]
        return replace(
            staged, path="/".join([*partition_folders, name]), staged_as=staged.path
        )

    def _require_replaceable(self, files: Sequence[DataFile]) -> None:
        if not files:
            return
        # Recover first: an interrupted append that added one of these files still needs to find it.
        self.recover()
        if not all(map_concurrently(self.folder.exists, (file.path for file in files))):
            raise ConcurrentRewriteError(
                f"another job has replaced files of {self.folder.root}"
            )

    def _record(self, record_dir: str, commit_id: str) -> Commit | None:
        record = self.folder.read_text(f"{record_dir}/{commit_id}.json")
        return None if record is None else Commit.from_json(record)

    def _decide(
        self, commit_id: str, added: Sequence[DataFile], retired: Sequence[DataFile]
    ) -> Commit:
        """Write the pending commit record. If two attempts race, both use the first one written."""
        commit = Commit(
            commit_id, datetime.now(UTC).isoformat(), tuple(added), tuple(retired)
        )
        self.folder.write_once(f"{PENDING_DIR}/{commit_id}.json", commit.to_json())
        return self._record(PENDING_DIR, commit_id) or self._record(
            LEDGER_DIR, commit_id
        )

    def _apply(self, commit: Commit) -> Commit:
        """Apply a pending commit. Every step is idempotent."""
        commit_id = commit.commit_id
        move = self.folder.move
        map_concurrently(lambda file: move(file.staged_as, file.path), commit.added)
        map_concurrently(
            lambda file: self._retire_file(file.path, commit_id), commit.retired
        )
        if self.partition_keys:
            written_dirs = {file.folder for file in commit.added}
            map_concurrently(
                lambda folder: self.folder.touch(f"{folder}/{SUCCESS_MARKER}"),
                written_dirs,
            )
            cleanup_dirs = {file.folder for file in commit.retired} - written_dirs
            while cleanup_dirs:
                map_concurrently(
                    lambda folder: self._retire_if_empty(folder, commit_id),
                    cleanup_dirs,
                )
                cleanup_dirs = {
                    posixpath.dirname(folder) for folder in cleanup_dirs
                } - {""}
        move(f"{PENDING_DIR}/{commit_id}.json", f"{LEDGER_DIR}/{commit_id}.json")
        log.info(
            "%s: commit %s added %d rows and retired %d",
            self.folder.root,
            commit_id,
            commit.rows_added,
            commit.rows_retired,
        )
        return commit

    def _retire_file(self, path: str, commit_id: str) -> None:
        self.folder.move(path, f"{self.retired}/{commit_id}/{path}")
        # Object stores rename by copying, so an interrupted move can leave the source behind.
        if self.folder.exists(path):
            self.folder.move(
                path, f"{self.retired}/{commit_id}/_doubled/{uuid.uuid4().hex}"
            )

    def _retire_if_empty(self, folder: str, commit_id: str) -> None:
        if self.folder.exists(folder) and not self.folder.names(folder):
            retired_dir = f"{self.retired}/{commit_id}/_emptied/{uuid.uuid4().hex}"
            self.folder.move(folder, retired_dir)
            self._put_back(retired_dir, folder)

    def _put_back(self, retired_dir: str, folder: str) -> None:
        """Restore files that a concurrent append added to ``folder`` after it was found empty."""
        for name in self.folder.names(retired_dir):
            if "=" in name:
                self._put_back(f"{retired_dir}/{name}", f"{folder}/{name}")
            else:
                self.folder.move(f"{retired_dir}/{name}", f"{folder}/{name}")
                self.folder.touch(f"{folder}/{SUCCESS_MARKER}")
