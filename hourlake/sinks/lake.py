"""The lake: Parquet files in ``dt=yyyy-MM-dd/hr=HH`` folders, each with a ``_SUCCESS`` marker."""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hourlake.folder import map_concurrently
from hourlake.functions.actions import action_time
from hourlake.functions.clock import (
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    epoch_ms,
    partition_keys,
)
from hourlake.schemas import (
    LAKE_SCHEMA,
    PARTITION_KEYS,
    AddedFields,
    SchemaMismatchError,
    extend_lake_schema,
)
from hourlake.sinks.commits import (
    ADDED,
    FILES_PER_COMMIT,
    Commit,
    DataFile,
    Span,
    parse_file_span,
)
from hourlake.sinks.table import (
    DEFAULT_FILE_BYTES,
    LEDGER_DIR,
    SUCCESS_MARKER,
    METADATA_DIR,
    ParquetTable,
)
from hourlake.sources.files import literal_path, create_file_stream_reader

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FIELDS_PATH = f"{METADATA_DIR}/fields"
# Holds an empty marker file for each partition that has contained rows belonging to another hour.
_MISFILED_DIR = f"{METADATA_DIR}/misfiled"
_MISFILED_COMPLETE_MARKER = f"{_MISFILED_DIR}/_complete"

_COMMITS_PER_BATCH = 1440
_COMMIT_RECORD_SCHEMA = """commit_id STRING, committed_at TIMESTAMP_LTZ, change STRING,
                    file STRUCT<partition: ARRAY<STRING>, rows: BIGINT>"""


class Hour(NamedTuple):
    """The key values of an hourly partition. Both are None for rows without a timestamp."""

    dt: str | None
    hr: str | None

    @classmethod
    def parse(cls, hour: str) -> "Hour":
        """Parse an hour in ``yyyy-MM-ddTHH`` format."""
        timestamp = datetime.strptime(hour, "%Y-%m-%dT%H")
        return cls(timestamp.date().isoformat(), f"{timestamp.hour:02}")

    @classmethod
    def of(cls, timestamp_ms: int) -> "Hour":
        """Return the partition for a timestamp in epoch milliseconds."""
        if not MIN_TIMESTAMP_MS <= timestamp_ms <= MAX_TIMESTAMP_MS:
            return cls(None, None)
        timestamp = datetime(1970, 1, 1) + timedelta(seconds=int(timestamp_ms / 1000))
        return cls(timestamp.date().isoformat(), f"{timestamp.hour:02}")

    def covers(self, span: Span) -> bool:
        """Return whether every timestamp in ``span`` belongs to this partition."""
        min_ms, max_ms = span
        spans_all_dates = min_ms < MIN_TIMESTAMP_MS and max_ms > MAX_TIMESTAMP_MS
        return Hour.of(min_ms) == self == Hour.of(max_ms) and not spans_all_dates

    @property
    def start_ms(self) -> int:
        """The start of the hour in UTC, in epoch milliseconds."""
        return epoch_ms(f"{self.dt}T{self.hr}:00")


# Start and end hours, both inclusive.
HourRange = tuple[Hour, Hour]


class Lake(ParquetTable):
    """A table partitioned by date and hour.

    The schema defaults to ``LAKE_SCHEMA`` plus any added fields. A custom ``schema`` must include
    ``action_time_ms`` and end with ``dt`` and ``hr``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        max_file_bytes: int = DEFAULT_FILE_BYTES,
    ):
        super().__init__(
            spark, root, LAKE_SCHEMA, PARTITION_KEYS, max_file_bytes, "action_time_ms"
        )
        self.added_fields = self._stored_fields()
        self.schema = schema or extend_lake_schema(self.added_fields)

    def add_fields(self, fields: Iterable[StructField]) -> None:
        """Add any missing fields to the schema. They read as null for existing rows.

        No files are rewritten. Ingestion jobs decode the new fields after their next restart.
        """
        existing_fields = self._stored_fields()
        requested_fields = (StructField(field.name, field.dataType) for field in fields)
        new_fields = tuple(
            field for field in requested_fields if field not in existing_fields
        )
        self.schema, self.added_fields = (
            extend_lake_schema(existing_fields + new_fields),
            existing_fields + new_fields,
        )
        for index, field in enumerate(new_fields, start=len(existing_fields)):
            self.folder.write_once(f"{_FIELDS_PATH}/{index:04}.json", field.json())

    def append(
        self, df: DataFrame, commit_id: str | None = None, balance: bool = True
    ) -> Commit:
        """Append ``df``, filling the added fields with nulls if it has only the base columns."""
        if self.added_fields and df.columns == LAKE_SCHEMA.names:
            null_columns = {
                field.name: F.lit(None).cast(field.dataType)
                for field in self.added_fields
            }
            df = df.withColumns(null_columns).select(*self.schema.names)
        return super().append(df, commit_id, balance)

    def side_table(self, name: str, schema: StructType) -> ParquetTable:
        """Return an auxiliary table hidden from the lake's readers, such as the quarantine."""
        root = self.folder.uri(f"{METADATA_DIR}/{name}")
        retired_dir = f"../../{self.retired}/{name}"
        return ParquetTable(self.spark, root, schema, retired=retired_dir)

    def partitions(
        self, on_day: Callable[[str | None], bool] = lambda dt: True
    ) -> dict[Hour, str]:
        """Map each stored hour to its partition folder, listing only dates matching ``on_day``."""
        days = [
            day
            for day in self.folder.names()
            if day.startswith("dt=") and on_day(_parse_partition_value(day))
        ]
        return {
            Hour(
                _parse_partition_value(day), _parse_partition_value(hour)
            ): f"{day}/{hour}"
            for day, hours in zip(
                days, map_concurrently(self.folder.names, days), strict=True
            )
            for hour in hours
        }

    def partitions_between(self, start: Hour, end: Hour) -> dict[Hour, str]:
        """Return partitions from ``start`` to ``end`` inclusive, excluding those with null keys."""
        candidates = self.partitions(
            lambda dt: dt is not None and start.dt <= dt <= end.dt
        )
        return {
            hour: folder
            for hour, folder in candidates.items()
            if hour.hr is not None and start <= hour <= end
        }

    def read_between(self, start: Hour, end: Hour) -> DataFrame:
        """Read partitions from ``start`` to ``end`` inclusive, without listing any other files."""
        return self.read_paths(self.partitions_between(start, end).values())

    def read_hours(self, hours: Collection[Hour]) -> DataFrame:
        """Read the given hourly partitions, without listing any other files."""
        days = {hour.dt for hour in hours}
        partitions = self.partitions(lambda dt: dt in days)
        return self.read_paths(partitions[hour] for hour in partitions.keys() & hours)

    def read_times(
        self, spans: Mapping[Hour, Span], misfiled_too: bool = True
    ) -> DataFrame:
        """Read the files that may contain timestamps within any of ``spans``.

        Only the given hours are listed, plus, with ``misfiled_too``, the few partitions holding
        rows from other hours. Files are pruned without being opened, using the min/max timestamps
        in their names.
        """
        days = {hour.dt for hour in spans}
        partitions = self.partitions(lambda dt: dt in days)
        folders = {partitions[hour] for hour in partitions.keys() & spans}
        folders.update(self._misfiled_folders() if misfiled_too else ())

        def may_overlap(file_name: str) -> bool:
            span = parse_file_span(file_name)
            return not span or any(
                start <= span[1] and span[0] <= end for start, end in spans.values()
            )

        def list_candidate_files(folder: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in self.folder.names(folder)
                if may_overlap(name)
            ]

        return self.read_paths(
            path
            for paths in map_concurrently(list_candidate_files, folders)
            for path in paths
        )

    def file_batches(
        self,
        hour_range: HourRange | None = None,
        on_day: Callable[[str | None], bool] = lambda dt: True,
    ) -> Iterator[list[DataFile]]:
        """Yield the data files of the selected hours or days in commit-sized batches.

        Batches contain whole partitions and are listed lazily. Interrupted commits are recovered
        first.
        """
        self.recover()
        partitions = (
            self.partitions_between(*hour_range)
            if hour_range
            else self.partitions(on_day)
        )
        folders, file_count = [], 0
        for folder in partitions.values():
            folders.append(folder)
            file_count += len(self.folder.names(folder))
            if file_count >= FILES_PER_COMMIT:
                yield self.files(folders)
                folders, file_count = [], 0
        if folders:
            yield self.files(folders)

    def marked_hours(self) -> list[Hour]:
        """Return the hours whose partition has a success marker."""
        partitions = self.partitions()
        marker_exists = map_concurrently(
            self.folder.exists,
            (f"{path}/{SUCCESS_MARKER}" for path in partitions.values()),
        )
        return [
            hour
            for hour, has_marker in zip(partitions, marker_exists, strict=True)
            if has_marker
        ]

    def ledger(self) -> DataFrame:
        """Return one row per commit and affected partition, with the net ``row_count`` added."""
        return to_ledger_entries(
            self.spark.read.schema(_COMMIT_RECORD_SCHEMA).json(self._ledger_path())
        )

    def commit_stream(self) -> DataFrame:
        """Stream the commit records for downstream jobs. See ``to_ledger_entries``."""
        reader = create_file_stream_reader(self.spark, _COMMITS_PER_BATCH).schema(
            _COMMIT_RECORD_SCHEMA
        )
        return reader.json(self._ledger_path())

    def _stored_fields(self) -> AddedFields:
        paths = (f"{_FIELDS_PATH}/{name}" for name in self.folder.names(_FIELDS_PATH))
        return tuple(
            map(
                StructField.fromJson, map(json.loads, map(self.folder.read_text, paths))
            )
        )

    def _require_replaceable(self, files: Sequence[DataFile]) -> None:
        if files and self._stored_fields() != self.added_fields:
            raise SchemaMismatchError(
                "the lake has gained fields that this rewrite would lose"
            )
        super()._require_replaceable(files)

    def _apply(self, commit: Commit) -> Commit:
        file_spans = ((file, parse_file_span(file.path)) for file in commit.added)
        self._note_misfiled(
            file.folder
            for file, span in file_spans
            if not (span and Hour(*file.partition).covers(span))
        )
        return super()._apply(commit)

    def _note_misfiled(self, folders: Iterable[str]) -> None:
        if marker_names := {quote(folder, safe="") for folder in folders}:
            self.folder.make(_MISFILED_DIR)
            map_concurrently(
                lambda name: self.folder.touch(f"{_MISFILED_DIR}/{name}"), marker_names
            )

    def _misfiled_folders(self) -> list[str]:
        """Return the partition folders that may contain rows belonging to another hour.

        Commits record these. Existing data from other writers is covered by a one-time scan of
        the timestamps.
        """
        if self.folder.exists() and not self.folder.exists(_MISFILED_COMPLETE_MARKER):
            actual_keys = F.struct(*PARTITION_KEYS)
            expected_keys = F.struct(*partition_keys(action_time()))
            hours = (
                self.read()
                .filter(actual_keys != expected_keys)
                .select(*PARTITION_KEYS)
                .distinct()
                .collect()
            )
            partitions = self.partitions()
            self._note_misfiled(partitions[Hour(*hour)] for hour in hours)
            self.folder.write_once(_MISFILED_COMPLETE_MARKER, "")
        return [unquote(name) for name in self.folder.names(_MISFILED_DIR)]

    def _ledger_path(self) -> str:
        if not self.folder.exists(LEDGER_DIR):
            self.folder.make(LEDGER_DIR)
        return literal_path(self.folder.uri(LEDGER_DIR))


def to_ledger_entries(commit_records: DataFrame) -> DataFrame:
    """Aggregate commit records into net row counts per commit and partition.

    The result has the columns ``dt``, ``hr``, ``commit_id``, ``committed_at`` and ``row_count``.
    """
    partition_columns = (
        F.col("file.partition")[index].alias(key)
        for index, key in enumerate(PARTITION_KEYS)
    )
    sign = F.when(F.col("change") == ADDED, 1).otherwise(-1)
    return (
        commit_records.filter(F.col("change").isNotNull())
        .groupBy(*partition_columns, "commit_id", "committed_at")
        .agg(F.sum(sign * F.col("file.rows")).alias("row_count"))
    )


def _parse_partition_value(folder_name: str) -> str | None:
    value = folder_name.partition("=")[2]
    return None if value == NULL_PARTITION else unquote(value)
