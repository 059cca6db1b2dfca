"""Commit metadata: the data files that a write added to or removed from a table."""

import json
import posixpath
import re
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

# File change types recorded in a commit.
ADDED = "added"
RETIRED = "retired"

# Limits a rewrite's shuffle size, its commit record size and the work redone after a failure.
FILES_PER_COMMIT = 20_000

# The (min, max) values of a column in a file. Null is treated as the smallest possible value.
Span = tuple[int, int]
SPAN_NULL_SENTINEL = -(2**63)

_FILE_SPAN_PATTERN = re.compile(r"\.(-?\d+)_to_(-?\d+)\.parquet\Z")


@dataclass(frozen=True)
class DataFile:
    """Metadata for a Parquet data file. Paths are relative to the table root."""

    path: str
    partition: tuple[str | None, ...]
    rows: int
    size: int
    staged_as: str | None = None

    @property
    def folder(self) -> str:
        return posixpath.dirname(self.path)

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


@dataclass(frozen=True)
class Commit:
    """The files added to and removed from a table by the write identified by ``commit_id``."""

    commit_id: str
    committed_at: str
    added: tuple[DataFile, ...]
    retired: tuple[DataFile, ...]

    @property
    def rows_added(self) -> int:
        return sum(file.rows for file in self.added)

    @property
    def rows_retired(self) -> int:
        return sum(file.rows for file in self.retired)

    def to_json(self) -> str:
        """Serialise to JSON Lines for the commit log: a header line, then one line per file."""
        header = {"commit_id": self.commit_id, "committed_at": self.committed_at}
        entries = [header]
        for change_type, files in ((ADDED, self.added), (RETIRED, self.retired)):
            entries += (
                header | {"change": change_type, "file": vars(file)} for file in files
            )
        return "\n".join(map(json.dumps, entries))

    @classmethod
    def from_json(cls, json_lines: str) -> "Commit":
        """Deserialise a commit written by ``to_json``."""
        header, *entries = map(json.loads, json_lines.splitlines())
        files = {ADDED: [], RETIRED: []}
        for entry in entries:
            fields = entry["file"] | {"partition": tuple(entry["file"]["partition"])}
            files[entry["change"]].append(DataFile(**fields))
        return cls(**header, added=tuple(files[ADDED]), retired=tuple(files[RETIRED]))


def data_file_name(stem: str, span: Span | None) -> str:
    """Build a file name that encodes the min/max range, so files can be pruned from a listing alone."""
    return f"{stem}.{span[0]}_to_{span[1]}.parquet" if span else f"{stem}.parquet"


def parse_file_span(path: str) -> Span | None:
    """Parse the min/max range from a file name, or return ``None`` if it has none."""
    return (
        (int(match[1]), int(match[2]))
        if (match := _FILE_SPAN_PATTERN.search(path))
        else None
    )


def new_commit_id(prefix: str) -> str:
    """Generate a unique commit id for a write that will not be replayed."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
