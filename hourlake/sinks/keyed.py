"""A table with one current row per key, used as an upsert sink for streaming results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.operators.ranking import top_per_group
from hourlake.schemas import BIGINT, build_schema
from hourlake.sinks.table import METADATA_DIR, ParquetTable

_VERSION_PREFIX = "version-"


class KeyedTable:
    """A merge-on-read table: upserts append versioned rows, and reads return the latest per key.

    The cost of a batch scales with the rows it changes, not with the table size. Rows are
    partitioned by ``part``, an integer derived from the key, such as its day. After ``fold_every``
    upserts, a partition is compacted to remove superseded rows. Upserts never reread a partition
    that no longer changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column | None = None,
        fold_every: int = 240,
    ):
        self.columns = schema.names
        self.keys = tuple(keys)
        self.fold_every = fold_every
        self.part = F.lit(0) if part is None else part
        storage_schema = StructType(
            [*schema, *build_schema(version=BIGINT, part=BIGINT)]
        )
        self.versions = ParquetTable(spark, root, storage_schema, ["part"])

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes to this table.

        Versions are that stream's batch ids, so the table and checkpoint are stored, copied and
        reset together.
        """
        return self.versions.folder.uri(f"{METADATA_DIR}/checkpoint")

    def read(self, newer_than: int = -1) -> DataFrame:
        """Return the latest row per key, optionally only for keys changed after version ``newer_than``."""
        changed_rows = self.versions.read().filter(F.col("version") > newer_than)
        return self._current(changed_rows).drop("version", "part")

    def last_version(self) -> int:
        """Return the highest version that changed any row, or -1 if the table is empty."""
        return (
            self.versions.read().agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]
        )

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return self.versions.finish(_commit_id(version)) is not None

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have unique keys. An already committed version is ignored."""
        metadata_columns = {
            "version": F.lit(version).cast(BIGINT),
            "part": self.part.cast(BIGINT),
        }
        versioned_rows = df.select(*self.columns).withColumns(metadata_columns)
        changed_dirs = {
            file.folder
            for file in self.versions.append(versioned_rows, _commit_id(version)).added
        }
        # Compact at most one partition per batch, so a batch does not stall when several are due.
        upsert_count, partition_dir = max(
            ((self._upserts_in(path), path) for path in changed_dirs), default=(0, "")
        )
        if upsert_count >= self.fold_every:
            self._fold(partition_dir)

    def _upserts_in(self, partition_dir: str) -> int:
        file_names = self.versions.folder.names(partition_dir)
        return len(
            {
                name.split("-")[1]
                for name in file_names
                if name.startswith(_VERSION_PREFIX)
            }
        )

    def _fold(self, partition_dir: str) -> None:
        """Compact a partition, keeping only the latest row per key."""
        self.versions.recover()
        files = self.versions.files([partition_dir])
        versioned_rows = self.versions.read_files(files)
        key_count = versioned_rows.select(*self.keys).distinct().count()
        self.versions.replace(files, self._current(versioned_rows), key_count, "fold")

    def _current(self, versioned_rows: DataFrame) -> DataFrame:
        return top_per_group(versioned_rows, self.keys, [F.desc("version")], 1).drop(
            "place"
        )


def _commit_id(version: int) -> str:
    return f"{_VERSION_PREFIX}{version:010}"
