"""The quarantine (dead-letter) table for malformed ingestion messages, and its repair job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.operators.etl import to_lake_rows
from hourlake.operators.frames import cached
from hourlake.operators.wire import repair_messages
from hourlake.schemas import BIGINT, INT, MESSAGES_SCHEMA, TIMESTAMP, build_schema
from hourlake.sinks.commits import new_commit_id
from hourlake.sinks.lake import Lake
from hourlake.sinks.table import METADATA_DIR, ParquetTable

_MESSAGE_KEY_COLUMNS = ["partition_id", "msg_offset", "sent_at"]
_REPAIR_SCHEMA = build_schema(
    partition_id=BIGINT, msg_offset=BIGINT, sent_at=TIMESTAMP, repaired_fields=INT
)
_LATEST_REPAIR_PATH = f"{METADATA_DIR}/latest_repair.txt"


def quarantine_table(lake: Lake) -> ParquetTable:
    """Return the table of malformed messages, with their topic partition, offset and payload."""
    return lake.side_table("quarantine", MESSAGES_SCHEMA)


def repairs_table(lake: Lake) -> ParquetTable:
    """Return the table of repaired messages and their resulting lake rows."""
    return lake.side_table("repairs", StructType([*_REPAIR_SCHEMA, *lake.schema]))


def repair_quarantine(lake: Lake) -> DataFrame:
    """Repair and ingest quarantined messages that failed only on field types; return the repairs.

    Unrepairable messages stay quarantined. Each repair is recorded before it is written to the
    lake, so a message is ingested exactly once even if this job is interrupted or a replay
    quarantines the message again.
    """
    quarantine = quarantine_table(lake)
    repairs = repairs_table(lake)
    quarantine.recover()
    repairs.recover()
    # Each run applies the previous run's repairs first, so only the latest commit can be pending.
    if latest_commit_id := lake.folder.read_text(_LATEST_REPAIR_PATH):
        _apply_recorded_repairs(repairs, lake, latest_commit_id)
    lake.folder.make(METADATA_DIR)
    lake.folder.overwrite(_LATEST_REPAIR_PATH, commit_id := new_commit_id("repair"))

    files = quarantine.files()
    added_fields = lake.added_fields
    with cached(
        repair_messages(quarantine.read_files(files).distinct(), added_fields)
    ) as attempts_df:
        repaired_df = (
            attempts_df.filter(F.col("misfits").isNotNull())
            .join(repairs.read(), _MESSAGE_KEY_COLUMNS, "left_anti")
            .withColumn("repaired_fields", F.size("misfits"))
        )
        repair_commit = repairs.append(
            to_lake_rows(repaired_df, *_REPAIR_SCHEMA.names, added=added_fields),
            commit_id,
        )
        _apply_recorded_repairs(repairs, lake, commit_id)

        unrepairable_df = attempts_df.filter(F.col("misfits").isNull()).select(
            *MESSAGES_SCHEMA.names
        )
        if (remaining_count := unrepairable_df.count()) < sum(
            file.rows for file in files
        ):
            quarantine.replace(
                files, quarantine.balanced(unrepairable_df), remaining_count, "repair"
            )
    return repairs.read_files(repair_commit.added)


def _apply_recorded_repairs(repairs: ParquetTable, lake: Lake, commit_id: str) -> None:
    """Apply a pending repairs commit, if it exists, to the lake under the same commit ID."""
    if (repair_commit := repairs.finish(commit_id)) and not lake.finish(commit_id):
        lake.append(
            repairs.read_files(repair_commit.added).select(*lake.schema.names),
            commit_id,
        )
