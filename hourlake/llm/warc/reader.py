"""Read WARC archives in parallel splits, without an index.

Record boundaries cannot be determined from a split alone, because a payload may contain arbitrary
bytes, including whole records. Each split therefore emits every candidate record with its
successor's offset, and only candidates reachable from offset 0 are valid. Reachability is computed
by pointer jumping: first within each split, then across splits with joins that double the jump
distance on each iteration.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourlake.llm.support.storage import open_file
from hourlake.llm.warc.records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    decode_record,
    payload_digest,
)
from hourlake.operators.salting import key_totals, salted_join
from hourlake.session import save_working_copy

SPLIT_BYTES = 4 * 1024 * 1024
_BYTES_PER_TASK = 64 * 1024 * 1024
_BYTES_PER_BATCH = 4 * 1024 * 1024

_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "end": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from all ``*.warc`` and ``*.warc.gz`` files at ``path``, which may be a glob.

    Each row has the record's ``path``, ``offset``, header ``fields`` keyed by lowercase name, stored
    ``payload`` and the ``payload_digest`` of those bytes. If an archive's record chain stops before
    the end of the file, ``strict`` mode raises an error; otherwise the records before that point
    are returned. Empty files and directories produce no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = save_working_copy(
        listing.select("path", "length").where("length > 0"), "warc-files"
    )
    total_bytes, max_file_bytes = (
        size or 0 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    task_count = max(
        math.ceil(total_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )

    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.withColumn("start", F.explode(split_starts)).repartition(task_count)
    scan = partial(_scan_candidate_records, split_bytes=split_bytes)
    candidates = splits.mapInArrow(scan, from_arrow_schema(_CANDIDATE_SCHEMA))
    ranges = _find_reachable_ranges(
        save_working_copy(candidates, "warc-candidates"), max_file_bytes // split_bytes
    )
    if strict:
        _require_complete_chains(files, ranges)
    return ranges.repartition(task_count).mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit metadata, resolving each revisit to its original response.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page id of a revisit's response) and ``url``. If the response is missing, the
    columns taken from it are null.
    """
    fields = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    metadata = records.select(
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "stored_in"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    metadata = save_working_copy(metadata, "warc-records")
    responses = metadata.where(F.col("record_type") == "response")
    originals = responses.select(
        "stored_in", "payload_bytes", "payload_digest", "page_id"
    ).distinct()
    originals = originals.withColumnRenamed("page_id", "refers_to")
    revisits = metadata.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_join(
        revisits, originals, ["stored_in"], key_totals(revisits, ["stored_in"]), "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _scan_candidate_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate records, with the ``end`` of their chain within the split."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        path = split["path"]
        length = split["length"]
        links = []
        compressed = path.endswith(".gz")
        with open_file(path) as archive:
            magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
            for offset in _find_magic_offsets(
                archive, magic, split["start"], split_bytes
            ):
                if record := decode_record(
                    archive, offset, length, compressed, skip_block=True
                ):
                    links.append((offset, record.successor))
        if links:
            offsets, successors = np.array(links).T
            columns = [
                [path] * len(links),
                offsets,
                successors,
                _find_chain_ends(offsets, successors),
            ]
            yield pa.record_batch(columns, _CANDIDATE_SCHEMA)


def _find_magic_offsets(
    archive: BinaryIO, magic: bytes, start: int, size: int
) -> Iterator[int]:
    archive.seek(start)
    content = archive.read(size + len(magic) - 1)
    position = -1
    while (position := content.find(magic, position + 1)) >= 0:
        yield start + position


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first successor on each candidate's chain that is not in ``offsets``."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    tail_indices = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        tail_indices = tail_indices[tail_indices]
    return successors[tail_indices]


def _find_reachable_ranges(candidates: DataFrame, max_hops: int) -> DataFrame:
    """Return each split's byte range (``offset`` to ``end``) of records reachable from offset 0."""
    node_keys = ["path", "offset"]
    targets = candidates.select(
        "path", F.explode(F.array("end", F.lit(0))).alias("offset")
    )
    nodes = candidates.join(targets.distinct(), node_keys, "left_semi").select(
        *node_keys,
        "end",
        F.col("end").alias("jump"),
        (F.col("offset") == 0).alias("reached"),
    )
    for _ in range(max_hops.bit_length()):
        nodes = save_working_copy(nodes, "warc-chain")
        reached_targets = (
            nodes.where("reached").select("path", "jump", F.lit(True)).distinct()
        )
        next_jumps = nodes.select(*node_keys, "jump").toDF(
            "path", "jump", "double_jump"
        )
        nodes = (
            nodes.join(reached_targets.toDF(*node_keys, "landed_on"), node_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .select(
                *node_keys, "end", "double_jump", F.coalesce("landed_on", "reached")
            )
            .toDF(*nodes.columns)
        )
    return save_working_copy(
        nodes.where("reached").select(*node_keys, "end"), "warc-runs"
    )


def _require_complete_chains(files: DataFrame, ranges: DataFrame) -> None:
    chain_ends = files.join(
        ranges.groupBy("path").agg(F.max("end").alias("end")), "path", "left"
    )
    if corrupt_file := chain_ends.fillna(0, "end").where("end < length").first():
        raise ValueError(
            f"{corrupt_file.path} has no whole record at offset {corrupt_file.end}"
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (
        byte_range for batch in batches for byte_range in batch.to_pylist()
    ):
        path = byte_range["path"]
        offset = byte_range["offset"]
        end = byte_range["end"]
        with open_file(path) as archive:
            rows, batch_bytes = [], 0
            while offset < end:
                record = decode_record(archive, offset, end, path.endswith(".gz"))
                rows.append(_record_to_row(path, offset, record))
                offset, batch_bytes = record.successor, batch_bytes + len(record.block)
                if batch_bytes >= _BYTES_PER_BATCH or offset == end:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0


def _record_to_row(path: str, offset: int, record: Record) -> dict[str, object]:
    payload = record.payload
    values = (
        path,
        offset,
        list(record.fields.items()),
        payload,
        payload_digest(payload),
    )
    return dict(zip(_RECORD_SCHEMA.names, values, strict=True))
