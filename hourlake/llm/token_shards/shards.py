"""Read and write a directory of token shards.

    <shard>.tokens.npy   token id matrix, which a trainer can memory-map
    <shard>.index.npz    remaining ``PackedSequences`` arrays and the document ids
    manifest/            Parquet table of document, sequence and token counts per shard

Each task encodes, packs and writes its own partition, so there is no shuffle. File names are unique
per task attempt, and the manifest lists only the shards from attempts that Spark commits.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.folder import Folder
from hourlake.llm.support.batches import iter_batch_chunks, build_list_array
from hourlake.llm.support.storage import create_file, open_file
from hourlake.llm.token_shards.packing import PackedSequences, pack
from hourlake.llm.token_shards.vocabulary import Vocabulary

SEQUENCE_LENGTH = 2048
# Number of tokens a task buffers per shard. At this size, padding stays well under 1%.
SHARD_TOKENS = 16 * 1024 * 1024

_ENCODED_BYTES = 3 * 1024 * 1024
_TOKENS_PER_BATCH = 256 * 1024
_MANIFEST_SCHEMA = (
    "shard string, file_stem string, documents long, sequences long, tokens long"
)
_SEQUENCE_SCHEMA = (
    "shard string, sequence long, n_tokens long, input_ids array<int>, position_ids array<int>, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_numbers array<long>, doc_offsets array<long>"
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode and pack ``docs`` (``doc_id``, ``text``) into the empty directory ``path``.

    Every row is a document, even if its id is null or duplicated, and ends with the end-of-text
    token. Null or empty text produces only that token. A shard is flushed once a document brings it
    to at least ``shard_tokens``. Returns the manifest, which is empty if there are no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs at least one token")
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    write_partition = partial(
        _write_shards,
        root=folder.root,
        vocabulary=vocabulary,
        length=sequence_length,
        shard_tokens=shard_tokens,
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    texts_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        folder.uri("manifest")
    )
    return docs.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
        folder.uri("manifest")
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``shard`` and ``sequence``, with its ``input_ids`` and ``position_ids``.

    ``cu_seqlens`` holds the cumulative segment lengths from 0 to ``n_tokens``, where padding begins.
    For each segment, ``doc_ids`` is its document id, ``doc_numbers`` the document's index in the
    shard, and ``doc_offsets`` the segment's token offset in the document.
    """
    folder = Folder(spark, path)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(folder.uri("manifest"))
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "shard"
    )
    return partitioned_df.mapInArrow(
        partial(_read_shards, root=folder.root), _SEQUENCE_SCHEMA
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    root: str,
    vocabulary: Vocabulary,
    length: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for shard_index, (doc_ids, documents) in enumerate(
        _iter_shard_documents(batches, vocabulary, shard_tokens)
    ):
        shard = f"{partition_id:06}-{shard_index:04}"
        index = pack(documents, length, vocabulary.end_of_text)._asdict()
        input_ids = index.pop("input_ids")
        index["doc_ids"] = np.array([doc_id or 0 for doc_id in doc_ids], np.int64)
        index["id_is_null"] = np.array([doc_id is None for doc_id in doc_ids])
        with create_file(f"{root}/{shard}-{attempt_id}.tokens.npy") as file:
            np.save(file, input_ids)
        with create_file(f"{root}/{shard}-{attempt_id}.index.npz") as file:
            np.savez_compressed(file, **index)
        counts = (len(documents), len(input_ids), sum(map(len, documents)))
        row = (shard, f"{shard}-{attempt_id}", *counts)
        yield pa.record_batch(
            [[value] for value in row], names=_MANIFEST_SCHEMA.split()[::2]
        )


def _iter_shard_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield the document ids and tokenized documents for each shard."""
    doc_ids, documents, token_count = [], [], 0
    for batch in iter_batch_chunks(batches, _ENCODED_BYTES):
        encoded = vocabulary.encode(batch["text"])
        for doc_id, document in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            doc_ids.append(doc_id)
            documents.append(document)
            if (token_count := token_count + len(document)) >= shard_tokens:
                yield doc_ids, documents
                doc_ids, documents, token_count = [], [], 0
    if documents:
        yield doc_ids, documents


def _read_shards(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{root}/{entry['file_stem']}.index.npz") as file:
            index = dict(np.load(file))
        doc_ids = pa.array(index.pop("doc_ids"), mask=index.pop("id_is_null"))
        with open_file(f"{root}/{entry['file_stem']}.tokens.npy") as file:
            packed = PackedSequences(np.load(file), **index)
        row_count, length = packed.input_ids.shape
        batch_size = max(_TOKENS_PER_BATCH // length, 1)
        for start in range(0, row_count, batch_size):
            yield _build_sequence_batch(
                entry["shard"],
                packed,
                doc_ids,
                start,
                min(start + batch_size, row_count),
            )


def _build_sequence_batch(
    shard: str, packed: PackedSequences, doc_ids: pa.Array, start: int, end: int
) -> pa.RecordBatch:
    """Build a record batch from rows ``start:end`` of a shard."""
    bounds = packed.row_offsets[start : end + 1]
    segments = slice(bounds[0], bounds[-1])
    offsets = bounds - bounds[0]
    rows = np.arange(len(bounds))
    ends = packed.segment_ends[segments]
    doc_indices = packed.doc_numbers[segments]

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return build_list_array(
            rows * matrix.shape[1], matrix[start:end].ravel().astype(np.int32)
        )

    columns = [
        pa.repeat(shard, end - start),
        np.arange(start, end),
        ends[offsets[1:] - 1],
        to_list_array(packed.input_ids),
        to_list_array(packed.position_ids),
        build_list_array(
            offsets + rows, np.insert(ends, offsets[:-1], 0).astype(np.int32)
        ),
        build_list_array(offsets, doc_ids.take(doc_indices)),
        build_list_array(offsets, doc_indices),
        build_list_array(offsets, packed.doc_offsets[segments]),
    ]
    return pa.record_batch(columns, names=_SEQUENCE_SCHEMA.split()[::2])
