"""Format conversations as ChatML for training, with a loss mask over the assistant's messages.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. In
roles and texts, every ``<|`` is escaped by inserting a backslash between the two characters, in
addition to any already there. This prevents turn and control token injection and is reversible.

Formatting is vectorized per batch: offsets are computed from the segment lengths, and the bytes are
scattered into one preallocated Arrow buffer that backs the output column without a copy.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourlake.functions.basics import integer_divide
from hourlake.llm.support.batches import (
    iter_batch_chunks,
    byte_sizes,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    build_span_array,
    iter_group_aligned_batches,
)
from hourlake.llm.support.documents import null_to_empty
from hourlake.llm.support.running_totals import with_exclusive_running_total
from hourlake.operators.salting import lookup_join
from hourlake.session import save_working_copy

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Far larger than any context window. Only stops an oversized conversation from overloading one task.
PART_BYTES = 4 * 1024 * 1024

_MARKER_BYTES = len(TURN_START) + 1 + len(TURN_END)
_ESCAPED_CONTROL = re.compile(r"<\\(\\*)\|")
_DIGESTS_PER_BATCH = 10_000

_FORMATTED_SCHEMA = (
    "conv_id long, part long, is_split boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into a ``text`` per conversation.

    ``loss_spans`` holds the ``start`` and ``end`` code point offsets of each ``trained_role`` text.
    Each conversation is one row with ``part`` 0. One that exceeds ``part_bytes`` is flagged
    ``is_split`` and split at turn boundaries into rows whose texts concatenate in ``part`` order.

    Null roles and texts are treated as empty, and rows with a null ID form one conversation. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are separate turns.
    """
    turns_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            F.make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    sort_columns = turns_df.columns[1:]
    return (
        _with_parts(turns_df, sort_columns, part_bytes)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *sort_columns)
        .select("conv_id", "part", "is_split", "role", "text")
        .mapInArrow(
            partial(_format_batches, trained_role=trained_role), _FORMATTED_SCHEMA
        )
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into its original ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(TURN_START).split("\n", 1)
        for turn in text.split(TURN_END)[:-1]
    )
    return [(_unescape_role(role), unescape(content)) for role, content in turns]


def unescape(text: str) -> str:
    """Reverse the control token escaping in a turn's text."""
    return _ESCAPED_CONTROL.sub(r"<\1|", text)


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the content parsed from each formatted conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in the loss spans. Hashing is sequential, so the parts of a split
    conversation stream through one task, one at a time. Unsplit conversations are not shuffled.
    """
    unsplit_df = formatted_df.where(~F.col("is_split"))
    split_df = formatted_df.where("is_split").repartition("conv_id")
    ordered_df = unsplit_df.union(split_df.sortWithinPartitions("conv_id", "part"))
    return ordered_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGESTS_SCHEMA))


def _with_parts(
    turns_df: DataFrame, sort_columns: list[str], part_bytes: int
) -> DataFrame:
    """Add ``part`` and ``is_split`` columns. Only oversized conversations are range-partitioned."""
    turn_bytes = (F.octet_length("role") + F.octet_length("text") + _MARKER_BYTES).cast(
        "long"
    )
    turns_df = turns_df.withColumns(
        {"size": turn_bytes, "conversation": F.struct("conv_id")}
    )
    split_flags_df = turns_df.groupBy("conversation").agg(
        (F.sum("size") > part_bytes).alias("is_split")
    )
    oversized_df = save_working_copy(
        split_flags_df.where("is_split"), "long-conversations"
    )
    flagged_df = lookup_join(
        turns_df, oversized_df, ["conversation"], oversized_df.count()
    )

    unsplit_df = flagged_df.where(F.col("is_split").isNull()).withColumn(
        "before", F.lit(0)
    )
    split_df = with_exclusive_running_total(
        flagged_df.where("is_split"), "conv_id", sort_columns, "size"
    )
    parts_df = unsplit_df.unionByName(split_df).withColumn(
        "part", integer_divide(F.col("before"), part_bytes)
    )
    return parts_df.fillna(False, "is_split").drop("conversation", "size", "before")


def _format_batches(
    batches: Iterator[pa.RecordBatch], trained_role: str
) -> Iterator[pa.RecordBatch]:
    for turns, group_offsets in iter_group_aligned_batches(
        iter_batch_chunks(batches), ["conv_id", "part"]
    ):
        start, newline, end = (
            pa.repeat(marker, len(turns)) for marker in (TURN_START, "\n", TURN_END)
        )
        segments = [
            start,
            _escape_roles(turns["role"]),
            newline,
            _escape(turns["text"]),
            end,
        ]

        # Start offsets in code points, with one row per turn and one column per segment.
        lengths = np.column_stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments]
        )
        segment_starts = lengths_to_offsets(lengths.ravel())[:-1].reshape(lengths.shape)
        segment_starts -= np.repeat(
            segment_starts[group_offsets[:-1], :1], np.diff(group_offsets), axis=0
        )
        role_mask = pc.equal(turns["role"], trained_role).to_numpy(zero_copy_only=False)
        spans = build_span_array(
            lengths_to_offsets(role_mask)[group_offsets],
            segment_starts[role_mask, -2],
            segment_starts[role_mask, -1],
        )

        group_metadata = turns.select(["conv_id", "part", "is_split"]).take(
            group_offsets[:-1]
        )
        output_batch = group_metadata.append_column(
            "text", _interleave_segments(segments, group_offsets)
        )
        yield output_batch.append_column("loss_spans", spans)


def _interleave_segments(
    segments: list[pa.Array], group_offsets: np.ndarray
) -> pa.Array:
    """Concatenate segments turn by turn into one string per group in ``group_offsets``."""
    sizes = np.column_stack([byte_sizes(segment) for segment in segments])
    offsets = lengths_to_offsets(sizes.ravel())
    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    segment_starts = offsets[:-1].reshape(sizes.shape)
    for i, segment in enumerate(segments):
        output[concat_ranges(segment_starts[:, i], sizes[:, i])] = raw_bytes(segment)
    string_offsets = pa.array(offsets[group_offsets * len(segments)], pa.int32())
    return pa.StringArray.from_buffers(
        len(group_offsets) - 1, string_offsets.buffers()[1], buffer
    )


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Escape roles, percent-encoding newlines because the first newline terminates the role."""
    return _escape(
        pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A")
    )


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in iter_batch_chunks(batches) for part in batch.to_pylist())
    rows = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _DIGESTS_SCHEMA)


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict]
) -> dict[str, object]:
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        row["formatted_chars"] += len(part["text"])
        for role, content in parse_turns(part["text"]):
            row["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            row["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
