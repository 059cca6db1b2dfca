"""Vectorized byte-level BPE tokenization of text columns."""

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from hourlake.llm.support.batches import (
    byte_sizes,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in pre-token length, so longer runs are split before encoding.
MAX_RUN_BYTES = 8192

# Safe as a delimiter: text is split wherever a space follows a visible ASCII character, so no chunk
# can contain it.
_CHUNK_END = "! "


@dataclass(frozen=True)
class Vocabulary:
    """BPE rank file contents, serialized with each task so executors do not need the file."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file, defaulting to ``DEFAULT_FILE`` in $TOKENIZER_DIR."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    @cached_property
    def end_of_text(self) -> int:
        """The id after the highest rank, used as both the end-of-text and the padding token."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest unsigned dtype that fits every token id."""
        return np.min_scalar_type(self.end_of_text)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as token ids followed by ``end_of_text``. Null is treated as empty.

        Texts are split into chunks at pre-token boundaries. Each distinct chunk is encoded once,
        and its ids are reused for every occurrence.
        """
        data = raw_bytes(texts)
        text_offsets = lengths_to_offsets(byte_sizes(texts))
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        buffers = [
            None,
            pa.py_buffer(chunk_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        chunks = pa.Array.from_buffers(
            pa.string(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()

        distinct_chunks = build_list_array(
            [0, len(chunks.dictionary)], chunks.dictionary
        )
        joined = pc.binary_join(distinct_chunks, _CHUNK_END)[0].as_py() + _CHUNK_END
        encoded = self._encoding.encode_to_numpy(joined, allowed_special="all").astype(
            self.dtype
        )
        ends = np.flatnonzero(encoded == self.end_of_text)
        lengths = np.diff(ends, prepend=-1) - 1
        indices = chunks.indices.to_numpy()
        ids = encoded[concat_ranges((ends - lengths)[indices], lengths[indices])]

        text_ends = lengths_to_offsets(lengths[indices])[
            np.searchsorted(chunk_offsets, text_offsets[1:])
        ]
        ids = np.insert(ids, text_ends, self.end_of_text)
        return np.split(ids, text_ends + np.arange(1, len(texts) + 1))[:-1]

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, skipping ``end_of_text``."""
        return self._encoding.decode(
            [token for token in ids if token != self.end_of_text]
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.rank_file.splitlines())
        return tiktoken.Encoding(
            "hourlake",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in lines
            },
            special_tokens={_CHUNK_END: self.end_of_text},
        )


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of pre-token boundaries detectable from ASCII.

    The latter fall before a space adjacent to a visible character, and after a run of letters.
    Runs longer than ``MAX_RUN_BYTES`` are also split, at UTF-8 character boundaries.
    """
    is_space = data == ord(" ")
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(boundaries) > MAX_RUN_BYTES):
        for offset in range(
            boundaries[i] + MAX_RUN_BYTES, boundaries[i + 1], MAX_RUN_BYTES
        ):
            while data[offset] >> 6 == 0b10:
                offset -= 1
            is_boundary[offset] = True
    return np.flatnonzero(is_boundary)
