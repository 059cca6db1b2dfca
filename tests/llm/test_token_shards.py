import base64
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark import TaskContext

from hourlake.llm.queries import packed_tokens
from hourlake.llm.tables import read_corpus_table
from hourlake.llm.token_shards import Vocabulary, read_token_shards, write_token_shards
from hourlake.llm.token_shards.packing import best_fit_decreasing
from hourlake.llm.token_shards.vocabulary import SPLIT_PATTERN
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_clashing_columns
from tests.support.compare import row_multiset
from tests.support.session import sample_tables_dir


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def unpack_documents(sequences: list, vocabulary: Vocabulary) -> Counter:
    """Validate position IDs and padding, then return a multiset of decoded (doc_id, text) pairs."""
    chunks_by_doc = defaultdict(dict)
    for row in sequences:
        chunk_keys = zip(row.doc_ids, row.doc_numbers, row.doc_offsets, strict=True)
        for (doc_id, doc_number, offset), (start, end) in zip(
            chunk_keys, pairwise(row.cu_seqlens)
        ):
            assert row.position_ids[start:end] == list(range(end - start))
            chunks_by_doc[row.shard, doc_number, doc_id][offset] = row.input_ids[
                start:end
            ]
        assert row.cu_seqlens[-1] == row.n_tokens and not any(
            row.position_ids[row.n_tokens :]
        )
    doc_counts = Counter()
    for (*_, doc_id), chunks_by_offset in chunks_by_doc.items():
        token_ids = [
            token
            for offset in sorted(chunks_by_offset)
            for token in chunks_by_offset[offset]
        ]
        assert token_ids.index(vocabulary.end_of_text) == len(token_ids) - 1
        assert len(chunks_by_offset) == -(
            -len(token_ids) // len(sequences[0].input_ids)
        )
        doc_counts[doc_id, vocabulary.decode(token_ids)] += 1
    return doc_counts


def test_token_ids_match_tiktoken_on_full_text(vocabulary):
    lines = map(bytes.split, vocabulary.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(12)
    parts = [*"  \n\t!'s1é \x85\U0001f600", "the", "! ", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)
    ]

    text_array = pa.array(texts)
    encoded = [*vocabulary.encode(text_array[:2]), *vocabulary.encode(text_array[2:])]

    expected = [
        [*reference.encode_ordinary(text or ""), vocabulary.end_of_text]
        for text in texts
    ]
    assert [token_ids.tolist() for token_ids in encoded] == expected


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(length):
    sizes = np.random.default_rng(length).integers(1, length + 1, 400)
    row_totals = []
    for size in sorted(sizes, reverse=True):
        candidate_rows = [
            row for row, total in enumerate(row_totals) if total + size <= length
        ]
        if candidate_rows:
            row_totals[max(candidate_rows, key=row_totals.__getitem__)] += size
        else:
            row_totals.append(size)

    rows, offsets = best_fit_decreasing(sizes, length)

    assert sorted(np.bincount(rows, sizes)) == sorted(row_totals)
    cells = {
        (row, offset + n)
        for row, offset, size in zip(rows, offsets, sizes)
        for n in range(size)
    }
    assert len(cells) == sizes.sum() and (offsets + sizes).max() <= length


def test_edge_case_and_oversized_texts_round_trip_with_task_retries(
    spark, tmp_path, vocabulary
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("injected loss of a task")

    texts = [*EDGE_CASE_TEXTS, "word " * 63, "é\U0001f600" * 9000, " " * 30_000]
    rows = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "other")]
    docs = with_clashing_columns(table(spark, "documents", rows))
    docs = docs.mapInArrow(fail_first_attempt, docs.schema)

    manifest = write_token_shards(
        docs, str(tmp_path), vocabulary, 64, shard_tokens=50
    ).collect()

    sequences = read_token_shards(spark, str(tmp_path)).collect()
    assert unpack_documents(sequences, vocabulary) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert sum(shard.tokens for shard in manifest) == sum(
        row.n_tokens for row in sequences
    )
    for shard in manifest:
        matrix = np.load(tmp_path / f"{shard.file_stem}.tokens.npy", mmap_mode="r")
        assert (matrix.shape, matrix.dtype) == ((shard.sequences, 64), np.uint16)


def test_sample_corpus_round_trips_with_low_padding(spark, vocabulary):
    data_dir = sample_tables_dir("sf0.001")

    sequences = packed_tokens(spark, data_dir).collect()

    docs = read_corpus_table(spark, data_dir, "documents")
    assert unpack_documents(sequences, vocabulary) == row_multiset(
        docs, "doc_id", "text"
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * 2048 * len(sequences)


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tmp_path, vocabulary
):
    write_token_shards(documents(spark, []), str(tmp_path), vocabulary)

    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), str(tmp_path), vocabulary)
