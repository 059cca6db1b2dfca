"""Detect and remove benchmark contamination in training documents using n-gram overlap.

Texts are tokenized into words: A to Z are lowercased, and non-alphanumeric ASCII characters act as
separators. A window is an n-gram of ``window_words`` consecutive words from a benchmark item, or
the whole item if it is shorter. Window hashes are broadcast and every document position is probed
map-side. Only the candidate matches are shuffled, to be verified word by word.

Only built-in functions run on the executors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.basics import bind
from hourlake.llm.support.documents import (
    document_key,
    apply_document_updates,
    null_to_empty,
    join_document_results,
)
from hourlake.operators.frames import union_by_name, with_column_evaluated_once
from hourlake.operators.salting import key_totals, salted_join
from hourlake.session import save_working_copy

WINDOW_WORDS = 10
# Maximum hashes per broadcast. A larger benchmark is sharded, with one corpus scan per shard.
HASHES_PER_SCAN = 5_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_SEPARATOR_CHARS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs_df``.

    ``hit_words`` holds the zero-based positions of the words in any matched window. ``item_ids``
    holds the items of ``benchmark_df`` (``item_id``, ``text``) that contain those windows. Both are
    sorted ascending. Null and empty texts have no words in either input. Items with a null ID match
    but are not listed, duplicate items are listed once, and duplicate documents each get a row.
    """
    return _with_hits(
        docs_df.select("doc_id", "text"), benchmark_df, window_words
    ).select(
        "document.doc_id",
        F.size(_tokenize("document.text")).cast("long").alias("n_words"),
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def remove_contaminated_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the uncontaminated documents unchanged, including null, empty and duplicate ones."""
    annotated_df = _with_hits(docs_df, benchmark_df, window_words)
    return annotated_df.filter(F.col("hit_words").isNull()).select("document.*")


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    text = F.col("document.text")
    hit_positions = F.col("hit_words")

    def join_unmatched_tokens(tokens: Column) -> Column:
        unmatched_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), hit_positions
        )
        return F.array_join(
            F.transform(unmatched_positions, lambda position: tokens[position]), ""
        )

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    remaining_text = bind(
        F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0),
        join_unmatched_tokens,
    )
    cleaned_text = F.when(hit_positions.isNull(), text).otherwise(
        F.concat(leading_separators, remaining_text)
    )
    return apply_document_updates(
        _with_hits(docs_df, benchmark_df, window_words), {"text": cleaned_text}
    )


def _with_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int
) -> DataFrame:
    """Return each ``document`` with its ``hit_words`` and ``item_ids`` (both null if no match)."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows_df = save_working_copy(
        _build_benchmark_windows(benchmark_df, window_words), "benchmark-windows"
    )
    num_shards = max(math.ceil(windows_df.count() / HASHES_PER_SCAN), 1)
    shards = (
        windows_df.filter(F.pmod("hash", F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    candidates_df = union_by_name(
        save_working_copy(_find_candidate_matches(docs_df, shard_df), "window-hits")
        for shard_df in shards
    )

    join_keys = ["hash", "window"]
    verified_df = salted_join(
        candidates_df, windows_df, join_keys, key_totals(candidates_df, join_keys)
    )
    hit_positions = F.sequence("position", F.col("position") + F.size("window") - 1)

    def collect_sorted_union(array_column: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_column))))

    hits_df = verified_df.groupBy("key").agg(
        collect_sorted_union(hit_positions).alias("hit_words"),
        collect_sorted_union("item_ids").alias("item_ids"),
    )
    return join_document_results(docs_df, hits_df)


def _tokenize(text: Column | str) -> Column:
    # Lowercase and replace separators with spaces in one pass. A regex is several times slower.
    spaces = " " * len(_SEPARATOR_CHARS)
    normalized = F.translate(
        null_to_empty(text), _ALPHABET.upper() + _SEPARATOR_CHARS, _ALPHABET + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def _with_words(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(df, "words", _tokenize("text"))


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and the ``item_ids`` that contain it."""
    word_count = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(word_count - window_words + 1, F.lit(1)))
    return (
        _with_words(benchmark_df.select("item_id", "text"))
        .filter(word_count > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", "start", F.lit(window_words)).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _find_candidate_matches(docs_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Find document n-grams whose hash is in ``windows_df``, which must be small enough to broadcast.

    A join on the first word selects which lengths to hash at each position, pruning most positions.
    """
    prefixes_df = windows_df.select(
        F.xxhash64(F.col("window")[0]), F.size("window")
    ).distinct()
    window = F.slice("words", F.col("position") + 1, "length")
    return (
        _with_words(docs_df.select(document_key().alias("key"), "text"))
        .select("key", "words", F.posexplode("words").alias("position", "word"))
        .withColumn("opening", F.xxhash64("word"))
        .join(F.broadcast(prefixes_df.toDF("opening", "length")), "opening")
        .withColumn("hash", F.xxhash64(window))
        .join(F.broadcast(windows_df.select("hash")), "hash", "left_semi")
        .select("key", "position", "hash", window.alias("window"))
    )
