"""Remove near-duplicates of earlier lines using an exact set-similarity self-join.

Uses prefix filtering: with each line's words sorted from rare to common, two similar lines must
share one of their first few words (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Lines are joined on those words, then pruned by length, positional and bitmap
filters. The filters have no false negatives, and the remaining candidates are verified against the
actual words. The join shuffles line sketches and fetches text only for verification.

Only built-in functions run on the executors.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.basics import bind, integer_divide
from hourlake.llm.line_dedup.sketches import (
    LANES,
    required_prefix_matches,
    sketch_lines,
    wide_bitmap,
)
from hourlake.llm.support.documents import (
    apply_document_updates,
    split_lines,
    join_document_results,
    split_words,
)
from hourlake.operators.frames import broadcast_if_few_rows, union_by_name
from hourlake.operators.salting import key_totals, lookup_join, salt_hot_keys
from hourlake.session import save_working_copy

# Hash bits used to bucket word counts, which bounds the size of the table sent to every task. Any
# word order gives the same result, but a more accurate frequency order gives fewer candidates.
RARITY_BITS = 20
# A line with roughly this many candidates or more is treated as part of a near-duplicate cluster.
_DENSE_CANDIDATE_THRESHOLD = 8
# When salting a cluster whose rows carry text, this many words count as one row.
_WORDS_PER_ROW = 32
# Approximate line count at which a join key is too large for one task, and the number of sampled
# rows needed to detect such a hot key.
HOT_MEETING_LINES = 50_000
_HOT_KEY_THRESHOLD = 50
# Cap on hot keys. Any key ranked below the cap holds less than 1/10,000 of the entries.
_MAX_HOT_KEYS = 10_000

_JOIN_KEY = ["meeting"]


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Remove each line in ``docs`` whose word set is similar to that of any earlier line.

    Lines match if the Jaccard similarity of their whitespace-separated words is at least
    ``threshold``. Lines are ordered by ``doc_id``, then by line number. A removed line still counts
    as an earlier line for others. Adds ``n_lines`` (the count before removal) and ``n_removed``.

    Blank lines and null or empty texts are kept. Null ids sort first, and texts that share an id
    are ordered by their hash. Rows with the same id and text are treated as one document and all
    get the same result.
    """
    if not (0 < threshold <= 1 and 0 < rarity_bits < 31):
        raise ValueError(
            "threshold must be above 0 and at most 1, and rarity_bits from 1 to 30"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    lines = sketch_lines(docs, rarity_bits, min_jaccard)
    exact_duplicates = lines.filter("is_copy")
    distinct_lines = lines.filter("NOT is_copy")
    is_hot = F.col("meeting").isin(_find_hot_join_keys(distinct_lines, min_jaccard))
    entries = _filter_entries_with_candidates(distinct_lines, is_hot, min_jaccard)
    duplicates = exact_duplicates.select("place").union(
        _find_duplicate_lines(entries, is_hot, distinct_lines, docs, min_jaccard)
    )

    duplicates_by_doc = duplicates.groupBy("place.key").agg(
        F.collect_set("place.line_no").alias("gone")
    )
    text = F.col("document.text")
    removed_line_nos = F.col("gone")
    joined = join_document_results(docs, duplicates_by_doc).withColumn(
        "every_line", split_lines(text)
    )
    remaining_lines = _remove_lines(F.col("every_line"), removed_line_nos)
    updates = {
        "text": F.when(removed_line_nos.isNull(), text).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        "n_lines": F.size("every_line").cast("long"),
        "n_removed": F.coalesce(F.array_size(removed_line_nos), F.lit(0)).cast("long"),
    }
    return apply_document_updates(joined, updates)


def _build_prefix_entries(lines: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Explode each line's prefix into index entries with the columns the filters need.

    ``largest`` is the maximum size of a matching line, given how many words follow the prefix word.
    The join key, ``meeting``, is a hash of the word and the size class of the larger line.
    """
    size = F.col("size")
    max_match_size = F.col("largest")
    max_overlap = F.least(
        size, size - F.col("position") + required_prefix_matches(size, min_jaccard) - 1
    )
    max_total_size = integer_divide(
        max_overlap * (min_jaccard.denominator + min_jaccard.numerator),
        min_jaccard.numerator,
    )
    max_size_class = F.when(
        max_match_size > size, _size_class(max_match_size)
    ).otherwise(F.col("own_class"))
    # Spark's radix sort works byte by byte, and skips the high bytes if no key is negative.
    join_key = F.shiftrightunsigned(F.xxhash64("word", "size_class"), 32)
    return (
        lines.select("line_id", size, "all_bits", "half_bits", "prefix")
        .withColumn("own_class", _size_class(size))
        .select("*", F.posexplode("prefix").alias("position", "word"))
        .withColumn("largest", max_total_size - size)
        .withColumn("size_class", F.explode(F.sequence("own_class", max_size_class)))
        .withColumn("meeting", join_key)
        .drop("prefix", "position", "word", "own_class", "size_class")
    )


def _size_class(size: Column, classes_per_doubling: float = 1.5) -> Column:
    return F.floor(F.ln(size) * (classes_per_doubling / math.log(2)))


def _is_similar(overlap: Column, total_size: Column, min_jaccard: Fraction) -> Column:
    """Check whether two sets reach ``min_jaccard``, given their overlap and summed sizes."""
    return (
        overlap * (min_jaccard.denominator + min_jaccard.numerator)
        >= total_size * min_jaccard.numerator
    )


def _is_within_difference_limit(diff_size: Column, min_jaccard: Fraction) -> Column:
    """Check whether lines ``a`` and ``b`` are similar, given their symmetric difference size."""
    total_size = F.col("a.size") + F.col("b.size")
    return _is_similar(total_size - diff_size, total_size * 2, min_jaccard)


def _passes_filters(min_jaccard: Fraction) -> Column:
    """Check entries ``a`` and ``b`` against the prefix, length, positional and bitmap filters."""
    half_diff = F.expr("coalesce(a.half_bits ^ b.half_bits, 0)")
    remaining_diff = F.expr("a.all_bits ^ b.all_bits").bitwiseXOR(half_diff)
    hamming_distance = F.bit_count(half_diff) + F.bit_count(remaining_diff)
    return (
        F.expr("a.meeting = b.meeting AND a.size <= b.largest AND b.size <= a.largest")
        & _is_within_difference_limit(hamming_distance, min_jaccard)
        & (F.col("a.line_id") != F.col("b.line_id"))
    )


def _filter_entries_with_candidates(
    lines: DataFrame, is_hot: Column, min_jaccard: Fraction
) -> DataFrame:
    """Return the prefix entries that have at least one candidate, with their ``doc_id``.

    A semi join avoids materializing pairs. Entries with hot keys skip the check and are all kept.
    """
    entries = _build_prefix_entries(lines, min_jaccard)
    non_hot = entries.filter(~is_hot)
    matched = non_hot.alias("a").join(
        non_hot.hint("merge").alias("b"), _passes_filters(min_jaccard), "semi"
    )
    candidates = matched.union(entries.filter(is_hot))
    doc_id = F.coalesce("place.key.doc_id", F.lit(-(2**63))).alias("doc_id")
    return save_working_copy(
        candidates.join(lines.select("line_id", doc_id), "line_id"), "entries"
    )


def _find_hot_join_keys(lines: DataFrame, min_jaccard: Fraction) -> list[int]:
    """Find hot join keys by sampling. They only affect performance, so an estimate is enough."""
    sample_step = max(HOT_MEETING_LINES // _HOT_KEY_THRESHOLD, 1)
    sample_count = F.col("key_rows")
    key_counts = key_totals(
        _build_prefix_entries(
            lines.filter(F.hash("line_id") % sample_step == 0), min_jaccard
        ),
        _JOIN_KEY,
    )
    hot_keys = key_counts.filter(
        sample_count * sample_step >= HOT_MEETING_LINES
    ).orderBy(sample_count.desc())
    return [row.meeting for row in hot_keys.head(_MAX_HOT_KEYS)]


def _find_duplicate_lines(
    entries: DataFrame,
    is_hot: Column,
    lines: DataFrame,
    docs: DataFrame,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return the ``place`` of each line that is similar to an earlier one.

    A line with few candidates is paired with all of them. In a near-duplicate cluster the number of
    pairs would grow quadratically, and one match is enough to remove a line. So a line with many
    candidates is paired only with its cluster leaders, with a full cluster search as the fallback.
    """
    dense_ids = _find_dense_lines(entries, is_hot, min_jaccard)
    members = _build_cluster_members(
        entries.join(dense_ids, "line_id", "semi"), entries, is_hot, min_jaccard
    )
    sparse_pairs = _find_candidate_pairs(
        entries.join(dense_ids, "line_id", "anti"), entries.filter(~is_hot), min_jaccard
    )
    probes = members.filter("seeks")
    leader_pairs = probes.filter("line_id != meeting").select("line_id", "meeting")
    pairs = save_working_copy(sparse_pairs.union(leader_pairs), "line-pairs")

    paired_ids = pairs.select(F.explode(F.array(*pairs.columns)))
    line_ids = members.select("line_id").union(paired_ids).distinct()
    max_id_count = members.count() + 2 * pairs.count()
    candidate_lines = lines.join(
        broadcast_if_few_rows(line_ids, max_id_count), "line_id", "semi"
    )
    texts = save_working_copy(_fetch_line_texts(candidate_lines, docs), "paired-lines")

    pairs_with_text = pairs.join(texts, "line_id").alias("a")
    matches = pairs_with_text.join(
        texts.alias("b"),
        F.expr("a.other_id = b.line_id") & _is_later_duplicate(min_jaccard),
    )
    duplicates = save_working_copy(
        matches.select("a.line_id", "a.place").distinct(), "matched-lines"
    )
    probes = probes.join(
        broadcast_if_few_rows(duplicates, max_id_count), "line_id", "anti"
    )
    return duplicates.select("place").union(
        _find_duplicates_in_clusters(probes, members, texts, min_jaccard)
    )


def _is_earlier_candidate(min_jaccard: Fraction) -> Column:
    """Check whether entry ``b`` passes the filters against ``a`` and may precede it."""
    return F.expr("a.doc_id >= b.doc_id") & _passes_filters(min_jaccard)


def _is_later_duplicate(min_jaccard: Fraction) -> Column:
    """Check whether line ``a`` comes after ``b`` and matches it by exact Jaccard similarity."""
    overlap = F.size(
        F.array_intersect(split_words("a.line"), split_words("b.line"))
    ).cast("long")
    return F.expr("a.place > b.place") & _is_similar(
        overlap, F.expr("a.size + b.size"), min_jaccard
    )


def _find_candidate_pairs(
    probes: DataFrame, entries: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the candidate ``(line_id, other_id)`` pairs that share enough prefix words."""
    required_matches = required_prefix_matches(
        F.least("a.size", "b.size"), min_jaccard
    ).alias("needed")
    return (
        probes.alias("a")
        .join(entries.hint("merge").alias("b"), _is_earlier_candidate(min_jaccard))
        .groupBy(
            F.col("a.line_id"), F.col("b.line_id").alias("other_id"), required_matches
        )
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select("line_id", "other_id")
    )


def _find_dense_lines(
    entries: DataFrame, is_hot: Column, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``line_id`` of each line that has a hot key or likely has many candidates.

    An exact count would materialize the pairs. Instead, one line in ``_DENSE_CANDIDATE_THRESHOLD``
    is sampled, and a line with many candidates is likely to have one in the sample. This only
    selects the search strategy and never affects the result.
    """
    non_hot = entries.filter(~is_hot)
    sample = _broadcast_if_small(
        non_hot.filter(F.hash("line_id") % _DENSE_CANDIDATE_THRESHOLD == 0)
    )
    matched = non_hot.alias("a").join(
        sample.alias("b"), _is_earlier_candidate(min_jaccard), "semi"
    )
    has_enough_matches = F.col("key_rows") >= required_prefix_matches(
        F.col("size"), min_jaccard
    )
    matched_ids = (
        key_totals(matched, ["line_id", "size"])
        .filter(has_enough_matches)
        .select("line_id")
    )
    dense_ids = matched_ids.union(entries.filter(is_hot).select("line_id")).distinct()
    return _broadcast_if_small(save_working_copy(dense_ids, "crowded-lines"))


def _build_cluster_members(
    probes: DataFrame, entries: DataFrame, is_hot: Column, min_jaccard: Fraction
) -> DataFrame:
    """Return one entry per line and cluster, for probes (flagged ``seeks``) and their candidates.

    The leader of a join key is its earliest candidate. Keys with the same leader form a cluster,
    with the leader's id as its ``meeting`` key. Near-duplicates are therefore compared only a few
    times, regardless of prefix length.
    """
    non_hot_probes = _broadcast_if_small(probes.filter(~is_hot)).alias("a")
    candidates = (
        entries.filter(~is_hot)
        .alias("b")
        .join(non_hot_probes, _is_earlier_candidate(min_jaccard), "semi")
    )
    cluster_entries = union_by_name(
        [candidates, entries.filter(is_hot), probes.withColumn("seeks", F.lit(True))]
    )
    cluster_entries = save_working_copy(cluster_entries, "crowded-entries")

    leader_id = F.min_by("line_id", "doc_id").alias("leader")
    leaders = cluster_entries.filter("seeks IS NULL").groupBy("meeting").agg(leader_id)
    leaders = save_working_copy(leaders, "line-crowds")
    members = (
        lookup_join(cluster_entries, leaders, _JOIN_KEY, leaders.count())
        .filter("leader IS NOT NULL")
        .groupBy(
            F.col("leader").alias("meeting"), "line_id", "size", "all_bits", "half_bits"
        )
        .agg(F.max("largest").alias("largest"), F.max("seeks").alias("seeks"))
    )
    return save_working_copy(members, "crowd-members")


def _find_duplicates_in_clusters(
    probes: DataFrame, members: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``place`` of each probe that is similar to an earlier member of its clusters.

    Words are compared in a semi join, which stops at the first match and materializes no pairs.
    Lines just below the threshold pass the narrow bitmaps, so a wide bitmap is checked first.
    """
    probes = save_working_copy(probes, "seekers")
    cluster_ids = broadcast_if_few_rows(
        probes.select("meeting").distinct(), probes.count()
    )
    candidates = members.join(cluster_ids, "meeting", "semi")
    texts = texts.join(candidates, "line_id", "semi").withColumn(
        "wide_bits", wide_bitmap("line")
    )
    texts = save_working_copy(texts.drop("size"), "crowd-lines")

    weighted_rows = F.sum(F.ceil(F.col("size") / _WORDS_PER_ROW)).alias("key_rows")
    cluster_sizes = candidates.groupBy("meeting").agg(weighted_rows)
    candidates = candidates.join(texts, "line_id")
    probes = probes.join(texts, "line_id")
    candidates, probes = salt_hot_keys(candidates, probes, _JOIN_KEY, cluster_sizes)

    lane_distances = (
        f"bit_count(a.wide_bits[{lane}] ^ b.wide_bits[{lane}])" for lane in range(LANES)
    )
    is_candidate = _passes_filters(min_jaccard) & _is_within_difference_limit(
        sum(map(F.expr, lane_distances)), min_jaccard
    )
    is_match = (
        F.expr("a.salt = b.salt") & is_candidate & _is_later_duplicate(min_jaccard)
    )
    duplicates = probes.alias("a").join(
        candidates.hint("merge").alias("b"), is_match, "semi"
    )
    return duplicates.select("place")


def _fetch_line_texts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each line's ``line_id``, ``place`` and ``size``, with its text as ``line``."""
    requested_lines = F.collect_list(F.struct("line_id", "place", "size")).alias(
        "wanted"
    )
    matched_docs = join_document_results(
        docs, lines.groupBy("place.key").agg(requested_lines)
    ).filter("wanted IS NOT NULL")

    def attach_text(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField("line", doc_lines[line["place"]["line_no"]]),
        )

    return matched_docs.select(
        F.inline(bind(split_lines("document.text"), attach_text))
    ).distinct()


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast_if_few_rows(df, df.count())


def _remove_lines(lines: Column, line_nos: Column) -> Column:
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_nos
    )
    return F.transform(remaining_line_nos, lambda line_no: lines[line_no])
