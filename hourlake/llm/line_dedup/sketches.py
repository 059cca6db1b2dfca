"""Build line sketches for the similarity join in a single pass over the corpus text.

Word hashes are persisted to executor disks while they are counted, then sorted within each line
from rare to common. Spark evaluates lambdas without code generation, so per-word lambdas are kept
few and short, and exact duplicates of earlier lines skip them.
"""

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.basics import bind, integer_divide
from hourlake.llm.support.documents import (
    document_key,
    fingerprint,
    split_lines,
    normalize_whitespace,
    split_words,
)
from hourlake.operators.frames import estimate_size_bytes, with_column_evaluated_once
from hourlake.operators.salting import key_totals, lookup_join
from hourlake.session import save_working_copy, with_settings, new_work_dir

# Long lines saturate their bitmaps. Each multiple of this many words of required overlap adds one
# prefix word and one required match (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
WORDS_PER_EXTRA_MATCH = 100

# Unrelated lines differ in about 32 of 64 bits. Use 128 bits if a match can differ in this many.
_WIDE_BITMAP_FLIPS = 16
# Number of longs in the wide bitmap used to search near-duplicate clusters.
LANES = 16
# A word's rank is its hash with this many top bits replaced by its bucket's frequency level.
_LEVEL_BITS = 7
_BUCKETS_PER_CELL = 8
_CELLS_PER_ROW = 4096
# Each task shuffles counts for most buckets whatever its input size, so coalesce small splits.
_BYTES_PER_COUNT_TASK = 128 * 1024 * 1024
# Size the hash aggregate's first-level (fast) hash map for a million buckets.
_COUNT_SETTINGS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}


def sketch_lines(docs: DataFrame, rarity_bits: int, min_jaccard: Fraction) -> DataFrame:
    """Materialize one row per non-blank line, with its ``line_id``, ``place`` and sketch.

    Exact duplicates of earlier lines are flagged ``is_copy`` and have no sketch. For other lines,
    ``size`` is the distinct word count and ``prefix`` holds hashes of the rarest words. Each word
    flips one bit of ``all_bits``, so the Hamming distance is a lower bound on the number of
    differing words. Long lines also have ``half_bits``, which covers only half of the vocabulary.
    """
    spark = docs.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(docs) // _BYTES_PER_COUNT_TASK,
    )
    path = new_work_dir(spark, "lines")
    lines = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        rarity_table = _build_rarity_table(
            lines.select("hashes").coalesce(min(num_partitions, 2**31 - 1)), rarity_bits
        )
        sketches = _build_sketches(
            _flag_exact_duplicates(lines), rarity_table, rarity_bits, min_jaccard
        )
        writer = with_settings(sketches, _COUNT_SETTINGS).write
        writer.option("parquet.enable.dictionary", False).parquet(path)
    finally:
        lines.unpersist(blocking=True)
    return spark.read.schema(sketches.schema).parquet(path)


def required_prefix_matches(size: Column, min_jaccard: Fraction) -> Column:
    """Return the minimum prefix overlap between a line and any similar line at least as large."""
    return (
        integer_divide(
            size * min_jaccard.numerator,
            min_jaccard.denominator * WORDS_PER_EXTRA_MATCH,
        )
        + 1
    )


def wide_bitmap(line: Column | str) -> Column:
    """Build a bitmap of ``LANES`` longs in which each distinct word of the line flips one bit."""

    def build_lane(hashes: Column, offset: Column) -> Column:
        lane_hashes = F.filter(
            hashes, lambda word: word.bitwiseAND((LANES - 1) * 64) == offset
        )
        return F.aggregate(lane_hashes, F.lit(0).cast("long"), _flip_bit)

    lane_offsets = F.lit([lane * 64 for lane in range(LANES)])
    hashes = F.transform(F.array_distinct(split_words(line)), lambda word: F.hash(word))
    return bind(
        hashes,
        lambda bound_hashes: F.transform(
            lane_offsets, lambda offset: build_lane(bound_hashes, offset)
        ),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the ``hashes`` of its distinct words.

    Words are deduplicated before hashing, so two words with colliding hashes still count as two.
    """
    words = F.array_except(F.split("line", " "), F.array(F.lit("")))
    return (
        docs.select(
            document_key().alias("key"), normalize_whitespace("text").alias("spaced")
        )
        .select(
            "key", F.posexplode_outer(split_lines("spaced")).alias("line_no", "line")
        )
        .filter(F.ltrim("line") != "")
        .select(
            "key",
            "line_no",
            fingerprint("line").alias("fingerprint"),
            F.transform(words, lambda word: F.hash(word)).alias("hashes"),
        )
    )


def _flag_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return each line's ``place``, ``is_copy`` flag and ``hashes`` (null for duplicates)."""
    lines = lines.withColumn("place", F.struct("key", "line_no"))
    fingerprint_counts = key_totals(
        lines, ["fingerprint"], F.min("place").alias("first")
    )
    repeated = save_working_copy(
        fingerprint_counts.filter("key_rows > 1").drop("key_rows"), "repeated-lines"
    )
    is_duplicate = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    flagged = lookup_join(lines, repeated, ["fingerprint"], repeated.count())
    flagged = flagged.select("place", is_duplicate.alias("is_copy"), "hashes")
    return with_column_evaluated_once(
        flagged, "hashes", F.when(~F.col("is_copy"), F.col("hashes"))
    )


def _build_rarity_table(lines: DataFrame, rarity_bits: int) -> DataFrame:
    """Build a single array of XOR masks, one per hash bucket, that map word hashes to ranks.

    Each mask replaces the top bits shared by the bucket's hashes with a frequency level that
    increases with the bucket's word count.
    """
    bucket = F.col("bucket")
    level_offset = 2 ** (_LEVEL_BITS - 1)
    words = lines.select(F.explode("hashes").alias("word"))
    counts = words.groupBy(_bucket(F.col("word"), rarity_bits).alias("bucket")).count()
    level = F.least(
        F.floor(F.log2(F.col("count") + 1) * 4) - level_offset, F.lit(level_offset - 1)
    )
    level_mask = level.cast("int").bitwiseXOR(
        F.shiftright(bucket, _bucket_bits(rarity_bits) - _LEVEL_BITS)
    )
    mask = F.shiftleft(level_mask, 32 - _LEVEL_BITS)
    slot_masks = (
        F.expr(f"bit_or(if(slot = {slot}, mask, 0))")
        for slot in range(_BUCKETS_PER_CELL)
    )
    cells = (
        lines.sparkSession.range(2 ** _bucket_bits(rarity_bits) // _BUCKETS_PER_CELL)
        .selectExpr("id AS cell", "0 AS slot", "0 AS mask")
        .union(
            counts.select(
                integer_divide(bucket, _BUCKETS_PER_CELL),
                bucket % _BUCKETS_PER_CELL,
                mask,
            )
        )
        .groupBy("cell")
        .agg(F.array(*slot_masks).alias("masks"))
    )

    def concat_masks(sort_key: str) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.struct(sort_key, "masks")))["masks"]
        )

    by_row = cells.groupBy(integer_divide(F.col("cell"), _CELLS_PER_ROW).alias("row"))
    return by_row.agg(concat_masks("cell").alias("masks")).agg(concat_masks("row"))


def _build_sketches(
    lines: DataFrame, rarity_table: DataFrame, rarity_bits: int, min_jaccard: Fraction
) -> DataFrame:
    def rank_word(word: Column) -> Column:
        # A non-nullable element type lets Spark sort the array as primitives.
        return F.coalesce(
            F.col("rarity")[_bucket(word, rarity_bits)].bitwiseXOR(word), F.lit(0)
        )

    def update_half_bitmap(bitmap: Column, word: Column) -> Column:
        return F.call_function("if", word < 0, _flip_bit(bitmap, word), bitmap)

    size = F.array_size("hashes").cast("long")
    empty_bitmap = F.lit(0).cast("long")
    is_long_line = (
        size * float(2 * (1 - min_jaccard) / (1 + min_jaccard)) >= _WIDE_BITMAP_FLIPS
    )
    # A lambda cannot reference a subquery directly. Spark inlines a column that is used only once,
    # which moves the subquery into the lambda without copying the table into every row.
    return (
        lines.withColumn("rarity", rarity_table.scalar())
        .select(
            "place",
            "is_copy",
            size.alias("size"),
            F.aggregate("hashes", empty_bitmap, _flip_bit).alias("all_bits"),
            F.when(
                is_long_line, F.aggregate("hashes", empty_bitmap, update_half_bitmap)
            ).alias("half_bits"),
            F.sort_array(F.transform("hashes", rank_word)).alias("prefix"),
        )
        .withColumn(
            "prefix", F.slice("prefix", 1, _prefix_size(F.col("size"), min_jaccard))
        )
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _prefix_size(size: Column, min_jaccard: Fraction) -> Column:
    max_mismatches = integer_divide(
        size * (min_jaccard.denominator - min_jaccard.numerator),
        min_jaccard.denominator,
    )
    return (max_mismatches + required_prefix_matches(size, min_jaccard)).cast("int")


def _bucket_bits(rarity_bits: int) -> int:
    return max(rarity_bits, _LEVEL_BITS)


def _bucket(word: Column, rarity_bits: int) -> Column:
    return F.shiftrightunsigned(word, 32 - _bucket_bits(rarity_bits))


def _flip_bit(bitmap: Column, word: Column) -> Column:
    """Flip the bit of ``bitmap`` indexed by the low six bits of ``word``."""
    return bitmap.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word))
