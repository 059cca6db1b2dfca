"""Queries that run each operator on a full table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.decontamination import find_contamination
from hourlake.llm.html_text import learn_block_classifier, main_text
from hourlake.llm.line_dedup import remove_similar_lines
from hourlake.llm.mixing import cycling_weights, mix_sources
from hourlake.llm.near_duplicates import near_duplicate_classes
from hourlake.llm.quality import judge_quality, learn_quality_rules
from hourlake.llm.tables import read_corpus_table
from hourlake.llm.token_shards import Vocabulary, read_token_shards, write_token_shards
from hourlake.llm.toxicity import THRESHOLD, learn_toxicity, toxicity
from hourlake.llm.warc import read_archives, resolve_revisits, write_archives
from hourlake.session import new_work_dir


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from toxicity training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and return each text with its removed line count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_similar_lines(docs.select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return judge_quality(docs, rules).select("doc_id", "quality.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of matched benchmark item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, resolving revisit records."""
    output_dir = new_work_dir(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return resolve_revisits(read_archives(spark, output_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tagger on the training labels and return each document's score and toxic spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagger = learn_toxicity(docs, training_labels(spark, data_dir))
    return docs.select("doc_id", toxicity("text", tagger).alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "found.score",
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        "found.spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with source weights cycling 1, 2, 3."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cycling_weights
    ).account()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted main text of each page and its length."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = main_text("html", learn_block_classifier(pages))
    texts = pages.select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token shards and read back the sequences."""
    output_dir = new_work_dir(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), output_dir, Vocabulary.load()
    )
    return read_token_shards(spark, output_dir)
