"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns. Each accepts any DataFrame with the ``documents`` columns, including an empty one; see the
underlying operator for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from hourlake.llm.decontamination import remove_contaminated_documents
from hourlake.llm.mixing import cycling_weights, mix_sources
from hourlake.llm.near_duplicates import remove_near_duplicates
from hourlake.llm.queries import training_labels
from hourlake.llm.tables import read_corpus_table
from hourlake.llm.token_shards import Vocabulary, read_token_shards, write_token_shards
from hourlake.llm.toxicity import learn_toxicity, remove_toxic_documents
from hourlake.session import save_working_copy, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data. Null texts are kept."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return remove_toxic_documents(
        docs, learn_toxicity(training_docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates. Null texts are kept."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts are kept."""
    return remove_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights that cycle through 1, 2 and 3, dropping texts with no words."""
    return mix_sources(docs, cycling_weights).documents()


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token shards in the shared work directory and return their sequences."""
    shard_dir = new_work_dir(spark, "token-shards")
    write_token_shards(docs, shard_dir, Vocabulary.load())
    return read_token_shards(spark, shard_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_shards", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_working_copy(stage(spark, docs, sf_dir), name)
    return docs
