"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory with the ``labels``
and ``benchmark`` tables. Every stage except the last returns exactly its input columns, so extra
columns pass through regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhub.llm.decontamination import remove_contamination
from tallyhub.llm.frames import AliasedFrame
from tallyhub.llm.mixing import count_words, mix_sources
from tallyhub.llm.near_duplicates import drop_near_duplicates
from tallyhub.llm.queries import N_SHARDS, TOXICITY_THRESHOLD, load_training_labels
from tallyhub.llm.sharding import assign_shards, balance_shards
from tallyhub.llm.toxicity import drop_toxic, train_toxicity_model
from tallyhub.session import materialize
from tallyhub.sources.tables import load_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and drop toxic rows. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        train_toxicity_model(docs, load_training_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Duplicate rows are kept once. Rows with no words or no id are not clustered and pass through.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and update ``n_chars``. Fully contaminated documents are dropped."""
    return remove_contamination(
        docs, load_table(spark, sf_dir, "benchmark"), length_col="n_chars"
    )


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by word count, downsampling large sources and upsampling small ones.

    A document appears once per draw, at most four times. Null is treated as its own source.
    """
    aliased = AliasedFrame(docs)
    with_token_counts = aliased.rows.withColumn(
        "n_tokens", count_words(aliased["text"])
    )
    column_kwargs = {
        "id_col": aliased.alias_of("doc_id"),
        "source_col": aliased.alias_of("source"),
    }
    return aliased.restore(mix_sources(with_token_counts, **column_kwargs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``virtual_slot``, ``shard`` and ``position`` (within the shard) columns."""
    return assign_shards(docs, balance_shards(docs, N_SHARDS))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_corpus),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
