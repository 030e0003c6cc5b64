"""Toxicity scoring with a bidirectional recurrent network applied to every sliding window of each text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm import toxicity_model
from tallyhub.llm.frames import AliasedFrame, annotate_texts
from tallyhub.llm.toxicity_model import ToxicityModel
from tallyhub.session import materialize
from tallyhub.sources.tables import repartition_scan


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 3000,
    bytes_per_class: int = 8 * 1024 * 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train the network in NumPy on a bounded random sample of untruncated, labelled texts.

    The sample is limited to ``examples_per_class`` texts and ``bytes_per_class`` bytes per class,
    and is independent of partitioning and row order. Text is the only model input.

    Null ids, labels and texts are dropped, as are labels with no matching document. A document with
    multiple labels is toxic if any of them is positive. If only one class is present, every text with
    words gets that class's score. If there are no examples, every score is 0.
    """
    aliased_docs = AliasedFrame(docs)
    aliased_labels = AliasedFrame(labels)
    texts = aliased_docs.rows.select(aliased_docs[id_col], aliased_docs[text_col]).toDF(
        "id", "text"
    )
    doc_labels = aliased_labels.rows.select(
        aliased_labels[id_col], aliased_labels[label_col].cast("int") > 0
    )
    doc_labels = (
        doc_labels.toDF("id", "toxic")
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = doc_labels.join(texts.select("id"), "id", "semi")
    doc_labels = materialize(
        doc_labels.withColumn("draw", F.xxhash64("id", F.lit(seed)))
    )
    model = toxicity_model.fit(
        *_sample_per_class(texts, doc_labels, examples_per_class, bytes_per_class), seed
    )
    pa.default_memory_pool().release_unused()
    return model


def _sample_per_class(
    texts: DataFrame,
    doc_labels: DataFrame,
    examples_per_class: int,
    bytes_per_class: int,
) -> tuple[pa.Array, np.ndarray]:
    """Sample each class by lowest ``draw`` hash, collecting only the texts and labels within the byte budget."""
    toxic, clean = (
        doc_labels.filter(condition).orderBy("draw").limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sample = texts.dropna().join(F.broadcast(toxic.union(clean)), "id")
    sample = materialize(
        sample.groupBy("draw", "toxic").agg(F.max("text").alias("text"))
    )

    remaining_bytes = {True: bytes_per_class, False: bytes_per_class}
    selected_hashes = []
    for id_hash, label, n_bytes in sorted(
        sample.select("draw", "toxic", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
            selected_hashes.append(str(id_hash))
    predicate = (
        f"draw IN ({', '.join(selected_hashes)})" if selected_hashes else "false"
    )
    examples = sample.filter(predicate).toArrow().sort_by("draw")
    is_toxic = np.array(examples["toxic"].to_pylist(), bool)
    return examples["text"].combine_chunks(), is_toxic


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``score`` column with each text's highest window score, from 0 to 1. Scoring needs no shuffle.

    Overlapping windows cover texts of any length. Null texts and texts without words score 0. Every row
    is scored independently, including duplicates, and an existing ``score`` column is replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.weights, model.evidence))

    def create_scorer():
        task_model = ToxicityModel(*model_bc.value)
        return lambda texts: [task_model.score(texts)]

    return annotate_texts(
        repartition_scan(docs), text_col, create_scorer, "score double", keep_text
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    aliased_docs = AliasedFrame(docs)
    scored = score_toxicity(aliased_docs.rows, model, aliased_docs.alias_of(text_col))
    return aliased_docs.restore(scored.filter(F.col("score") < threshold))
