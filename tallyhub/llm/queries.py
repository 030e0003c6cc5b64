"""Reports that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.llm import capture_index, warc
from tallyhub.llm.decontamination import find_contamination
from tallyhub.llm.exact_duplicates import find_exact_duplicates
from tallyhub.llm.frames import text_or_empty
from tallyhub.llm.mixing import count_words, mix_sources
from tallyhub.llm.near_duplicates import find_near_duplicates
from tallyhub.llm.sharding import assign_shards, balance_shards
from tallyhub.llm.token_counts import count_tokens
from tallyhub.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhub.llm.url_filter import UrlRule, filter_urls
from tallyhub.session import materialize, new_scratch_path
from tallyhub.sources.tables import load_table

__all__ = [
    "archive_pages",
    "toxicity_scores",
    "shard_assignments",
    "source_mix",
    "benchmark_overlap",
    "url_verdicts",
    "near_duplicate_groups",
    "token_lengths",
    "exact_duplicate_groups",
]

N_SHARDS = 24
TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").filter(~is_held_out())


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then read each record back by URL lookup."""
    output_dir = archive_dir or new_scratch_path(spark, "archive")
    pages = load_table(spark, data_dir, "pages")
    capture_index.write_index(
        warc.write_warc(pages, f"{output_dir}/warc"), f"{output_dir}/index"
    )
    records = warc.read_records(
        capture_index.look_up_captures(pages, f"{output_dir}/index"),
        f"{output_dir}/warc",
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = _load_texts(spark, data_dir)
    model = train_toxicity_model(docs, load_training_labels(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, keep_text=False)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def shard_assignments(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards of similar byte size; ``slot`` is the position within a shard."""
    docs = _load_texts(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty("text"))
    )
    return assign_shards(docs, balance_shards(docs, N_SHARDS, map_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same total word count with a flatter source distribution."""
    docs = load_table(spark, data_dir, "documents")
    return mix_sources(
        materialize(
            docs.select("doc_id", "source", count_words("text").alias("n_tokens"))
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 10-gram overlap with the benchmark."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return find_contamination(
        _load_texts(spark, data_dir), benchmark, keep_text=False
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on rule-labelled URLs."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on five-word shingles."""
    return find_near_duplicates(_load_texts(spark, data_dir), threshold=0.85)


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    docs = _load_texts(spark, data_dir).withColumn("n_bytes", n_bytes)
    token_counts = count_tokens(docs, tokenizer_path, keep_text=False)
    return token_counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its exact-duplicate group."""
    return find_exact_duplicates(_load_texts(spark, data_dir))
