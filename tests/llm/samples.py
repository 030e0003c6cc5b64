"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]

# Column names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "key",
    "node",
    "digest",
    "score",
    "block",
    "n_hit",
    "a.b",
    "x`y",
]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for word in words(rng, n_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def make_corpus_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows: DataFrame) -> bool:
    """Return whether the conflicting columns still hold their original values."""
    return all(
        row[name] == "own" for row in rows.collect() for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
