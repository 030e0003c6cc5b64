"""Tests for each stage of the corpus pipeline."""

import random
from collections import Counter

import corpus_pipeline
from tallyhub.session import materialize
from tests.llm.samples import (
    apply_random_edits,
    preserves_conflicting_columns,
    random_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_pipeline_inputs(spark, folder, labels, items):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")


def run_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, str(folder)))
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    question = random_text(rng, 15)
    # "zwyx" is a synthetic toxic word.
    texts = [random_text(rng, 80) + " zwyx" * (n % 5 == 0) for n in range(300)]
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        f"Before. {question}? After.",
        None,
        "",
    ]
    texts += [random_text(rng, 30_000)]
    rows = [
        (
            n,
            text,
            None,
            [None, "books", "web", "web", "web", "web"][n % 6],
            text and len(text) or 0,
        )
        for n, text in enumerate(texts)
    ]
    write_pipeline_inputs(
        spark, tmp_path, [(n, int(n % 5 == 0)) for n in range(250)], [(1, question)]
    )
    docs = add_conflicting_columns(spark.createDataFrame([*rows, rows[3]], SCHEMA))
    results = run_stages(spark, docs, tmp_path)
    ids = {
        name: sorted(row.doc_id for row in result.collect())
        for name, result in results.items()
    }

    non_toxic_ids = [n for n in range(len(texts)) if n % 5 or n >= 300]
    assert ids["toxicity"] == sorted([*non_toxic_ids, 3])
    assert (
        ids["near_dedup"]
        == ids["decontamination"]
        == [n for n in non_toxic_ids if n not in (300, 301)]
    )
    modified_rows = [
        row
        for row in results["decontamination"].collect()
        if row.text != texts[row.doc_id]
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in modified_rows] == [
        (302, "Before. ? After.", 16)
    ]
    assert (
        set(ids["mixing"]) < set(non_toxic_ids)
        and 1 < max(Counter(ids["mixing"]).values()) <= 4
    )
    assert ids["sharding"] == ids["mixing"]
    for result in list(results.values())[:-1]:
        assert result.dtypes == docs.dtypes and preserves_conflicting_columns(result)


def test_all_stages_handle_empty_input(spark, tmp_path):
    write_pipeline_inputs(spark, tmp_path, [], [])
    results = run_stages(spark, spark.createDataFrame([], SCHEMA), tmp_path)
    assert [result.count() for result in results.values()] == [0] * 5


def test_sample_data_populates_all_shards(spark, sample_dir):
    assert (
        corpus_pipeline.run(spark, sample_dir).select("shard").distinct().count() == 24
    )
