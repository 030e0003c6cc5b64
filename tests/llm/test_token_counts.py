"""Compare chunked token counts with counts from tokenizing each text in full."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhub.llm import token_counts
from tallyhub.llm.queries import token_lengths
from tallyhub.llm.token_counts import count_tokens
from tests.llm.samples import (
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n ",
    "'s",
    "'",
    "ll",
    "<|endoftext|>",
    "<|end",
    "<s>",
    "😀",
    "語",
    "İ",
]
EDGE_CASE_FRAGMENTS += [
    "e\u0301",
    "12",
    "...",
    "word",
    "Word ",
    "\xa0",
    "\u2003",
    "\x00",
    "a" * 40,
    " " * 40,
]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def count_reference_tokens(name, texts):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(tokenizer_file(name)))
        return [len(model.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize("chunk_chars", [110, 32_768])
def test_chunked_counts_match_full_text_counts(spark, name, chunk_chars):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 400)))
        for _ in range(300)
    ]
    # These texts have no stable token boundary within a narrow overlap, forcing the overlap to widen.
    texts += [
        "ab" * 1500,
        " " * 2000,
        f"{random_text(rng, 99)} {'7' * 700} {random_text(rng, 99)}",
        None,
        "",
    ]
    counts_df = count_tokens(
        make_corpus_df(spark, texts), tokenizer_file(name), chunk_chars, 100
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == list(
        enumerate(count_reference_tokens(name, texts))
    )


@pytest.mark.parametrize("remembered_bytes", [0, 3000, 10**6])
def test_word_cache_does_not_change_counts_across_batches(
    monkeypatch, remembered_bytes
):
    monkeypatch.setattr(token_counts, "_REMEMBERED_BYTES", remembered_bytes)
    name, rng = "byte_bpe_50k.json", random.Random(9)
    tokenizer = token_counts._HuggingFaceTokenizer(tokenizer_file(name).read_bytes())
    batches = [
        [random_text(rng, 50), "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)), ""]
        for _ in range(20)
    ]
    for texts in [[""], *batches, batches[0], [""]]:
        assert list(tokenizer.count(pa.array(texts))) == count_reference_tokens(
            name, texts
        )


def test_counts_edge_case_rows_and_preserves_columns(spark):
    name = "byte_bpe_50k.json"
    long_text = random_text(random.Random(8), 60_000)
    rows = [(None, long_text), (1, long_text), (1, long_text), (2, None)]
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, rows)), tokenizer_file(name)
    )
    assert collect_sorted_tuples(counts_df, "n_tokens") == [
        (0,),
        *[tuple(count_reference_tokens(name, [long_text]))] * 3,
    ]
    assert preserves_conflicting_columns(counts_df)
    assert count_tokens(make_corpus_df(spark, []), tokenizer_file(name)).count() == 0


def test_token_lengths_match_reference_on_sample_documents(spark, sample_dir):
    ids, texts = zip(
        *collect_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    counts = count_reference_tokens("byte_bpe_50k.json", texts)
    expected = [
        (i, len(text.encode()), n, n > 512) for i, text, n in zip(ids, texts, counts)
    ]
    assert collect_sorted_tuples(token_lengths(spark, sample_dir)) == expected
