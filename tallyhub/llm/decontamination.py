"""Detect and remove benchmark contamination, using one FM-index per shard of the training texts.

Each task splits its texts into shards of bounded size, indexes one shard at a time, and searches it
for every benchmark window. Texts are never shuffled. The benchmark is neither collected nor
broadcast: tasks stream it in batches from shared storage, so it can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.fm_index import FmIndex
from tallyhub.llm.frames import AliasedFrame, annotate_texts, open_shared_file, slices
from tallyhub.llm.words import (
    PUNCTUATION_TRANSLATION,
    Words,
    distinct,
    enumerate_runs,
    split_words,
)
from tallyhub.session import materialize
from tallyhub.sources.tables import repartition_scan

_OUTPUT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start long, end long>>"

SHARD_BYTES = 4 * 1024 * 1024

# Linked-list sentinel for the missing neighbour of a text's first or last word.
_NO_WORD = -1

# Terminates each text in a shard's index; word symbols are numbered above it.
_END_OF_TEXT = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans``, given a benchmark of (item_id, text).

    Words are split on non-alphanumeric ASCII characters, and A-Z is lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. ``n_hit`` counts the
    words covered by any window match. ``spans`` are the merged runs of those words, as end-exclusive
    UTF-8 byte offsets. ``item_ids`` lists the distinct ids of the matched items, sorted as strings.

    Null texts in either input have no words. An item with a null id causes hits but is not listed.
    Rows are processed independently, even duplicates. Added columns replace same-named input columns.
    ``shard_bytes`` trades task memory against the number of searches and does not affect the result.
    """
    search = partial(
        _search_shard, search=_build_benchmark_search(benchmark, window_words)
    )
    return annotate_texts(
        repartition_scan(docs),
        text_col,
        lambda: search,
        _OUTPUT_SCHEMA,
        keep_text,
        shard_bytes,
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    length_col: str | None = None,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` until no benchmark window matches.

    Removing a span joins the text on either side, which can create a new match, so the words around
    each splice point are searched again. All other bytes are preserved, at any depth of nesting.

    Rows that lose all their words are dropped. Rows without a hit, including null texts, are unchanged.
    If the column ``length_col`` exists, it is updated with the new length of each modified text.
    """
    aliased = AliasedFrame(docs)
    text_alias = aliased.alias_of(text_col)
    decontaminate = partial(
        _decontaminate_shard,
        search=_build_benchmark_search(benchmark, window_words),
        window_words=window_words,
    )
    output_ddl = "rest string, is_emptied boolean"
    annotated = annotate_texts(
        repartition_scan(aliased.rows),
        text_alias,
        lambda: decontaminate,
        output_ddl,
        max_bytes=shard_bytes,
    )
    cleaned = annotated.filter("NOT is_emptied").withColumn(
        text_alias, F.coalesce("rest", text_alias)
    )
    if length_col in docs.columns:
        length = F.coalesce(F.length("rest"), aliased[length_col])
        cleaned = cleaned.withColumn(aliased.alias_of(length_col), length)
    return aliased.restore(cleaned)


def _build_benchmark_search(
    benchmark: DataFrame, window_words: int
) -> Callable[[Words], tuple]:
    """Write the benchmark to shared storage and return a function that searches a shard for it."""
    aliased = AliasedFrame(benchmark)
    items = aliased.rows.select(
        aliased["item_id"].cast("string"), aliased["text"]
    ).toDF("id", "text")
    files = materialize(items).inputFiles()
    return partial(_search_words, benchmark_files=files, window_words=window_words)


def _decontaminate_shard(
    texts: pa.Array, search: Callable[[Words], tuple], window_words: int
) -> list:
    """Return the cleaned texts (null if unchanged) and a mask of those that lost all their words."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    starts, stops = _find_removal_spans(words, search, window_words)
    n_remaining = np.diff(words.bounds)
    spans_by_text = {}
    for text_idx, start, stop in zip(
        np.searchsorted(words.bounds, starts, side="right") - 1, starts, stops
    ):
        spans_by_text.setdefault(text_idx, []).append(
            words.byte_span(text_idx, start, stop - 1)
        )
        n_remaining[text_idx] -= stop - start
    cleaned = np.full(len(texts), None)
    is_emptied = np.zeros(len(texts), bool)
    for text_idx, spans in spans_by_text.items():
        cleaned[text_idx], is_emptied[text_idx] = (
            _remove_spans(texts[text_idx].as_py(), spans),
            n_remaining[text_idx] == 0,
        )
    return [cleaned, is_emptied]


def _find_removal_spans(
    words: Words, search: Callable[[Words], tuple], window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the outermost spans to remove, as word positions in the shard.

    The remaining words form a linked list. Any match created by a removal crosses its splice point,
    so later passes search only the ``window_words - 1`` words on either side of each new splice.
    """
    hits = np.flatnonzero(search(words)[0])
    # Both arrays have an extra entry for the _NO_WORD sentinel, which always links to itself.
    prev_word = np.arange(-1, len(words.ids))
    next_word = np.arange(1, len(words.ids) + 2)
    prev_word[words.bounds] = next_word[words.bounds - 1] = _NO_WORD
    span_stops = np.zeros(len(words.ids), np.int64)
    while len(hits):
        run_bounds = _find_run_bounds(hits, next_word)
        first_words = hits[run_bounds[:-1]]
        last_words = hits[run_bounds[1:] - 1]
        span_stops[first_words] = last_words + 1
        left = prev_word[first_words]
        right = next_word[last_words]
        next_word[left], prev_word[right] = right, left
        next_word[_NO_WORD] = prev_word[_NO_WORD] = _NO_WORD

        is_splice = (left != _NO_WORD) & (right != _NO_WORD)
        if not is_splice.any():
            break
        context = distinct(np.concatenate([left[is_splice], right[is_splice]]))
        for _ in range(window_words - 2):
            context = distinct(
                np.concatenate([prev_word[context], context, next_word[context]])
            )
        context = context[context != _NO_WORD]
        hits = context[
            search(
                _extract_excerpts(words, context, _find_run_bounds(context, next_word))
            )[0]
        ]
    first_words = np.flatnonzero(span_stops)
    is_outermost = span_stops[first_words] == np.maximum.accumulate(
        span_stops[first_words]
    )
    return first_words[is_outermost], span_stops[first_words[is_outermost]]


def _find_run_bounds(positions: np.ndarray, next_word: np.ndarray) -> np.ndarray:
    """Return the offsets that split sorted positions into runs of adjacent words."""
    breaks = np.flatnonzero(next_word[positions[:-1]] != positions[1:]) + 1
    return np.concatenate([[0], breaks, [len(positions)]])


def _extract_excerpts(words: Words, positions: np.ndarray, bounds: np.ndarray) -> Words:
    """Extract runs of words as separate texts, pruning the vocabulary to the words they use."""
    used_ids, ids = np.unique(words.ids[positions], return_inverse=True)
    starts = words.starts[positions]
    ends = words.ends[positions]
    return Words(
        ids, words.vocabulary.take(used_ids), bounds, starts, ends, starts[bounds[:-1]]
    )


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    encoded, (starts, ends) = text.encode(), zip(*spans)
    return b"".join(
        encoded[start:stop] for start, stop in zip([0, *ends], [*starts, None])
    ).decode()


def _read_benchmark_batches(files: list[str]) -> Iterator[pa.RecordBatch]:
    def read_batches() -> Iterator[pa.RecordBatch]:
        for uri in files:
            with open_shared_file(uri) as source:
                yield from pq.ParquetFile(source).iter_batches(1024, use_threads=False)

    return slices(read_batches(), "text")


def _search_shard(texts: pa.Array, search: Callable[[Words], tuple]) -> list:
    """Search one shard and return the ``_OUTPUT_SCHEMA`` columns."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    is_hit, items_by_text = search(words)
    n_hit = np.diff(np.searchsorted(np.flatnonzero(is_hit), words.bounds))
    item_ids = [sorted(ids - {None}) for ids in items_by_text]
    return [
        np.diff(words.bounds),
        n_hit,
        item_ids,
        _merge_hit_spans(words, is_hit, n_hit),
    ]


def _search_words(
    words: Words, benchmark_files: list[str], window_words: int
) -> tuple[np.ndarray, list]:
    """Return a mask of the words covered by a window match, and the matched item ids per text."""
    n_texts = len(words.bounds) - 1
    index = FmIndex(
        np.insert(words.ids + _END_OF_TEXT + 1, words.bounds[1:], _END_OF_TEXT)
    )
    text_starts = words.bounds[:-1] + np.arange(n_texts)

    span_stops = np.zeros(len(words.ids), np.int64)
    items_by_text = [set() for _ in range(n_texts)]
    for batch in _read_benchmark_batches(benchmark_files):
        positions, lengths, windows, item_ids = _find_occurrences(
            index, words, batch, window_words
        )
        text_indices = np.searchsorted(text_starts, positions, side="right") - 1
        np.maximum.at(
            span_stops, positions - text_indices, positions - text_indices + lengths
        )
        for text_idx, window in set(zip(text_indices.tolist(), windows.tolist())):
            items_by_text[text_idx] |= item_ids[window]
    return np.maximum.accumulate(span_stops) > np.arange(len(span_stops)), items_by_text


def _find_occurrences(
    index: FmIndex, words: Words, batch: pa.RecordBatch, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set]]:
    """Return the position, length and window index of each match, and the item ids per window."""
    item_words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
    # Look up the shard's large vocabulary in the batch's smaller one to keep the hash table small.
    batch_word_ids = (
        pc.index_in(words.vocabulary, item_words.vocabulary).fill_null(-1).to_numpy()
    )
    word_to_symbol = np.full(len(item_words.vocabulary), -1)
    word_to_symbol[batch_word_ids[batch_word_ids >= 0]] = (
        np.flatnonzero(batch_word_ids >= 0) + _END_OF_TEXT + 1
    )

    n_words = np.diff(item_words.bounds)
    item_indices, offsets = enumerate_runs(
        np.where(n_words > 0, np.maximum(n_words - window_words, 0) + 1, 0)
    )
    lengths = np.minimum(n_words, window_words)[item_indices]
    low, high = index.search(
        word_to_symbol[item_words.ids],
        item_words.bounds[item_indices] + offsets,
        lengths,
    )

    # Deduplicate windows by suffix range and length, so each is located only once.
    item_ids = batch["id"].to_pylist()
    items_by_window = {}
    for i in np.flatnonzero(low < high):
        items_by_window.setdefault((low[i], high[i], lengths[i]), set()).add(
            item_ids[item_indices[i]]
        )
    low, high, lengths = np.array(list(items_by_window), np.int64).reshape(-1, 3).T
    windows, row_offsets = enumerate_runs(high - low)
    return (
        index.locate(low[windows] + row_offsets),
        lengths[windows],
        windows,
        list(items_by_window.values()),
    )


def _merge_hit_spans(
    words: Words, is_hit: np.ndarray, n_hit: np.ndarray
) -> list[list[tuple]]:
    spans = [[] for _ in n_hit]
    for text_idx in np.flatnonzero(n_hit):
        text_start, text_stop = words.bounds[text_idx : text_idx + 2]
        run_bounds = text_start + np.flatnonzero(
            np.diff(is_hit[text_start:text_stop], prepend=False, append=False)
        )
        spans[text_idx] = [
            words.byte_span(text_idx, start, end - 1)
            for start, end in run_bounds.reshape(-1, 2)
        ]
    return spans
