"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

An encoding uses many times the memory of its text, so oversized texts are split into overlapping chunks
that can be encoded in separate tasks. Tokens near a chunk's edges can differ from those of the full text.
Adjacent chunks are therefore merged at a *stable boundary* that both report within their overlap:
an offset that no token can span, and after which the encoding is independent of the preceding text.
The first chunk is exact from its start, and each merge extends that guarantee to the next. If an overlap
has no such boundary, the text is retried with wider overlaps, in the worst case as a single chunk.
"""

from __future__ import annotations

import os
import string
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.frames import (
    AliasedFrame,
    annotate_texts,
    materialize_lookup_table,
    map_records,
    text_or_empty,
)
from tallyhub.llm.words import to_bytes_and_offsets, lengths_to_offsets
from tallyhub.session import materialize, get_shuffle_partitions
from tallyhub.sources.tables import repartition_scan

MAX_TOKENIZER_BYTES = 128 * 1024 * 1024

_ENCODE_BATCH_SIZE = 64
_SLICE_BYTES = 8 * 1024 * 1024
_WIDENING_FACTOR = 8

# Approximate limit on the bytes of words in each task's token count cache. Uncached words are re-encoded.
_REMEMBERED_BYTES = 16 * 1024 * 1024

# Lookup table of the bytes that can end a UTF-8 whitespace character.
_WHITE_SPACE = filter(str.isspace, map(chr, range(0x3001)))
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_DELIMITERS = ".,;:!?\n"
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))


class _HuggingFaceTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` file. The model never merges across pre-tokens.

    Split patterns scan left to right without lookbehind, so two encodings that start a pre-token
    at the same character match from there on. Truncation at the end of a chunk can only affect the last
    pre-token or split a special token, and ``margin`` keeps boundaries out of that region.
    """

    def __init__(self, model_bytes: bytes):
        # Spark runs one task per core, so the library's own threads would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.margin = 8 + max((len(token.content) for token in added_tokens), default=0)

        self._has_independent_words = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.rstrip or set(token.content) & {" ", *_DELIMITERS}
                for token in added_tokens
            )
        )
        self._known_words = pa.array([], pa.large_string())
        self._known_lengths = np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> Sequence[int]:
        """Count the tokens in each text. If words tokenize independently, encode repeated words only once."""
        if not self._has_independent_words:
            return self._lengths(texts.to_pylist())
        words, text_offsets = _split_at_pretoken_boundaries(texts)
        token_counts = self._word_lengths(words.dictionary)
        return np.diff(
            lengths_to_offsets(token_counts[words.indices.to_numpy()])[text_offsets]
        )

    def _word_lengths(self, words: pa.Array) -> np.ndarray:
        """Return token counts for distinct words, reusing counts cached from earlier slices."""
        token_counts = np.full(len(words), -1)
        indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        token_counts[indices[indices >= 0]] = self._known_lengths[indices >= 0]
        is_uncached = token_counts < 0
        uncached_words = words.filter(is_uncached)
        token_counts[is_uncached] = self._lengths(uncached_words.to_pylist())
        if self._known_words.nbytes + uncached_words.nbytes <= _REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, uncached_words])
            self._known_lengths = np.concatenate(
                [self._known_lengths, token_counts[is_uncached]]
            )
        return token_counts

    def _lengths(self, texts: list[str]) -> list[int]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        starts = range(0, len(texts), _ENCODE_BATCH_SIZE)
        return [
            len(encoding)
            for start in starts
            for encoding in encode(texts[start : start + _ENCODE_BATCH_SIZE])
        ]

    def boundaries(
        self, text: str, search_ranges: list[range]
    ) -> tuple[int, dict[int, int]]:
        """Return the token count and the number of tokens before each stable offset in ``search_ranges``."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        indices = range(len(encoding))
        get_span = encoding.token_to_chars
        get_pretoken = encoding.token_to_word
        tokens_before = {}
        for char_range in search_ranges:
            bounds = [
                bisect_left(indices, (offset,), key=get_span)
                for offset in (char_range.start, char_range.stop)
            ]
            for idx in range(max(bounds[0], 1), bounds[1]):
                start = get_span(idx)[0]
                is_char_boundary = get_span(idx - 1)[
                    1
                ] <= start and not unicodedata.combining(text[start])
                if is_char_boundary and get_pretoken(idx) != get_pretoken(idx - 1):
                    tokens_before[start] = idx
        return len(indices), tokens_before


def _split_at_pretoken_boundaries(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, and return the words with the offset of each text's first word.

    The byte-level pattern always splits at a space after non-whitespace and at a delimiter after a letter.
    """
    data, offsets = to_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data == ord(" "))
    delimiters = np.flatnonzero(_IS_DELIMITER[data])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_MAY_END_WHITE_SPACE[data[spaces - 1]]
    is_boundary[delimiters] = _IS_LETTER[data[delimiters - 1]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, offsets)


class _SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` model. No token can span a character pair that occurs in no piece."""

    margin = 16

    def __init__(self, model_bytes: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_unknown(i))
        ]
        self._pieces = dict(zip(piece_ids, model.id_to_piece(piece_ids)))
        self._joined = {
            pair for piece in self._pieces.values() for pair in pairwise(piece)
        }

    def count(self, texts: pa.Array) -> Sequence[int]:
        return list(map(len, self._model.encode(texts.to_pylist(), num_threads=1)))

    def boundaries(
        self, text: str, search_ranges: list[range]
    ) -> tuple[int, dict[int, int]]:
        """Return the token count and the number of tokens before each stable offset in ``search_ranges``."""
        encoding = self._model.encode(text, return_type="offset_mapping")
        tokens_before = {}
        for idx, (left, right) in enumerate(
            pairwise(map(self._pieces.get, encoding["ids"])), 1
        ):
            start = encoding["offsets"][idx][0]
            is_stable = left and right and (left[-1], right[0]) not in self._joined
            if is_stable and any(start in char_range for char_range in search_ranges):
                tokens_before[start] = idx
        return len(encoding["ids"]), tokens_before


_TOKENIZERS_BY_EXTENSION = {
    ".json": _HuggingFaceTokenizer,
    ".model": _SentencePieceTokenizer,
}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full text, without adding special tokens.

    ``tokenizer_path`` must point to a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.
    Texts that fit in one chunk are counted map-side. Chunk and overlap sizes do not affect the result.

    Null texts are treated as empty. Every row is counted independently, including duplicates, and an
    existing ``n_tokens`` column is replaced.
    """
    path = Path(tokenizer_path)
    if (
        path.suffix not in _TOKENIZERS_BY_EXTENSION
        or path.stat().st_size > MAX_TOKENIZER_BYTES
    ):
        raise ValueError(
            f"{path} is no .json or .model file of {MAX_TOKENIZER_BYTES} bytes at most"
        )
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must have at least one character")
    tokenizer_cls = _TOKENIZERS_BY_EXTENSION[path.suffix]
    model_bc = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def load_tokenizer() -> _HuggingFaceTokenizer | _SentencePieceTokenizer:
        return tokenizer_cls(model_bc.value)

    def create_counter():
        return partial(_count_unchunked_tokens, load_tokenizer())

    aliased_docs = AliasedFrame(docs)
    text_alias = aliased_docs.alias_of(text_col)
    is_oversized = (
        F.octet_length(text_or_empty(text_alias)) > chunk_chars + overlap_chars
    )
    unchunked = repartition_scan(aliased_docs.rows.filter(~is_oversized))
    unchunked = annotate_texts(
        unchunked, text_alias, create_counter, "n_tokens long", keep_text, _SLICE_BYTES
    )

    oversized = materialize(
        aliased_docs.rows.filter(is_oversized).withColumn(
            "key", F.monotonically_increasing_id()
        )
    )
    pending = oversized.select("key", F.col(text_alias).alias("text"))
    results = [unchunked]
    while not pending.isEmpty():
        counts, _ = materialize_lookup_table(
            _count_chunked_tokens(pending, load_tokenizer, chunk_chars, overlap_chars)
        )
        results.append(
            oversized.join(counts.filter("is_aligned"), "key").select(
                *unchunked.columns
            )
        )
        pending = pending.join(counts.filter("NOT is_aligned"), "key", "semi")
        overlap_chars *= _WIDENING_FACTOR
    return aliased_docs.restore(reduce(DataFrame.union, results), "n_tokens")


def _count_unchunked_tokens(
    tokenizer: _HuggingFaceTokenizer | _SentencePieceTokenizer, texts: pa.Array
) -> list:
    return [tokenizer.count(texts.fill_null(""))]


def _count_chunked_tokens(
    texts: DataFrame, load_tokenizer, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Compute ``n_tokens`` per key. The count is exact if ``is_aligned``, meaning all chunks were merged."""
    stride = max(chunk_chars, overlap_chars)

    def split_into_chunks(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for start in range(0, max(len(row["text"]) - overlap_chars, 1), stride):
                yield row | {
                    "start": start,
                    "text": row["text"][start : start + stride + overlap_chars],
                }

    def encode_chunks(chunks: Iterator[dict]) -> Iterator[dict]:
        tokenizer = None
        for chunk in chunks:
            tokenizer = tokenizer or load_tokenizer()
            margin = tokenizer.margin
            head_range, tail_range = (
                range(pos + margin, pos + overlap_chars - margin) for pos in (0, stride)
            )
            n_tokens, tokens_before = tokenizer.boundaries(
                chunk.pop("text"), [head_range, tail_range]
            )
            # For each boundary in either overlap, count the tokens that merging there would discard.
            head = [
                (pos, tokens_before[pos]) for pos in tokens_before if pos in head_range
            ]
            tail = [
                (pos - stride, n_tokens - tokens_before[pos])
                for pos in tokens_before
                if pos in tail_range
            ]
            yield chunk | {"n": n_tokens, "head": head, "tail": tail}

    chunks = map_records(texts, split_into_chunks, "key long, start long, text string")
    chunks = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "key", "start"
    )
    schema = "key long, start long, n long, head map<long, long>, tail map<long, long>"
    encoded = materialize(map_records(chunks, encode_chunks, schema))

    previous_tails = encoded.select(
        "key", (F.col("start") + stride).alias("start"), "tail"
    )
    adjacent_chunks = encoded.drop("tail").join(
        previous_tails, ["key", "start"], "left"
    )
    common_boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("head"))
    )
    discarded_tokens = F.try_element_at("tail", common_boundary) + F.try_element_at(
        "head", common_boundary
    )
    net_tokens = F.col("n") - F.when(F.col("start") == 0, 0).otherwise(discarded_tokens)
    return adjacent_chunks.groupBy("key").agg(
        F.sum(net_tokens).alias("n_tokens"),
        F.every(net_tokens.isNotNull()).alias("is_aligned"),
    )
