"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Split words on ASCII whitespace or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def byte_span(
        self, text_idx: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Convert an inclusive range of batch-level word indices to byte offsets within the text."""
        text_start = self.text_starts[text_idx]
        return int(self.starts[first_word] - text_start), int(
            self.ends[last_word] - text_start
        )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Lowercase A-Z and split on the separators in ``translation_table``. Nulls yield no words."""
    data, offsets = to_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != _SPACE
    is_continuation = np.zeros(len(normalized) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalized[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return Words(
        encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends, offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty word. Hashes are stable across batches."""
    data, offsets = to_bytes_and_offsets(vocabulary)
    _, positions = enumerate_runs(np.diff(offsets))
    indexed_bytes = ((positions + 1) << 8 | data).astype(np.uint64)
    return splitmix64_finalize(
        np.add.reduceat(splitmix64_finalize(indexed_bytes), offsets[:-1])
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    words = split_words(texts, WHITESPACE_TRANSLATION)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that shingles never cross text boundaries and short texts fill a shingle.
    hashes = hash_words(words.vocabulary)[words.ids]
    padded = np.insert(hashes, np.repeat(words.bounds[1:], width), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += padded[shift : shift + len(shingles)]
    shingles = splitmix64_finalize(shingles)

    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
