"""Feature extraction, training and inference for the toxicity model.

Each word has word-level and character-level features. Both combine a learned embedding with
*evidence*: how much more likely the word, or its most predictive character n-gram, is in toxic
examples than in clean ones. Evidence features let a small network learn from a few hundred examples.

Labels apply to whole texts, in which only a few words may be toxic. A text's score is therefore its
highest window score, and the model trains on that window (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhub.llm import gru
from tallyhub.llm.words import (
    PUNCTUATION_TRANSLATION,
    distinct,
    hash_words,
    to_bytes_and_offsets,
    lengths_to_offsets,
    enumerate_runs,
    shingle_sets,
    split_words,
)

WINDOW_WORDS = 128
WINDOW_STRIDE = 96

# Evidence is computed for whole words and for byte n-grams of these sizes.
_WHOLE_WORD = 0
_EVIDENCE_KINDS = (_WHOLE_WORD, 4, 5, 6, 8)
_EMBEDDED_GRAM_BYTES = 3
_EVIDENCE_BITS = 18
_EMBEDDING_BITS = 14
_EMBEDDING_SIZE = 4
_HIDDEN_SIZE = 12
_PRIOR_TOXIC_TEXTS = 2.0

# Long clean texts contain stronger spurious evidence than any training example. To compensate, the
# evidence in clean examples is scaled by up to this factor during training.
_CHANCE_BOOST = 1.3

# Embeddings use a lower learning rate so they do not memorise the examples before the network generalises.
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.0002
_CROP_FRACTION = 0.3
_PASSES = 4
_STEPS_PER_PASS = 80
_WINDOWS_PER_STEP = 64

# These batch sizes keep temporary arrays small.
_WINDOWS_PER_BATCH = 256
_TEXTS_PER_BATCH = 256
_WORDS_PER_BATCH = 16_384


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    """Return batch slices covering ``length`` items. Always returns at least one slice, possibly empty."""
    return [
        slice(start, min(start + batch_size, length))
        for start in range(0, max(length, 1), batch_size)
    ]


class _VocabularyBytes:
    """Word hashes for a vocabulary, plus the lookahead bytes at each position for n-gram extraction."""

    def __init__(self, vocabulary: pa.Array):
        data, offsets = to_bytes_and_offsets(vocabulary)
        self.hashes = hash_words(vocabulary)
        self.lengths = np.diff(offsets)
        # Surround each word with spaces so that n-grams capture word boundaries.
        padded = np.concatenate(
            [np.insert(data, offsets, ord(" ")), np.zeros(8, np.uint8)]
        )
        word_idx, byte_idx = enumerate_runs(self.lengths)
        packed_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        excess_bits = 8 * np.maximum(6 + byte_idx - self.lengths[word_idx], 0).astype(
            np.uint64
        )
        self._ahead = (
            packed_bytes[np.arange(len(word_idx)) + word_idx]
            << excess_bits
            >> excess_bits
        )

    def grams(self, n_bytes: int) -> np.ndarray:
        return self._ahead & np.uint64(256**n_bytes - 1)

    def evidence_keys(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys for one evidence kind, in word order, and the number of keys per word."""
        if kind == _WHOLE_WORD:
            return self.hashes, np.ones(len(self.hashes), np.int64)
        return self.grams(kind), self.lengths


def _hash_to_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)


def _segment_max(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(values, lengths_to_offsets(lengths)[:-1])


class _Embedder:
    """Hashed word and character n-gram embedding lookup for a vocabulary."""

    def __init__(self, vocab_batches: list[_VocabularyBytes]):
        def to_buckets(keys: np.ndarray) -> np.ndarray:
            return _hash_to_buckets(keys, _EMBEDDING_BITS).astype(np.uint16)

        self._word_slots = np.concatenate(
            [to_buckets(batch.hashes) for batch in vocab_batches]
        )
        self._gram_slots = np.concatenate(
            [to_buckets(batch.grams(_EMBEDDED_GRAM_BYTES)) for batch in vocab_batches]
        )
        self._lengths = np.concatenate([batch.lengths for batch in vocab_batches])
        self._starts = lengths_to_offsets(self._lengths)

    def _grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_idx, ngram_idx = enumerate_runs(self._lengths[word_ids])
        return word_idx, self._gram_slots[self._starts[word_ids][word_idx] + ngram_idx]

    def embed(self, weights: gru.Weights, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with the mean of its character n-gram embeddings."""
        word_idx, buckets = self._grams_of(word_ids)
        ngram_sums = [
            np.bincount(word_idx, row[buckets], len(word_ids))
            for row in weights["characters"]
        ]
        word_embeddings = weights["words"][:, self._word_slots[word_ids]]
        return np.concatenate(
            [word_embeddings, ngram_sums / self._lengths[word_ids]]
        ).T.astype(np.float32)

    def features(self, weights: gru.Weights, evidence: np.ndarray) -> np.ndarray:
        """Build the feature matrix for all words: embedding columns followed by evidence columns."""
        matrix = np.pad(evidence, [(0, 0), (2 * _EMBEDDING_SIZE, 0)])
        for batch in _batch_slices(len(matrix), _WORDS_PER_BATCH):
            matrix[batch, : 2 * _EMBEDDING_SIZE] = self.embed(
                weights, np.arange(batch.start, batch.stop)
            )
        return matrix

    def gradients(self, word_ids: np.ndarray, d_embedded: np.ndarray) -> gru.Weights:
        word_idx, buckets = self._grams_of(word_ids)
        d_word, d_ngram_mean = np.split(d_embedded.T, 2)
        sparse_gradients = {
            "words": (self._word_slots[word_ids], d_word),
            "characters": (
                buckets,
                (d_ngram_mean / self._lengths[word_ids])[:, word_idx],
            ),
        }
        return {
            name: np.float32(
                [np.bincount(indices, row, 2**_EMBEDDING_BITS) for row in rows]
            )
            for name, (indices, rows) in sparse_gradients.items()
        }


def _build_sliding_windows(
    word_ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows covering every word, padded with -1, and the window count per text."""
    n_words = np.diff(text_offsets)
    n_extra_windows = -(-np.maximum(n_words - WINDOW_WORDS, 0) // WINDOW_STRIDE)
    window_counts = np.where(n_words > 0, 1 + n_extra_windows, 0)
    text_idx, window_idx = enumerate_runs(window_counts)
    starts = text_offsets[text_idx] + window_idx * WINDOW_STRIDE
    windows = sliding_window_view(np.pad(word_ids, (0, WINDOW_WORDS)), WINDOW_WORDS)[
        starts
    ]
    windows[
        np.arange(WINDOW_WORDS) >= (text_offsets[text_idx + 1] - starts)[:, None]
    ] = -1
    return windows, window_counts


def _build_model_inputs(
    features: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mask = windows.T >= 0
    inputs = features.take(windows.T, axis=0)
    inputs[~mask] = 0
    return inputs.transpose(0, 2, 1), mask


def _window_logits(
    weights: gru.Weights, features: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = np.empty(len(windows), np.float32)
    for batch in _batch_slices(len(windows), _WINDOWS_PER_BATCH):
        logits[batch], _ = gru.forward(
            weights, *_build_model_inputs(features, windows[batch])
        )
    return logits


@dataclass
class ToxicityModel:
    """Network weights and hashed evidence tables, about 16 MB regardless of the training data."""

    weights: gru.Weights
    evidence: list[tuple[np.ndarray, np.ndarray]]

    def _features(self, vocabulary: pa.Array) -> np.ndarray:
        vocab_bytes = _VocabularyBytes(vocabulary)
        columns = []
        for kind, (table_keys, table_values) in zip(_EVIDENCE_KINDS, self.evidence):
            keys, lengths = vocab_bytes.evidence_keys(kind)
            buckets = _hash_to_buckets(keys, _EVIDENCE_BITS)
            columns.append(
                _segment_max(
                    table_values[buckets] * (table_keys[buckets] == keys), lengths
                )
            )
        return _Embedder([vocab_bytes]).features(self.weights, np.column_stack(columns))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest window score, or 0 for a text without words."""
        word_ids, vocabulary, text_offsets, *_ = split_words(
            texts, PUNCTUATION_TRANSLATION
        )
        features = [
            self._features(vocabulary[batch])
            for batch in _batch_slices(len(vocabulary), _WORDS_PER_BATCH)
        ]
        windows, window_counts = _build_sliding_windows(word_ids, text_offsets)
        logits = _window_logits(self.weights, np.concatenate(features), windows)
        scores = np.zeros(len(texts))
        scores[window_counts > 0] = gru.sigmoid(
            _segment_max(logits, window_counts[window_counts > 0]).astype(float)
        )
        return scores


def fit(texts: pa.Array, labels: np.ndarray, seed: int) -> ToxicityModel:
    """Train a model on texts and their boolean labels.

    Unless both classes have a text with words, the model predicts a constant: the fraction of toxic examples.
    """
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(
        2 * _EMBEDDING_SIZE + len(_EVIDENCE_KINDS), _HIDDEN_SIZE, rng
    )
    for name in ("words", "characters"):
        weights[name] = np.zeros((_EMBEDDING_SIZE, 2**_EMBEDDING_BITS), np.float32)

    word_ids, text_offsets, labels, vocab_batches = _deduplicate_examples(texts, labels)
    doc_freqs = np.zeros(
        (2, sum(len(batch.hashes) for batch in vocab_batches)), np.float32
    )
    for label, start, end in zip(labels, text_offsets, text_offsets[1:]):
        doc_freqs[int(label), word_ids[start:end]] += 1
    tables, loo_evidence = zip(
        *(
            _compute_evidence_weights(vocab_batches, doc_freqs, kind)
            for kind in _EVIDENCE_KINDS
        )
    )
    embedder = _Embedder(vocab_batches)
    evidence = np.stack(loo_evidence, axis=-1)
    del vocab_batches, loo_evidence

    if labels.any() and not labels.all():
        _train(
            weights,
            embedder,
            evidence,
            *_build_sliding_windows(word_ids, text_offsets),
            labels,
            rng,
        )
    else:
        weights["output"][:] = 0
        weights["offset"][:] = 20 if labels.any() else -20
    return ToxicityModel(weights, list(tables))


def _deduplicate_examples(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[_VocabularyBytes]]:
    """Return the word ids, text offsets, labels and vocabulary batches of the texts that contain words.

    Near-duplicates are dropped because all their rare words would be mistaken for evidence.
    """
    seen = set()
    is_unique = np.zeros(len(texts), bool)
    encoded_batches = []
    n_words = []
    for batch in _batch_slices(len(texts), _TEXTS_PER_BATCH):
        for text_idx, shingles in enumerate(shingle_sets(texts[batch], 5), batch.start):
            signature = {
                (labels[text_idx], shingle) for shingle in shingles[:8].tolist()
            }
            is_unique[text_idx] = 2 * len(signature & seen) <= len(signature)
            seen |= signature
        words = split_words(
            texts[batch].filter(is_unique[batch]), PUNCTUATION_TRANSLATION
        )
        encoded_batches.append(
            pa.DictionaryArray.from_arrays(words.ids, words.vocabulary)
        )
        n_words.append(np.diff(words.bounds))

    combined = pa.chunked_array(encoded_batches).combine_chunks()
    n_words = np.concatenate(n_words)
    vocabulary = combined.dictionary
    vocab_batches = [
        _VocabularyBytes(vocabulary[batch])
        for batch in _batch_slices(len(vocabulary), _WORDS_PER_BATCH)
    ]
    return (
        combined.indices.to_numpy(),
        lengths_to_offsets(n_words[n_words > 0]),
        labels[is_unique][n_words > 0],
        vocab_batches,
    )


def _compute_evidence_weights(
    vocab_batches: list[_VocabularyBytes], doc_freqs: np.ndarray, kind: int
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return the hash table for one evidence kind and each word's leave-one-out (LOO) evidence per class.

    ``doc_freqs`` holds each word's document frequency in clean and in toxic examples. Excluding an
    example's own count from its features teaches the network how reliable evidence is on unseen texts.
    """
    batches = list(
        zip(
            vocab_batches,
            (
                doc_freqs[:, cols]
                for cols in _batch_slices(doc_freqs.shape[1], _WORDS_PER_BATCH)
            ),
        )
    )
    clean_to_toxic_ratio = (doc_freqs[0].sum() + 1) / (doc_freqs[1].sum() + 1)

    def iter_key_freqs() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch, word_freqs in batches:
            keys, lengths = batch.evidence_keys(kind)
            yield keys, lengths, np.repeat(word_freqs, lengths, axis=1)

    def compute_score(n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        ratio = (n_toxic + _PRIOR_TOXIC_TEXTS) / (
            n_clean / clean_to_toxic_ratio + _PRIOR_TOXIC_TEXTS
        )
        return np.log(np.maximum(ratio, 1)) * n_toxic / np.maximum(n_toxic + n_clean, 1)

    # Only keys seen in toxic examples can be evidence. The maximum uint64 is a sentinel for all other keys.
    toxic_keys = [keys[key_freqs[1] > 0] for keys, _, key_freqs in iter_key_freqs()]
    toxic_keys = distinct(np.concatenate([*toxic_keys, np.uint64([2**64 - 1])]))
    counts = np.zeros((2, len(toxic_keys)), np.float32)
    indices_by_batch = []
    for keys, _, key_freqs in iter_key_freqs():
        positions = np.searchsorted(toxic_keys, keys).astype(np.int32)
        indices_by_batch.append(np.where(toxic_keys[positions] == keys, positions, -1))
        for class_counts, increments in zip(counts, key_freqs):
            np.add.at(class_counts, indices_by_batch[-1], increments)

    table_keys = np.zeros(2**_EVIDENCE_BITS, np.uint64)
    table_values = np.zeros(2**_EVIDENCE_BITS, np.float32)
    loo_evidence = []
    for (keys, lengths, _), indices in zip(iter_key_freqs(), indices_by_batch):
        n_clean, n_toxic = counts[:, indices]
        loo_scores = compute_score(np.maximum(n_clean - 1, 0), n_toxic), compute_score(
            n_clean, np.maximum(n_toxic - 1, 0)
        )
        loo_evidence.append(
            [_segment_max(class_scores, lengths) for class_scores in loo_scores]
        )
        # On a hash collision, keep the key with the highest score.
        buckets = _hash_to_buckets(keys, _EVIDENCE_BITS)
        scores = compute_score(n_clean, n_toxic)
        np.maximum.at(table_values, buckets, scores)
        is_bucket_max = table_values[buckets] == scores
        table_keys[buckets[is_bucket_max]] = keys[is_bucket_max]
    return (table_keys, table_values), np.concatenate(loo_evidence, axis=1)


def _augment_windows(
    windows: np.ndarray,
    anchor_idx: np.ndarray,
    clean_word_ids: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return randomly rotated and cropped windows that keep the anchor word, and a mask of non-filler words.

    Short windows are padded with clean text, so neither length nor position can leak the label.
    """
    n_windows = len(windows)
    steps = np.arange(WINDOW_WORDS)
    is_cropped = rng.random(n_windows) < _CROP_FRACTION
    lengths = np.where(
        is_cropped, WINDOW_WORDS ** rng.random(n_windows), WINDOW_WORDS
    ).astype(int)
    rotated = np.take_along_axis(
        windows, (steps + (anchor_idx - rng.integers(lengths))[:, None]) % len(steps), 1
    )
    filler = clean_word_ids.take(
        rng.integers(len(clean_word_ids), size=(n_windows, 1)) + steps, mode="wrap"
    )
    return (
        np.where(steps < lengths[:, None], np.where(rotated >= 0, rotated, filler), -1),
        rotated >= 0,
    )


def _train(
    weights: gru.Weights,
    embedder: _Embedder,
    evidence: np.ndarray,
    windows: np.ndarray,
    window_counts: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Alternate between selecting each text's highest-scoring window and training on those windows."""
    learning_rates = dict.fromkeys(weights, _NETWORK_LEARNING_RATE) | dict.fromkeys(
        ["words", "characters"], _EMBEDDING_LEARNING_RATE
    )
    optimizer = gru.Adam(weights, learning_rates, decay=0.01)
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    is_toxic = labels[text_idx]
    # Sample each class with a fixed probability, regardless of class imbalance.
    sampling_probs = np.where(labels, 0.4 / labels.sum(), 0.6 / (~labels).sum())
    evidence_totals = np.pad(evidence.sum(axis=2), [(0, 0), (0, 1)])
    clean_word_ids = windows[(windows >= 0) & ~is_toxic[:, None]]

    logits = np.empty(len(windows), np.float32)
    for pass_idx in range(_PASSES):
        for class_evidence, class_totals, in_class in zip(
            evidence, evidence_totals, [~is_toxic, is_toxic]
        ):
            if pass_idx:
                logits[in_class] = _window_logits(
                    weights,
                    embedder.features(weights, class_evidence),
                    windows[in_class],
                )
            else:
                # The network is still untrained, so rank windows by their highest word evidence.
                logits[in_class] = class_totals[windows[in_class]].max(axis=1)
        top_windows = windows[
            np.lexsort([-logits, text_idx])[lengths_to_offsets(window_counts)[:-1]]
        ]
        anchor_idx = evidence_totals[labels[:, None] * 1, top_windows].argmax(axis=1)

        for _ in range(_STEPS_PER_PASS):
            batch = rng.choice(len(labels), _WINDOWS_PER_STEP, p=sampling_probs)
            augmented, is_original = _augment_windows(
                top_windows[batch], anchor_idx[batch], clean_word_ids, rng
            )
            mask = augmented.T >= 0
            word_ids = augmented.T[mask]
            word_labels = (is_original.T & labels[batch])[mask] * 1
            features = np.column_stack(
                [embedder.embed(weights, word_ids), evidence[word_labels, word_ids]]
            )
            inputs = np.zeros((*mask.shape, features.shape[1]), np.float32)
            inputs[mask] = features
            evidence_scale = np.where(
                labels[batch], 1, rng.uniform(1, _CHANCE_BOOST, len(batch))
            )
            inputs[:, :, 2 * _EMBEDDING_SIZE :] *= evidence_scale[:, None]

            outputs, backward = gru.forward(weights, inputs.mT, mask, training=True)
            d_outputs = (gru.sigmoid(outputs) - labels[batch]) / np.float32(len(batch))
            gradients, d_inputs = backward(d_outputs)
            d_embedded = d_inputs.mT[mask][:, : 2 * _EMBEDDING_SIZE]
            optimizer.step(
                gradients | embedder.gradients(word_ids, d_embedded),
                1 - pass_idx / _PASSES,
            )
