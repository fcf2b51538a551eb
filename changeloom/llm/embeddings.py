"""Word and character embeddings for a network trained on a few document-level labels.

A label does not identify which part of a long text caused it, and trainable embeddings for rare
words would overfit. Only frequent words and characters therefore get their own learned vector,
while all of them get two count-based features describing their distribution over the two classes.
During training these features are computed leave-one-out, to match inference on unseen documents.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from changeloom.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_heads,
    iter_batch_bounds,
)
from changeloom.llm.words import TokenizedTexts, text_bytes

_COUNTED, _LEARNT = 2, 6
EMBEDDING_DIM = 2 * (_COUNTED + _LEARNT)

# Number of context bytes on each side included in a character's key.
_NEIGHBOURS = 3
_MIN_DOCUMENTS_FOR_VECTOR = 20
# Assumed positive rate among documents that contain a cause of the label.
_EXPLAINED_POSITIVE_FRACTION = 0.98
_NO_LABEL = 2
_CHARACTERS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Lexicon:
    """Embedding table indices for a list of words and their flattened characters.

    ``labels`` holds the label of the training document each word came from.
    """

    words: np.ndarray
    characters: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return a lexicon containing the words at ``indices``."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        characters = self.characters[concat_ranges(self.offsets[indices], lengths)]
        return Lexicon(
            self.words[indices],
            characters,
            lengths_to_offsets(lengths),
            self.labels[indices],
        )


class Embeddings:
    """Embedding layer that concatenates word features with max-pooled character features."""

    def __init__(
        self, texts: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
    ):
        word_offsets = np.arange(len(texts.vocabulary) + 1)
        self._words = _EmbeddingTable(texts.hashes(), word_offsets, texts, labels, rng)
        self._characters = _EmbeddingTable(
            *_extract_byte_contexts(texts), texts, labels, rng
        )

    def lexicon(self, texts: TokenizedTexts) -> Lexicon:
        """Look up the embedding table indices for the vocabulary of ``texts``."""
        words, (contexts, offsets) = self._words.find(
            texts.hashes()
        ), _extract_byte_contexts(texts)
        labels = np.full(len(words), _NO_LABEL)
        return Lexicon(words, self._characters.find(contexts), offsets, labels)

    def inputs(self, lexicon: Lexicon) -> np.ndarray:
        """Return ``EMBEDDING_DIM`` features per word.

        The first feature is the word's evidence for the positive class.
        """
        features = np.empty((len(lexicon.words), EMBEDDING_DIM), np.float32)
        for start, stop in iter_batch_bounds(
            np.diff(lexicon.offsets), _CHARACTERS_PER_BATCH
        ):
            batch = lexicon.take(np.arange(start, stop))
            labels = np.repeat(batch.labels, np.diff(batch.offsets))
            char_features = self._characters.features(batch.characters, labels)
            pooled = [
                np.maximum.reduceat(values, batch.offsets[:-1])
                for values in char_features
            ]
            features[start:stop].T[:] = [
                *self._words.features(batch.words, batch.labels),
                *pooled,
            ]
        return features

    def descend(
        self, lexicon: Lexicon, inputs: np.ndarray, updates: np.ndarray
    ) -> None:
        """Subtract gradient ``updates`` from the learned vectors that produced ``inputs``."""
        word_table = self._words
        char_table = self._characters
        word_updates = updates[:, _COUNTED : _COUNTED + _LEARNT]
        np.subtract.at(
            word_table.vectors.T, word_table.vector_of[lexicon.words], word_updates
        )
        word_idx = lengths_to_segment_ids(np.diff(lexicon.offsets))
        vector_idx = char_table.vector_of[lexicon.characters]
        dims, char_idx = np.nonzero(
            char_table.vectors[:, vector_idx] == inputs[word_idx, -_LEARNT:].T
        )
        np.subtract.at(
            char_table.vectors,
            (dims, vector_idx[char_idx]),
            updates[word_idx[char_idx], dims - _LEARNT],
        )


class _EmbeddingTable:
    """Feature lookup table for word or character ``keys``. The last entry is for unknown keys."""

    def __init__(
        self,
        keys: np.ndarray,
        offsets: np.ndarray,
        texts: TokenizedTexts,
        labels: np.ndarray,
        rng: np.random.Generator,
    ):
        key_ids, unique_keys = pd.factorize(keys)
        self._keys = pd.Index(unique_keys)
        neg_counts, pos_counts = _count_documents_by_label(
            key_ids, offsets, texts, labels, len(unique_keys) + 1
        )
        leave_one_out = [
            (neg_counts - 1, pos_counts),
            (neg_counts, pos_counts - 1),
            (neg_counts, pos_counts),
        ]
        self._counted = np.stack(
            [
                _compute_evidence_features(*counts, labels.mean())
                for counts in leave_one_out
            ],
            axis=1,
        )
        is_frequent = neg_counts + pos_counts >= _MIN_DOCUMENTS_FOR_VECTOR
        self.vector_of = np.cumsum(is_frequent, dtype=np.int32) * is_frequent
        self.vectors = rng.normal(0, 0.01, (_LEARNT, is_frequent.sum() + 1)).astype(
            np.float32
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the table index of each key, or -1 for unknown keys."""
        return self._keys.get_indexer(keys).astype(np.int32)

    def features(self, indices: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return one array per feature for ``indices``, leaving out one document of the given label."""
        return [
            *self._counted[:, labels, indices],
            *self.vectors.take(self.vector_of[indices], 1),
        ]


def _extract_byte_contexts(texts: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the within-word context window of each vocabulary byte, and the word offsets."""
    vocab_bytes, offsets = text_bytes(texts.vocabulary)
    positions = np.arange(len(vocab_bytes)) + _NEIGHBOURS * (
        lengths_to_segment_ids(np.diff(offsets)) + 1
    )
    padded = np.zeros(len(vocab_bytes) + _NEIGHBOURS * len(offsets) + 8, np.uint8)
    padded[positions] = vocab_bytes
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return (
        windows[positions - _NEIGHBOURS] & np.uint64(256 ** (2 * _NEIGHBOURS + 1) - 1),
        offsets,
    )


def _count_documents_by_label(
    key_ids, offsets, texts: TokenizedTexts, labels: np.ndarray, num_keys: int
) -> np.ndarray:
    """Count the negative and positive documents that contain each key."""
    counts = np.zeros(2 * num_keys, np.int64)
    for start, stop in iter_batch_bounds(texts.lengths, 1 << 16):
        word_ids = texts.ids[texts.offsets[start] : texts.offsets[stop]]
        lengths = offsets[word_ids + 1] - offsets[word_ids]
        doc_idx = np.repeat(
            start + lengths_to_segment_ids(texts.lengths[start:stop]), lengths
        )
        pairs = np.sort(
            doc_idx << 32 | key_ids[concat_ranges(offsets[word_ids], lengths)]
        )
        pairs = pairs[run_heads(pairs)]
        counts += np.bincount(
            labels[pairs >> 32] * num_keys + (pairs & 0xFFFFFFFF),
            minlength=2 * num_keys,
        )
    return counts.reshape(2, num_keys)


def _compute_evidence_features(
    neg_counts: np.ndarray, pos_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each key's log-odds of causing the label vs. chance, and smoothed excess positive rate."""
    neg_counts = np.maximum(neg_counts, 0)
    pos_counts = np.maximum(pos_counts, 0)
    log_odds = pos_counts * np.log(_EXPLAINED_POSITIVE_FRACTION / base_rate)
    log_odds += neg_counts * np.log(
        (1 - _EXPLAINED_POSITIVE_FRACTION) / (1 - base_rate)
    )
    excess_rate = (
        (pos_counts - base_rate * (pos_counts + neg_counts))
        / (pos_counts + neg_counts + 10)
        / (1 - base_rate)
    )
    return np.stack(
        [np.clip(log_odds / 5, -0.5, 3), 2 * np.maximum(excess_rate, 0)],
        dtype=np.float32,
    )
