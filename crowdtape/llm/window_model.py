"""Text classifier that takes the maximum score over sliding windows of words.

Each word is represented by two concatenated vectors: its word embedding, if it is in the vocabulary, and the
pooled embeddings of its character n-grams, which generalize to unseen spellings and inflections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdtape.llm import gru
from crowdtape.llm.arrays import (
    sliding_byte_view,
    slice_by_size,
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from crowdtape.llm.words import (
    ALPHANUMERIC,
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    TokenizedTexts,
)

NGRAM_BYTE_LENGTHS = (4, 6)
WINDOWS_AT_ONCE, GRAMS_AT_ONCE = 2048, 2**14


@dataclass(frozen=True)
class WindowModelConfig:
    """Model and training hyperparameters. Windows of `window` words start every `stride` words."""

    window: int = 32
    stride: int = 24
    vector_size: int = 8
    state_size: int = 12
    gram_bits: int = 18
    min_word_texts: int = 4
    steps: int = 200
    batch_texts: int = 32
    learning_rate: float = 0.01
    vector_rate: float = 1.0
    word_dropout: float = 0.25
    label_noise: float = 0.02
    seed: int = 0


class TextWindows:
    """Sliding windows over a batch of texts. Windows of text `i` start at index `bounds[i]`; texts without words have none."""

    def __init__(self, texts: pa.Array, settings: WindowModelConfig):
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        self.terms = encoded.dictionary
        self.term_at = encoded.indices.to_numpy()
        self.word_bounds = words.bounds
        max_starts = np.maximum(words.counts - settings.window, 0)
        window_counts = np.where(
            words.counts > 0, -(-max_starts // settings.stride) + 1, 0
        )
        self.bounds = sizes_to_offsets(window_counts)
        text_indices = parent_indices(window_counts)
        # Align the last window with the end of the text, so only texts shorter than one window need padding.
        self._starts = words.bounds[text_indices] + np.minimum(
            settings.stride * concat_ranges(0, window_counts), max_starts[text_indices]
        )
        self._stops = words.bounds[text_indices + 1]
        self._steps = np.arange(settings.window)[:, None]

    def select(self, window_indices: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return the windows' distinct words and their indices by (step, window). Padding is one past the last word."""
        positions = self._starts[window_indices] + self._steps
        term_indices = np.where(
            positions < self._stops[window_indices],
            self.term_at.take(positions, mode="clip"),
            len(self.terms),
        )
        is_used = np.zeros(len(self.terms) + 1, bool)
        is_used[term_indices] = is_used[-1] = True
        return self.terms.filter(is_used[:-1]), (np.cumsum(is_used) - 1)[term_indices]


def hash_char_ngrams(terms: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of each word, padded with a space on both sides. Return the hashes and per-word counts."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise(b"", terms, b"", b" "))
    position_counts = np.maximum(np.diff(offsets) - min(NGRAM_BYTE_LENGTHS) + 1, 1)
    starts = concat_ranges(offsets[:-1], position_counts)
    packed_bytes = sliding_byte_view(data, "<u8")[starts] & LOW_BYTE_MASKS.take(
        np.repeat(offsets[1:], position_counts) - starts, mode="clip"
    )
    ngrams = np.column_stack(
        [packed_bytes & LOW_BYTE_MASKS[size] for size in NGRAM_BYTE_LENGTHS]
    ).ravel()
    return (ngrams * HASH_MULTIPLIER >> np.uint64(64 - hash_bits)).view(
        np.int64
    ), position_counts * len(NGRAM_BYTE_LENGTHS)


class WindowModel:
    """Word embeddings, n-gram embeddings and GRU weights. Row 0 of `word_vectors` is for out-of-vocabulary words."""

    def __init__(self, vocabulary: pa.Array, settings: WindowModelConfig):
        self.settings = settings
        self.vocabulary = vocabulary
        self.word_vectors = np.zeros(
            (len(vocabulary) + 1, settings.vector_size), np.float32
        )
        self.gram_vectors = np.zeros(
            (2**settings.gram_bits, settings.vector_size), np.float32
        )
        rng = np.random.default_rng(settings.seed)
        self.weights = gru.init_weights(
            2 * settings.vector_size, settings.state_size, rng
        )

    def word_rows(self, terms: pa.Array) -> np.ndarray:
        """Return each word's row index in `word_vectors`."""
        return (
            pc.index_in(terms, value_set=self.vocabulary).fill_null(-1).to_numpy() + 1
        )

    def inputs(
        self, word_ids: np.ndarray, ngram_ids: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Build the input embedding for each word, followed by a zero row for padding."""
        dim = self.settings.vector_size
        offsets = sizes_to_offsets(ngram_counts)
        inputs = np.zeros((len(word_ids) + 1, 2 * dim), np.float32)
        inputs[:-1, :dim] = self.word_vectors.take(word_ids, axis=0)
        for start in range(0, len(ngram_ids), GRAMS_AT_ONCE):
            vectors = self.gram_vectors.take(
                ngram_ids[start : start + GRAMS_AT_ONCE], axis=0
            )
            word_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(vectors)),
            )
            inputs[word_slice, dim:] += np.add.reduceat(
                vectors, np.maximum(offsets[word_slice] - start, 0)
            )
        inputs[:-1, dim:] /= np.sqrt(ngram_counts, dtype=np.float32)[:, None]
        return inputs

    def window_logits(
        self, windows: TextWindows, window_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the logits of the selected windows."""
        logits = np.empty(len(window_indices))
        for start in range(0, len(logits), WINDOWS_AT_ONCE):
            batch = slice(start, start + WINDOWS_AT_ONCE)
            terms, term_indices = windows.select(window_indices[batch])
            inputs = self.inputs(
                self.word_rows(terms), *hash_char_ngrams(terms, self.settings.gram_bits)
            )
            logits[batch] = gru.ForwardPass(self.weights, inputs, term_indices).logits
        return logits

    def peaks(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window logit of each text."""
        max_logits = np.full(len(texts), -np.inf)
        for batch in slice_by_size(byte_lengths(texts)):
            windows = TextWindows(texts[batch], self.settings)
            logits = self.window_logits(windows, np.arange(windows.bounds[-1]))
            np.maximum.at(
                max_logits[batch], parent_indices(np.diff(windows.bounds)), logits
            )
        return max_logits

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, regardless of its length, or 0 if it has no words."""
        return gru.sigmoid(self.peaks(texts))
