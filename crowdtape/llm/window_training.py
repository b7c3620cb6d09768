"""Training the window model from labels of whole texts, which do not say where the offence lies.

A text is as bad as its worst window, so each step finds that window in a few texts and learns from it alone.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from crowdtape.llm import gru
from crowdtape.llm.arrays import (
    slice_by_size,
    sizes_to_offsets,
    byte_lengths,
    distinct,
    parent_indices,
    concat_ranges,
)
from crowdtape.llm.sketches import compute_shingle_sets
from crowdtape.llm.window_model import (
    WindowModelConfig,
    WindowModel,
    TextWindows,
    hash_char_ngrams,
)

# A telling word or n-gram is taken to have this share of positive texts. It must beat chance by so many nats.
PREDICTIVE_PRECISION = 0.95
PREDICTIVE_MARGIN = 5.0

MOMENTUM, SCALE_MOMENTUM = 0.9, 0.99
MAX_NGRAM_CORRUPTION_RATE = 0.6


def _deduplication_mask(texts: pa.Array) -> np.ndarray:
    """Which texts have words and are no near copy of an earlier one. Copies would make all their words look telling."""
    seen, original = set(), []
    for part in slice_by_size(byte_lengths(texts)):
        for shingles in compute_shingle_sets(texts[part], 5):
            sketch = set(shingles[:8].tolist())
            original.append(2 * len(sketch & seen) < len(sketch))
            seen |= sketch
    return np.array(original, bool)


def _count_features_by_label(
    features_by_text: Iterable[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """By label and feature, the number of texts."""
    counts = np.zeros((2, size), np.int32)
    for features, label in zip(features_by_text, labels):
        counts[label, distinct(features)] += 1
    return counts


def _initial_feature_weights(counts: np.ndarray) -> np.ndarray:
    """From 0 to 2, how surely each feature marks positive texts. Without it the network would learn texts by heart."""
    chance = counts.sum(axis=1) / counts.sum()
    evidence = (
        np.log(np.array([1 - PREDICTIVE_PRECISION, PREDICTIVE_PRECISION]) / chance)
        @ counts
    )
    return 2 * np.tanh(
        np.maximum(evidence - PREDICTIVE_MARGIN, 0) / (2 * PREDICTIVE_MARGIN)
    )


def _initialize_model(
    windows: TextWindows, labels: np.ndarray, settings: WindowModelConfig
) -> WindowModel:
    terms_by_text = np.split(windows.term_at, windows.word_bounds[1:-1])
    grams, counts = hash_char_ngrams(windows.terms, settings.gram_bits)
    starts = sizes_to_offsets(counts)
    grams_by_text = (
        grams[concat_ranges(starts[terms], counts[terms])] for terms in terms_by_text
    )

    word_counts = _count_features_by_label(terms_by_text, labels, len(windows.terms))
    known = word_counts.sum(axis=0) >= settings.min_word_texts
    model = WindowModel(windows.terms.filter(known), settings)
    model.word_vectors[1:, 0] = _initial_feature_weights(word_counts)[known]
    model.gram_vectors[:, 0] = _initial_feature_weights(
        _count_features_by_label(grams_by_text, labels, len(model.gram_vectors))
    )
    # One state of each direction starts out following the head starts, so the first worst windows are plausible.
    model.weights["input"][:, 2, :: settings.vector_size, 0] = 0.5
    model.weights["heads"] *= 0.1
    model.weights["heads"][:, 0] = 2.0
    model.weights["bias"] -= 1.0
    return model


def _select_top_scoring_windows(
    model: WindowModel, windows: TextWindows, texts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    counts = np.diff(windows.bounds)[texts]
    chosen = concat_ranges(windows.bounds[texts], counts)
    worst_first = np.lexsort(
        (-model.window_logits(windows, chosen), parent_indices(counts))
    )
    return windows.select(chosen[worst_first[sizes_to_offsets(counts)[:-1]]])


def _augment_words(
    model: WindowModel, terms: pa.Array, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Word rows, n-grams and their counts, with some words made to look new: unknown, and partly respelled."""
    unseen = rng.random(len(terms)) < model.settings.word_dropout
    grams, counts = hash_char_ngrams(terms, model.settings.gram_bits)
    respelled = rng.random(len(grams)) < np.repeat(
        unseen * rng.uniform(0, MAX_NGRAM_CORRUPTION_RATE, len(terms)), counts
    )
    grams[respelled] = rng.integers(len(model.gram_vectors), size=respelled.sum())
    return model.word_rows(terms) * ~unseen, grams, counts


def _loss_gradient(logits: np.ndarray, labels: np.ndarray, noise: float) -> np.ndarray:
    """The slope of the mean log loss if a share of the labels is wrong. A hopeless case then stops pulling."""
    positive = gru.sigmoid(logits)
    trust = np.where(labels == 1, 1 - noise, noise)
    believed = positive * trust / (positive * trust + (1 - positive) * (1 - trust))
    return ((positive - believed) / len(logits)).astype(np.float32)


class _Adam:
    """The optimizer of Kingma and Ba (2015)."""

    def __init__(self, weights: gru.Weights):
        self._weights, self._steps = weights, 0
        self._means = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: gru.Weights, rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            mean, square = self._means[name]
            mean += (1 - MOMENTUM) * (gradient - mean)
            square += (1 - SCALE_MOMENTUM) * (gradient**2 - square)
            scale = np.sqrt(square / (1 - SCALE_MOMENTUM**self._steps)) + 1e-8
            self._weights[name] -= rate * mean / (1 - MOMENTUM**self._steps) / scale


def _calibrate(model: WindowModel, texts: pa.Array, labels: np.ndarray) -> None:
    """Adjust the network, which has seen only spoiled windows, to whole texts.

    If nearly all positive texts clear the boundary by a margin, it moves a third of the way towards them.
    """
    margin = np.quantile(model.peaks(texts.filter(labels == 1)), 0.01)
    model.weights["bias"] -= max(margin, 0) / 3


def train_window_model(
    texts: pa.Array,
    labels: np.ndarray,
    settings: WindowModelConfig = WindowModelConfig(),
) -> WindowModel | None:
    """Minimise the log loss on batches with as many texts of label 0 as of label 1. None unless both have a text."""
    usable = _deduplication_mask(texts)
    texts, labels = texts.filter(usable), labels[usable]
    windows = TextWindows(texts, settings)
    by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, by_label)):
        return None

    model = _initialize_model(windows, labels, settings)
    size = settings.vector_size
    optimizer = _Adam(model.weights)
    rng = np.random.default_rng(settings.seed)
    for step in range(settings.steps):
        batch = np.concatenate(
            [rng.choice(members, settings.batch_texts // 2) for members in by_label]
        )
        terms, numbers = _select_top_scoring_windows(model, windows, batch)
        # Rotating a window shows the network its words in every position.
        numbers = np.roll(numbers, rng.integers(settings.window), axis=0)
        rows, grams, counts = _augment_words(model, terms, rng)
        run = gru.ForwardPass(
            model.weights, model.inputs(rows, grams, counts), numbers, traced=True
        )
        gradients, d_inputs = run.gradients(
            _loss_gradient(run.logits, labels[batch], settings.label_noise)
        )

        slowdown = min(1.0, 2 * (1 - step / settings.steps))
        optimizer.step(gradients, slowdown * settings.learning_rate)
        moves = slowdown * settings.vector_rate * d_inputs[:-1]
        np.subtract.at(model.word_vectors, rows, moves[:, :size])
        gram_moves = moves[:, size:] / np.sqrt(counts, dtype=np.float32)[:, None]
        np.subtract.at(model.gram_vectors, grams, np.repeat(gram_moves, counts, axis=0))
    _calibrate(model, texts, labels)
    return model
