"""A small convolutional text classifier in numpy (based on Kim, 2014).

A word's vector is the sum of the hashed embeddings of the word and its prefixes, so an unseen word
form is still recognised by its stem. Filters of several widths are convolved over the whole text,
followed by k-max pooling and a logistic output layer. Pooling deduplicates equal activations, so
the network can distinguish several suspicious words from a single repeated one.

With max pooling one word can determine the prediction, so the model must guard against hash
collisions and against overfitting to rare words. Each row of the embedding table therefore stores
the full hash of its feature, and rows are assigned only to words that are frequent or significantly
associated with a label. All other words map to the zero vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ordersynth.llm.batches import (
    Tokens,
    mixed,
    run_starts,
    sum_by_key,
    iter_text_slices,
)

# Hashed features per word: the full word and its four- and six-byte prefixes.
_VIEWS = (None, 4, 6)
_COMMON_WORD_SHARE = 3e-3
_WINDOWS_PER_STEP = 1 << 13
_PADDING = 0

# Floating-point tolerance within which two activations are treated as equal.
_SAME_RESPONSE = 1e-4


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    table_rows: int = 1 << 17
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks_per_filter: int = 2
    steps: int = 300
    texts_per_class: int = 12
    learning_rate: float = 0.1
    weight_decay: float = 1e-3
    dropout: float = 0.1
    seed: int = 0


class ConvNet:
    """A binary text classifier. Scores every text 0 until fitted on examples of both classes."""

    def __init__(self, settings: NetworkSettings) -> None:
        self._settings = settings
        self._span = max(settings.widths)
        self._fitted = False
        self._owners = np.zeros(settings.table_rows + 1, np.int64)

        # Store every filter at the maximum width, and mask its unused positions to zero.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        offsets = np.repeat(np.arange(self._span), settings.dimensions)
        self._mask = offsets < widths[:, None]
        self._embeddings = np.zeros(
            (len(self._owners), settings.dimensions), np.float32
        )
        self._filters = np.zeros(self._mask.shape, np.float32)
        self._filter_bias = np.zeros(
            (settings.peaks_per_filter, len(widths)), np.float32
        )
        self._weights = np.zeros_like(self._filter_bias)
        self._bias = np.zeros(1, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class score of each text, from 0 to 1."""
        scores = np.zeros(len(texts))
        for chunk in iter_text_slices(texts) if self._fitted else ():
            tokens = Tokens(texts[chunk])
            rows, starts = tokens.padded(
                self._rows(_extract_features(tokens)), self._span, _PADDING
            )
            scores[chunk] = np.where(
                tokens.counts, self._output(self._pooled(rows, starts))[1], 0
            )
        return scores

    def fit(self, negatives: pa.Array, positives: pa.Array) -> ConvNet:
        """Train with AdaGrad on class-balanced mini-batches."""
        if not (len(negatives) and len(positives)):
            return self
        settings = self._settings
        rng = np.random.default_rng(self._settings.seed)
        self._initialise(negatives, positives, rng)
        texts_by_class = [self._rows_by_text(negatives), self._rows_by_text(positives)]
        labels = np.repeat([0.0, 1.0], settings.texts_per_class)
        dense_params = [self._filters, self._filter_bias, self._weights, self._bias]
        accumulators = [
            np.full_like(param, 1e-3) for param in (*dense_params, self._embeddings)
        ]
        for _ in range(settings.steps):
            batch = [
                texts[index] * (rng.random(texts[index].shape) >= settings.dropout)
                for texts in texts_by_class
                for index in rng.integers(len(texts), size=settings.texts_per_class)
            ]
            *gradients, active_rows = self._gradients(batch, labels)
            update_indices = [slice(None)] * len(dense_params) + [active_rows]
            for param, accumulator, gradient, indices in zip(
                (*dense_params, self._embeddings),
                accumulators,
                gradients,
                update_indices,
                strict=True,
            ):
                accumulator[indices] += gradient**2
                param[indices] -= (
                    settings.learning_rate * gradient / np.sqrt(accumulator[indices])
                )
        self._fitted = True
        return self

    def _initialise(
        self, negatives: pa.Array, positives: pa.Array, rng: np.random.Generator
    ) -> None:
        """Assign embedding rows and initialise weights, seeding dimension 0 from the log odds."""
        features, log_odds = _select_informative_features(negatives, positives)
        rows = self._slots(features)
        self._owners[rows] = features
        self._embeddings[rows] = rng.normal(
            0, 0.1, (len(rows), self._settings.dimensions)
        )
        self._embeddings[rows, 0] = log_odds / 4
        self._filters[:] = rng.normal(0, 0.2, self._mask.shape) * self._mask
        self._filters[:, 0] = np.abs(self._filters[:, 0])
        self._weights[:] = rng.normal(0.1, 0.1, self._weights.shape)

    def _slots(self, features: np.ndarray) -> np.ndarray:
        return (features.view(np.uint64) % self._settings.table_rows + 1).astype(
            np.int32
        )

    def _rows(self, features: np.ndarray) -> np.ndarray:
        slots = self._slots(features)
        return np.where(self._owners[slots] == features, slots, _PADDING)

    def _rows_by_text(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as a sequence of embedding row indices, padded at both ends."""
        sequences = []
        for chunk in iter_text_slices(texts):
            tokens = Tokens(texts[chunk])
            rows, starts = tokens.padded(
                self._rows(_extract_features(tokens)), self._span, _PADDING
            )
            ends = starts + tokens.counts + 2 * self._span - 1
            sequences += [
                rows[start:end] for start, end in zip(starts, ends, strict=True)
            ]
        return sequences

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Concatenate the word vectors in each sliding window of the maximum filter width."""
        vectors = sum(self._embeddings.take(view, axis=0) for view in rows.T)
        count = len(rows) - self._span + 1
        return np.hstack(
            [vectors[offset : offset + count] for offset in range(self._span)]
        )

    def _pooled(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each filter's top activations per text, processing windows in bounded chunks."""
        count = self._settings.peaks_per_filter
        chunk_peaks = []
        peak_text_ids = []
        for start in range(0, len(rows) - self._span, _WINDOWS_PER_STEP):
            end = min(start + _WINDOWS_PER_STEP, len(rows) - self._span)
            activations = (
                self._filters @ self._windows(rows[start : end + self._span - 1]).T
            )
            text_ids = np.arange(
                starts.searchsorted(start, "right") - 1, starts.searchsorted(end)
            )
            peaks = _k_max_pool(
                activations, np.maximum(starts[text_ids] - start, 0), count
            )
            chunk_peaks.append(peaks.reshape(-1, len(self._filters)))
            peak_text_ids.append(text_ids.repeat(count))
        return _k_max_pool(
            np.concatenate(chunk_peaks).T,
            run_starts(np.concatenate(peak_text_ids)),
            count,
        )

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and the predicted probabilities."""
        hidden = np.maximum(pooled.astype(np.float64) + self._filter_bias, 0)
        logits = (hidden * self._weights).sum(axis=(1, 2)) + self._bias
        return hidden, (1 + np.tanh(logits / 2)) / 2

    def _peak_rows(self, text: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of the windows with each filter's top activations."""
        activations = self._filters @ self._windows(text).T
        [peaks] = _k_max_pool(
            activations, np.zeros(1, int), self._settings.peaks_per_filter
        )
        positions = (activations == peaks[..., None]).argmax(axis=-1)
        return text[positions[..., None] + np.arange(self._span)]

    def _gradients(
        self, batch: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean log loss gradients, then the indices of the embedding rows to update."""
        rows = np.array([self._peak_rows(text) for text in batch])
        windows = self._embeddings[rows].sum(axis=-2).reshape(*rows.shape[:3], -1)
        hidden, probabilities = self._output((windows * self._filters).sum(axis=-1))
        logit_grads = (probabilities - labels) / len(labels)
        peak_grads = logit_grads[:, None, None] * self._weights * (hidden > 0)

        word_grads = (peak_grads[..., None] * self._filters).reshape(
            *rows.shape[:4], 1, -1
        )
        active_rows, inverse = np.unique(rows, return_inverse=True)
        embedding_grads = np.zeros((len(active_rows), self._settings.dimensions))
        np.add.at(embedding_grads, inverse.reshape(rows.shape), word_grads)
        decay = self._settings.weight_decay
        non_padding = active_rows != _PADDING
        return (
            np.einsum("tpf,tpfw->fw", peak_grads, windows) * self._mask
            + decay * self._filters,
            peak_grads.sum(axis=0),
            np.tensordot(logit_grads, hidden, 1) + decay * self._weights,
            logit_grads.sum(keepdims=True),
            embedding_grads[non_padding]
            + decay * self._embeddings[active_rows[non_padding]],
            active_rows[non_padding],
        )


def _k_max_pool(activations: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Return the top distinct values, indexed by (column segment, rank, row) and padded with 0."""
    lengths = np.diff(starts, append=activations.shape[1])
    peaks = [np.maximum.reduceat(activations, starts, axis=1)]
    while len(peaks) < count:
        activations = activations * (
            activations < (peaks[-1] - _SAME_RESPONSE).repeat(lengths, axis=1)
        )
        peaks.append(np.maximum.reduceat(activations, starts, axis=1))
    return np.moveaxis(np.array(peaks), -1, 0)


def _extract_features(tokens: Tokens) -> np.ndarray:
    return np.stack([tokens.hashes(view) for view in _VIEWS], axis=1)


def _count_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature and the number of distinct three-word contexts it is centred in.

    Unlike a raw frequency, this is not inflated by near-duplicates or repeated lines.
    """
    features = np.concatenate(
        [_extract_features(Tokens(texts[chunk])) for chunk in iter_text_slices(texts)]
    )
    words = features[:, 0]
    contexts = mixed(mixed(np.roll(words, 1)) + words) + np.roll(words, -1)
    return np.unique(
        features[np.unique(contexts, return_index=True)[1]], return_counts=True
    )


def _select_informative_features(
    negatives: pa.Array, positives: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features to embed, in ascending order of G statistic, and their log odds.

    A feature is associated with a label if its G statistic exceeds a significance threshold
    corrected for multiple comparisons.
    """
    class_counts = [_count_contexts(negatives), _count_contexts(positives)]
    features, totals = sum_by_key(*map(np.concatenate, zip(*class_counts, strict=True)))
    counts = np.zeros((2, len(features)))
    for label, (class_features, context_counts) in enumerate(class_counts):
        counts[label, features.searchsorted(class_features)] = context_counts
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (totals.sum() + 2)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / (priors * totals))).sum(
        axis=0
    )
    is_significant = g_statistic > 2 * np.log(len(features) + 1)
    is_common = totals > _COMMON_WORD_SHARE * totals.sum() / len(_VIEWS)
    log_odds = np.diff(np.log(counts / priors + 1), axis=0)[0] * is_significant
    selected = np.flatnonzero(is_significant | is_common)
    selected = selected[np.argsort(g_statistic[selected], kind="stable")]
    return features[selected], log_odds[selected]
