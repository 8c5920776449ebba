"""A second-order factorisation machine (Rendle, 2010) over a text's words, structure and tags."""

import string
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.kernels.ragged import (
    Ragged,
    to_ragged_bytes,
    lengths_to_offsets,
    ranges,
    slices,
)
from stargauge.llm.kernels.training import balanced_batches, sparse_sgd_step, sigmoid
from stargauge.llm.kernels.words import hash_strings, split_words

RANK = 7
SLOTS = 1 << 18
MAX_STATISTICS = 16
BATCH_TEXTS = 32
RATE = 0.2
# The fraction of a text's bytes in each of these classes is a structural feature.
BYTE_CLASSES = (string.ascii_uppercase, string.digits, ".,;:", "!?", "#*$%&|<>")
# Ratio features are scaled as SHARE_SCALE * sqrt(ratio) to spread out small values.
SHARE_SCALE = 3.0
TAG_VALUE = 0.25

FEATURE_DTYPE = np.dtype([("slot", np.int32), ("value", np.float32)])


def features(texts: pa.Array, tags: pa.Array) -> Ragged:
    """Extract sparse features from each full text. The hashed word features are L2-normalised."""
    vocabulary, codes = split_words(texts)
    sorted_slots, is_first = Ragged(
        _hash_to_slots(vocabulary)[codes.values], codes.offsets
    ).sorted_runs()
    word_slots = sorted_slots.where(is_first)
    counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
    statistics = _structural_features(texts, codes, word_slots.lengths)
    n_texts, n_statistics = statistics.shape
    tag_slots = Ragged(
        _hash_to_slots(tags.flatten()),
        lengths_to_offsets(pc.list_value_length(tags).to_numpy()),
    )
    statistic_slots = ranges(
        np.full(n_texts, -n_statistics), np.full(n_texts, n_statistics)
    )
    feature_groups = [
        (word_slots, np.sqrt(counts / codes.lengths[word_slots.owners])),
        (statistic_slots, statistics.ravel()),
        (tag_slots, TAG_VALUE),
    ]
    offsets = sum(slots.offsets for slots, _ in feature_groups)
    merged = np.empty(offsets[-1], FEATURE_DTYPE)
    starts = offsets[:-1]
    for slots, values in feature_groups:
        indices = ranges(starts, slots.lengths).values
        merged["slot"][indices], merged["value"][indices] = slots.values, values
        starts = starts + slots.lengths
    return Ragged(merged, offsets)


class FactorizationMachine:
    """Binary classifier with one ``table`` row per feature: its linear weight, then its factors.

    Structural features use the last rows. ``prior`` is added to the logit when scoring.
    """

    def __init__(self, prior: float = 0.0, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.table = np.zeros((SLOTS + MAX_STATISTICS, 1 + RANK), dtype=np.float32)
        self.bias, self.prior = 0.0, prior

    def fit(
        self, texts: pa.Array, tags: pa.Array, labels: np.ndarray, steps: int
    ) -> Self:
        """Minimise the cross-entropy using SGD with a linearly decaying learning rate."""
        rows = [
            row for chunk in slices(texts, tags) for row in features(*chunk).lists()
        ]
        if 0 < labels.sum() < len(labels):
            self.table[:, 1:] = self._random.normal(0, 0.01, (len(self.table), RANK))
        batches = balanced_batches(labels, BATCH_TEXTS, steps, self._random)
        for step, batch_indices in enumerate(batches):
            batch_rows = [rows[i] for i in batch_indices]
            batch = Ragged(
                np.concatenate(batch_rows), lengths_to_offsets([*map(len, batch_rows)])
            )
            bias_grad, row_grads = self.gradients(batch, labels[batch_indices])
            learning_rate = RATE * (1 - step / steps)
            sparse_sgd_step(self.table, batch.values["slot"], row_grads, learning_rate)
            self.bias -= learning_rate * bias_grad
        return self

    def score(self, texts: pa.Array, tags: pa.Array) -> pa.Array:
        """Return the predicted probability of label 1 for each text."""
        return pa.array(sigmoid(self.logits(features(texts, tags))[0] + self.prior))

    def logits(self, batch: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logit, the per-feature terms, and their per-text sums.

        Pairwise interactions are computed in linear time: the sum of all pairwise products equals
        ``0.5 * (sum(x) ** 2 - sum(x ** 2))``.
        """
        terms = (
            self.table.take(batch.values["slot"], axis=0)
            * batch.values["value"][:, None]
        )
        sums = Ragged(terms, batch.offsets).reduce(np.add)
        sum_of_squares = Ragged(_squared_norms(terms[:, 1:]), batch.offsets).reduce(
            np.add
        )
        interactions = 0.5 * (_squared_norms(sums[:, 1:]) - sum_of_squares)
        return self.bias + (sums[:, 0] + interactions).astype(np.float64), terms, sums

    def gradients(self, batch: Ragged, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean cross-entropy for the bias and each feature's row."""
        logits, terms, sums = self.logits(batch)
        errors = (sigmoid(logits) - labels) / len(labels)
        term_grads = sums[batch.owners] - terms
        term_grads[:, 0] = 1
        return (
            float(errors.sum()),
            term_grads * (errors[batch.owners] * batch.values["value"])[:, None],
        )


def _structural_features(
    texts: pa.Array, codes: Ragged, n_distinct: np.ndarray
) -> np.ndarray:
    """Return one row per text: byte class and repetition ratios; text, word and line lengths."""
    class_masks = np.array(
        [np.isin(np.arange(256), list(chars.encode())) for chars in BYTE_CLASSES]
    )
    text_bytes = to_ragged_bytes(texts)
    n_words = np.maximum(codes.lengths, 1)
    class_counts = np.array(
        [class_masks @ np.bincount(text, minlength=256) for text in text_bytes.lists()]
    )
    repeats_previous = np.append(codes.values == np.roll(codes.values, 1), False)
    repeats_previous[codes.offsets] = False
    lines = pc.split_pattern(texts, "\n")
    line_hashes = Ragged(hash_strings(lines.flatten()), lines.offsets.to_numpy())
    ratios = [
        *class_counts.reshape(-1, len(class_masks)).T
        / np.maximum(text_bytes.lengths, 1),
        codes.where(repeats_previous[:-1]).lengths / n_words,
        (codes.lengths - n_distinct) / n_words,
        1 - line_hashes.distinct().lengths / line_hashes.lengths,
    ]
    # Each length is divided by a typical value and then log-scaled.
    lengths = [
        n_words / 300,
        (text_bytes.lengths + 1) / n_words / 6,
        n_words / line_hashes.lengths / 40,
    ]
    return np.column_stack(
        [*(SHARE_SCALE * np.sqrt(ratios)), *np.tanh(np.log(lengths))]
    )


def _hash_to_slots(strings: pa.Array) -> np.ndarray:
    return (hash_strings(strings) % SLOTS).astype(np.int32)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
