"""A bidirectional GRU with attention pooling that scores overlapping windows of words.

Each word's hashed embedding is concatenated with the sum of its character n-gram embeddings, so
unseen inflections and misspellings resemble known words. Array axes are (step, feature, window).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.kernels.ragged import Ragged, to_ragged_bytes, ranges
from stargauge.llm.kernels.training import (
    Adam,
    Weights,
    balanced_batches,
    sparse_sgd_step,
    sigmoid,
)
from stargauge.llm.kernels.words import (
    normalize_words,
    hash_strings,
    mix64,
    split_words,
)

WINDOW, STRIDE = 32, 24
EMBEDDING, HIDDEN = 4, 8
SLOT_BITS = 18
GRAM_BYTES, STEM_BYTES = 4, 8
GRAM_WEIGHT = 0.5
WINDOWS_PER_BATCH = 512
BATCH_TEXTS = 32
DENSE_RATE, EMBEDDING_RATE = 0.01, 0.2

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


class Windows(NamedTuple):
    """Sliding windows over texts, encoded as vocabulary ids with an extra id for padding.

    ``places`` holds the window start positions for each text. Windows overlap, the last one is
    aligned with the end of the text, and a text without words gets one window of padding.
    """

    word_slots: np.ndarray
    gram_slots: Ragged
    codes: np.ndarray
    places: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Tokenise texts and split them into overlapping windows."""
        raw_vocab, codes = split_words(texts)
        vocab = pa.concat_arrays(
            [normalize_words(raw_vocab), pa.array([""], raw_vocab.type)]
        )
        vocab = vocab.dictionary_encode()
        word_ids = vocab.indices.to_numpy()[np.append(codes.values, len(raw_vocab))]
        max_starts = np.maximum(codes.lengths - WINDOW, 0)
        window_idx = ranges(np.zeros_like(max_starts), -(-max_starts // STRIDE) + 1)
        starts = np.minimum(window_idx.values * STRIDE, max_starts[window_idx.owners])
        positions = (
            codes.offsets[window_idx.owners] + starts + np.arange(WINDOW)[:, None]
        )
        positions[positions >= codes.offsets[window_idx.owners + 1]] = -1
        slots = _hash_to_slots(hash_strings(vocab.dictionary))
        return cls(
            slots,
            _ngram_slots(vocab.dictionary),
            word_ids[positions],
            Ragged(starts, window_idx.offsets),
        )

    def grams_of(self, word_ids: np.ndarray) -> Ragged:
        """Return the hash slots of each word's character n-grams."""
        starts = self.gram_slots.offsets[word_ids]
        positions = ranges(starts, self.gram_slots.offsets[word_ids + 1] - starts)
        return Ragged(self.gram_slots.values[positions.values], positions.offsets)


class WindowNetwork:
    """Toxicity classifier that max-pools over a text's windows. ``prior`` is added to the logit."""

    def __init__(self, prior: float = 0.0, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"attention": (2 * HIDDEN,)}
        for direction in _DIRECTIONS:
            shapes[f"{direction} input"] = 3 * HIDDEN, 2 * EMBEDDING + 1
            shapes[f"{direction} state"] = 3 * HIDDEN, HIDDEN
        weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
        weights |= {
            name: np.zeros((1 << SLOT_BITS, EMBEDDING)) for name in ("words", "grams")
        }
        weights |= {"output": np.zeros(2 * HIDDEN), "bias": np.zeros(1)}
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self.prior, self._random = prior, rng

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> "WindowNetwork":
        """Train on text-level labels, backpropagating through each sampled text's top window."""
        windows = Windows.of(texts)
        optimiser = Adam(self.weights, DENSE_RATE)
        self._start_from_counts(windows, labels)
        for batch in balanced_batches(labels, BATCH_TEXTS, steps, self._random):
            window_idx = ranges(
                windows.places.offsets[batch], windows.places.lengths[batch]
            )
            word_ids, codes = np.unique(
                windows.codes[:, window_idx.values], return_inverse=True
            )
            inputs = self.embed(windows, word_ids)
            top_codes = codes[
                :,
                _argmax_windows(
                    Ragged(self._logits(inputs, codes), window_idx.offsets)
                ),
            ]
            gradients, d_inputs = self.gradients(
                inputs[top_codes].transpose(0, 2, 1), labels[batch]
            )
            optimiser.step(gradients)
            top_word_ids = word_ids[top_codes].ravel()
            slots = windows.word_slots[top_word_ids]
            ngrams = windows.grams_of(top_word_ids)
            d_words = d_inputs.transpose(0, 2, 1).reshape(len(top_word_ids), -1)
            d_ngrams = d_words[ngrams.owners, EMBEDDING:-1] * GRAM_WEIGHT
            sparse_sgd_step(
                self.weights["words"], slots, d_words[:, :EMBEDDING], EMBEDDING_RATE
            )
            sparse_sgd_step(
                self.weights["grams"], ngrams.values, d_ngrams, EMBEDDING_RATE
            )
        return self

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score``, ``n_windows`` and its top-scoring window's word offset."""
        windows = Windows.of(texts)
        inputs = self.embed(windows, np.arange(len(windows.word_slots)))
        logits = self._logits(inputs, windows.codes)
        top_windows = _argmax_windows(Ragged(logits, windows.places.offsets))
        columns = {
            "score": sigmoid(logits[top_windows].astype(np.float64) + self.prior),
            "n_windows": windows.places.lengths,
            "worst_word": windows.places.values[top_windows],
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    def embed(self, windows: Windows, word_ids: np.ndarray) -> np.ndarray:
        """Return one row per word: its word embedding, n-gram embedding and a bias input of 1."""
        ngrams = windows.grams_of(word_ids)
        table = self.weights["words"]
        ngram_embeddings = self.weights["grams"].take(ngrams.values, axis=0)
        sums = Ragged(ngram_embeddings, ngrams.offsets).reduce(np.add)
        features = (
            table[windows.word_slots[word_ids]],
            sums * GRAM_WEIGHT,
            np.ones(len(word_ids)),
        )
        return np.column_stack(features).astype(table.dtype)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Return each window's logit and the activations cached for the backward pass."""
        weights = self.weights
        rnn_outputs = {
            direction: _rnn_forward(
                weights[f"{direction} input"],
                weights[f"{direction} state"],
                inputs[order],
            )
            for direction, order in _DIRECTIONS.items()
        }
        states = np.concatenate(
            [
                rnn_outputs[direction][0][order]
                for direction, order in _DIRECTIONS.items()
            ],
            axis=1,
        )
        attn_scores = weights["attention"] @ states
        attn = np.exp(attn_scores - attn_scores.max(axis=0))
        attn /= attn.sum(axis=0)
        step_logits = weights["output"] @ states
        return (attn * step_logits).sum(axis=0) + weights["bias"], (
            rnn_outputs,
            states,
            attn,
            step_logits,
        )

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the mean cross-entropy gradients with respect to the dense weights and inputs."""
        weights = self.weights
        logits, (rnn_outputs, states, attn, step_logits) = self.forward(inputs)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
        d_step_logits = d_logits * attn
        d_attn_scores = d_step_logits * (step_logits - (attn * step_logits).sum(axis=0))
        grads = {"bias": d_logits.sum(keepdims=True)}
        d_states = 0
        for name, grad in {"output": d_step_logits, "attention": d_attn_scores}.items():
            grads[name] = np.einsum("tb,thb->h", grad, states)
            d_states = d_states + grad[:, None] * weights[name][:, None]
        d_inputs = np.zeros_like(inputs)
        for (direction, order), d_hidden in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, 1), strict=True
        ):
            d_x_proj, d_w_hh = _rnn_backward(
                weights[f"{direction} state"],
                rnn_outputs[direction][1],
                d_hidden[order],
            )
            grads[f"{direction} state"] = d_w_hh
            grads[f"{direction} input"] = (
                d_x_proj @ inputs[order].transpose(0, 2, 1)
            ).sum(axis=0)
            d_inputs[order] += weights[f"{direction} input"].T @ d_x_proj
        return grads, d_inputs

    def _logits(self, inputs: np.ndarray, codes: np.ndarray) -> np.ndarray:
        batches = np.array_split(codes, codes.shape[1] // WINDOWS_PER_BATCH + 1, axis=1)
        input_batches = (
            inputs.take(batch, axis=0).transpose(0, 2, 1) for batch in batches
        )
        return np.concatenate([self.forward(batch)[0] for batch in input_batches])

    def _start_from_counts(self, windows: Windows, labels: np.ndarray) -> None:
        """Initialise each embedding's first component to conservative count-based log odds."""
        by_text = Ragged(
            windows.codes.T.ravel(), windows.places.offsets * WINDOW
        ).distinct()
        counts = {name: np.zeros((2, 1 << SLOT_BITS)) for name in ("words", "grams")}
        for word_ids, label in zip(by_text.lists(), labels, strict=True):
            counts["words"][label, windows.word_slots[word_ids]] += 1
            counts["grams"][label, windows.grams_of(word_ids).values] += 1
        totals = np.bincount(labels, minlength=2)[:, None] + 1
        for name, (clean, toxic) in counts.items():
            # The toxic count is lowered and the clean one raised by about two standard errors.
            rate_bounds = (
                np.square([clean**0.5 + 1.5, np.maximum(toxic**0.5 - 1, 1e-3)]) / totals
            )
            self.weights[name][:, 0] = np.maximum(
                np.log(rate_bounds[1] / rate_bounds[0]), 0
            )


def _rnn_forward(
    w_ih: np.ndarray, w_hh: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, list]:
    """Run the GRU in one direction and return its hidden states and per-step activation cache."""
    state = np.zeros((HIDDEN, inputs.shape[2]), inputs.dtype)
    states = []
    cache = []
    for x in inputs:
        x_proj, h_proj = w_ih @ x, w_hh @ state
        gates = sigmoid(x_proj[:-HIDDEN] + h_proj[:-HIDDEN])
        reset, update = gates[:HIDDEN], gates[HIDDEN:]
        candidate = np.tanh(x_proj[-HIDDEN:] + reset * h_proj[-HIDDEN:])
        cache.append((state, reset, update, candidate, h_proj[-HIDDEN:]))
        state = candidate + update * (state - candidate)
        states.append(state)
    return np.stack(states), cache


def _rnn_backward(
    w_hh: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Backpropagate through time to each step's input projection and the recurrent weights."""
    d_x_proj, d_w_hh, d_next = [], 0, 0
    for (prev_state, reset, update, candidate, h_proj), d_output in zip(
        cache[::-1], d_states[::-1], strict=True
    ):
        d_state = d_output + d_next
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * h_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
        d_x_proj.append(np.concatenate([d_reset, d_update, d_candidate]))
        d_w_hh = d_w_hh + d_h_proj @ prev_state.T
        d_next = d_state * update + w_hh.T @ d_h_proj
    return np.stack(d_x_proj[::-1]), d_w_hh


def _argmax_windows(logits: Ragged) -> np.ndarray:
    """Return the index of each text's highest-logit window, taking the first on ties."""
    return np.lexsort((-logits.values, logits.owners))[logits.offsets[:-1]]


def _ngram_slots(words: pa.Array) -> Ragged:
    """Return the hash slots of each word's byte n-grams and stems, including boundary markers."""
    start_marker, end_marker, separator = (
        pa.scalar(marker, words.type) for marker in ("<", ">", "")
    )
    marked = pc.binary_join_element_wise(start_marker, words, end_marker, separator)
    data = to_ragged_bytes(pc.ascii_rpad(marked, GRAM_BYTES))
    # Negative positions encode stems: position -i is the prefix of GRAM_BYTES + i bytes.
    n_stems = np.minimum(data.lengths, STEM_BYTES) - GRAM_BYTES
    positions = ranges(-n_stems, n_stems + data.lengths - GRAM_BYTES + 1)
    starts = np.repeat(data.offsets[:-1], positions.lengths) + np.maximum(
        positions.values, 0
    )
    unused_bits = 8 * (8 - GRAM_BYTES + np.minimum(positions.values, 0))
    uint64_view = np.ndarray(
        len(data.values), "<u8", data.values.tobytes() + bytes(8), strides=[1]
    )
    return Ragged(
        _hash_to_slots(mix64(uint64_view[starts] << unused_bits.view(np.uint64))),
        positions.offsets,
    )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - SLOT_BITS).astype(np.int32)
