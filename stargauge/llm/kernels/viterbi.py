"""Vectorized Viterbi segmentation of words into the pieces of a SentencePiece vocabulary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.kernels.ragged import (
    Ragged,
    to_binary_array,
    to_list_array,
    to_ragged_bytes,
    lengths_to_offsets,
    ranges,
)
from stargauge.llm.kernels.words import GOLDEN_GAMMA, mix64

NO_PIECE = -1
CHARACTERS_PER_BATCH = 1 << 18
CACHE_SLOTS = 1_048_573
DIRECTORY_BITS = 18


class Vocabulary(NamedTuple):
    """A model's pieces as arrays indexed by id. ``unknown`` is the out-of-vocabulary character id.

    ``keys`` holds the sorted hashes of all piece suffixes, and ``key_pieces`` the piece id of each
    suffix that is itself a piece. ``directory`` maps a hash's leading bits to a start index in
    ``keys``. ``bridged`` flags the byte bigrams that occur within a piece. A BPE model also has
    merge ``ranks`` (lowest merges first) and the two ``parts`` that each piece is merged from.
    """

    keys: np.ndarray
    key_pieces: np.ndarray
    directory: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    bridged: np.ndarray
    byte_pieces: np.ndarray
    unknown: int
    ranks: np.ndarray | None
    parts: np.ndarray | None

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a piece suffix, and their piece ids."""
        slots = self.directory[(hashes >> 64 - DIRECTORY_BITS).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.keys[slots[pending]] < hashes[pending]]
        found = np.flatnonzero(self.keys[slots] == hashes)
        return found, self.key_pieces[slots[found]]


def character_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash each code point. A substring ``c + s`` hashes to ``hash(c) + GOLDEN_GAMMA * hash(s)``."""
    return mix64(code_points.astype(np.uint64) + GOLDEN_GAMMA)


class Segmenter:
    """Encodes texts as piece ids, with a fixed-size cache of which piece pairs may be adjacent."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._powers = GOLDEN_GAMMA ** vocabulary.lengths.astype(np.uint64)
        self._verdicts = np.full(CACHE_SLOTS, -1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's piece ids, splitting into *words* at boundaries no piece can span."""
        data, offsets = to_ragged_bytes(texts)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.vocabulary.bridged.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(Ragged(data, boundaries)).dictionary_encode()
        ids = self._encode_words(words.dictionary.cast(pa.string())).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)], ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data = to_ragged_bytes(words).values
        char_hashes = character_hashes(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        piece_by_end = np.empty(len(char_hashes), dtype=np.int32)
        for length in np.flatnonzero(np.bincount(lengths)):
            starts = offsets[:-1][lengths == length]
            batch_size = max(CHARACTERS_PER_BATCH // length, 1)
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    np.arange(length)[:, None]
                    + starts[batch_start : batch_start + batch_size]
                )
                piece_by_end[positions] = self._best_paths(
                    self._lattice(char_hashes[positions])
                )

        # Byte fallback: encode an out-of-vocabulary character as one piece per UTF-8 byte.
        char_offsets = np.flatnonzero(np.append(data, 0) & 0xC0 != 0x80)
        is_unknown = piece_by_end == self.vocabulary.unknown
        counts = np.where(is_unknown, np.diff(char_offsets), piece_by_end != NO_PIECE)
        fallback_indices = ranges(
            char_offsets[:-1][is_unknown], counts[is_unknown]
        ).values
        ids = np.repeat(piece_by_end, counts)
        ids[ids == self.vocabulary.unknown] = self.vocabulary.byte_pieces[
            data[fallback_indices]
        ]
        return to_list_array(lengths_to_offsets(counts)[offsets], pa.array(ids))

    def _lattice(self, char_hashes: np.ndarray) -> np.ndarray:
        """Build the piece lattice, indexed ``[end, length - 1, word]``, from one word per column."""
        flat_hashes = char_hashes.ravel()
        n_words = char_hashes.shape[1]
        layers = []
        ends = np.arange(char_hashes.size)
        hashes = flat_hashes
        while len(ends):
            found, pieces = self.vocabulary.probe(hashes)
            layers.append(np.full(char_hashes.shape, NO_PIECE, dtype=np.int32))
            layers[-1].put(ends[found], pieces)
            found = found[ends[found] >= len(layers) * n_words]
            ends = ends[found]
            hashes = (
                hashes[found] * GOLDEN_GAMMA + flat_hashes[ends - len(layers) * n_words]
            )
        layers[0][layers[0] == NO_PIECE] = self.vocabulary.unknown
        return np.stack(layers, axis=1)

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Return the Viterbi path's piece ending at each ``[position, word]``, or ``NO_PIECE``."""
        vocabulary, (length, max_piece_length, n_words) = self.vocabulary, lattice.shape
        word_indices = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_pieces = np.full((length + 1, n_words), vocabulary.unknown, dtype=np.int32)
        for end, pieces in enumerate(lattice):
            span, word = np.nonzero(pieces != NO_PIECE)
            piece = pieces[span, word]
            prev_indices = (end - span) * n_words + word
            scores = np.full(pieces.shape, -np.inf)
            candidate_scores = best_scores.take(prev_indices) + vocabulary.scores[piece]
            if vocabulary.ranks is not None:
                candidate_scores[
                    ~self._may_follow(last_pieces.take(prev_indices), piece)
                ] = -np.inf
            scores[span, word] = candidate_scores
            best_span = max_piece_length - 1 - scores[::-1].argmax(axis=0)
            best_scores[end + 1], last_pieces[end + 1] = (
                scores[best_span, word_indices],
                pieces[best_span, word_indices],
            )

        path = np.full((length, n_words), NO_PIECE, dtype=np.int32)
        word, end = word_indices, np.full(n_words, length)
        while len(word):
            path[end - 1, word] = piece = last_pieces[end, word]
            end = end - vocabulary.lengths[piece]
            word, end = word[end > 0], end[end > 0]
        return path

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self.vocabulary.scores) + right
        slots = pair_keys % CACHE_SLOTS
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the concatenation of two pieces yields the same two pieces.

        Merges are undone in reverse order. A pair is valid if the symbols on either side of the
        boundary never form a piece that outranks the merge just undone. The leftmost wins ties.
        """
        vocabulary = self.vocabulary
        ranks = self.vocabulary.ranks
        is_valid = np.ones(len(left), dtype=bool)
        rank_limit = np.full(len(left), np.inf)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            concat_hashes = (
                vocabulary.hashes[left] + self._powers[left] * vocabulary.hashes[right]
            )
            found, merged = vocabulary.probe(concat_hashes)
            is_valid[
                pair_indices[
                    found[(merged != NO_PIECE) & (ranks[merged] < rank_limit[found])]
                ]
            ] = False
            is_active = is_valid[pair_indices] & (
                np.maximum(ranks[left], ranks[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = ranks[left] > ranks[right]
            rank_limit = np.where(left_is_later, ranks[left], ranks[right] + 1)
            left = np.where(left_is_later, vocabulary.parts[left, 1], left)
            right = np.where(left_is_later, right, vocabulary.parts[right, 0])
        return is_valid


def join_pieces(ids: pa.Array, spellings: pa.Array) -> pa.Array:
    """Decode each id list to bytes. Null and out-of-range ids use the last ``spellings`` entry."""
    flat_ids = pc.list_flatten(ids).fill_null(NO_PIECE).to_numpy()
    data, offsets = to_ragged_bytes(
        spellings.take(np.minimum(flat_ids.astype(np.uint64), len(spellings) - 1))
    )
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    return to_binary_array(Ragged(data, offsets[lengths_to_offsets(counts)]))
