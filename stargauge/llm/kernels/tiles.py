"""Vectorised set comparison over many tiles. Pairs are only generated here, in bounded batches."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stargauge.llm.kernels.ragged import (
    Ragged,
    to_ragged_hashes,
    lengths_to_offsets,
    ranges,
)

PAIRS_PER_BATCH = 1 << 17
WORDS_PER_BATCH = 1 << 18


class SharedTokenBitsets:
    """Per-row bitsets over the tokens that occur at least twice in the row's tile."""

    def __init__(self, tokens: Ragged, tiles: np.ndarray):
        order = np.argsort(tokens.values, kind="stable")
        values = tokens.values[order]
        rows = tokens.owners[order]
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = (values[1:] != values[:-1]) | (np.diff(tiles[rows]) != 0)
        is_shared = ~(is_first[:-1] & is_first[1:])
        rows = rows[is_shared]
        is_first = is_first[:-1][is_shared]
        token_tiles = tiles[rows[is_first]]
        counts = np.bincount(token_tiles, minlength=tiles[-1] + 1)
        token_bits = np.empty(len(token_tiles), np.int64)
        token_bits[np.argsort(token_tiles, kind="stable")] = ranges(
            np.zeros_like(counts), counts
        ).values
        bits = token_bits[is_first.cumsum() - 1]
        self.widths = (counts // 64 + 1)[tiles]
        self.starts = lengths_to_offsets(self.widths)
        self.words = np.zeros(self.starts[-1], np.uint64)
        np.add.at(
            self.words,
            self.starts[rows] + bits // 64,
            1 << (bits % 64).astype(np.uint64),
        )

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact token overlap of each pair. Both rows must be in the same tile."""
        counts = np.empty(len(a), np.int64)
        widths = self.widths[a]
        for width in np.flatnonzero(np.bincount(widths)):
            bitsets = sliding_window_view(self.words, width)
            pairs = np.flatnonzero(widths == width)
            for chunk in np.array_split(
                pairs, len(pairs) * width // WORDS_PER_BATCH + 1
            ):
                intersection = (
                    bitsets[self.starts[a[chunk]]] & bitsets[self.starts[b[chunk]]]
                )
                counts[chunk] = np.bitwise_count(intersection).sum(axis=1)
        return counts


class Tiles:
    """A batch of complete tiles, sorted by ``tile`` and ``side``.

    Within a tile, side -1 is joined with side 1 and side 0 is self-joined. Each row has a set's
    size ``n``, ``position`` and ``buckets``, and optionally ``prefix, matches`` and ``shingles``.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.rows = rows
        self.share = threshold / (1 + threshold)
        self.sizes = self.column("n").astype(np.int64)
        self.rooms = self.sizes - self.column("position") + 1
        self.tiles = np.unique(self.column("tile"), return_inverse=True)[1]
        self.n_verified = 0

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows[name].to_numpy()

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each joined pair once, in batches that start at one pair per row and then grow."""
        sides = self.column("side")
        sort_keys = 3 * self.tiles + sides
        stops = np.searchsorted(self.tiles, self.tiles, "right")
        rows = np.arange(len(sides))
        cursors = np.where(
            sides == 0, rows + 1, np.searchsorted(sort_keys, sort_keys, "right")
        )
        step = 1
        while len(rows := rows[cursors[rows] < stops[rows]]):
            right_rows = ranges(
                cursors[rows], np.minimum(stops[rows] - cursors[rows], step)
            )
            yield rows[right_rows.owners], right_rows.values
            cursors[rows] += step
            step = max(min(4 * step, PAIRS_PER_BATCH // len(rows)), 1)

    def candidates(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass the positional, shared-bucket and optional prefix filters."""
        a, b = _filter_pairs(
            a, b, self._is_enough(np.minimum(self.rooms[a], self.rooms[b]), a, b)
        )
        a, b = _filter_pairs(a, b, self._buckets.common(a, b) > 0)
        if "prefix" not in self.rows.column_names:
            return a, b
        matches = self.column("matches")
        return _filter_pairs(
            a, b, self._prefixes.common(a, b) >= np.minimum(matches[a], matches[b])
        )

    def verify(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that meet the Jaccard threshold, with their similarities."""
        self.n_verified += len(a)
        overlap = self._shingles.common(a, b)
        similarities = overlap / (self.sizes[a] + self.sizes[b] - overlap)
        is_similar = self._is_enough(overlap, a, b)
        return a[is_similar], b[is_similar], similarities[is_similar]

    def paired_members(self) -> Iterator[pa.RecordBatch]:
        """Yield ``host, id`` for the rows in any candidate pair. Does not require shingles."""
        is_paired = np.zeros(len(self.rows), bool)
        for a, b in self.pairs():
            a, b = self.candidates(*_filter_pairs(a, b, ~(is_paired[a] & is_paired[b])))
            is_paired[a] = is_paired[b] = True
        yield pa.record_batch(
            {name: self.column(name)[is_paired] for name in ("host", "id")}
        )

    def spanning_links(self) -> Iterator[pa.RecordBatch]:
        """Yield one ``node, root`` edge per merged ``component``. Skip already connected pairs."""
        component_ids, component_idx = np.unique(
            self.column("component"), return_inverse=True
        )
        roots = np.arange(len(component_ids))
        for a, b in self.pairs():
            labels = roots[component_idx]
            a, b, _ = self.verify(
                *self.candidates(*_filter_pairs(a, b, labels[a] != labels[b]))
            )
            _union_components(roots, component_idx[a], component_idx[b])
        has_merged = roots != np.arange(len(component_ids))
        yield pa.record_batch(
            {
                "node": component_ids[has_merged],
                "root": component_ids[roots[has_merged]],
            }
        )

    def all_links(self) -> Iterator[pa.RecordBatch]:
        """Yield ``a_id, b_id, similarity`` for every verified pair, with the smaller id first."""
        ids = self.column("id")
        for pairs in self.pairs():
            a, b, similarities = self.verify(*self.candidates(*pairs))
            endpoints = np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])
            yield pa.record_batch(
                [*endpoints, similarities], ["a_id", "b_id", "similarity"]
            )

    def _is_enough(
        self, overlap: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        total_sizes = self.sizes[a] + self.sizes[b]
        return overlap * self.share.denominator >= total_sizes * self.share.numerator

    @cached_property
    def _buckets(self) -> SharedTokenBitsets:
        return SharedTokenBitsets(to_ragged_hashes(self.rows["buckets"]), self.tiles)

    @cached_property
    def _prefixes(self) -> SharedTokenBitsets:
        return SharedTokenBitsets(to_ragged_hashes(self.rows["prefix"]), self.tiles)

    @cached_property
    def _shingles(self) -> SharedTokenBitsets:
        return SharedTokenBitsets(to_ragged_hashes(self.rows["shingles"]), self.tiles)


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[Tiles]:
    """Regroup sorted batches so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_start = np.searchsorted(tiles, tiles[-1])
        if last_start or (buffered and buffered[-1]["tile"][-1].as_py() != tiles[0]):
            yield Tiles(
                pa.Table.from_batches([*buffered, batch[:last_start]]), threshold
            )
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield Tiles(pa.Table.from_batches(buffered), threshold)


def _filter_pairs(
    a: np.ndarray, b: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return a[mask], b[mask]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's components in place, pointing every node at its component's lowest node."""
    while len(a):
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while np.any(roots[roots] != roots):
            roots[:] = roots[roots]
        a, b = _filter_pairs(a, b, roots[a] != roots[b])
