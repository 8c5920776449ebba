"""Split texts into paragraphs and segments, compute their MinHash bands, and remove duplicates."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.kernels.ragged import (
    Ragged,
    to_list_array,
    to_ragged_bytes,
    to_ragged_hashes,
    ranges,
)
from stargauge.llm.kernels.words import GOLDEN_GAMMA, WordSpanHasher, mix64

# Tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# The lowest bits of a unit's id are its tag, which is enough to look it up within its text.
TAG_BITS = 16
TAG_MASK = np.uint64(2**TAG_BITS - 1)


class Banding(NamedTuple):
    """Parameters for splitting texts into units and hashing each into LSH ``bands`` of ``rows``."""

    min_words: int
    shingle_words: int
    threshold: Fraction
    bands: int
    rows: int

    def slack(self, width: int) -> int:
        """Return how many trailing words may differ between two similar segments of this width."""
        return int(
            (width - self.shingle_words + 1)
            * (1 - self.threshold)
            / (1 + self.threshold)
        )

    def scales(self) -> list[tuple[int, int]]:
        """Return the width and maximum stride, in words, of the short and the long segments.

        Any span of ``min_words`` words contains a complete short segment. A long segment remains
        similar after an edit. At both scales the segments leave no gaps, even without their slack.
        """
        min_words = self.min_words
        short_width = next(
            width
            for width in range(self.shingle_words, min_words + 1)
            if min_words - width + 1 <= width - self.slack(width)
        )
        return [
            (short_width, min_words - short_width + 1),
            (min_words, min_words - self.slack(min_words)),
        ]


class TextUnits:
    """The paragraphs and segments of a batch of texts, sorted by start position.

    A segment starts at the shingle with the minimum hash in a sliding window (winnowing), so all
    copies of a passage are segmented identically regardless of position. Its *salt* restricts
    matches to segments that start with the same shingle.
    """

    def __init__(self, texts: pa.Array, banding: Banding):
        lines = pc.split_pattern(texts, "\n")
        self.banding = banding
        self.runs = WordSpanHasher(lines.flatten())
        line_offsets = self.runs.offsets
        self.runs.offsets = offsets = line_offsets[lines.offsets.to_numpy()]
        positions = np.arange(max(offsets[-1] - banding.shingle_words + 1, 0))
        self.shingles = self.runs.hash(positions, positions + banding.shingle_words)

        is_long = np.diff(line_offsets) >= banding.min_words
        starts = line_offsets[:-1][is_long]
        stops = line_offsets[1:][is_long]
        units_by_type = [(starts, stops, stops, np.zeros(len(starts), np.uint64))]
        anchors = []
        for width, max_stride in banding.scales():
            windows = ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - width - max_stride + 2, 0)
            )
            anchors.append(
                (windows, _sliding_argmin(self.shingles, max_stride)[windows.values])
            )
            starts = anchors[-1][1][np.diff(anchors[-1][1], prepend=-1) > 0]
            salts = self.shingles[starts] + np.uint64(width)
            units_by_type.append(
                (starts, starts + width, starts + width - banding.slack(width), salts)
            )
        # Start positions of each passage of min_words words and of the short segment within it.
        self._passages, self._anchors = anchors[0]
        fields = list(map(np.concatenate, zip(*units_by_type, strict=True)))
        order = np.argsort(fields[0], kind="stable")
        self.starts, self.stops, self.sure_stops, self.salts = (
            field[order] for field in fields
        )
        ids = self.runs.hash(self.starts, self.stops) + self.salts
        self.ids = Ragged(ids, np.searchsorted(self.starts, offsets))

    def first_occurrences(self) -> np.ndarray:
        """Return a mask of the first occurrence of each unit within its text.

        This matters for highly repetitive text, where every word can start a segment.
        """
        is_first = np.zeros(len(self.starts), bool)
        is_first[np.unique(_salt_by_text(self.ids), return_index=True)[1]] = True
        return is_first

    def bands(self, unit_mask: np.ndarray) -> np.ndarray:
        """Return one row per selected unit, with a hash of each band's MinHash values."""
        bands = self.banding.bands
        rows = self.banding.rows
        ends = self.stops[unit_mask] - self.banding.shingle_words + 1
        bounds = np.column_stack([self.starts[unit_mask], ends]).ravel()
        shingles = np.append(self.shingles.astype(np.uint32), np.uint32(0))
        keys = self.salts[unit_mask, None] + mix64(np.arange(bands, dtype=np.uint64))
        multipliers = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        for i, multiplier in enumerate(multipliers | 1):
            min_hashes = np.minimum.reduceat(shingles * multiplier, bounds)[::2]
            keys[:, i // rows] = keys[:, i // rows] * GOLDEN_GAMMA + min_hashes
        return mix64(keys)

    def sets(self, unit_mask: np.ndarray) -> Ragged:
        """Return the distinct salted shingles of each selected unit."""
        sizes = (self.stops - self.starts)[unit_mask] - self.banding.shingle_words + 1
        positions = ranges(self.starts[unit_mask], sizes)
        salted = self.shingles[positions.values] + mix64(self.salts[unit_mask]).repeat(
            sizes
        )
        return Ragged(salted, positions.offsets).distinct()

    def passages_around(self, unit_mask: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return the starts and per-text hashes of passages anchored at a selected unit's start."""
        is_start = np.zeros(len(self.shingles), bool)
        is_start[self.starts[unit_mask]] = True
        starts, offsets = self._passages.where(is_start[self._anchors])
        return starts, Ragged(
            self.runs.hash(starts, starts + self.banding.min_words), offsets
        )


def evidence(texts: pa.Array, marks: pa.Array, banding: Banding) -> pa.Array:
    """Return each text's marked unit ``ids``, their shingle ``sets`` and surrounding ``passages``.

    A mark holds a unit's tag in its low bits. If a group needs the unit's shingle set for
    verification, the high bits hold the group id.
    """
    units = TextUnits(texts, banding)
    mark_lists = to_ragged_hashes(marks)
    tags = _salt_by_text(Ragged(units.ids.values & TAG_MASK, units.ids.offsets))
    marked_tags = _salt_by_text(
        Ragged(mark_lists.values & TAG_MASK, mark_lists.offsets)
    )
    has_collision = np.isin(tags, marked_tags)
    requests = np.flatnonzero(mark_lists.values >> TAG_BITS)
    requests = requests[np.argsort(marked_tags[requests])]
    starts, stops = (
        np.searchsorted(marked_tags[requests], tags, side) for side in ("left", "right")
    )
    is_requested = (starts < stops) & units.first_occurrences()
    requested_ids = units.ids.where(is_requested)
    request_ranges = ranges(starts[is_requested], (stops - starts)[is_requested])
    fields = {
        "id": requested_ids.values.view(np.int64),
        "groups": Ragged(
            mark_lists.values[requests[request_ranges.values]] >> TAG_BITS,
            request_ranges.offsets,
        ).to_arrow(),
        "shingles": units.sets(is_requested).to_arrow(),
    }
    columns = {
        "ids": units.ids.where(has_collision).distinct().to_arrow(),
        "sets": to_list_array(
            requested_ids.offsets, pa.StructArray.from_arrays(fields.values(), fields)
        ),
        "passages": units.passages_around(has_collision)[1].distinct().to_arrow(),
    }
    return pa.StructArray.from_arrays(columns.values(), columns)


def cut(
    texts: pa.Array, ids: pa.Array, own_passages: pa.Array, banding: Banding
) -> pa.Array:
    """Remove the units in ``ids``, returning ``text``, ``removed`` word ranges and ``n_banded``.

    A removed span starts from the units without their slack; ``n_banded`` counts these words. It is
    then extended to its exact boundaries using the surrounding passages that are not in the text's
    ``own_passages``. Spans still shorter than ``min_words`` are not removed.
    """
    units = TextUnits(texts, banding)
    offsets = units.runs.offsets
    is_duplicate = _is_in_text_list(units.ids, to_ragged_hashes(ids))
    banded_mask = _coverage_mask(
        units.starts[is_duplicate], units.sure_stops[is_duplicate], offsets[-1]
    )
    starts, passages = units.passages_around(is_duplicate)
    starts = starts[~_is_in_text_list(passages, to_ragged_hashes(own_passages))]
    extended_mask = banded_mask | _coverage_mask(
        starts, starts + banding.min_words, offsets[-1]
    )
    results = []
    for text, start, stop in zip(to_ragged_bytes(texts).lists(), offsets, offsets[1:]):
        is_removed = extended_mask[start:stop]
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = spans[spans[:, 1] - spans[:, 0] >= banding.min_words]
        is_removed = _coverage_mask(*spans.T, len(is_removed))
        n_banded = np.count_nonzero(is_removed & banded_mask[start:stop])
        results.append(
            (_remove_words(text, is_removed), [*map(tuple, spans.tolist())], n_banded)
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = {"text": pa.string(), "removed": spans_type, "n_banded": pa.int64()}
    return pa.array(results, pa.struct(fields))


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window. Ties go to the lowest index."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32).astype(np.int64)


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask over ``size`` words that is true inside any of the given ranges."""
    start_counts, stop_counts = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _is_in_text_list(hashes: Ragged, lists: Ragged) -> np.ndarray:
    """Return whether each hash appears in the list for the same text."""
    return pc.is_in(_salt_by_text(hashes), pa.array(_salt_by_text(lists))).to_numpy(
        zero_copy_only=False
    )


def _salt_by_text(hashes: Ragged) -> np.ndarray:
    """Salt hashes with their text's index so that they match only within the same text."""
    return hashes.values + mix64(hashes.owners.astype(np.uint64))


def _remove_words(text: np.ndarray, is_removed: np.ndarray) -> bytes:
    """Remove the masked words along with their trailing whitespace."""
    word_numbers = np.cumsum(np.diff(IS_SPACE[text].astype(np.int8), prepend=1) < 0)
    return text[~np.append(False, is_removed)[word_numbers]].tobytes()
