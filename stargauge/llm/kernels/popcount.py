"""Positional population counts using carry-save adders (Klarqvist et al., 2021)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from stargauge.llm.kernels.ragged import to_list_array, lengths_to_offsets, ranges

WORD_BITS = 32
# Each block of 2**PLANES - 1 words reduces to this many bit planes; only those are unpacked.
PLANES = 6
BLOCK_WORDS = 2**PLANES - 1


def carry_save(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and carry bits of three words, for all bit positions in parallel."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def bit_planes(blocks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the bit planes of each block's 32 counts, least significant first."""
    words = list(blocks.T)
    while words:
        plane, carries = words[0], []
        for first, second in zip(words[1::2], words[2::2], strict=True):
            plane, carry = carry_save(plane, first, second)
            carries.append(carry)
        yield plane
        words = carries


def positional_popcounts(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for each consecutive, non-empty run of words."""
    block_offsets = lengths_to_offsets(-(-lengths // BLOCK_WORDS))
    # Zero-pad each run to a whole number of blocks, which does not affect the counts.
    padded = np.zeros(block_offsets[-1] * BLOCK_WORDS, np.uint32)
    padded[ranges(block_offsets[:-1] * BLOCK_WORDS, lengths).values] = words
    planes = bit_planes(padded.reshape(-1, BLOCK_WORDS))
    positions = np.arange(WORD_BITS)
    counts = sum(
        (plane[:, None] >> positions & 1) << shift for shift, plane in enumerate(planes)
    )
    return np.add.reduceat(counts, block_offsets[:-1])


def count_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each ``part, marks, word`` batch into 32 bit ``counts`` per ``part, marks``."""
    for batch in filter(len, batches):
        parts = batch["part"].dictionary_encode().indices.to_numpy()
        marks = batch["marks"].to_numpy()
        order = np.lexsort((marks, parts))
        starts = np.flatnonzero(np.r_[1, np.diff(parts[order]) | np.diff(marks[order])])
        words = batch["word"].to_numpy()[order]
        counts = positional_popcounts(words, np.diff(starts, append=len(words)))
        count_lists = to_list_array(
            np.arange(len(starts) + 1) * WORD_BITS, pa.array(counts.ravel())
        )
        yield batch.select(["part", "marks"]).take(order[starts]).append_column(
            "counts", count_lists
        )
