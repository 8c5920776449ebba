"""One trie shard stored as flat arrays, indexed by a minimal perfect hash of its node digests."""

import numpy as np
import pyarrow as pa

from stargauge.llm.kernels.ragged import to_ragged_bytes
from stargauge.llm.kernels.words import mix64

# Number of cells per unassigned key at each level of the hash.
CELLS_PER_KEY = 2
# Each level assigns about 60% of the remaining keys, so distinct keys need far fewer levels.
MAX_LEVELS = 128
SUBTREE_SUMS = ("n_leaves", "saved_tokens")


class PerfectHash:
    """Maps ``n`` distinct 128-bit keys one to one onto 0 to ``n - 1`` (Limasset et al., 2017).

    A key with no collision at a level gets the next free slot, and colliding keys are retried at a
    smaller level. Each slot stores its key so that every lookup can be verified.
    """

    def __init__(self, keys: np.ndarray):
        self.size, self.levels = len(keys), []
        assigned = [np.arange(0)]
        pending = np.arange(self.size)
        while len(pending):
            if len(self.levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            level = np.full(CELLS_PER_KEY * len(pending), self.size, np.int32)
            cells = _hash_to_cells(keys[pending], len(self.levels), len(level))
            is_unique = np.bincount(cells)[cells] == 1
            level[cells[is_unique]] = (
                self.size - len(pending) + np.arange(is_unique.sum())
            )
            self.levels.append(level)
            assigned.append(pending[is_unique])
            pending = pending[~is_unique]
        self.order = np.concatenate(assigned)
        self.keys = keys[self.order]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``size`` for an unknown key."""
        slots = np.full(len(keys), self.size)
        pending = np.arange(len(keys))
        for level_index, level in enumerate(self.levels):
            slots[pending] = level[
                _hash_to_cells(keys[pending], level_index, len(level))
            ]
            pending = pending[slots[pending] == self.size]
        found = np.flatnonzero(slots < self.size)
        slots[found[(self.keys[slots[found]] != keys[found]).any(axis=1)]] = self.size
        return slots


def count_shard(entries: pa.Table) -> pa.Table:
    """Aggregate a shard's entries by node.

    Each node gets the minimum ``conv_id`` and total ``n_convs`` of its entries, the total
    ``n_nodes`` of its children as ``n_children``, and the ``SUBTREE_SUMS`` over all entries at or
    below it.
    """
    nodes = entries.group_by(["node", "parent", "depth"], use_threads=False).aggregate(
        []
    )
    node_index = PerfectHash(_keys(nodes["node"]))
    nodes = nodes.take(node_index.order)
    slots = node_index.slots(_keys(entries["node"]))
    parents = node_index.slots(_keys(nodes["parent"]))

    # The arrays have an extra sentinel slot that absorbs updates to parents outside the shard.
    def scatter_reduce(
        column: str, indices: np.ndarray, ufunc: np.ufunc = np.add, initial: int = 0
    ):
        totals = np.full(node_index.size + 1, initial, np.int64)
        ufunc.at(totals, indices, entries[column].to_numpy())
        return totals

    sums = np.column_stack([scatter_reduce(name, slots) for name in SUBTREE_SUMS])
    depths = nodes["depth"].to_numpy()
    deepest_first = np.argsort(-depths)
    for level in np.split(
        deepest_first, np.flatnonzero(np.diff(depths[deepest_first])) + 1
    ):
        np.add.at(sums, parents[level], sums[level])
    columns = {
        "conv_id": scatter_reduce("conv_id", slots, np.minimum, np.iinfo(np.int64).max),
        "n_convs": scatter_reduce("n_convs", slots),
        "n_children": scatter_reduce("n_nodes", parents[slots]),
        **dict(zip(SUBTREE_SUMS, sums.T, strict=True)),
    }
    for name, values in columns.items():
        nodes = nodes.append_column(name, pa.array(values[:-1]))
    return nodes


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(size)).astype(np.int64)


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """Convert 16-byte digests to pairs of uint64 values."""
    return (
        to_ragged_bytes(digests.combine_chunks()).values.view(np.uint64).reshape(-1, 2)
    )
