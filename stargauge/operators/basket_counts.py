"""Task-local support counting for one-item extensions of itemsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COUNTS_SCHEMA = "items array<bigint>, item_id bigint, n bigint"
ROWS_PER_BATCH = 100_000


class BasketIndex:
    """Inverted index from each item to its positions in baskets that share one sort order."""

    def __init__(self, baskets: pa.Array):
        self.items = baskets.flatten().to_numpy()
        lengths = pc.list_value_length(baskets).to_numpy()
        self.ends = lengths.cumsum().repeat(lengths)
        sort_indices = np.argsort(self.items, kind="stable")
        unique_items, starts = np.unique(self.items[sort_indices], return_index=True)
        self.places = dict(
            zip(unique_items.tolist(), np.split(sort_indices, starts[1:]), strict=True)
        )

    def following(self, itemset: list[int]) -> np.ndarray:
        """Return the items after the itemset's last item in every basket containing the itemset."""
        if not all(item in self.places for item in itemset):
            return self.items[:0]
        matches = self.places[itemset[0]]
        for positions in map(self.places.get, itemset[1:]):
            next_positions = positions.take(
                np.searchsorted(positions, matches), mode="clip"
            )
            matches = next_positions[self.ends[next_positions] == self.ends[matches]]
        lengths = self.ends[matches] - matches - 1
        offsets = self.ends[matches] - lengths.cumsum()
        return self.items[np.arange(lengths.sum()) + offsets.repeat(lengths)]


def count_extensions(
    batches: Iterable[pa.RecordBatch], sets: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch support counts for each itemset extended by an item that sorts after it."""
    for batch in filter(len, batches):
        basket_index = BasketIndex(batch["items"])
        buffer = []
        n_rows = 0
        for i, itemset in enumerate(sets.to_pylist()):
            items, counts = np.unique(
                basket_index.following(itemset), return_counts=True
            )
            buffer.append((np.full(len(items), i), items, counts))
            n_rows += len(items)
            if n_rows >= ROWS_PER_BATCH or i == len(sets) - 1:
                indices, *columns = map(np.concatenate, zip(*buffer, strict=True))
                yield pa.record_batch(
                    [sets.take(indices), *columns], ["items", "item_id", "n"]
                )
                buffer, n_rows = [], 0
