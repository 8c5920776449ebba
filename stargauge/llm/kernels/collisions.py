"""Hash-partition LSH bands and passages to find collisions.

There is about one hash per word, so they are packed into arrays for the shuffle.

A band's *key* is its hash with the unit's tag in the lowest bits. The other bits are its *bucket*.
Packed rows have the schema ``part, keys, doc_ids``, and all keys of a bucket go to one partition.
The results are then repartitioned so that all keys of a document are co-located.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from stargauge.llm.kernels.passages import TAG_BITS, TAG_MASK, Banding, TextUnits
from stargauge.llm.kernels.ragged import Ragged, to_ragged_hashes, slices
from stargauge.llm.kernels.words import mix64

# A bucket with more distinct units than this is large. All units in large buckets form one group.
LARGE_BUCKET_SIZE = 16
LARGE_BUCKET_GROUP = 1
# This bit is set in the keys of each unit's first band.
FIRST_BAND_FLAG = np.uint64(1 << 63)
MAX_CACHED_KEYS = 1 << 18


class Collisions:
    """The keys that share a bucket with another key, sorted by key and document."""

    def __init__(self, keys: np.ndarray, doc_ids: np.ndarray):
        order = np.argsort(keys)
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = np.diff(keys[order] >> TAG_BITS) > 0
        indices = order[~(is_boundary[:-1] & is_boundary[1:])]
        self.places = indices[np.lexsort((doc_ids[indices], keys[indices]))]
        self.keys, self.docs = keys[self.places], doc_ids[self.places]
        buckets = self.keys >> TAG_BITS
        self.starts = np.searchsorted(buckets, buckets)
        self.is_first = np.diff(self.keys, prepend=~self.keys[:1]) != 0
        self.has_copy = np.diff(self.keys, append=~self.keys[-1:]) == 0
        # Dense rank of each key within its bucket, starting at 1.
        self.ranks = self.is_first.cumsum() - self.is_first.cumsum()[self.starts] + 1
        self.n_units = self.ranks[np.searchsorted(buckets, buckets, "right") - 1]


def pack_bands(
    batches: Iterable[pa.RecordBatch], n_parts: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    """Compute the band keys of ``text, doc_id`` batches and pack them by partition.

    Keys that collide within one slice of texts go to a negative partition id specific to that
    slice. Only the keys needed to detect collisions with the rest of the corpus are forwarded to
    their bucket's partition, and those of a frequent unit or a large bucket only once per task.
    This prevents skew from hot buckets, however many documents share one.
    """
    seen_keys = np.zeros(0, np.uint64)
    for texts, doc_ids in (
        chunk for batch in filter(len, batches) for chunk in slices(*batch.columns)
    ):
        units = TextUnits(texts, banding)
        unit_mask = units.first_occurrences()
        unit_ids = units.ids.where(unit_mask)
        bands = units.bands(unit_mask)
        keys = (
            bands & ~(FIRST_BAND_FLAG | TAG_MASK) | unit_ids.values[:, None] & TAG_MASK
        )
        keys[:, 0] |= FIRST_BAND_FLAG
        keys, parts = keys.ravel(), _partition_ids(bands.ravel(), n_parts)
        docs = doc_ids.to_numpy()[unit_ids.owners].repeat(banding.bands)

        local = Collisions(keys, docs)
        is_large_bucket = local.n_units > LARGE_BUCKET_SIZE
        dedup_keys = np.where(is_large_bucket, local.keys >> TAG_BITS, local.keys)
        is_frequent = is_large_bucket | local.has_copy
        should_forward = (
            local.is_first
            & (local.ranks <= LARGE_BUCKET_SIZE + 1)
            & ~(is_frequent & np.isin(dedup_keys, seen_keys))
        )
        seen_keys = np.append(seen_keys, dedup_keys[should_forward & is_frequent])[
            -MAX_CACHED_KEYS:
        ]
        keys, docs, parts = (
            np.append(arr, arr[local.places[should_forward]])
            for arr in (keys, docs, parts)
        )
        parts[local.places] = -1 - int(mix64(keys + docs.astype(np.uint64)).sum() >> 1)
        yield _collect_by_group("part", parts, keys=keys, doc_ids=docs)


def find_collisions(rows: pa.Table, n_parts: int) -> pa.Table:
    """Emit a mark holding the tag of each colliding unit in this partition, packed by document.

    If a bucket holds several distinct units, one mark per unit also carries the id of the *group*
    in which it will be verified. The id is derived from the bucket's first unit, so two units that
    collide in several bands are compared only once. Identical units collide in all bands and are
    marked from the first band.
    """
    collisions = Collisions(*_unpack_rows(rows))
    tags = collisions.keys & TAG_MASK
    group_hashes = (
        mix64(mix64(collisions.docs.view(np.uint64)) + tags)[collisions.starts]
        >> TAG_BITS
        | 2
    )
    is_global_partition = rows["part"][0].as_py() >= 0
    group_ids = np.where(
        (collisions.n_units > 1) & is_global_partition, group_hashes, 0
    )
    group_ids = (
        np.where(collisions.n_units > LARGE_BUCKET_SIZE, LARGE_BUCKET_GROUP, group_ids)
        * collisions.is_first
    )
    should_emit = (group_ids > 0) | (collisions.keys >= FIRST_BAND_FLAG)
    marks = group_ids << TAG_BITS | tags
    return _partition_by_document(
        marks[should_emit], collisions.docs[should_emit], n_parts
    )


def pack_passages(
    batches: Iterable[pa.RecordBatch], n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Pack the distinct hashes of each ``doc_id, passages`` batch with their minimum ``doc_id``."""
    for batch in batches:
        passages = to_ragged_hashes(batch["passages"])
        keys, doc_ids = _min_doc_per_key(
            passages.values, batch["doc_id"].to_numpy()[passages.owners]
        )
        yield _collect_by_group(
            "part", _partition_ids(keys, n_parts), keys=keys, doc_ids=doc_ids
        )


def find_own_passages(rows: pa.Table, n_parts: int) -> pa.Table:
    """Assign each passage in this partition to its minimum ``doc_id`` and pack by document."""
    return _partition_by_document(*_min_doc_per_key(*_unpack_rows(rows)), n_parts)


def list_by_document(rows: pa.Table) -> pa.Table:
    """Return ``doc_id, found``: the distinct keys of each document in this partition."""
    keys, doc_ids = _unpack_rows(rows)
    grouped = _collect_by_group("doc_id", doc_ids, found=keys)
    return pa.table(
        grouped.set_column(
            1, "found", to_ragged_hashes(grouped["found"]).distinct().to_arrow()
        )
    )


def _partition_by_document(
    keys: np.ndarray, doc_ids: np.ndarray, n_parts: int
) -> pa.Table:
    parts = _partition_ids(mix64(doc_ids.view(np.uint64)), n_parts)
    return pa.table(_collect_by_group("part", parts, keys=keys, doc_ids=doc_ids))


def _min_doc_per_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    grouped = pa.table({"key": keys, "doc": doc_ids}).group_by("key", use_threads=False)
    grouped = grouped.aggregate([("doc", "min")])
    return grouped["key"].to_numpy(), grouped["doc_min"].to_numpy()


def _partition_ids(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    return (hashes % np.uint64(n_parts)).astype(np.int64)


def _unpack_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return to_ragged_hashes(rows["keys"]).values, to_ragged_hashes(
        rows["doc_ids"]
    ).values.view(np.int64)


def _collect_by_group(
    group_col: str, group_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct group, collecting each column's values into a list."""
    encoded = pa.array(group_ids).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    order = np.argsort(codes, kind="stable")
    offsets = np.searchsorted(codes[order], np.arange(len(encoded.dictionary) + 1))
    list_columns = {
        name: Ragged(values[order], offsets).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch({group_col: encoded.dictionary, **list_columns})
