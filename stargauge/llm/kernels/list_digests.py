"""Streaming digests of lists that are too large to fit in memory."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa

DIGESTS_PER_BATCH = 10_000


def digest_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``sha256`` of each node's comma-joined pieces from sorted ``node, piece`` rows."""

    def compute_digest(pieces: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for i, (_, piece) in enumerate(pieces):
            hasher.update((f",{piece}" if i else piece).encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        (node, compute_digest(pieces)) for node, pieces in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*digest_batch, strict=True)), ["node", "sha256"])
