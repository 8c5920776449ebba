"""Pack numeric arrays into binary columns to reduce per-row shuffle overhead."""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Packed array header: element count and bytes per element.
_HEADER = "<IB"


def pack_record_batch(**fields: int | np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch, encoding scalars as ``int`` columns and arrays as ``binary``."""
    return pa.record_batch(
        {name: _encode_column(value) for name, value in fields.items()}
    )


def unpack_doubles(field: pa.BinaryScalar) -> np.ndarray:
    """Decode a field packed by :func:`pack_record_batch` into a flat array of doubles."""
    return integers(field).view(np.float64)


def integers(field: pa.BinaryScalar) -> np.ndarray:
    """Decode a field packed by :func:`pack_record_batch` into a flat array of integers."""
    buffer = field.as_buffer()
    count, byte_width = struct.unpack_from(_HEADER, buffer)
    decompressed = pa.decompress(
        buffer[struct.calcsize(_HEADER) :], count * byte_width, "zstd"
    )
    value_bytes = np.zeros((count, 8), np.uint8)
    for byte_index, byte_stream in enumerate(
        np.frombuffer(decompressed, np.uint8).reshape(byte_width, count)
    ):
        value_bytes[:, byte_index] = byte_stream
    return value_bytes.view(np.int64).ravel()


def concat_packed_arrays(
    fields: pa.ChunkedArray, read: Callable[[pa.BinaryScalar], np.ndarray]
) -> np.ndarray:
    """Decode and concatenate the packed arrays in a non-empty column."""
    return np.concatenate([read(field) for field in fields])


def dictionary_encode(
    values: np.ndarray | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary indices and the distinct values. Null is encoded as its own value."""
    array = (
        values.combine_chunks()
        if isinstance(values, pa.ChunkedArray)
        else pa.array(values)
    )
    encoded = pc.dictionary_encode(array, null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def stable_argsort(labels: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit integers via NumPy's value sort (several times faster)."""
    keys = labels.astype(np.int64) << 32
    keys |= np.arange(len(keys))
    keys.sort()
    return np.bitwise_and(keys, 0xFFFFFFFF, out=keys)


def groups(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each 32-bit label to its ascending row indices, ordered by label."""
    order = stable_argsort(labels)
    index_groups = filter(
        len, np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
    )
    return {int(labels[indices[0]]): indices for indices in index_groups}


def _encode_column(value: int | np.ndarray) -> pa.Array:
    if not np.ndim(value):
        return pa.array([int(value)], pa.int32())
    array = np.ascontiguousarray(
        value, np.float64 if value.dtype.kind == "f" else np.int64
    )
    bits = array.ravel().view(np.uint64)
    byte_width = (int(bits.max(initial=1)).bit_length() + 7) // 8
    # Byte stream split: group bytes by position so that the high-order bytes compress well.
    byte_streams = np.ascontiguousarray(
        bits.view(np.uint8).reshape(-1, 8).T[:byte_width]
    ).ravel()
    compressed = pa.compress(byte_streams, "zstd", asbytes=True)
    return pa.array(
        [struct.pack(_HEADER, len(bits), byte_width) + compressed], pa.binary()
    )
