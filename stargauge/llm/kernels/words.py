"""Vectorized word tokenization and 64-bit hashing of word spans."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stargauge.llm.kernels.ragged import Ragged, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the distinct words and each text's indices into them."""
    tokens = pc.ascii_split_whitespace(texts)
    flat_tokens = tokens.flatten()
    encoded = flat_tokens.dictionary_encode()
    codes = Ragged(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    return encoded.dictionary, codes.where(pc.binary_length(flat_tokens).to_numpy() > 0)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing ASCII punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words), string.punctuation)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class WordSpanHasher:
    """Hashes any word span of the concatenated, ASCII-lowercased texts in constant time."""

    def __init__(self, texts: pa.Array):
        vocabulary, codes = split_words(pc.ascii_lower(texts))
        constant_array = partial(np.full, len(codes.values) + 1, dtype=np.uint64)
        terms = constant_array(GOLDEN_GAMMA).cumprod()
        terms[1:] *= hash_strings(vocabulary)[codes.values]
        self.offsets = codes.offsets
        self._sums = terms.cumsum()
        self._unshifts = constant_array(pow(int(GOLDEN_GAMMA), -1, 1 << 64)).cumprod()

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each word span."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._unshifts[starts])

    def windows(self, size: int) -> Ragged:
        """Hash every sliding window of ``size`` words in each text."""
        starts = ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - size + 1, 0)
        )
        return Ragged(self.hash(starts.values, starts.values + size), starts.offsets)

    def shingles(self, size: int, starts: np.ndarray, stops: np.ndarray) -> Ragged:
        """Like :meth:`windows` for any spans, but a shorter non-empty span yields one shingle."""
        widths = np.minimum(stops - starts, size)
        shingle_starts = ranges(
            starts, np.where(widths > 0, stops - starts - widths + 1, 0)
        )
        hashes = self.hash(
            shingle_starts.values,
            shingle_starts.values + np.repeat(widths, shingle_starts.lengths),
        )
        return Ragged(hashes, shingle_starts.offsets)


def shingle_sets(texts: pa.Array, size: int, share: float = 1.0) -> pa.Array:
    """Count each text's distinct shingles as ``n``; keep those in the lowest ``share`` of hash space."""
    hasher = WordSpanHasher(texts)
    sets = hasher.shingles(size, hasher.offsets[:-1], hasher.offsets[1:]).distinct()
    sampled = sets.where(sets.values >> 32 < round(share * 2**32))
    return pa.StructArray.from_arrays(
        [sets.lengths, sampled.to_arrow()], ["n", "shingles"]
    )
