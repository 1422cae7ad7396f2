"""HyperMinHash sketches of word shingles.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). Shingles are hashed into
buckets, and each bucket's register stores its minimum hash as a compact float: the leading-zero
count and the mantissa bits that follow. Two registers match with a probability close to the sets'
Jaccard similarity, plus a small random collision rate that the estimator corrects for.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# Number of bits used to rank a hash within its bucket. A double represents this many exactly.
_RANK_BITS = 52

# Densification: each bucket's multiplier permutes all shingle hashes, and an empty bucket uses the first in that order.
_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(bytes([bucket])) >> 32 | 1 for bucket in range(BUCKETS)],
    np.uint32,
)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` words, or a single shingle of all words if there are fewer."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct word shingles as sorted 64-bit hashes."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for offset in range(width):
        shingles ^= word_hashes[offset : offset + len(shingles)]
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return (
        shingles[np.append(True, shingles[1:] != shingles[:-1])] if words else shingles
    )


def compute_registers(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers from the sorted hashes of a non-empty set."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    min_indices = buckets.searchsorted(np.arange(BUCKETS + 1))
    min_indices, empty_buckets = min_indices[:-1], np.flatnonzero(
        min_indices[:-1] == min_indices[1:]
    )
    min_indices[empty_buckets] = (
        _MULTIPLIERS[empty_buckets, None] * hashes.astype(np.uint32)
    ).argmin(axis=1)
    ranks = (hashes[min_indices] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _RANK_BITS
    )
    fraction, exponent = np.frexp(ranks.astype(float))
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.intp) % (1 << MANTISSA_BITS)
    return ((_RANK_BITS - exponent) << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between one set and several others, corrected for random collisions.

    The minima of a and b independent hashes round to the same register value with a probability of about
    ab / ((a + b)(a + b - 1)) times the mean relative width of a mantissa step.
    """
    load = max(size / BUCKETS, 1)
    other_loads = np.maximum(other_sizes / BUCKETS, 1)
    mantissa_step = 1 / (2 * np.log(2) * (1 << MANTISSA_BITS))
    collision_prob = (
        load
        * other_loads
        / ((load + other_loads) * (load + other_loads - 1))
        * mantissa_step
    )
    return ((other_sketches == sketch).mean(axis=1) - collision_prob) / (
        1 - collision_prob
    )
