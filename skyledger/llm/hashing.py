"""Batch hashing of byte ranges and token windows into uint64 NumPy arrays."""

from collections.abc import Callable

import numpy as np
import xxhash

from skyledger.llm.spans import sizes_to_offsets, ranges

# Odd constants with well-distributed bits: the golden ratio and the two SplitMix64 multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in vectorized eight-byte blocks. Intended for mostly short ranges."""
    windows = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )
    long_idx = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[long_idx] - 1) // 8
    offsets = 8 * ranges(1, extra_block_counts)
    word_idx = np.repeat(long_idx, extra_block_counts)
    blocks = (
        windows[starts[word_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
    )
    blocks = mix64(mix64(blocks) + offsets.view(np.uint64))
    hashes[long_idx] += np.add.reduceat(
        blocks, sizes_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hashes)


def hash_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    seed: int = 0,
    hash_fn: Callable[[bytes, int], int] = xxhash.xxh3_64_intdigest,
) -> np.ndarray:
    """Hash byte ranges with an xxHash function."""
    content = data.tobytes()
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array(
        [hash_fn(content[start:end], seed) for start, end in bounds], np.uint64
    )


def hash_windows(
    tokens: np.ndarray, starts: np.ndarray, width: int, base: int = GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute a polynomial rolling hash of the ``width`` token hashes at each start.

    ``base`` must be odd.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(tokens), factor, np.uint64))

    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * compute_powers(base), out=prefix_sums[1:])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 1 << 64)
    )[starts]
