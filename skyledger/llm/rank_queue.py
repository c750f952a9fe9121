"""A bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

import numpy as np

from skyledger.llm.spans import mark_run_starts


class RankQueue:
    """Buckets positions by rank and pops all positions with the lowest rank at once.

    Each bit in the bottom level marks a non-empty bucket, and each bit in a higher level marks a
    non-zero 64-bit word in the level below. Three find-first-set operations locate the minimum of
    262,144 ranks, regardless of how many positions are queued.
    """

    def __init__(self, num_ranks: int) -> None:
        self._ranks = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or num_ranks > 1:
            num_ranks = (num_ranks + 63) // 64
            self._levels.append([0] * num_ranks)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks above the queue's range."""
        valid_indices = np.flatnonzero(ranks < self._ranks)
        valid_indices = valid_indices[np.argsort(ranks[valid_indices])]
        ranks = ranks[valid_indices]
        positions = positions[valid_indices]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        ends = [*starts[1:], len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts, ends, strict=False):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and its positions, unordered."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
