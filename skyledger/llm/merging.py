"""Byte-pair encoding (BPE) merges for many or very long pre-tokens, using one priority queue.

The symbols of all pre-tokens form a doubly linked list, and the queue holds the positions of
candidate pairs by merge rank. The queue uses lazy deletion: entries invalidated by a merge stay
in place and are skipped when popped.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa

from skyledger.llm import spans
from skyledger.llm.rank_queue import RankQueue


class Vocabulary:
    """Byte-level BPE vocabulary. A pair's merge rank is the rank of its concatenation."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.size)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs.append((np.iinfo(np.int64).max, self.size))
        self._pairs = np.array([pair for pair, _ in pairs], np.int64)
        self._pair_ranks = np.array([rank for _, rank in pairs], np.int32)

    @classmethod
    def read(cls, rank_file: Path | str) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = Path(rank_file).read_bytes().splitlines()
        fields = (line.rpartition(b" ") for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, _, rank in fields})

    def pair_ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair, or ``size`` if the pair cannot be merged."""
        pair_keys = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self.size
        )


class _SymbolList:
    """Doubly linked list of symbols. Unmergeable sentinels with id ``size`` separate pre-tokens."""

    _MERGED_AWAY = -1

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        self._vocabulary = vocabulary
        self._ids = np.insert(vocabulary.byte_ids[data], offsets, vocabulary.size)
        positions = np.arange(len(self._ids), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._due = vocabulary.pair_ranks(self._ids, np.roll(self._ids, -1))
        self.queue = RankQueue(vocabulary.size)
        self.queue.push(self._due, positions)

    def _from_the_left(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each overlapping chain, as in "aaaa". Expects sorted starts."""
        overlaps = starts[1:] == self._after[starts[:-1]]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        chain_start = np.maximum.accumulate(indices * np.append(True, ~overlaps))
        return starts[(indices - chain_start) % 2 == 0]

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the lowest-rank pairs, with the same result as merging them left to right."""
        positions = np.sort(positions[self._due[positions] == rank])
        if not len(positions):
            return
        positions = positions[spans.mark_run_starts(positions)]
        first = self._from_the_left(positions)
        left, second = self._before[first], self._after[first]
        right, left_ids = self._after[second], self._ids[left]
        adjacent = np.flatnonzero(left[1:] == second[:-1])
        left[adjacent + 1], left_ids[adjacent + 1] = first[adjacent], rank
        left_ranks = self._vocabulary.pair_ranks(left_ids, rank)
        right_ranks = self._vocabulary.pair_ranks(rank, self._ids[right])

        # If the vocabulary was edited after training, a merge can create a lower-rank pair.
        # That pair must be merged next, so stop there and requeue the remaining positions.
        preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        if len(preempting):
            self.queue.push(self._due[positions], positions)
            left, first, second, right, left_ranks, right_ranks = (
                arr[: preempting[0] + 1]
                for arr in (left, first, second, right, left_ranks, right_ranks)
            )

        self._ids[first], self._ids[second] = rank, self._MERGED_AWAY
        self._after[first], self._before[right] = right, first
        self._due[second] = self._vocabulary.size
        self._due[first] = right_ranks
        self._due[left] = left_ranks
        changed = np.concatenate([left, first])
        self.queue.push(self._due[changed], changed)

    def ids(self) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        ids = self._ids[self._ids != self._MERGED_AWAY]
        sentinels = np.flatnonzero(ids == self._vocabulary.size)
        return pa.ListArray.from_arrays(
            sentinels - np.arange(len(sentinels)), np.delete(ids, sentinels)
        )


def merge_pairs(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Return the token ids of each pre-token, merging by lowest rank and then leftmost position."""
    symbols = _SymbolList(data, offsets, vocabulary)
    while symbols.queue:
        symbols.merge(*symbols.queue.pop())
    return symbols.ids()
