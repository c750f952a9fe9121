"""Bloom filters and filter cascades (Larisch et al., IEEE S&P 2017) built with Spark.

A key is a row of 64-bit hashes. Keys are passed as a DataFrame of long columns, or as one NumPy
array per column.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, Columns, map_batches
from skyledger.llm.hashing import GOLDEN_RATIO_64, mix64
from skyledger.storage.scratch import materialize

# Cap each filter at 64 MiB. Exceeding its capacity only raises the false positive rate.
MAX_BITS = 1 << 29


def to_filter_keys(keys: pa.RecordBatch) -> list[np.ndarray]:
    """Reinterpret Spark's signed hash columns as the uint64 arrays that filters expect."""
    return [column.to_numpy().view(np.uint64) for column in keys.columns]


def _probe_positions(
    keys: Sequence[np.ndarray], salt: int, probe: int, num_words: int
) -> tuple[np.ndarray, ...]:
    """Return each key's word index and bit mask for the given probe."""
    state = np.uint64((salt << 8 | probe) * GOLDEN_RATIO_64 % (1 << 64))
    for column in keys:
        state = mix64(column ^ state)
    return (state >> 6 & num_words - 1).view(np.int64), np.uint64(1) << (state & 63)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives but no false negatives."""

    words: np.ndarray
    probes: int
    salt: int

    @classmethod
    def build(
        cls,
        keys: DataFrame,
        num_keys: int,
        bits_per_key: int,
        probes: int,
        salt: int = 0,
    ) -> "BloomFilter":
        """Build a filter for about ``num_keys`` keys, collecting only the aggregated words."""
        num_words = (
            min(1 << max(num_keys * bits_per_key, 63).bit_length(), MAX_BITS) // 64
        )

        def compute_bit_masks(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for probe in range(probes):
                    word_idx, bits = _probe_positions(
                        to_filter_keys(batch), salt, probe, num_words
                    )
                    yield {"word": word_idx, "bits": bits}

        nonzero_words = (
            map_batches(keys, compute_bit_masks, "word int, bits long")
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(num_words, np.int64)
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bitset.view(np.uint64), probes, salt)

    def accepted(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        candidates = np.arange(len(keys[0]))
        for probe in range(self.probes):
            word_idx, bits = _probe_positions(keys, self.salt, probe, len(self.words))
            hits = np.flatnonzero(self.words[word_idx] & bits)
            candidates, keys = candidates[hits], [column[hits] for column in keys]
        return candidates


def _apply_bloom_filter(keys: DataFrame, bloom: BloomFilter) -> DataFrame:
    bloom_bc = keys.sparkSession.sparkContext.broadcast(bloom)

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(bloom_bc.value.accepted(to_filter_keys(batch)))
            for batch in batches
        )

    return keys.mapInArrow(filter_batches, keys.schema)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade with exact membership for the key universe it was built against.

    The first level encodes the included keys, the second the false positives of the first, the
    third the included keys that pass the second, and so on until no false positives remain.
    """

    levels: tuple[BloomFilter, ...]

    BITS_PER_KEY = 16
    PROBES = 11
    MOST_BYTES = 256 << 20

    @classmethod
    def build(cls, keys: DataFrame, universe: DataFrame) -> "Cascade":
        """Build a cascade containing ``keys``.

        The universe is scanned once, and only keys that pass the first level are shuffled.
        Raises ``ValueError`` if the cascade would exceed ``MOST_BYTES``.
        """
        levels, included, excluded = [], keys, universe
        while count := included.count():
            levels.append(
                BloomFilter.build(
                    included, count, cls.BITS_PER_KEY, cls.PROBES, salt=len(levels)
                )
            )
            if sum(level.words.nbytes for level in levels) > cls.MOST_BYTES:
                raise ValueError("too many keys for one cascade; list fewer at a time")
            false_positives = (
                _apply_bloom_filter(excluded, levels[-1]).distinct().subtract(included)
            )
            included, excluded = (
                materialize(false_positives, "false-positives"),
                included,
            )
        return cls(tuple(levels))

    def contains(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return a membership mask. Members pass an odd number of consecutive levels."""
        is_member, candidates = np.zeros(len(keys[0]), bool), np.arange(len(keys[0]))
        for level in self.levels:
            candidates = candidates[
                level.accepted([column[candidates] for column in keys])
            ]
            is_member[candidates] ^= True
        return is_member
