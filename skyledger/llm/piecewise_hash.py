"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, DFRWS 2006).

A rolling hash over a seven-byte window triggers a chunk boundary whenever it falls below a
threshold, on average once per *block size*. Each chunk contributes one character to a signature.
An edit only changes the characters of the affected chunks, so the edit distance between two
signatures measures the similarity of the texts.

The fingerprint format is ``size:signature:signature:signature``, with signatures at 1x, 2x and 4x
the block size. The block size is the smallest power of two that yields at most 64 chunks.
"""

from collections import defaultdict
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyledger.llm.batches import to_utf8_bytes
from skyledger.llm.hashing import GOLDEN_RATIO_64, LOW_BYTE_MASKS, mix64, sliding_uint64
from skyledger.llm.spans import run_starts
from skyledger.llm.workers import prepare_workers

CONTEXT_BYTES = 7
MAX_CHUNKS = 64
NUM_SIGNATURES = 3
MIN_BLOCK_SIZE = 2

# Cap the boundaries triggered by one context, so a repeated line cannot use up all the chunks.
MAX_REPEATS = 3

# Similarity between signatures with no common substring of this length is coincidental.
MIN_COMMON_SUBSTRING = 4

_ALPHABET = ascii_uppercase + ascii_lowercase + digits + "+/"
_FINGERPRINT_PATTERN = (
    rf"\A[1-9][0-9]{{0,19}}(:[A-Za-z0-9+/]{{0,{MAX_CHUNKS}}}){{{NUM_SIGNATURES}}}\z"
)
_HASH_SPACE_SIZE = 1 << 64
_BYTES_AT_ONCE = 64 << 10


def _smallest_value_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of the smallest values, sorted by value, up to ``MAX_REPEATS`` each."""
    num_candidates = 2 * MAX_CHUNKS
    while True:
        kth = min(num_candidates, len(values)) - 1
        indices = np.flatnonzero(values <= np.partition(values, kth)[kth])
        indices = indices[np.argsort(values[indices], kind="stable")]
        indices = indices[
            np.arange(len(indices)) - run_starts(values[indices]) < MAX_REPEATS
        ]
        if len(indices) >= MAX_CHUNKS or num_candidates >= len(values):
            return indices[:MAX_CHUNKS]
        num_candidates *= 8


def _find_trigger_points(text: bytes) -> list[tuple[int, int]]:
    """Return ``(hash, chunk end offset)`` for the smallest rolling hashes, in ascending order."""
    data = np.frombuffer(text, np.uint8)
    hashes = np.empty(0, np.uint64)
    ends = np.empty(0, int)
    for start in range(0, len(data) - CONTEXT_BYTES, _BYTES_AT_ONCE):
        contexts = sliding_uint64(data[start : start + _BYTES_AT_ONCE + CONTEXT_BYTES])[
            :-CONTEXT_BYTES
        ]
        hashes = np.concatenate(
            [
                hashes,
                mix64((contexts & LOW_BYTE_MASKS[CONTEXT_BYTES]) + GOLDEN_RATIO_64),
            ]
        )
        ends = np.concatenate(
            [ends, np.arange(len(contexts)) + (start + CONTEXT_BYTES)]
        )
        smallest = _smallest_value_indices(hashes)
        hashes, ends = hashes[smallest], ends[smallest]
    return list(zip(hashes.tolist(), ends.tolist(), strict=True))


def fingerprint_of(text: bytes) -> str:
    """Compute the fingerprint of a single text."""
    triggers = _find_trigger_points(text)
    block_size = MIN_BLOCK_SIZE
    while (
        len(triggers) == MAX_CHUNKS and triggers[-1][0] < _HASH_SPACE_SIZE // block_size
    ):
        block_size *= 2
    parts = [str(block_size)]
    for shift in range(NUM_SIGNATURES):
        threshold = _HASH_SPACE_SIZE // (block_size << shift)
        boundaries = sorted(
            {0, len(text), *(end for value, end in triggers if value < threshold)}
        )
        hashes = (
            xxh3_64_intdigest(text[start:end]) for start, end in pairwise(boundaries)
        )
        parts.append("".join(_ALPHABET[value % len(_ALPHABET)] for value in hashes))
    return ":".join(parts)


def edit_distance(one: str, other: str) -> int:
    """Compute the insertion/deletion edit distance using a bit-parallel LCS algorithm."""
    char_masks = defaultdict(int)
    for position, char in enumerate(one):
        char_masks[char] |= 1 << position
    row = full_mask = (1 << len(one)) - 1
    for char in other:
        matched = row & char_masks[char]
        row = (row + matched) | (row - matched)
    lcs_length = len(one) - (row & full_mask).bit_count()
    return len(one) + len(other) - 2 * lcs_length


def _signatures_by_block_size(fingerprint: str) -> dict[int, str]:
    block_size, *signatures = fingerprint.split(":")
    return {
        int(block_size) << shift: signature
        for shift, signature in enumerate(signatures)
    }


def compare_fingerprints(one: str, other: str) -> float:
    """Return the similarity of two fingerprints at their smallest common block size."""
    if one == other:
        return 1.0
    left_by_size = _signatures_by_block_size(one)
    right_by_size = _signatures_by_block_size(other)
    block_size = min(left_by_size.keys() & right_by_size.keys(), default=None)
    if block_size is None:
        return 0.0
    one, other = left_by_size[block_size], right_by_size[block_size]
    if not any(
        one[i : i + MIN_COMMON_SUBSTRING] in other
        for i in range(len(one) - MIN_COMMON_SUBSTRING + 1)
    ):
        return 0.0
    return 1 - edit_distance(one, other) / (len(one) + len(other))


def add_piecewise_hashes(rows: DataFrame, **texts: Column | str) -> DataFrame:
    """Add a fingerprint column for each text column, named after its keyword argument.

    Identical texts have identical fingerprints, and null is treated as an empty string. Texts of
    any length are hashed in full, in segments of bounded size.
    """

    @F.arrow_udf("string")
    def fingerprint_udf(column: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint_of, column.to_pylist()), pa.string())

    prepare_workers(rows.sparkSession)
    return rows.withColumns(
        {name: fingerprint_udf(to_utf8_bytes(text)) for name, text in texts.items()}
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return a text similarity score from 0 to 1 for two fingerprint columns.

    Identical fingerprints score 1. Unrelated texts score 0, as do texts whose block sizes differ
    by more than 4x. The result is null if either value is null or not a valid fingerprint.
    """

    @F.arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array(
            [None if None in pair else compare_fingerprints(*pair) for pair in pairs],
            "double",
        )

    prepare_workers(SparkSession.active())
    return similarity_udf(
        *(F.when(column.rlike(_FINGERPRINT_PATTERN), column) for column in (one, other))
    )
