"""Index arithmetic for texts concatenated into one flat array and delimited by offsets."""

from typing import NamedTuple

import numpy as np


class Spans(NamedTuple):
    """Sorted half-open ranges. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """For each row, return the start index of its run of equal rows."""
    return np.maximum.accumulate(np.arange(len(columns[0])) * mark_run_starts(*columns))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by any range. Ranges may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.concatenate([[0], ends])[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in ``mask``, split at text boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries] = mask[boundaries]
    is_end[boundaries - 1] = mask[boundaries - 1]
    starts = np.flatnonzero(is_start)
    return Spans(starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets))


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each text. Empty texts sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def split_words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return word spans, splitting on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    return runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def remove_masked(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove the masked positions and return the remaining data with updated offsets."""
    removed = runs(mask, offsets)
    return (
        data[~mask],
        offsets - sizes_to_offsets(removed.ends - removed.starts)[removed.offsets],
    )
