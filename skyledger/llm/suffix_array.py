"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999) of one shard of text.

Sort order and longest common prefix (LCP) lengths are exact up to a given depth, which is
sufficient to find duplicates of that length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.spans import mark_run_starts

_COMPARISON_BATCH_SIZE = 4096


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _mark_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Mark suffixes that sort before the next one. A run of equal bytes takes its last type."""
    run_starts = np.flatnonzero(mark_run_starts(data))
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))


def _with_inducers(is_selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Mark the selected suffixes and their successors up to and including the next S-type one."""
    positions = np.arange(1, len(is_selected) + 1, dtype=np.int32)
    last_selected = np.maximum.accumulate(positions * is_selected)
    last_s_type = np.maximum.accumulate(positions * is_s_type)
    return last_selected > np.concatenate([[0], last_s_type[:-1]])


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Scan the first-byte buckets in order, appending each suffix's predecessor to its bucket.

    An L-type suffix (larger than its successor) is scanned after that successor and before the
    S-type suffixes of its own bucket, so every bucket is complete when it is reached.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    bounds = np.searchsorted(data[s_suffixes], np.arange(257))

    def enqueue_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[is_induced[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        run_starts = np.flatnonzero(mark_run_starts(data[predecessors])).tolist()
        for start, end in zip(
            run_starts, [*run_starts[1:], len(predecessors)], strict=False
        ):
            buckets[data[predecessors[start]]].append(predecessors[start:end])

    order = []
    enqueue_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.bincount(data)):
        while buckets[byte]:
            order.append(np.concatenate(buckets[byte]))
            buckets[byte].clear()
            enqueue_predecessors(order[-1])
        order.append(s_suffixes[bounds[byte] : bounds[byte + 1]])
        enqueue_predecessors(order[-1])
    return np.concatenate(order)


def sort_suffixes(data: np.ndarray, is_selected: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of the selected suffixes, sorted by their first ``depth`` bytes.

    ``data`` must not be empty. Only S-type suffixes (smaller than their successors) are compared
    directly; the rest are ordered by induced sorting.
    """
    is_s_type = _mark_s_type_suffixes(data)
    is_required = _with_inducers(is_selected, is_s_type)
    s_suffixes = np.flatnonzero(is_required & is_s_type)
    sort_keys = _prefixes(data, depth)[s_suffixes].view(f"S{depth}").ravel()
    order = _induced_sort(
        data, s_suffixes[np.argsort(sort_keys, kind="stable")], is_required & ~is_s_type
    )
    return order[is_selected[order]]


def compute_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with the previous one in ``order``, capped at ``depth``."""
    prefixes = _prefixes(data, depth)
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _COMPARISON_BATCH_SIZE):
        batch = prefixes[order[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = np.ones((len(batch) - 1, depth + 1), bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :depth])
        lcp[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return np.minimum(lcp, len(data) - np.maximum(order, np.roll(order, 1)))
