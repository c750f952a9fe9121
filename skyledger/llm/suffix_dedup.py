"""Byte-level deduplication of long substrings using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *seed* is a minimizer: a substring
selected by content alone, so equal windows have equal seeds. Adjacent windows usually share a
seed and form a *segment*. Suffixes are partitioned by seed into independently sorted shards:

1. Shuffle only hashes and positions to find segments with a duplicate seed.
2. Count identical segments and send the bytes of one representative to its seed's shard.
3. Build a suffix array per shard; adjacent suffixes that share a full window are duplicates.
4. Join the duplicate ranges back to every occurrence of their segment.

A skewed seed with many distinct segments, as at the edges of boilerplate, is salted across all
shards. Each shard then emits one hash per distinct window to detect cross-shard duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches, spans
from skyledger.llm.batches import Batches, Columns
from skyledger.llm.hashing import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    hash_ranges,
    sliding_uint64,
)
from skyledger.llm.keyed import (
    KEY,
    KEY_SCHEMA,
    to_keyed_documents,
    take_keys,
    original_columns,
    unnest,
)
from skyledger.llm.recurrence import number_local_duplicates, filter_to_duplicates
from skyledger.llm.suffix_array import compute_lcp_array, sort_suffixes
from skyledger.storage.scratch import materialize

_SEGMENT_KEY = ["seed", "content"]
_MAX_WINDOWS_PER_SEGMENT = 1024
_WINDOWS_PER_BATCH = 64 << 10
_SHARD_BYTES = 512 << 10
_SEPARATOR = 0xFF


def _minimizer_positions(
    block: np.ndarray, length: int, seed_length: int
) -> np.ndarray:
    """Return each window's seed position: the leftmost minimum hash of up to eight bytes."""
    hashes = (
        sliding_uint64(block)[: len(block) - seed_length + 1]
        & LOW_BYTE_MASKS[min(seed_length, 8)]
    )
    hashes *= GOLDEN_RATIO_64
    hashes &= ~LOW_BYTE_MASKS[4]
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = length - seed_length + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes.astype(np.uint32)


def _block_segments(
    block: np.ndarray, offsets: np.ndarray, length: int
) -> dict[str, np.ndarray]:
    """Return segment metadata for a block of bytes. ``offsets`` are relative to its start."""
    seed_length = max(1, length * 2 // 5)
    positions = _minimizer_positions(block, length, seed_length)
    is_start = spans.mark_run_starts(positions)
    boundaries = np.concatenate([offsets, offsets - length + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(is_start))
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    rows = rows[in_bounds]
    seeds = hash_ranges(block, positions[starts], positions[starts] + seed_length)

    # Periodic text yields runs of short segments with the same seed. Merge all but the first.
    bucket = (starts - offsets[rows]) // _MAX_WINDOWS_PER_SEGMENT
    is_run_start = spans.mark_run_starts(rows, seeds, bucket)
    merge_idx = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    starts = starts[merge_idx]
    sizes = np.add.reduceat(sizes, merge_idx) + length - 1
    rows = rows[merge_idx]
    return {
        "row": rows,
        "start": starts - offsets[rows],
        "size": sizes,
        "seed": seeds[merge_idx],
        "content": hash_ranges(block, starts, starts + sizes),
    }


def _generate_segments(documents: Batches, length: int) -> Iterator[Columns]:
    for chunk in batches.chunks(documents, _SHARD_BYTES):
        data, offsets = batches.flatten(chunk["text"])
        for block_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
            block = data[block_start : block_start + _WINDOWS_PER_BATCH + length - 1]
            segments = _block_segments(block, offsets - block_start, length)
            yield take_keys(chunk, segments.pop("row")) | segments


def _extract_segment_bytes(documents: Batches) -> Iterator[Columns]:
    for chunk in batches.chunks(documents):
        data, offsets = batches.flatten(chunk["text"])
        rows, segments = unnest(chunk["wanted"])
        segment_bytes = data[
            spans.ranges(offsets[rows] + segments["start"], segments["size"])
        ]
        yield segments | {
            "text": batches.unflatten(
                segment_bytes, spans.sizes_to_offsets(segments["size"])
            )
        }


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield the runs of duplicate windows, then the distinct windows of salted segments."""
    data, offsets = batches.flatten(shard["text"])
    data, offsets = np.insert(data, offsets[1:], _SEPARATOR), offsets + np.arange(
        len(offsets)
    )
    seeds, content_hashes, has_copies, is_salted = (
        shard[name].to_numpy(zero_copy_only=False)
        for name in (*_SEGMENT_KEY, "copied", "salted")
    )
    segment_idx = spans.parent_indices(offsets)

    def to_columns(starts: np.ndarray, ends: np.ndarray, repeat: np.ndarray) -> Columns:
        rows = segment_idx[starts]
        return {
            "seed": seeds[rows],
            "content": content_hashes[rows],
            "first": starts - offsets[rows],
            "last": ends - offsets[rows],
            "hash": hash_ranges(data, starts, ends),
            "repeat": repeat.astype(np.int32),
        }

    is_window_start = spans.coverage_mask(offsets[:-1], offsets[1:] - length, len(data))
    order = sort_suffixes(data, is_window_start, length)
    matches_prev = compute_lcp_array(data, order, length) == length
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[order] = (
        matches_prev | np.roll(matches_prev, -1) | has_copies[segment_idx[order]]
    )
    matches = spans.runs(is_duplicate, offsets)
    yield to_columns(
        matches.starts, matches.ends + length - 1, is_duplicate[matches.starts]
    )
    salted_starts = np.sort(order[~matches_prev & is_salted[segment_idx[order]]])
    yield to_columns(salted_starts, salted_starts + length, is_duplicate[salted_starts])


def _search_shards(segments: Batches, length: int) -> Iterator[Columns]:
    for shard in batches.align_batches_to_groups(
        batches.chunks(segments, _SHARD_BYTES), "shard"
    ):
        yield from _search_shard(shard, length)


def _select_representatives(candidates: DataFrame, segments_per_seed: int) -> DataFrame:
    """Select one occurrence of each distinct segment and group the results by document."""
    distinct_segments = candidates.groupBy(*_SEGMENT_KEY).agg(
        F.min(F.struct(*KEY, "start", "size")).alias("place"),
        (F.count("*") > 1).alias("copied"),
    )
    skewed_seeds = (
        candidates.groupBy("seed")
        .agg((F.count_distinct("content") > segments_per_seed).alias("salted"))
        .filter("salted")
    )
    representative = F.struct(
        *_SEGMENT_KEY, "place.start", "place.size", "copied", "salted"
    )
    return (
        distinct_segments.join(skewed_seeds, "seed", "left")
        .fillna({"salted": False})
        .groupBy("place.doc", "place.tag")
        .agg(F.collect_list(representative).alias("wanted"))
    )


def _find_duplicate_ranges(
    corpus: DataFrame, length: int, segments_per_seed: int
) -> DataFrame:
    """Return the duplicate byte ranges of each keyed document that has any. Ranges may overlap."""
    segments = batches.map_batches(
        corpus.drop("rest").sortWithinPartitions(KEY),
        lambda documents: number_local_duplicates(
            _generate_segments(documents, length), "seed"
        ),
        f"{KEY_SCHEMA}, seed long, content long, start int, size int, repeat int",
    )
    candidates = materialize(filter_to_duplicates(segments, "seed"), "segments")
    shards = (
        batches.map_batches(
            corpus.join(_select_representatives(candidates, segments_per_seed), KEY),
            _extract_segment_bytes,
            "seed long, content long, copied boolean, salted boolean, text binary",
        )
        .withColumn(
            "shard", F.when(F.col("salted"), F.col("content")).otherwise(F.col("seed"))
        )
        .repartition("shard")
        .sortWithinPartitions(_SEGMENT_KEY)
    )
    shard_results = batches.map_batches(
        shards,
        partial(_search_shards, length=length),
        "seed long, content long, hash long, first int, last int, repeat int",
    )
    start = F.col("start")
    doc_range = F.struct(
        (start + F.col("first")).alias("start"), (start + F.col("last")).alias("end")
    )
    return (
        candidates.join(
            filter_to_duplicates(shard_results, "hash", "seed"), _SEGMENT_KEY
        )
        .groupBy(*KEY)
        .agg(F.collect_set(doc_range).alias("ranges"))
    )


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> Columns:
    data, offsets = batches.flatten(chunk["text"])
    rows, ranges = unnest(chunk["ranges"])
    byte_mask = spans.coverage_mask(
        offsets[rows] + ranges["start"], offsets[rows] + ranges["end"], len(data)
    )
    removed_spans = spans.runs(byte_mask, offsets)
    doc_starts = offsets[spans.parent_indices(removed_spans.offsets)]
    span_structs = pa.StructArray.from_arrays(
        [removed_spans.starts - doc_starts, removed_spans.ends - doc_starts],
        ["start", "end"],
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": spans.totals(
            removed_spans.ends - removed_spans.starts, removed_spans.offsets
        ),
        "removed_spans": pa.ListArray.from_arrays(removed_spans.offsets, span_structs),
        "kept": batches.unflatten(*spans.remove_masked(data, offsets, byte_mask)),
    }


def remove_repeated_bytes(
    documents: DataFrame, length: int = 200, segments_per_seed: int = 256
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    ``documents`` must have an integer ``doc_id`` and a ``text`` column. All occurrences are
    removed, including the first, whether they overlap, share a document or are in different
    documents. Matches never cross document boundaries.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and
    ``kept``, the remaining bytes. ``kept`` is binary because a range may end inside a character.
    ``segments_per_seed`` is the threshold for salting a seed and does not affect the result.

    Null text is treated as empty. Every row is a separate document, even with a null or shared
    id, so duplicate rows match each other. Text of any length is searched in bounded blocks.
    Segments, and windows in different salted shards, are equal if two 64-bit hashes both match.
    """
    if length < 1:
        raise ValueError("length must be positive")
    corpus = to_keyed_documents(documents)
    ranges_col = batches.unique_column_name()
    marked = corpus.join(
        _find_duplicate_ranges(corpus, length, segments_per_seed), KEY, "left"
    )
    return batches.add_computed_columns(
        marked.select(*original_columns(documents), F.col("ranges").alias(ranges_col)),
        _remove_duplicate_spans,
        "n_bytes long, n_removed long, removed_spans array<struct<start long, end long>>,"
        " kept binary",
        text=batches.to_utf8_bytes("text"),
        ranges=F.col(ranges_col),
    ).drop(ranges_col)
