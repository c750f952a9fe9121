"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo its period.
For any two equal passages, some offset smaller than the period puts both on a cover position.
It is therefore enough to hash a short *anchor* at those positions, about one word in five:

1. Shuffle the anchors to find duplicates.
2. Extend each duplicate anchor to all windows that contain it, and compare only those windows.
3. Remove each window from every document except the first that contains it.

No step generates document pairs, and exact duplicates of a text are searched only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import batches, spans
from skyledger.llm.batches import Batches, Columns
from skyledger.llm.hashing import MULTIPLIERS, hash_windows, hash_words, mix64
from skyledger.llm.keyed import (
    KEY,
    KEY_SCHEMA,
    to_keyed_documents,
    take_keys,
    original_columns,
    unnest,
)
from skyledger.llm.recurrence import (
    ROWS_PER_BATCH,
    number_local_duplicates,
    filter_to_duplicates,
)
from skyledger.storage.scratch import materialize

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


def _period(window: int) -> int:
    """Return the largest period whose anchor spans at least a third of the window."""
    return max(
        period for period in DIFFERENCE_COVERS if window - period + 1 >= window / 3
    )


def _hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.flatten(texts)
    words = spans.split_words(data, offsets)
    return hash_words(data, words.starts, words.ends), words.offsets


def _extract_anchors(documents: Batches, window: int) -> Iterator[Columns]:
    period = _period(window)
    cover = np.array(DIFFERENCE_COVERS[period])
    anchor_width = window - period + 1
    for chunk in batches.chunks(documents):
        word_hashes, offsets = _hash_text_words(chunk["text"])
        sizes = np.diff(offsets)
        cycles, remainder = np.divmod(
            np.where(sizes >= window, sizes - anchor_width + 1, 0), period
        )
        counts = cycles * len(cover) + np.searchsorted(cover, remainder)
        cycle_idx, cover_idx = np.divmod(spans.ranges(0, counts), len(cover))
        rows = spans.parent_indices(spans.sizes_to_offsets(counts))
        positions = cycle_idx * period + cover[cover_idx]
        anchors = hash_windows(word_hashes, offsets[rows] + positions, anchor_width)
        yield take_keys(chunk, rows) | {"anchor": anchors, "position": positions}


def _pack_positions(df: DataFrame) -> DataFrame:
    """Pack each document's word positions into ``marks``, a sparse bitmap of 64-bit blocks."""
    return (
        df.select(*KEY, "position")
        .repartition(*KEY)
        .groupBy(*KEY, F.shiftright("position", 6).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position & 63)")).alias("bits"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("block", "bits")).alias("marks"))
    )


def _unpack_positions(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows, packed = unnest(bitmaps)
    bits = np.unpackbits(packed["bits"].view(np.uint8), bitorder="little")
    entry_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    return rows[entry_idx], 64 * packed["block"][entry_idx].astype(np.int64) + bit_idx


def _build_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, starts: np.ndarray, window: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Hash the windows at sorted ``starts`` and index each one's first occurrence in its text."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    high = hash_windows(word_hashes, starts, window)
    low = hash_windows(mix64(word_hashes), starts, window, MULTIPLIERS[0])
    order = np.argsort(high, kind="stable")
    first_idx = np.empty_like(order)
    first_idx[order] = order[spans.run_starts(rows[order], high[order], low[order])]
    return {
        "row": rows,
        "high": high,
        "low": low,
        "position": starts - offsets[rows],
    }, first_idx


def _extend_anchors(documents: Batches, window: int) -> Iterator[Columns]:
    """Hash the windows that contain a marked anchor, deduplicated within each document."""
    for chunk in batches.chunks(documents):
        word_hashes, offsets = _hash_text_words(chunk["text"])
        rows, positions = _unpack_positions(chunk["marks"])
        min_starts = offsets[rows] + np.maximum(positions - _period(window) + 1, 0)
        max_starts = np.minimum(offsets[rows] + positions, offsets[rows + 1] - window)
        starts = np.flatnonzero(
            spans.coverage_mask(min_starts, max_starts + 1, len(word_hashes))
        )
        windows, first_idx = _build_windows(word_hashes, offsets, starts, window)
        is_first = first_idx == np.arange(len(first_idx))
        distinct_windows = {name: column[is_first] for name, column in windows.items()}
        yield take_keys(chunk, distinct_windows.pop("row")) | distinct_windows


def _salt_known_duplicates(windows: dict[str, np.ndarray]) -> Columns:
    """Assign a positive ``salt`` to windows that also occur in an earlier document of the batch.

    These are already known to be duplicates. Salting them limits skew: a common passage sends
    only one document per task to its unsalted group.
    """
    order = np.lexsort([windows["doc"], windows["high"]])
    doc, high, low = (windows[name][order] for name in ("doc", "high", "low"))
    group_start = spans.run_starts(high, low)
    salt = np.empty(len(order), np.int32)
    salt[order] = (np.arange(len(order)) - group_start) * (doc > doc[group_start])
    return windows | {"salt": salt}


def _deduplicate_batches(documents: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate the rows of each batch by id and text."""
    for batch in documents:
        keys = np.column_stack([batch[name].to_numpy() for name in KEY])
        first_idx = np.unique(keys, axis=0, return_index=True)[1]
        yield batch if len(first_idx) == len(batch) else batch.take(np.sort(first_idx))


def _find_duplicate_documents(corpus: DataFrame) -> DataFrame:
    """Return the keys of documents whose text exactly duplicates an earlier document's."""
    digest = F.unhex(F.sha2(batches.to_utf8_bytes("text"), 256)).alias("digest")
    digests = materialize(corpus.select(*KEY, digest), "digests")
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    # Once materialised, neither join side ends in an aggregate, so Spark can split a skewed key.
    duplicates = digests.join(materialize(duplicate_groups, "first-copies"), "digest")
    return duplicates.filter(F.col("doc") > F.col("first")).select(*KEY).distinct()


def _find_duplicate_windows(
    corpus: DataFrame, duplicate_docs: DataFrame, window: int
) -> DataFrame:
    """Mark the starts of windows found in an earlier document, skipping ``duplicate_docs``."""
    anchors = batches.map_batches(
        corpus.join(duplicate_docs, KEY, "left_anti").sortWithinPartitions(KEY),
        lambda documents: number_local_duplicates(
            _extract_anchors(_deduplicate_batches(documents), window), "anchor"
        ),
        f"{KEY_SCHEMA}, anchor long, position int, repeat int",
    )

    def generate_salted_windows(documents: Batches) -> Iterator[Columns]:
        candidates = _extend_anchors(_deduplicate_batches(documents), window)
        return map(
            _salt_known_duplicates, batches.coalesce_batches(candidates, ROWS_PER_BATCH)
        )

    windows = batches.map_batches(
        corpus.join(
            _pack_positions(filter_to_duplicates(anchors, "anchor")), KEY
        ).sortWithinPartitions(KEY),
        generate_salted_windows,
        f"{KEY_SCHEMA}, high long, low long, position int, salt int",
    )
    first_doc = F.min("doc").over(Window.partitionBy("high", "low", "salt"))
    is_duplicate = (F.col("salt") > 0) | (F.col("doc") > first_doc)
    return _pack_positions(
        windows.withColumn("is_later", is_duplicate).filter("is_later")
    )


def _expand_marked_windows(
    data: np.ndarray, words: spans.Spans, bitmaps: pa.Array, window: int
) -> np.ndarray:
    """Return the starts of the marked windows and of their duplicates in the same document."""
    rows, positions = _unpack_positions(bitmaps)
    sizes = np.diff(words.offsets) * (np.bincount(rows, minlength=len(bitmaps)) > 0)
    word_idx = spans.ranges(words.offsets[:-1], sizes)
    offsets = spans.sizes_to_offsets(sizes)
    starts = spans.ranges(offsets[:-1], np.maximum(sizes - window + 1, 0))
    word_hashes = hash_words(data, words.starts[word_idx], words.ends[word_idx])
    _, first_idx = _build_windows(word_hashes, offsets, starts, window)
    is_marked = np.zeros(len(starts), bool)
    is_marked[first_idx[np.searchsorted(starts, offsets[rows] + positions)]] = True
    return word_idx[starts[is_marked[first_idx]]]


def _remove_duplicate_spans(chunk: pa.RecordBatch, window: int) -> Columns:
    data, offsets = batches.flatten(chunk["text"])
    words = spans.split_words(data, offsets)
    sizes = np.diff(words.offsets)
    starts = _expand_marked_windows(data, words, chunk["marks"], window)
    word_mask = spans.coverage_mask(starts, starts + window, len(words.starts))
    word_mask |= np.repeat(
        chunk["is_copy"].to_numpy(zero_copy_only=False) & (sizes >= window), sizes
    )

    removed_spans = spans.runs(word_mask, words.offsets)
    next_word_starts = np.append(words.starts, len(data))[removed_spans.ends]
    ends = np.minimum(
        next_word_starts, offsets[spans.parent_indices(removed_spans.offsets) + 1]
    )
    byte_mask = spans.coverage_mask(words.starts[removed_spans.starts], ends, len(data))
    return {
        "n_words": sizes,
        "n_removed": spans.totals(
            removed_spans.ends - removed_spans.starts, removed_spans.offsets
        ),
        "kept_text": batches.unflatten(*spans.remove_masked(data, offsets, byte_mask)),
    }


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    ``documents`` must have an integer ``doc_id`` and a ``text`` column. Words are split on ASCII
    whitespace and compared without normalisation. Windows are matched against the original input
    and treated as equal if two 64-bit hashes of their words both match.

    Adds ``n_words``, ``n_removed`` and ``kept_text``. A passage is removed together with its
    trailing whitespace; all other text is preserved.

    Null text is treated as empty, and text shorter than the window is never changed. Rows with
    the same id, including duplicate rows, are not deduplicated against each other. Null ids sort
    last. Each text is processed whole, using memory proportional to its size.
    """
    if window < 1:
        raise ValueError("window must be positive")
    corpus = to_keyed_documents(documents)
    matches_col = batches.unique_column_name()
    duplicate_docs = _find_duplicate_documents(corpus)
    matches = _find_duplicate_windows(corpus, duplicate_docs, window).unionByName(
        duplicate_docs.withColumn("is_copy", F.lit(True)), allowMissingColumns=True
    )
    marked = corpus.join(matches, KEY, "left").select(
        *original_columns(documents), F.struct("marks", "is_copy").alias(matches_col)
    )
    deduplicated = batches.add_computed_columns(
        marked,
        partial(_remove_duplicate_spans, window=window),
        "n_words long, n_removed long, kept_text binary",
        text=batches.to_utf8_bytes("text"),
        marks=F.col(matches_col)["marks"],
        is_copy=F.col(matches_col)["is_copy"].isNotNull(),
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string")).drop(
        matches_col
    )
