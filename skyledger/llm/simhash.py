"""Near-duplicate detection with SimHash fingerprints (Manku, Jain and Das Sarma, WWW 2007).

Fingerprints within Hamming distance ``d`` match in at least three of any ``d + 3`` blocks. Each
combination of three blocks defines a mask. Fingerprints are bucketed by their masked bits, and
distances are verified within each bucket. Exact duplicates share a fingerprint, which is processed
once. Oversized buckets are split the same way on the unmasked bits rather than truncated.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import batched, combinations, islice, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm import batches
from skyledger.llm.batches import Batches, Columns
from skyledger.llm.keyed import KEY, to_keyed_documents, original_columns
from skyledger.operators.graph import (
    connected_components,
    find_min_reachable_nodes,
    relabel,
)
from skyledger.storage.scratch import materialize

HASH_SEED = 42

_MATCHING_BLOCKS = 3
_SHINGLES_PER_BATCH = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def add_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is one shingle, and null or blank text has fingerprint 0.
    """
    return batches.add_computed_columns(
        documents,
        lambda chunk: {
            "fingerprint": [
                _compute_simhash(text, shingle_words)
                for text in chunk["text"].to_pylist()
            ]
        },
        "fingerprint long",
        text=batches.to_utf8_bytes("text"),
    )


@cache
def _refine_mask(mask: int, distance: int, agreeing: int) -> list[int]:
    """Return extensions of a signed mask. Pairs within ``distance`` match under at least one."""
    bits = [*(1 << shift for shift in range(63)), -(1 << 63)]
    free_bits = [bit for bit in bits if not mask & bit]
    num_blocks = distance + agreeing
    boundaries = (len(free_bits) * i // num_blocks for i in range(num_blocks + 1))
    blocks = [sum(free_bits[start:end]) for start, end in pairwise(boundaries)]
    return [mask + sum(selected) for selected in combinations(blocks, agreeing)]


def _split_buckets(members: Batches, distance: int) -> Iterator[Columns]:
    for batch in members:
        masks = [_refine_mask(mask, distance, 1) for mask in batch["mask"].to_pylist()]
        yield {
            "mask": np.array(masks, np.int64).ravel(),
            "fingerprint": np.repeat(batch["fingerprint"].to_numpy(), distance + 1),
        }


def _verify_candidates(members: Batches, distance: int) -> Iterator[Columns]:
    """Check Hamming distances within each bucket and link each match to its component's root."""
    for batch in batches.align_batches_to_groups(members, "bucket"):
        buckets = batch["bucket"].to_numpy()
        hashes = batch["fingerprint"].to_numpy().view(np.uint64)
        active = np.arange(len(hashes))
        sources = []
        targets = []
        for offset in range(1, len(hashes) + 2):
            active = active[active + offset < len(hashes)]
            active = active[buckets[active] == buckets[active + offset]]
            matches = active[
                np.bitwise_count(hashes[active] ^ hashes[active + offset]) <= distance
            ]
            sources.append(matches)
            targets.append(matches + offset)
            if not len(active):
                break
        roots = find_min_reachable_nodes(
            np.concatenate(sources), np.concatenate(targets), len(hashes)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
        yield {"one": hashes[roots[non_roots]], "other": hashes[non_roots]}


def link_fingerprints(
    df: DataFrame, distance: int = 3, max_bucket_size: int = 2_048
) -> DataFrame:
    """Return edges ``(one, other)`` whose connected components are the near-duplicate groups.

    ``max_bucket_size`` limits how many fingerprints a task compares pairwise; it does not affect
    the resulting groups.
    """
    masks = F.lit(_refine_mask(0, distance, _MATCHING_BLOCKS)).cast("array<long>")
    members = df.select("fingerprint").distinct().withColumn("mask", F.explode(masks))
    # A bucket with fewer free bits than blocks cannot be split, but has at most 2**distance rows.
    is_oversized = F.col("count") > max(max_bucket_size, 1 << distance)
    edge_dfs = []
    while True:
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
        members = members.withColumn(
            "bucket", F.xxhash64(F.lit(len(edge_dfs)), "mask", masked_bits)
        )
        bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
        # Force a sort-merge join: Spark's size estimate ignores the explode by mask, so it would
        # otherwise broadcast all members.
        members = materialize(
            members.join(bucket_sizes.hint("merge"), "bucket"), "buckets"
        )
        candidates = members.filter(~is_oversized).select("bucket", "fingerprint")
        edge_dfs.append(
            batches.map_batches(
                candidates.repartition("bucket").sortWithinPartitions(
                    "bucket", "fingerprint"
                ),
                partial(_verify_candidates, distance=distance),
                "one long, other long",
            )
        )
        oversized = members.filter(is_oversized).select("fingerprint", "mask")
        if oversized.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        members = batches.map_batches(
            oversized,
            partial(_split_buckets, distance=distance),
            "fingerprint long, mask long",
        ).distinct()


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, with its group's minimum key as ``leader``."""
    texts = add_fingerprints(
        to_keyed_documents(documents.select("doc_id", "text")), shingle_words
    )
    fingerprints = materialize(
        texts.select("rest.doc_id", *KEY, "fingerprint"), "fingerprints"
    )
    labels = connected_components(link_fingerprints(fingerprints, distance))
    grouped = relabel(
        fingerprints.withColumn("group", F.col("fingerprint")), "group", labels
    )
    grouped = materialize(grouped, "groups")
    representatives = grouped.groupBy("group").agg(
        F.min(F.struct(*KEY, "doc_id")).alias("leader")
    )
    # Materialize both sides so neither ends in an aggregate and Spark can split skewed groups.
    # Both have about as many rows as the corpus, so avoid a broadcast even if the files are small.
    return grouped.join(materialize(representatives, "leaders").hint("merge"), "group")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are linked when at most ``distance`` bits differ. ``component_id`` is the lowest
    id in the row's connected component, including its own. Null and blank texts share fingerprint
    0 and therefore a group. Duplicate rows are preserved. Null ids sort last, so ``component_id``
    is null only if every id in the group is null.
    """
    return _with_group_representatives(documents, shingle_words, distance).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each of the ``near_duplicate_groups``.

    Ties are broken by text hash, and exact duplicate rows are reduced to one.
    """
    representatives = _with_group_representatives(
        documents, shingle_words, distance
    ).select("leader.doc", "leader.tag")
    # Most documents represent their own group, so this side is too large to broadcast.
    representatives = representatives.distinct().hint("merge")
    deduplicated = (
        to_keyed_documents(documents)
        .dropDuplicates(KEY)
        .join(representatives, KEY, "left_semi")
    )
    return deduplicated.select(original_columns(documents))
