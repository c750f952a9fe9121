"""Detect benchmark contamination in a corpus, tolerating a few word substitutions.

The corpus and benchmark are joined on spaced seeds, and each hit is verified against its
surrounding tokens. A Bloom filter of the benchmark seeds prunes nearly all corpus seeds before
the join.

A boilerplate phrase can produce the same seed in thousands of items and perhaps a third of the
corpus. These frequent seeds are extended with ``complete`` on both sides, so that a hit joins only
to passages it actually overlaps.

Passages are deduplicated before the join. The items that share a passage form its *group*, and
group members are looked up only for documents with a verified hit.

Items shorter than ``MIN_ITEM_TOKENS`` are matched in full in a separate pass. Such short sequences
can occur by chance, so these matches are reported separately.
"""

import logging
from collections.abc import Callable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.llm import batches
from skyledger.llm.batches import Batches
from skyledger.llm.bloom import BloomFilter
from skyledger.llm.keyed import KEY, to_keyed_documents, original_columns
from skyledger.llm.spaced_seeds import (
    MIN_MATCHING_TOKENS,
    CONTEXT_TOKENS,
    PAD_TOKEN,
    SEED_SCHEMA,
    MIN_ITEM_TOKENS,
    CONTIGUOUS_MASKS,
    TOKENS_BEFORE,
    WINDOW_TOKENS,
    Seeds,
    to_seed_rows,
    complete,
    seeds_of,
    whole_seeds,
)
from skyledger.storage.scratch import materialize

log = logging.getLogger(__name__)

# Roughly the number of completions per seed. Below this, comparing contexts directly is cheaper.
CONTEXTS_PER_SEED = 512

type Seeding = Callable[[Batches], Iterator[Seeds]]


def _keyed_items(benchmark: DataFrame) -> DataFrame:
    return to_keyed_documents(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )


def _extract_seeds(df: DataFrame, seed_fn: Seeding) -> DataFrame:
    texts = df.select(*KEY, batches.to_utf8_bytes("text").alias("text"))
    return batches.map_batches(
        texts, lambda partition: to_seed_rows(seed_fn(partition)), SEED_SCHEMA
    )


def _benchmark_seeds(items: DataFrame, seed_fn: Seeding) -> DataFrame:
    """Group benchmark items by seed and context. Completed seeds need only one context."""
    is_base_seed = F.col("weight") < MIN_ITEM_TOKENS
    seeds = (
        _extract_seeds(items, seed_fn)
        .filter(F.col("tokens") >= MIN_ITEM_TOKENS)
        .withColumn("needed", F.least("tokens", F.lit(MIN_MATCHING_TOKENS)))
        .filter(is_base_seed | (F.col("weight") >= F.col("needed")))
        .groupBy("seed", "needed", F.when(is_base_seed, F.col("context")))
        .agg(
            F.sort_array(F.collect_set("doc")).alias("members"),
            F.min("context").alias("expected"),
        )
        .select(
            "seed",
            "needed",
            "expected",
            "members",
            F.xxhash64("members").alias("group"),
        )
    )
    return materialize(seeds, "benchmark-seeds")


def _broadcast_bloom_filter(seeds: DataFrame) -> Broadcast[BloomFilter]:
    bloom = BloomFilter.build(
        seeds.select("seed"), seeds.count(), bits_per_key=64, probes=6
    )
    return seeds.sparkSession.sparkContext.broadcast(bloom)


def _find_seed_hits(
    corpus: DataFrame, benchmark: DataFrame, contexts_per_seed: int
) -> tuple[DataFrame, DataFrame]:
    """Join the keyed corpus to the benchmark on seed. Return the hits and the benchmark seeds."""
    items = _keyed_items(benchmark)
    item_seeds = _benchmark_seeds(items, seeds_of)
    seed_bloom = _broadcast_bloom_filter(item_seeds)
    frequent_seeds = (
        item_seeds.groupBy("seed").count().filter(F.col("count") > contexts_per_seed)
    )
    if frequent_seeds.isEmpty():
        corpus_seeds = _extract_seeds(
            corpus, lambda texts: seeds_of(texts, seed_bloom.value)
        )
        return corpus_seeds.join(item_seeds.drop("members"), "seed"), item_seeds

    # False positives are harmless: both sides use the same filter and complete the same seeds.
    frequent_bloom = _broadcast_bloom_filter(frequent_seeds)
    item_seeds = _benchmark_seeds(
        items, lambda texts: complete(seeds_of(texts), frequent_bloom.value)
    )
    completed_bloom = _broadcast_bloom_filter(item_seeds)
    corpus_seeds = _extract_seeds(
        corpus,
        lambda texts: complete(
            seeds_of(texts, seed_bloom.value),
            frequent_bloom.value,
            completed_bloom.value,
        ),
    )
    return corpus_seeds.join(item_seeds.drop("members"), "seed"), item_seeds


def _context_match_mask(left: Column, right: Column) -> Column:
    """Return a bit mask of the positions where two contexts have the same non-padding token."""
    return sum(
        F.when((left[i] == right[i]) & (left[i] != PAD_TOKEN), 1 << i).otherwise(0)
        for i in range(CONTEXT_TOKENS)
    )


def _verify_overlaps(hits: DataFrame) -> DataFrame:
    """Verify seed hits and summarize the overlap for each matching document and group."""
    window_match_counts = [
        F.bit_count(F.col("agreement").bitwiseAND((1 << WINDOW_TOKENS) - 1 << shift))
        for shift in range(TOKENS_BEFORE + 1)
    ]
    match_mask = _context_match_mask(F.col("context"), F.col("expected")).alias(
        "agreement"
    )
    overlaps = (
        hits.select(
            *KEY, "group", "position", "needed", with_pushdown_barrier(match_mask)
        )
        .withColumn("agreeing", F.greatest(*window_match_counts))
        .filter(F.col("agreeing") >= F.col("needed"))
        .groupBy(*KEY, "group")
        .agg(F.max("agreeing").alias("agreeing"), F.min("position").alias("position"))
    )
    return materialize(overlaps, "overlaps")


def _aggregate_overlaps(overlaps: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Expand matched groups to their benchmark items and aggregate overlaps per document."""
    members = item_seeds.dropDuplicates(["group"]).select(
        "group", F.explode("members").alias("item_id")
    )
    doc_overlaps = (
        overlaps.join(materialize(members, "members"), "group")
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("agreeing").alias("agreeing_tokens"),
            F.min("position").alias("first_token"),
        )
    )
    return materialize(doc_overlaps, "leaks")


def _match_short_items(corpus: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``short_item_ids`` for each keyed document that contains a short item in full."""
    seeds = _extract_seeds(_keyed_items(benchmark), whole_seeds)
    item_seeds = materialize(
        seeds.select("seed", "tokens", F.col("doc").alias("item_id")), "short"
    )
    masks = [
        CONTIGUOUS_MASKS[size]
        for (size,) in item_seeds.select("tokens").distinct().collect()
    ]
    if not masks:
        return corpus.select(
            *KEY, F.array().cast("array<long>").alias("short_item_ids")
        ).limit(0)
    seed_bloom = _broadcast_bloom_filter(item_seeds)
    matches = (
        _extract_seeds(corpus, lambda texts: seeds_of(texts, seed_bloom.value, masks))
        .select(*KEY, "seed")
        .distinct()
        .join(item_seeds, "seed")
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("short_item_ids"))
    )
    return materialize(matches, "short-matches")


def _warn_on_retained_matches(matches: DataFrame) -> None:
    counts = (
        matches.select(F.explode("short_item_ids").alias("item_id"))
        .groupBy("item_id")
        .count()
    )
    for item_id, count in counts.toLocalIterator():
        log.warning(
            "short benchmark item %d is in %d of the documents kept", item_id, count
        )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    contexts_per_seed: int = CONTEXTS_PER_SEED,
) -> DataFrame:
    """Flag documents that overlap any ``(item_id, text)`` row of the benchmark.

    Tokens are runs of letters and digits, compared by hash. Case, punctuation and whitespace are
    ignored. Each seed is compared with at most ``contexts_per_seed`` benchmark passages; this
    setting does not affect the result.

    Adds ``contaminated``, ``item_ids`` (sorted ids of all overlapping items), ``agreeing_tokens``
    (the match count in the best window) and ``first_token`` (the start of the first verified
    seed). Clean documents get false, an empty array, 0 and null. Items shorter than
    ``MIN_ITEM_TOKENS`` are excluded from these columns; those that the document contains in full
    are listed in ``short_item_ids``.

    Null text on either side is treated as empty. Items with no tokens never match, and an empty
    benchmark flags nothing. A null item id is reported as the maximum long value. Rows with
    duplicate ids are evaluated independently on their own text.
    """
    corpus = to_keyed_documents(documents)
    temp_col = batches.unique_column_name()
    match_struct = F.struct(
        "item_ids", "agreeing_tokens", "first_token", "short_item_ids"
    ).alias(temp_col)
    hits, item_seeds = _find_seed_hits(corpus, benchmark, contexts_per_seed)
    joined = corpus.join(
        _aggregate_overlaps(_verify_overlaps(hits), item_seeds), KEY, "left"
    )
    joined = joined.join(_match_short_items(corpus, benchmark), KEY, "left")
    matches = F.col(temp_col)
    results = {
        "contaminated": matches["item_ids"].isNotNull(),
        "item_ids": F.coalesce(matches["item_ids"], F.array()),
        "agreeing_tokens": F.coalesce(matches["agreeing_tokens"], F.lit(0)),
        "first_token": matches["first_token"],
        "short_item_ids": F.coalesce(matches["short_item_ids"], F.array()),
    }
    return (
        joined.select(*original_columns(documents), match_struct)
        .withColumns(results)
        .drop(temp_col)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    contexts_per_seed: int = CONTEXTS_PER_SEED,
    drop_short_matches: bool = False,
) -> DataFrame:
    """Drop the documents that ``mark_contamination`` would flag and return the rest unchanged.

    If ``drop_short_matches`` is set, documents with ``short_item_ids`` are also dropped. It is off
    by default because a single item such as "yes" could remove much of the corpus. When it is
    off, a warning is logged for each short item found in the retained documents.
    """
    corpus = to_keyed_documents(documents)
    hits, _ = _find_seed_hits(corpus, benchmark, contexts_per_seed)
    drop_keys = _verify_overlaps(hits).select(KEY)
    short_matches = _match_short_items(corpus, benchmark)
    if drop_short_matches:
        drop_keys = drop_keys.union(short_matches.select(KEY))
    else:
        _warn_on_retained_matches(short_matches.join(drop_keys, KEY, "left_anti"))
    return corpus.join(drop_keys, KEY, "left_anti").select(original_columns(documents))
