"""URL allowlists and blocklists, applied with Bloom filter cascades.

Each URL has only a few candidate keys: a host suffix followed by a path prefix. The cascade of
rules is built to be exact over the candidate keys of all pages. Pages are then evaluated within
their partitions, with no join or shuffle, so a hot host causes no skew.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import unique_column_name
from skyledger.llm.bloom import Cascade, to_filter_keys
from skyledger.llm.spans import sizes_to_offsets
from skyledger.llm.workers import prepare_workers
from skyledger.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_key(key: Column) -> Column:
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``. Both are empty if it is null or lacks ``://``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/|\z)")
    return rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        _hash_key(F.concat(host, path)).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Return a page's candidate keys for the host label counts and path lengths in ``rules``.

    Each candidate is a struct that sorts by key length, then by host length.
    """
    rule_sizes = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    hosts = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    paths = F.array_distinct(
        F.transform(path_lengths, lambda length: F.left("path", length))
    )

    def build_candidate(host: Column, path: Column) -> Column:
        key = F.concat(host, path)
        return F.struct(
            F.length(key).alias("all"), F.length(host).alias("host"), key.alias("key")
        )

    def build_host_candidates(host: Column) -> Column:
        return F.transform(paths, lambda path: build_candidate(host, path))

    return F.flatten(F.transform(F.array_distinct(hosts), build_host_candidates))


def _update_longest_match(
    pages: DataFrame, rules: DataFrame, match_col: str
) -> DataFrame:
    """Store each page's longest matching rule in ``match_col``, unless it holds a longer one."""
    candidates_col = unique_column_name()
    hashes_col = unique_column_name()
    verdicts_col = unique_column_name()
    pages = pages.withColumn(candidates_col, _candidate_keys(rules))
    pages = pages.withColumn(
        hashes_col, F.transform(F.col(candidates_col)["key"], _hash_key)
    )
    rule_keys = rules.select("key.*")
    broadcast_cascades = pages.sparkSession.sparkContext.broadcast(
        (
            Cascade.build(rule_keys, universe=pages.select(F.inline(hashes_col))),
            Cascade.build(
                rules.filter(F.col("verdict") == BLOCK).select("key.*"),
                universe=rule_keys,
            ),
        )
    )

    @F.arrow_udf("array<boolean>")
    def lookup_verdicts(hash_lists: pa.Array) -> pa.Array:
        keys = to_filter_keys(pa.RecordBatch.from_struct_array(hash_lists.flatten()))
        has_rule, is_blocked = (
            cascade.contains(keys) for cascade in broadcast_cascades.value
        )
        offsets = sizes_to_offsets(hash_lists.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(offsets, pa.array(is_blocked, mask=~has_rule))

    def build_match(candidate: Column, is_blocked: Column) -> Column:
        return F.when(
            is_blocked.isNotNull(),
            F.struct(candidate.alias("rule"), is_blocked.alias("blocks")),
        )

    longest_match = F.array_max(F.zip_with(candidates_col, verdicts_col, build_match))
    return (
        # Mark the UDF nondeterministic so the optimiser cannot inline it into the lambdas.
        pages.withColumn(verdicts_col, lookup_verdicts.asNondeterministic()(hashes_col))
        .withColumn(match_col, F.greatest(match_col, longest_match))
        .drop(candidates_col, hashes_col, verdicts_col)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 20_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest match takes precedence, with ties going to the
    longer host, then to the block rule. If nothing matches, as for a null URL, ``rule`` is null
    and the verdict is ``default``.

    A null rule path is treated as empty and matches every path. Rules with no host, an unknown
    verdict or a non-empty path without a leading slash are ignored. Duplicate rules count once;
    duplicate pages are preserved.

    Keys are compared by 128-bit hash. ``pages`` is read twice and must not change between reads.
    More than ``rules_per_pass`` rules are applied in several passes to bound the broadcast size.
    """
    prepare_workers(pages.sparkSession)
    rules = materialize(_prepare_rules(rules), "url-rules")
    num_passes = max(1, math.ceil(rules.count() / rules_per_pass))
    match_col = unique_column_name()
    pages = split_urls(pages).withColumn(match_col, F.lit(None))
    best_match = F.col(match_col)
    for pass_idx in range(num_passes):
        if pass_idx:
            pages = materialize(pages, "judged-pages")
        pass_rules = rules.filter(F.pmod("key.high", F.lit(num_passes)) == pass_idx)
        pages = _update_longest_match(pages, pass_rules, match_col)
    verdict = (
        F.when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return pages.withColumns(
        {"rule": best_match["rule"]["key"], "verdict": verdict}
    ).drop(match_col)
