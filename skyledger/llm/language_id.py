"""Language identification by rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile ranks the most frequent letter n-grams of a text or language. Each document is assigned
the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import batches, spans
from skyledger.llm.batches import Batches, Columns
from skyledger.llm.letters import SPACE, code_points, normalize_code_points
from skyledger.operators.salting import compute_salt

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Limits the number of profiles collected to the driver and broadcast.
MOST_LANGUAGES = 2_000

_SYMBOLS_PER_BATCH = 256 << 10
_TRAINING_CHUNK_BYTES = 4 << 20
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram codes per language, most frequent first, and the maximum profile size."""

    grams: dict[str, np.ndarray]
    size: int


def _encode_ngrams(symbols: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return ``group << 32 | code`` for each n-gram starting at a position covered by ``groups``.

    N-grams stay within a word and its surrounding spaces. The code is the n-gram's length
    followed by a hash, so shorter n-grams rank first when frequencies are tied.
    """
    is_letter = symbols != SPACE
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    in_word = is_letter
    keys = []
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ symbols[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size == 1:
            valid = is_letter
        elif size == 2:
            valid = is_letter[:-1] | is_letter[1:]
            in_word = is_letter[1:]
        else:
            valid = in_word[:-1]
            in_word = valid & is_letter[size - 1 :]
        starts = np.flatnonzero(valid[: len(groups)])
        keys.append(groups[starts] << 32 | (hashes[starts] >> 3 | size << 29))
    return np.concatenate(keys)


def _count_ngrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams per group of texts. Return the sorted keys and their counts."""
    padded = [f" {text} " for text in batches.decode_texts(texts)]
    codes = code_points(padded)
    groups = np.repeat(groups.astype(np.uint32), list(map(len, padded)))
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for start in range(0, len(codes), _SYMBOLS_PER_BATCH):
        end = start + _SYMBOLS_PER_BATCH
        symbols = normalize_code_points(codes[start : end + MAX_NGRAM_LENGTH - 1], "L")
        ngrams = _encode_ngrams(symbols, groups[start:end].astype(np.uint64))
        batch_keys, batch_counts = np.unique(ngrams, return_counts=True)
        if start:
            keys, inverse = np.unique(
                np.concatenate([keys, batch_keys]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, batch_counts])
            ).astype(np.int64)
        else:
            keys, counts = batch_keys, batch_counts
    return keys, counts


def _count_ngrams_by_language(labelled: Batches) -> Iterator[Columns]:
    for chunk in batches.chunks(labelled, _TRAINING_CHUNK_BYTES):
        languages = chunk["lang"].dictionary_encode()
        keys, counts = _count_ngrams(chunk["text"], languages.indices.to_numpy())
        yield {
            "lang": languages.dictionary.take(keys >> 32),
            "gram": keys & 0xFFFFFFFF,
            "count": counts,
        }


def learn_profiles(labelled: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams for each ``lang``, counted over the full ``text``.

    Rows with a null label or no letters are ignored. Raises ``ValueError`` if there are more
    than ``MOST_LANGUAGES`` labels.
    """
    training_df = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"),
        batches.to_utf8_bytes("text").alias("text"),
    )
    # Two-stage top-k: find the top n-grams per salt bucket, then merge the buckets per language.
    by_frequency = Window.partitionBy("lang", "share").orderBy("rarity", "gram")
    top_ngrams = F.slice(F.sort_array(F.flatten(F.collect_list("leaders"))), 1, size)
    profiles = (
        batches.map_batches(
            training_df, _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg((-F.sum("count")).alias("rarity"))
        .withColumn("share", compute_salt("gram"))
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= size)
        .groupBy("lang", "share")
        .agg(F.collect_list(F.struct("rarity", "gram")).alias("leaders"))
        .groupBy("lang")
        .agg(top_ngrams["gram"].alias("grams"))
        .orderBy("lang")
        .take(MOST_LANGUAGES + 1)
    )
    if len(profiles) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} distinct values")
    return LanguageProfiles(
        {row.lang: np.array(row.grams, np.uint32) for row in profiles}, size
    )


def _document_profiles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top n-gram codes in rank order and the offsets that delimit each text."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)))
    row_indices = keys >> 32
    # Pack row, count and code into one uint64. They fit because a chunk has few rows or short ones.
    count_bits = 32 - (len(texts) - 1).bit_length()
    inverted_counts = (1 << count_bits) - 1 - counts.view(np.uint64)
    ranked = np.sort(
        (row_indices << count_bits | inverted_counts) << 32 | keys & 0xFFFFFFFF
    )
    offsets = np.searchsorted(row_indices.view(np.int64), np.arange(len(texts) + 1))
    sizes = np.minimum(np.diff(offsets), size)
    return ranked[spans.ranges(offsets[:-1], sizes)].astype(
        np.uint32
    ), spans.sizes_to_offsets(sizes)


def _classify(
    texts: pa.Array, profiles: LanguageProfiles, doc_profile_size: int
) -> Columns:
    codes, offsets = _document_profiles(texts, min(doc_profile_size, profiles.size))
    sizes = np.diff(offsets)
    doc_ranks = spans.ranges(0, sizes)
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    similarities = [np.where(sizes > 0, -1, 1)]
    for ngrams in profiles.grams.values():
        _, match_idx, match_ranks = np.intersect1d(
            unique_codes, ngrams, True, return_indices=True
        )
        lang_ranks = np.full(len(unique_codes), 2 * profiles.size)
        lang_ranks[match_idx] = match_ranks
        rank_distances = np.minimum(
            np.abs(lang_ranks[inverse] - doc_ranks), profiles.size
        )
        similarities.append(
            sizes * profiles.size - spans.totals(rank_distances, offsets)
        )
    best = np.argmax(similarities, axis=0)
    return {
        "lang_pred": pa.array([UNDETERMINED, *profiles.grams]).take(best),
        "score": (best > 0)
        * np.max(similarities, axis=0)
        / np.maximum(sizes * profiles.size, 1),
    }


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based only on the full ``text``, without a shuffle.

    The distance is the sum of rank differences over the text's ``doc_profile_size`` most frequent
    n-grams. An n-gram missing from the language profile incurs a penalty equal to the profile
    size. ``score`` ranges from 1 (zero distance) to 0 (maximum distance). Ties go to the language
    whose name sorts first.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if there are
    no language profiles. Long texts are processed in bounded chunks.
    """
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)
    return batches.add_computed_columns(
        documents,
        lambda chunk: _classify(chunk["text"], profiles_bc.value, doc_profile_size),
        "lang_pred string, score double",
        text=batches.to_utf8_bytes("text"),
    )
