"""Spaced seeds over tokens (Ma, Tromp and Li, Bioinformatics 2002).

Two texts overlap where at least ``MIN_MATCHING_TOKENS`` of ``WINDOW_TOKENS`` aligned tokens match.
A *seed* is a hash of the tokens selected by a mask, and its *context* covers every window that
contains it. A *completed* seed hashes enough extra context tokens that a match proves an overlap.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa

from skyledger.llm import batches, spans
from skyledger.llm.batches import Batches, Columns, Tokens
from skyledger.llm.bloom import BloomFilter
from skyledger.llm.hashing import GOLDEN_RATIO_64, hash_words, mix64
from skyledger.llm.keyed import KEY_SCHEMA, take_keys
from skyledger.llm.letters import SPACE, code_points, normalize_code_points

WINDOW_TOKENS = 13
MIN_MATCHING_TOKENS = 10

# Items shorter than MIN_MATCHING_TOKENS must match in full. Below this length, a match could be
# coincidental.
MIN_ITEM_TOKENS = 8

# For any three substitutions in a 13-token window, at least one of these masks avoids all three.
MASKS = ("111101", "110111", "1101000011")

# Masks that cover an entire item shorter than MIN_ITEM_TOKENS, keyed by item length.
CONTIGUOUS_MASKS = {size: "1" * size for size in range(1, MIN_ITEM_TOKENS)}

TOKENS_BEFORE = WINDOW_TOKENS - min(map(len, MASKS))
CONTEXT_TOKENS = TOKENS_BEFORE + WINDOW_TOKENS
PAD_TOKEN = 0

SEED_SCHEMA = (
    f"{KEY_SCHEMA}, seed long, weight int, position int, tokens int, context array<int>"
)

# Kana and Han code points. These scripts do not use spaces, so each character is a token.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))

_SEEDS_AT_ONCE = 64 << 10
_COMPLETION_BATCH_SIZE = 128

# A mask and a columnar batch of the seeds generated with it.
type Seeds = tuple[str, dict[str, np.ndarray]]


def _hash_tokens(texts: pa.Array) -> Tokens:
    """Hash each lowercased run of letters, marks and digits. Returns hashes and offsets."""
    strings = batches.decode_texts(texts)
    offsets = spans.sizes_to_offsets(list(map(len, strings)))
    codes = normalize_code_points(code_points(strings), "LMN")
    cjk_indices = np.flatnonzero(codes >= _CJK_RANGES[0][0])
    candidates = codes[cjk_indices]
    cjk_indices = cjk_indices[
        np.any(
            [(candidates >= low) & (candidates <= high) for low, high in _CJK_RANGES],
            axis=0,
        )
    ]
    words = spans.runs(
        codes != SPACE, np.concatenate([offsets, cjk_indices, cjk_indices + 1])
    )
    hashes = hash_words(codes.view(np.uint8), 4 * words.starts, 4 * words.ends)
    return hashes, words.offsets[: len(offsets)]


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def seeds_of(
    texts: Batches, wanted: BloomFilter | None = None, masks: Collection[str] = MASKS
) -> Iterator[Seeds]:
    """Yield the seeds of keyed texts with their contexts, optionally filtered by ``wanted``."""
    context_offsets = np.arange(-TOKENS_BEFORE, WINDOW_TOKENS)
    for chunk in batches.chunks(texts):
        tokens, offsets = batches.tokenize_in_chunks(_hash_tokens, chunk["text"])
        short_hashes = (tokens >> 32 | 1).astype(np.int32)
        for batch_start, mask in product(range(0, len(tokens), _SEEDS_AT_ONCE), masks):
            num_seeds = np.clip(
                len(tokens) - batch_start - len(mask) + 1, 0, _SEEDS_AT_ONCE
            )
            seeds = np.full(num_seeds, int(mask, 2), np.uint64)
            for position in _mask_positions(mask):
                seeds *= GOLDEN_RATIO_64
                seeds += tokens[batch_start + position :][:num_seeds]
            starts = batch_start + (
                wanted.accepted([seeds]) if wanted else np.arange(num_seeds)
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + len(mask) <= offsets[rows + 1]
            starts, rows = starts[in_bounds], rows[in_bounds]
            context_indices = starts[:, None] + context_offsets
            is_valid = (context_indices >= offsets[rows, None]) & (
                context_indices < offsets[rows + 1, None]
            )
            is_valid &= context_offsets >= len(mask) - WINDOW_TOKENS
            columns = {
                "seed": seeds[starts - batch_start],
                "weight": np.full(len(starts), mask.count("1")),
                "position": starts - offsets[rows],
                "tokens": np.diff(offsets)[rows],
                "context": np.where(
                    is_valid, short_hashes[context_indices * is_valid], PAD_TOKEN
                ),
            }
            yield mask, take_keys(chunk, rows) | columns


def whole_seeds(texts: Batches) -> Iterator[Seeds]:
    """Yield one seed covering all tokens of each keyed text shorter than ``MIN_ITEM_TOKENS``."""
    for mask, columns in seeds_of(texts, masks=CONTIGUOUS_MASKS.values()):
        covers_text = columns["tokens"] == len(mask)
        yield mask, {name: column[covers_text] for name, column in columns.items()}


@cache
def _completions(mask: str) -> np.ndarray:
    """Return a boolean matrix with a column per set of extra positions that completes a match."""
    seed_positions = {TOKENS_BEFORE + pos for pos in _mask_positions(mask)}
    completions = set()
    for weight in range(MIN_ITEM_TOKENS, WINDOW_TOKENS + 1):
        width = WINDOW_TOKENS if weight >= MIN_MATCHING_TOKENS else weight
        for start in range(TOKENS_BEFORE + len(mask) - width, TOKENS_BEFORE + 1):
            free_positions = sorted(set(range(start, start + width)) - seed_positions)
            completions.update(
                combinations(free_positions, weight - len(seed_positions))
            )
    return np.array(
        [
            [pos in completion for completion in sorted(completions)]
            for pos in range(CONTEXT_TOKENS)
        ]
    )


def complete(
    seed_batches: Iterable[Seeds],
    hot_seeds: BloomFilter,
    wanted: BloomFilter | None = None,
) -> Iterator[Seeds]:
    """Replace each seed in ``hot_seeds`` with its completions, optionally filtered by ``wanted``."""
    position_bits = np.arange(CONTEXT_TOKENS, dtype=np.uint64) << 32
    for mask, columns in seed_batches:
        completions, hot_indices = _completions(mask), hot_seeds.accepted(
            [columns["seed"]]
        )
        yield mask, {
            name: np.delete(column, hot_indices, axis=0)
            for name, column in columns.items()
        }
        for batch_start in range(0, len(hot_indices), _COMPLETION_BATCH_SIZE):
            indices = hot_indices[batch_start : batch_start + _COMPLETION_BATCH_SIZE]
            contexts = columns["context"][indices]
            seeds = (
                columns["seed"][indices, None]
                + mix64(contexts.view(np.uint32) | position_bits) @ completions
            )
            rows, completion_ids = np.nonzero(~((contexts == PAD_TOKEN) @ completions))
            if wanted:
                accepted = wanted.accepted([seeds[rows, completion_ids]])
                rows, completion_ids = rows[accepted], completion_ids[accepted]
            expanded = {name: column[indices[rows]] for name, column in columns.items()}
            weights = expanded["weight"] + completions.sum(axis=0)[completion_ids]
            yield mask, expanded | {
                "seed": seeds[rows, completion_ids],
                "weight": weights,
            }


def to_seed_rows(seed_batches: Iterable[Seeds]) -> Iterator[Columns]:
    """Convert seed batches to columns matching ``SEED_SCHEMA``."""
    for _, columns in seed_batches:
        contexts = pa.FixedSizeListArray.from_arrays(
            columns["context"].ravel(), CONTEXT_TOKENS
        )
        yield columns | {"context": contexts}
