"""GPT-2 style pre-tokenization based on character classes.

Produces the same matches as ``SPLIT_PATTERN`` without allocating a Python object per match.
Character classes come from Arrow's Unicode tables.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import batches, spans
from skyledger.llm.letters import SPACE, code_points

# Contractions, then words, numbers and symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

# Python and Arrow treat these separators as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


@cache
def _build_char_class_table() -> np.ndarray:
    # Skip surrogates (not valid characters) and planes 4+ (no letters, numbers or whitespace).
    codes = np.r_[:0xD800, 0xE000:0x40000]
    characters = pa.array(map(chr, codes.tolist()), pa.string())
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        table[codes[predicate(characters).to_numpy(zero_copy_only=False)]] = char_class
    table[_INFORMATION_SEPARATORS] = _OTHER
    return table


def _mark_pre_token_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a pre-token."""
    classes = _build_char_class_table().take(codes)
    is_start = np.append(spans.mark_run_starts(classes), True)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[offsets] = True

    # Split off the last character of a whitespace run. A space attaches to the next pre-token.
    last_whitespace = np.flatnonzero(
        (classes == _WHITE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[codes[last_whitespace] == SPACE] + 1] = False
    is_start |= is_boundary

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[codes[matches + i] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[:-1]


def split_pre_tokens(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as bytes, and the offsets that delimit each text."""
    offsets = spans.sizes_to_offsets(list(map(len, texts)))
    is_start = _mark_pre_token_starts(code_points(texts), offsets)
    data, offsets = batches.flatten(pa.array(texts, pa.large_string()))
    # In UTF-8, every byte except a continuation byte starts a character.
    byte_mask = data & 0xC0 != 0x80
    byte_mask[byte_mask] = is_start
    starts = np.flatnonzero(byte_mask)
    return batches.unflatten(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )
