"""Convert text to code point arrays and normalize it to word characters."""

import sys
import unicodedata
from functools import cache

import numpy as np

SPACE = 0x20

# Unicode planes at or above this code point contain no letters or digits.
_CODE_POINT_LIMIT = 0x40000


def code_points(texts: list[str]) -> np.ndarray:
    """Return the concatenated code points of all texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    table[:_CODE_POINT_LIMIT] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else SPACE
        )
        for character in map(chr, range(_CODE_POINT_LIMIT))
    ]
    return table


def normalize_code_points(codes: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase characters in the given major Unicode categories and map all others to spaces."""
    return _build_normalization_table(categories).take(codes)
