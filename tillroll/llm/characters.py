"""Conversion of text to code point arrays with case and punctuation normalized."""

import sys
import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")
# A lone surrogate never occurs in valid text, so it can safely delimit concatenated texts. It normalizes to 0.
SEPARATOR = "\ud800"


def normalize_chars(text: str) -> np.ndarray:
    """Return one code point per character: lowercased for letters, marks and digits, and a space otherwise."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _build_normalization_table(
        0xFFFF if codes.max(initial=0) <= 0xFFFF else sys.maxunicode
    ).take(codes)


@cache
def _build_normalization_table(max_code_point: int) -> np.ndarray:
    chars = map(chr, range(max_code_point + 1))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in chars
    )
    table = np.fromiter(normalized, np.uint32)
    table[ord(SEPARATOR)] = 0
    return table
