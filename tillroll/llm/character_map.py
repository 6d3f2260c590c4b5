"""Text normalization, such as NFKC, using a SentencePiece model's precompiled character map.

The tokenizers library can also load these maps, but applies them to whole graphemes, dropping the accents of any
letter it replaces. This implementation applies the longest matching rule at each position, as in model training.
"""

import re
import struct
from collections.abc import Sequence

# The map is a double-array trie of 32-bit units. These masks and shifts extract a unit's bit fields.
LABEL = 0x800000FF
HAS_VALUE = 1 << 8
IS_FAR = 1 << 9
VALUE = 0x7FFFFFFF
OFFSET_SHIFT, FAR_SHIFT = 10, 8


class CharacterMap:
    """Text normalizer backed by a precompiled character map.

    ``charsmap`` contains the trie's size in bytes, the trie, and then the null-terminated replacement strings.
    The strings in ``protected_tokens`` are never normalized.
    """

    def __init__(self, charsmap: bytes, protected_tokens: Sequence[str] = ()):
        longest_first = sorted(map(str.encode, protected_tokens), key=len, reverse=True)
        self._verbatim = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if protected_tokens
            else None
        )
        (trie_size,) = struct.unpack_from("<I", charsmap)
        self._units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
        self._replacements = charsmap[4 + trie_size :]

    def __call__(self, text: str) -> str:
        source = text.encode()
        result = bytearray()
        pos = 0
        while pos < len(source):
            replacement, pos = self._longest_rule(source, pos)
            result += replacement
        return result.decode()

    def _longest_rule(self, source: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset of the longest match at ``start``.

        If no rule matches, a single byte is passed through unchanged.
        """
        if self._verbatim and (protected_match := self._verbatim.match(source, start)):
            return protected_match[0], protected_match.end()
        longest_match = (source[start : start + 1], start + 1)
        node = _decode_offset(self._units[0])
        for pos in range(start, len(source)):
            node ^= source[pos]
            unit = self._units[node]
            if unit & LABEL != source[pos]:
                break
            node ^= _decode_offset(unit)
            if unit & HAS_VALUE:
                offset = self._units[node] & VALUE
                longest_match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    pos + 1,
                )
        return longest_match


def _decode_offset(unit: int) -> int:
    return unit >> OFFSET_SHIFT << (FAR_SHIFT if unit & IS_FAR else 0)
