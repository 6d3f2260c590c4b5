"""Cached per-word tokenization: split texts at boundaries no token can span, and encode each distinct word once.

Most of a corpus repeats a few hundred thousand words, so this saves most of a tokenizer's work. It also means that a
very long text is never passed to the tokenizer in one piece.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import balanced_ranges, get_data_bytes, get_offsets

BATCH_BYTES = 1 << 20
MEMO_BYTES, MEMO_WORDS = 16 << 20, 500_000
SPACE_MARKER = "▁"
# UTF-8 encodings of the non-ASCII characters that a tokenizer may treat as whitespace, as big-endian integers.
_UNICODE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), SPACE_MARKER]
MULTIBYTE_SPACE_CODES = [int.from_bytes(char.encode()) for char in _UNICODE_SPACES]


@dataclass(frozen=True)
class Boundaries:
    """Safe split points for a tokenizer: before any of ``separators`` that follows a visible character.

    ``adds_space`` indicates that the tokenizer prepends a space to its input. ``joined`` lists the byte pairs, as
    big-endian integers, that must never be split.
    """

    separators: bytes
    adds_space: bool = False
    joined: tuple[int, ...] = ()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` into a flat array of words, and return it with each text's offset into that array."""
        if self.adds_space:
            texts = with_leading_space(texts)
        data = get_data_bytes(texts)
        offsets = get_offsets(texts)
        split_points = np.flatnonzero(data <= max(self.separators, default=0))
        split_points = split_points[np.isin(data[split_points], list(self.separators))]
        split_points = split_points[
            ~np.isin(
                data[split_points - 1].astype(np.int32) << 8 | data[split_points],
                self.joined,
            )
        ]
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[split_points[_follows_visible_char(data, split_points)]] = True
        # Keep a trailing space with its word: on its own, it would be stripped as the tokenizer's prefix space and lost.
        is_word_start[offsets - 1] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, offsets)

    def inputs(self, words: pa.Array) -> list[str]:
        """Convert ``words`` from ``split`` to tokenizer inputs, stripping the prefix space if the tokenizer adds one."""
        stripped = pc.utf8_slice_codeunits(words, 1) if self.adds_space else words
        return stripped.to_numpy(zero_copy_only=False).tolist()


class BatchCache:
    """Applies ``compute`` to strings or byte strings in evenly sized batches and caches the results.

    When the cache exceeds ``MEMO_BYTES`` or ``MEMO_WORDS``, the newer half is evicted, as frequent words appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], batch_bytes: int = BATCH_BYTES
    ):
        self._compute = compute
        self._batch_bytes = batch_bytes
        self._keys = self._results = None

    def __call__(self, items: pa.Array) -> pa.Array:
        if self._keys is None:
            self._keys = pa.array([], items.type)
            self._results = self._compute(self._keys)
        ranges = balanced_ranges(get_offsets(items), self._batch_bytes) or [(0, 0)]
        return pa.concat_arrays(
            [self._look_up(items[start:end]) for start, end in ranges]
        )

    def _look_up(self, items: pa.Array) -> pa.Array:
        while (
            len(self._keys) > MEMO_WORDS
            or self._keys.nbytes + self._results.nbytes > MEMO_BYTES
        ):
            half = len(self._keys) // 2
            self._keys, self._results = self._keys[:half], self._results[:half]
        # Build the hash table on the batch and probe it with the cached keys, which would need a far larger table.
        encoded = items.dictionary_encode()
        batch_indices = pc.index_in(self._keys, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_new = cache_indices < 0
        new_keys = encoded.dictionary.filter(is_new)
        cache_indices[is_new] = len(self._keys) + np.arange(len(new_keys))
        self._keys, self._results = (
            pa.concat_arrays([self._keys, new_keys]),
            pa.concat_arrays([self._results, *self._computed(new_keys)]),
        )
        return self._results.take(cache_indices[encoded.indices])

    def _computed(self, items: pa.Array) -> list[pa.Array]:
        # Use smaller batches: a tokenizer's objects take about 100 times as much memory as the word itself.
        ranges = balanced_ranges(get_offsets(items), max(self._batch_bytes // 25, 1))
        return [self._compute(items[start:end]) for start, end in ranges]


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the tokenizers library's thread count. Each process sizes its thread pool only once, on first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def _follows_visible_char(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    previous_bytes = data[positions - 1]
    is_visible = previous_bytes > ord(" ")
    multibyte_indices = np.flatnonzero(previous_bytes >= 0x80)
    packed_bytes = sum(
        data.take(positions[multibyte_indices] - 1 - i, mode="clip").astype(np.int32)
        << 8 * i
        for i in range(3)
    )
    is_visible[multibyte_indices] = ~(
        np.isin(packed_bytes, MULTIBYTE_SPACE_CODES)
        | np.isin(packed_bytes & 0xFFFF, MULTIBYTE_SPACE_CODES)
    )
    return is_visible
