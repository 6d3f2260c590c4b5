"""Benchmark contamination detection, including items that were reformatted or slightly edited.

A passage of m characters that occurs with at most k edits keeps at least m + 1 - q(k + 1) of its q-grams (Jokinen and
Ukkonen, 1991), and these lie on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore counted
in overlapping diagonal bands (Rasmussen et al., 2006), and only bands that reach this threshold are aligned. The filter
has no false negatives. The benchmark is sent to executors in size-limited blocks, one per pass over the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    collect_set,
    explode,
    sha2,
    sort_array,
    struct,
)

from tillroll.llm.batches import (
    balanced_ranges,
    concatenated_ranges,
    map_column,
    get_offsets,
    sanitize_text,
)
from tillroll.llm.characters import SEPARATOR, SPACE, normalize_chars
from tillroll.sources import files
from tillroll.sources.scratch import materialize, new_scratch_path

LEAKS_TYPE = "array<struct<item_id: long, edits: int, end: long>>"
LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "end": pa.int64()})
)
MAX_GRAM_LENGTH = 8
SCAN_CHARS = 1 << 17
# Each hit is packed into one integer, with the passage index at this bit offset and the diagonal in the lower bits.
PASSAGE_SHIFT = 24
MAX_HITS_AT_ONCE = 1 << 22
ALIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection. Lengths are measured after lowercasing and collapsing non-word runs to one space.

    Items are split into passages of ``passage_chars`` with 50% overlap; a shorter item is a single passage. A passage
    matches if it occurs with at most ``edit_rate`` insertions, deletions and substitutions per character. Items
    shorter than ``min_chars`` are ignored because they would match clean text by chance.
    """

    passage_chars: int = 96
    edit_rate: float = 0.1
    min_chars: int = 24

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5
            and 1 <= self.min_chars <= self.passage_chars <= 4096
        ):
            raise ValueError(
                "Expected 0 <= edit_rate < 0.5 and 1 <= min_chars <= passage_chars <= 4096"
            )


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 1 << 20,
    output: str = "leaks",
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) with a passage in each document's ``text``.

    Each leak holds the ``item_id``, the edit distance of its best match (``edits``), and the end character offset of
    the first such match. The array is sorted, and is empty for null or empty text. Duplicate benchmark rows count once.

    The benchmark can be any size: a task receives at most ``block_bytes`` of it, or one oversized item. A single block
    needs no shuffle; leaks from additional blocks are materialized and joined back on the hash of the text.
    """
    spark = documents.sparkSession
    text = sanitize_text("text")
    finders = (
        LeakFinder(block, config)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    leak_cols = (map_column(spark, text, finder, LEAKS_TYPE) for finder in finders)
    leaks = next(leak_cols, array().cast(LEAKS_TYPE))
    scratch_path = new_scratch_path(spark, "leaks")
    digest = sha2(text, 256)
    for col in leak_cols:
        documents.select(
            digest.alias("digest"), explode(col).alias("leak")
        ).write.parquet(scratch_path, mode="append")
    if not files.exists(spark, scratch_path):
        return documents.withColumn(output, sort_array(array_distinct(leaks)))
    # A text has at most one leak per benchmark item.
    grouped_df = (
        spark.read.parquet(scratch_path)
        .groupBy("digest")
        .agg(collect_set("leak").alias("more"))
    )
    docs_df = documents.withColumn(output, leaks)
    extra_df = materialize(grouped_df, "leaks")
    all_leaks = sort_array(
        array_union(docs_df[output], coalesce(extra_df["more"], array()))
    )
    other_cols = [docs_df[f"`{name}`"] for name in docs_df.columns if name != output]
    return docs_df.join(extra_df, digest == extra_df["digest"], "left").select(
        *other_cols, all_leaks.alias(output)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark leak, leaving the remaining rows unchanged."""
    packed_df = documents.select("text", struct("*").alias("row"))
    return (
        with_leaks(packed_df, benchmark, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


class Passages:
    """Passages from a block of benchmark items, stored as rows of normalized code points."""

    def __init__(self, texts: list[str], config: MatchConfig):
        item_passages = [
            (item, passage)
            for item, text in enumerate(texts)
            for passage in _passages(text, config)
        ]
        self.items = np.array([item for item, _ in item_passages], np.int64)
        self.lengths = np.array(
            [len(passage) for _, passage in item_passages], np.int64
        )
        self.budgets = (self.lengths * config.edit_rate + 1e-9).astype(np.int64)
        self.codes = np.zeros((len(item_passages), config.passage_chars), np.uint32)
        for row, (_, passage) in zip(self.codes, item_passages):
            row[: len(passage)] = passage
        # Longer q-grams give fewer false positives, as long as one shared word is not enough to reach the threshold.
        gram_lengths = ((self.lengths + 1) // (self.budgets + 2)).clip(
            1, MAX_GRAM_LENGTH
        )
        self.indexes = [
            GramIndex(self, np.flatnonzero(gram_lengths == q), int(q))
            for q in np.unique(gram_lengths)
        ]

    def align(
        self,
        codes: np.ndarray,
        passage_ids: np.ndarray,
        min_diagonals: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Compute each passage's banded edit distance for ``width`` end diagonals, starting at ``min_diagonals``."""
        lengths = self.lengths[passage_ids]
        band_offsets = np.arange(width, dtype=np.int16)[:, None]
        windows = codes.take(
            min_diagonals + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        edits = np.zeros((width, len(passage_ids)), np.int16)
        distances = edits.copy()
        for row, expected in enumerate(self.codes[passage_ids, : lengths.max()].T):
            next_edits = edits + (windows[row : row + width] != expected)
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            edits = (
                np.minimum.accumulate(next_edits - band_offsets, axis=0) + band_offsets
            )
            np.copyto(distances, edits, where=lengths == row + 1)
        return distances


class GramIndex:
    """Inverted index of hashed q-grams for a subset of passages. Hash collisions can only add candidates."""

    def __init__(self, passages: Passages, passage_ids: np.ndarray, q: int):
        counts = passages.lengths[passage_ids] - q + 1
        gram_passage_ids = np.repeat(passage_ids, counts)
        offsets = concatenated_ranges(np.zeros_like(counts), counts)
        self._gram = q
        self._bits = min(int(counts.sum()).bit_length() + 4, 22)
        self._budgets = passages.budgets
        self._bounds = passages.lengths + 1 - q * (passages.budgets + 1)
        self._lowest_bound = self._bounds[passage_ids].min()
        self._reach = 2 * passages.codes.shape[1]
        slots = self._slots(passages.codes.ravel())[
            gram_passage_ids * passages.codes.shape[1] + offsets
        ]
        self._entries = ((gram_passage_ids << PASSAGE_SHIFT) - offsets)[
            np.argsort(slots)
        ]
        self._starts = np.append(
            0, np.cumsum(np.bincount(slots, minlength=1 << self._bits))
        ).astype(np.int32)
        self._is_used = self._starts[1:] > self._starts[:-1]

    def bands(self, codes: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return the first hit of each band whose hit count reaches its passage's q-gram threshold."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._is_used[slots] & (codes > 0))
        starts = self._starts[slots[positions]]
        counts = self._starts[slots[positions] + 1] - starts
        if counts.sum() > MAX_HITS_AT_ONCE and len(codes) > 4 * self._reach:
            mid = len(codes) // 2
            return np.union1d(
                self.bands(codes[: mid + self._reach], offset),
                self.bands(codes[mid:], offset + mid),
            )
        hits = self._entries[concatenated_ranges(starts, counts)] + np.repeat(
            positions + offset, counts
        )
        hits.sort()
        end_hits = hits[self._lowest_bound - 1 :]
        band_starts = np.flatnonzero(
            end_hits - hits[: len(end_hits)] <= self._budgets.max()
        )
        passage_ids = hits[band_starts] >> PASSAGE_SHIFT
        hit_counts = (
            np.searchsorted(
                hits, hits[band_starts] + self._budgets[passage_ids], side="right"
            )
            - band_starts
        )
        return hits[band_starts[hit_counts >= self._bounds[passage_ids]]]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram starting at each position, packing the low bytes of its characters into one integer."""
        low_bytes = np.concatenate(
            [codes, np.zeros(MAX_GRAM_LENGTH, np.uint32)],
            dtype=np.uint8,
            casting="unsafe",
        )
        grams = np.ndarray(len(codes), "<u8", low_bytes, strides=(1,)) << np.uint64(
            8 * (MAX_GRAM_LENGTH - self._gram)
        )
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams >>= np.uint64(64 - self._bits)
        return grams.view(np.int64)


class LeakFinder:
    """Searches Arrow string arrays for one block of benchmark items. The index is built lazily on first use."""

    def __init__(self, items: list[tuple[int, str]], config: MatchConfig):
        self._items, self._matching = items, config
        # Texts are concatenated with this much padding so that no band spans two of them.
        self._gap = (
            config.passage_chars
            + 4 * math.ceil(config.passage_chars * config.edit_rate)
            + 4
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        best_matches = [{} for _ in range(len(texts))]
        padded_offsets = get_offsets(texts) + self._gap * np.arange(len(texts) + 1)
        for batch_start, batch_end in balanced_ranges(padded_offsets, 16 * SCAN_CHARS):
            batch = texts[batch_start:batch_end].to_pylist()
            starts = np.cumsum([0, *(len(text) + self._gap for text in batch)])
            for item, edits, pos in self._matches((SEPARATOR * self._gap).join(batch)):
                row = np.searchsorted(starts, pos, side="right") - 1
                # Clamp the end offset for passages truncated by the end of the text.
                match = (edits, min(int(pos - starts[row]) + 1, len(batch[row])))
                best_matches[batch_start + row][item] = min(
                    match, best_matches[batch_start + row].get(item, match)
                )
        leaks = [
            [(self._items[item][0], *match) for item, match in matches.items()]
            for matches in best_matches
        ]
        return pa.array(leaks, LEAKS_ARROW_TYPE)

    @cached_property
    def _passages(self) -> Passages:
        return Passages([text for _, text in self._items], self._matching)

    def _matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, edit distance, last character position) for the best match in each candidate band."""
        passages = self._passages
        max_edits = int(passages.budgets.max(initial=0))
        for codes, positions in (
            _iter_normalized_chunks(text, self._gap) if passages.indexes else ()
        ):
            bands = np.concatenate([index.bands(codes) for index in passages.indexes])
            # Merge nearby bands into a single alignment region.
            regions = np.unique(bands - bands % (1 << PASSAGE_SHIFT) % (max_edits + 1))
            for start in range(0, len(regions), ALIGNMENT_BATCH_SIZE):
                passage_ids, diagonals = np.divmod(
                    regions[start : start + ALIGNMENT_BATCH_SIZE], 1 << PASSAGE_SHIFT
                )
                distances = passages.align(
                    codes, passage_ids, diagonals - max_edits, 3 * max_edits + 1
                )
                edits = distances.min(axis=0)
                ends = (
                    diagonals
                    - max_edits
                    + distances.argmin(axis=0)
                    + passages.lengths[passage_ids]
                    - 1
                )
                is_match = edits <= passages.budgets[passage_ids]
                match_ends = positions.take(ends[is_match] - self._gap, mode="clip")
                yield from zip(
                    passages.items[passage_ids[is_match]].tolist(),
                    edits[is_match].tolist(),
                    match_ends.tolist(),
                )


def _iter_normalized_chunks(
    text: str, margin: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield overlapping chunks of normalized text, zero-padded on both sides, with their source character positions."""
    codes = np.zeros(0, np.uint32)
    positions = np.zeros(0, np.int64)
    padding = np.zeros(margin, np.uint32)
    for start in range(0, len(text), SCAN_CHARS):
        chunk = normalize_chars(text[start : start + SCAN_CHARS])
        indices = _collapsed_space_indices(chunk, after_space=SPACE in codes[-1:])
        codes = np.append(codes[-margin:], chunk[indices])
        positions = np.append(positions[-margin:], indices + start)
        yield np.concatenate([padding, codes, padding]), positions


def _collapsed_space_indices(codes: np.ndarray, after_space: bool) -> np.ndarray:
    is_non_space = codes != SPACE
    return np.flatnonzero(is_non_space | np.append(not after_space, is_non_space[:-1]))


def _passages(text: str, config: MatchConfig) -> list[np.ndarray]:
    normalized = normalize_chars(f"{text} ")
    codes = normalized[_collapsed_space_indices(normalized, after_space=True)][:-1]
    if len(codes) < config.min_chars:
        return []
    last_start = max(len(codes) - config.passage_chars, 0)
    starts = (
        np.linspace(0, last_start, math.ceil(2 * last_start / config.passage_chars) + 1)
        .round()
        .astype(int)
    )
    return [codes[start : start + config.passage_chars] for start in starts]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text")
    ).toLocalIterator():
        item_bytes = len(text.encode()) + 16
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += item_bytes
    if block:
        yield block
