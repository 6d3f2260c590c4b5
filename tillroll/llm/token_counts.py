"""Per-document token counts. Only the counts are returned from the Python workers, and no shuffle is needed."""

import itertools
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.batches import balanced_ranges, map_column, get_offsets, sanitize_text
from tillroll.llm.words import (
    BATCH_BYTES,
    Boundaries,
    BatchCache,
    sum_segments,
    set_tokenizer_threads,
)

TokenLengthsFn = Callable[[list[str]], list[int]]
TokenizerLoader = Callable[[bytes], tuple[TokenLengthsFn, list[str]]]

# Splitting strategies, from finest to coarsest. The last one doesn't split at all.
BOUNDARIES = (
    Boundaries(b" \t\n\r"),
    Boundaries(b" "),
    Boundaries(b" ", adds_space=True),
    Boundaries(b""),
)
# Matches a token with a space after non-whitespace. Byte-level vocabularies encode a space as Ġ, SentencePiece as ▁.
MULTIWORD_TOKEN_PATTERN = re.compile("[^ Ġ▁ĊĉčÂł][ Ġ▁]")
# Combinations of each kind of word ending, whitespace and word start, used to validate a splitting strategy.
PROBE_TEXTS = [
    "".join(parts)
    for parts in itertools.product(
        ["the", " It", "12", "end.", "é", "中", "'"],
        [" ", "  ", "\n", "\n\n", " \n", "\r\n", "\t", "\u00a0 "],
        ["", "the", "'s", "34", "(x)", "\u0301", "文 a "],
    )
]


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    batch_bytes: int = BATCH_BYTES,
    text_column: str = "text",
    output_column: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each full text, or 0 for null or empty text. Rows are otherwise unchanged.

    ``tokenizer_path`` points to a tokenizers ``.json`` file or a SentencePiece ``.model`` file, and only needs to exist
    on the driver. No special tokens, padding or truncation are applied, and special token strings in a text follow the
    library's default handling. Texts are encoded in batches of about ``batch_bytes``. Long texts are split at word
    boundaries if that is verified to preserve the tokenization; a span without such a boundary is encoded whole.
    """
    counter = TokenCounter(Path(tokenizer_path), batch_bytes)
    return documents.withColumn(
        output_column,
        map_column(documents.sparkSession, sanitize_text(text_column), counter, "long"),
    )


class TokenCounter:
    """Counts the tokens in an Arrow array of texts. The tokenizer is rebuilt on first use in each process."""

    def __init__(self, path: Path, batch_bytes: int = BATCH_BYTES):
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        self._load = _load_json if path.suffix == ".json" else _load_model
        self._content = path.read_bytes()
        self._batch_bytes = batch_bytes
        self.boundaries = _choose_safe_boundaries(*self._load(self._content))

    def __call__(self, texts: pa.Array) -> pa.Array:
        count_cache = _get_token_count_cache(
            self._load, self._content, self.boundaries, self._batch_bytes
        )
        counts = np.zeros(len(texts), np.int64)
        for start, end in balanced_ranges(get_offsets(texts), self._batch_bytes):
            words, offsets = self.boundaries.split(texts[start:end])
            counts[start:end] = sum_segments(count_cache(words).to_numpy(), offsets)
        return pa.array(counts)


@lru_cache(maxsize=1)
def _get_token_count_cache(
    loader: TokenizerLoader, content: bytes, boundaries: Boundaries, batch_bytes: int
) -> BatchCache:
    """Return this Python worker's per-word token count cache, reusing it and its tokenizer across tasks."""
    set_tokenizer_threads(1)
    count_tokens, _ = loader(content)
    return BatchCache(
        lambda words: pa.array(count_tokens(boundaries.inputs(words)), pa.int32()),
        batch_bytes,
    )


def _load_json(content: bytes) -> tuple[TokenLengthsFn, list[str]]:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def count_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return count_tokens, list(tokenizer.get_vocab())


def _load_model(content: bytes) -> tuple[TokenLengthsFn, list[str]]:
    processor = SentencePieceProcessor(model_proto=content)

    def count_tokens(texts: list[str]) -> list[int]:
        return list(map(len, processor.encode(texts, num_threads=1)))

    return count_tokens, processor.id_to_piece(list(range(len(processor))))


def _choose_safe_boundaries(
    count_tokens: TokenLengthsFn, vocabulary: list[str]
) -> Boundaries:
    def preserves_counts(boundaries: Boundaries) -> bool:
        words, offsets = boundaries.split(pa.array(PROBE_TEXTS))
        return sum_segments(
            np.array(count_tokens(boundaries.inputs(words))), offsets
        ).tolist() == count_tokens(PROBE_TEXTS)

    if any(map(MULTIWORD_TOKEN_PATTERN.search, vocabulary)):
        return BOUNDARIES[-1]
    return next(filter(preserves_counts, BOUNDARIES))
