"""SentencePiece encoding and decoding with the tokenizers library, verified against the reference implementation."""

import itertools
import operator
from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillroll.llm.batches import (
    balanced_ranges,
    map_batches,
    get_offsets,
    sanitize_text,
)
from tillroll.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    NO_DUMMY_PREFIX_SPEC,
    PieceModel,
    parse_model,
    rebuild_tokenizer,
)
from tillroll.llm.words import (
    BATCH_BYTES,
    SPACE_MARKER,
    Boundaries,
    BatchCache,
    sum_segments,
    set_tokenizer_threads,
    with_leading_space,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    documents: DataFrame,
    model_file: str,
    verify: bool = True,
    threads: int = 2,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id and the ``token_ids`` of its full ``text``, which are empty for null or empty text.

    No BOS or EOS token is added, and special token strings are treated as plain text. With ``verify``, ``parity``
    reports whether SentencePiece produces the same ids for every word, and ``round_trip`` whether the ids decode to
    the input. The round trip fails if the model normalises the text, or if it contains the space marker ▁.
    Without ``verify``, both columns are null.

    ``model_file`` only needs to exist on the driver. Each task encodes its batches using ``threads`` threads.
    """
    model_bytes = _read_validated_model(model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(model_bytes, verify, threads)
        for batch in _rebatch_by_size(batches, BATCH_BYTES):
            texts = batch.column(1)
            token_ids, parity = codec.encode(texts)
            round_trip = pc.equal(codec.decode(token_ids), texts) if verify else parity
            yield pa.record_batch(
                [batch.column(0), token_ids, parity, round_trip], names=output_columns
            )

    output_columns = [id_column, "token_ids", "parity", "round_trip"]
    schema = f"{_column_ddl(documents, id_column)}, token_ids array<int>, parity boolean, round_trip boolean"
    return map_batches(
        documents.select(id_column, sanitize_text("text").alias("text")),
        encode_batches,
        schema,
    )


def decode(
    encoded: DataFrame, model_file: str, threads: int = 2, id_column: str = "doc_id"
) -> DataFrame:
    """Return each row's id and the ``text`` decoded from its ``token_ids``, or an empty string if they are null.

    Control tokens are dropped. Null and out-of-vocabulary ids decode as the unknown piece, and a sequence of
    byte pieces that isn't valid UTF-8 decodes as one U+FFFD per piece.
    """
    model_bytes = _read_validated_model(model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(model_bytes, False, threads)
        for batch in _rebatch_by_size(batches, BATCH_BYTES // 4):
            yield pa.record_batch(
                [batch.column(0), codec.decode(batch.column(1))],
                names=[id_column, "text"],
            )

    tokens_df = encoded.select(
        id_column,
        coalesce(col("token_ids").try_cast("array<int>"), array()).alias("ids"),
    )
    return map_batches(
        tokens_df, decode_batches, f"{_column_ddl(encoded, id_column)}, text string"
    )


class PieceCodec:
    """Converts between null-free Arrow arrays of texts and token ids, caching the encoding of each word."""

    def __init__(self, model_bytes: bytes, verify: bool = True):
        model = parse_model(model_bytes)
        self._boundaries = _boundaries(model)
        # When text is also split on punctuation, add the leading space once per text, not once per segment.
        self._needs_space = model.adds_space and not self._boundaries.adds_space
        self._rewrites, self._tokenizer = rebuild_tokenizer(
            replace(model, adds_space=self._boundaries.adds_space)
        )
        reference_proto = (
            model_bytes + NO_DUMMY_PREFIX_SPEC if self._needs_space else model_bytes
        )
        self._original = (
            SentencePieceProcessor(model_proto=reference_proto) if verify else None
        )
        self._drops_first_space = model.adds_space or model.trims_spaces
        self._kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._encoded = BatchCache(self._encode_words)
        # Precompute each piece's surface form. Only byte pieces can't be decoded in isolation.
        decoded = zip(
            model.pieces,
            self._tokenizer.decode_batch(
                [[piece_id] for piece_id in range(len(model.pieces))]
            ),
        )
        self._surfaces = pa.array(
            [
                bytes.fromhex(piece.text[3:5]) if piece.kind == BYTE else text.encode()
                for piece, text in decoded
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and whether they match SentencePiece (null if verification is off)."""
        words, offsets = self._boundaries.split(
            with_leading_space(texts) if self._needs_space else texts
        )
        ids, mismatches = self._encoded(words).flatten()
        token_ids = pa.ListArray.from_arrays(get_offsets(ids)[offsets], ids.flatten())
        if self._original is None:
            return token_ids, pa.nulls(len(texts), pa.bool_())
        return token_ids, pa.array(
            sum_segments(mismatches.to_numpy(zero_copy_only=False), offsets) == 0
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = self._printable(token_ids)
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        try:
            texts = text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            # Some byte pieces form invalid UTF-8. Fall back to the tokenizer's decoder, which replaces them.
            rows = [row.tolist() for row in np.split(ids, offsets[1:-1])]
            texts = pa.array(self._tokenizer.decode_batch(rows), pa.string())
        has_added_space = (
            self._opens_word[np.append(ids, np.int32(0))[offsets[:-1]]]
            & self._drops_first_space
        )
        return pc.if_else(has_added_space, pc.utf8_slice_codeunits(texts, 1), texts)

    def _printable(self, token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened ids and row offsets, dropping control tokens and mapping invalid ids to unknown."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = get_offsets(token_ids)
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)),
            ids,
            np.int32(np.argmax(self._kinds == UNKNOWN)),
        )
        control_indices = np.flatnonzero(self._kinds[ids] == CONTROL)
        return np.delete(ids, control_indices), offsets - np.searchsorted(
            control_indices, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        inputs = normalized = self._boundaries.inputs(words)
        for normalize in self._rewrites:
            normalized = list(map(normalize, normalized))
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                normalized, add_special_tokens=False
            )
        ]
        expected = (
            ids
            if self._original is None
            else self._original.encode(inputs, num_threads=1)
        )
        mismatches = pa.array(list(map(operator.ne, ids, expected)), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array(ids, TOKEN_IDS_TYPE), mismatches], ["ids", "differs"]
        )


def _boundaries(model: PieceModel) -> Boundaries:
    """Return the finest split boundaries that preserve the tokenization."""
    text_pieces = (
        piece for piece in model.pieces if piece.kind in (NORMAL, USER_DEFINED)
    )
    surfaces = [piece.text.replace(SPACE_MARKER, " ").encode() for piece in text_pieces]
    if model.byte_fallback and not (model.character_map or model.trims_spaces):
        # Nothing is normalised or fused, so two bytes that are never adjacent in a piece always fall in different tokens.
        byte_pairs = {
            first << 8 | second
            for text in surfaces
            for first, second in itertools.pairwise(text)
        }
        return Boundaries(b" \t\n\r!,.:;?", joined=tuple(byte_pairs))
    spans_words = any(b" " in text.lstrip(b" ") for text in surfaces)
    # A character map can turn a word's last character into a space, which may share a piece with the spaces after it.
    if model.character_map and not model.trims_spaces:
        spans_words = spans_words or any(text.startswith(b"  ") for text in surfaces)
    # A model that trims the leading space and adds none would lose the spaces between separately encoded words.
    skip_splitting = spans_words or (model.trims_spaces and not model.adds_space)
    # Unless spaces are trimmed, each word includes its space, which must remain even if the character map deletes the rest.
    return Boundaries(
        b"" if skip_splitting else b" ", model.adds_space and model.trims_spaces
    )


@lru_cache(maxsize=1)
def _get_cached_codec(model_bytes: bytes, verify: bool, threads: int) -> PieceCodec:
    """Return this Python worker's codec, reusing it and its word cache across tasks."""
    set_tokenizer_threads(threads)
    return PieceCodec(model_bytes, verify)


def _read_validated_model(model_file: str) -> bytes:
    model_bytes = Path(model_file).read_bytes()
    parse_model(model_bytes)
    return model_bytes


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose second column holds about ``target_size`` bytes or elements."""
    for batch in batches:
        for start, end in balanced_ranges(get_offsets(batch.column(1)), target_size):
            yield batch[start:end]


def _column_ddl(df: DataFrame, column: str) -> str:
    return f"`{column}` {df.schema[column].dataType.simpleString()}"
