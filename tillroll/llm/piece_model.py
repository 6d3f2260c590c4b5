"""Parse a SentencePiece model file without the sentencepiece library and convert it for the tokenizers library."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from tillroll.llm.character_map import CharacterMap
from tillroll.llm.words import SPACE_MARKER

# Field numbers and enum values from SentencePiece's published ModelProto.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Protobuf wire types: varint, length-delimited, and the byte sizes of the fixed-width types.
VARINT = 0
DELIMITED = 2
FIXED_WIDTHS = {1: 8, 5: 4}
# Later protobuf fields override earlier ones, so appending this to a model disables its dummy prefix (leading space).
NO_DUMMY_PREFIX_SPEC = bytes(
    [NORMALIZER << 3 | DELIMITED, 2, ADD_DUMMY_PREFIX << 3 | VARINT, False]
)
# Unigram score of a user-defined piece, per byte after the first. All other scores are negative.
USER_DEFINED_BONUS = 0.1


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_space: bool
    trims_spaces: bool

    @property
    def user_defined(self) -> list[str]:
        """User-defined pieces, which are never split, such as markup or chat turn markers."""
        return [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]


def parse_model(content: bytes) -> PieceModel:
    """Parse a ``.model`` file. Raises ``ValueError`` for options that the tokenizers library can't reproduce."""
    fields = list(_iter_protobuf_fields(content))
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value for field_number, value in fields if field_number == section
                )
            )
        )
        for section in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    model = PieceModel(
        pieces=[
            _parse_piece(value)
            for field_number, value in fields
            if field_number == PIECES
        ],
        algorithm=trainer.get(ALGORITHM, UNIGRAM),
        byte_fallback=bool(trainer.get(BYTE_FALLBACK)),
        unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(CHARACTER_MAP, b""),
        adds_space=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
        trims_spaces=bool(normalizer.get(REMOVE_EXTRA_SPACES, True)),
    )
    unsupported = {
        "word or character models": model.algorithm not in (UNIGRAM, BPE),
        "unused pieces": any(piece.kind == UNUSED for piece in model.pieces),
        "spaces other than a leading marker": trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(ESCAPE_SPACES, True),
        "denormalization rules": denormalizer.get(CHARACTER_MAP),
    }
    if found := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(f"Not supported: {', '.join(found)}")
    return model


def rebuild_tokenizer(
    model: PieceModel,
) -> tuple[list[Callable[[str], str]], Tokenizer]:
    """Return text preprocessors to apply in order, and a tokenizer that then reproduces the model's token ids.

    The decoder keeps the dummy prefix space so that text can be decoded word by word.
    """
    preprocessors = (
        [CharacterMap(model.character_map, model.user_defined)]
        if model.character_map
        else []
    )
    names = [
        model.unknown_surface if piece.kind == UNKNOWN else piece.text
        for piece in model.pieces
    ]
    tokenizer = Tokenizer(
        (_build_unigram_model if model.algorithm == UNIGRAM else _build_bpe_model)(
            model, names
        )
    )
    steps = []
    if model.trims_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if model.adds_space:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    if model.algorithm == BPE and model.user_defined:
        # No BPE merge produces user-defined pieces, so match them as added tokens in the normalised text. Normalise
        # outside the tokenizer, since its normaliser would also be applied to the pieces themselves.
        preprocessors.append(
            normalizers.Sequence(
                [*steps, normalizers.Replace(" ", SPACE_MARKER)]
            ).normalize_str
        )
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in model.user_defined]
        )
    else:
        tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Metaspace(SPACE_MARKER, prepend_scheme="never"),
            decoders.ByteFallback(),
        ]
    )
    return preprocessors, tokenizer


def _build_unigram_model(model: PieceModel, names: list[str]) -> models.Unigram:
    score_floor = min(piece.score for piece in model.pieces) - 1

    def score_piece(piece: Piece) -> float:
        if piece.kind == USER_DEFINED:
            return USER_DEFINED_BONUS * (len(piece.text.encode()) - 1)
        # Literal text such as "<s>" or "<0x41>" must always score higher as normal pieces than as the special piece.
        return piece.score if piece.kind == NORMAL else score_floor * len(piece.text)

    vocab = list(zip(names, map(score_piece, model.pieces)))
    return models.Unigram(
        vocab, names.index(model.unknown_surface), model.byte_fallback
    )


def _build_bpe_model(model: PieceModel, names: list[str]) -> models.BPE:
    """Build a BPE model, deriving the merges from the vocabulary because the model file doesn't store them.

    Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score. SentencePiece breaks
    ties by taking the leftmost pair. Preferring the longer left piece has the same effect, since that is the piece
    it has just been extending.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    vocab = {name: token_id for token_id, name in enumerate(names)}
    return models.BPE(
        vocab,
        merges,
        unk_token=model.unknown_surface,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == DELIMITED
                else (FIXED_WIDTHS[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
