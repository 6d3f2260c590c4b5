import math
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.samples import collect_sorted_rows
from tillroll.llm import sentence_pieces
from tillroll.llm.corpus import PIECE_MODEL, get_tokenizer_path
from tillroll.llm.piece_model import USER_DEFINED, NO_DUMMY_PREFIX_SPEC, parse_model
from tillroll.llm.sentence_pieces import PieceCodec, decode, encode

# Appended protobuf fields override earlier ones, so these specs create variants of the base model.
UNIGRAM_SPEC = bytes([0x12, 2, 0x18, 1])
TRIM_WHITESPACE_SPEC = bytes([0x1A, 2, 0x20, 1])
KEEP_WHITESPACE_SPEC = bytes([0x1A, 2, 0x20, 0])
ESCAPE_WHITESPACE_SPEC = bytes([0x1A, 4, 0x18, 1, 0x28, 1])
WORD_MODEL_SPEC = bytes([0x12, 2, 0x18, 3])
BYTE_FALLBACK_SPEC = bytes([0x12, 3, 0x98, 0x02, 1])
# Control characters, Unicode spaces, accents, conjoining Hangul jamo, a ligature, and fullwidth and halfwidth forms.
NORMALIZATION_CHARS = "\x00\x01\x7f\u00a0\u200b\u00a8\u0301\u0323\u1100\u1161\u11a8\ufb01\uff21\uff76\uff9e"
FRAGMENTS = [
    *" \n\t\r.,:;?!)-=1aeéhn\u0301\u00a0中ꙮ🎁",
    "  ",
    " " * 13,
    "the",
    "in",
    "<s>",
    "<0x0A>",
]
# Symbols with a shared prefix, punctuation or newlines, plus one that NFKC normalization would change.
USER_DEFINED_SYMBOLS = ["<turn>", "<turn>user", "[x.y]", "\n\n", "<\ufb01>"]


def encode_piece_field(text, score, piece_type):
    piece = (
        bytes([0x0A, len(text.encode())])
        + text.encode()
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
    )
    return bytes([0x0A, len(piece)]) + piece


def user_defined(symbols):
    return b"".join(encode_piece_field(symbol, 0, USER_DEFINED) for symbol in symbols)


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return Path(model_file).read_bytes()


def test_parsed_pieces_and_scores_match_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model)
    expected = [
        (reference.id_to_piece(piece_id), reference.get_score(piece_id))
        for piece_id in range(len(reference))
    ]
    assert [piece[:2] for piece in parse_model(model).pieces] == expected


@pytest.mark.parametrize(
    "change",
    [
        b"",
        TRIM_WHITESPACE_SPEC,
        NO_DUMMY_PREFIX_SPEC,
        TRIM_WHITESPACE_SPEC + NO_DUMMY_PREFIX_SPEC,
    ],
)
def test_encode_and_decode_match_sentencepiece(model, change):
    codec = PieceCodec(model + change)
    reference = SentencePieceProcessor(model_proto=model + change)

    @settings(max_examples=150, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        ids, parity = codec.encode(pa.array(texts, pa.string()))
        assert (
            ids.to_pylist() == [reference.encode(text) for text in texts]
            and not parity.false_count
        )
        assert codec.decode(ids).to_pylist() == [
            reference.decode(row) for row in ids.to_pylist()
        ]

    assert_matches_reference()


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    "spaces", [TRIM_WHITESPACE_SPEC, KEEP_WHITESPACE_SPEC], ids=["trimmed", "kept"]
)
def test_normalization_matches_sentencepiece_and_preserves_accents(
    model, rules, spaces
):
    model_proto = (
        model
        + SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        + ESCAPE_WHITESPACE_SPEC
        + spaces
    )
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(4)
    texts = [
        "".join(rng.choices([*" \n\r.aE中", *NORMALIZATION_CHARS], k=rng.randint(0, 8)))
        for _ in range(4000)
    ]
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts) and not parity.false_count
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]
    assert codec.decode(codec.encode(pa.array(["\ufb01\u0301"]))[0]).to_pylist() == [
        "fi\u0301"
    ]


def test_unigram_model_selects_highest_scoring_segmentation(model):
    reference = SentencePieceProcessor(model_proto=model + UNIGRAM_SPEC)
    texts = [
        "The quick brown fox jumps over unbelievable ꙮ <s> <0x41>",
        *generate_text(random.Random(3), 300).split(),
    ]
    codec = PieceCodec(model + UNIGRAM_SPEC)
    ids, _ = codec.encode(pa.array(texts))
    assert ids.to_pylist() != PieceCodec(model).encode(pa.array(texts))[0].to_pylist()
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("rules", [None, "nmt_nfkc"])
@pytest.mark.parametrize(
    "spaces", [TRIM_WHITESPACE_SPEC, KEEP_WHITESPACE_SPEC], ids=["trimmed", "kept"]
)
def test_user_defined_symbols_are_single_tokens_as_in_sentencepiece(
    model, rules, spaces
):
    normalizer = (
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        if rules
        else b""
    )
    model_proto = (
        model
        + user_defined([*USER_DEFINED_SYMBOLS, "▁<mask>"])
        + normalizer
        + ESCAPE_WHITESPACE_SPEC
        + spaces
    )
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(6)
    fragments = [*USER_DEFINED_SYMBOLS, *FRAGMENTS, "<mask>", "<turn", "user", "\ufb01"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 10))) for _ in range(3000)]
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts) and not parity.false_count
    assert set(reference.piece_to_id([*USER_DEFINED_SYMBOLS, "▁<mask>"])) <= set(
        ids.flatten().to_pylist()
    )
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_unigram_model_prefers_longest_user_defined_symbol(model):
    # The model's scores are merge ranks down to -1e9, too wide a range for float32. Use log-probability-like scores.
    ranked_pieces = enumerate(parse_model(model).pieces, start=2)
    piece_fields = b"".join(
        encode_piece_field(piece.text, -math.log(rank), piece.kind)
        for rank, piece in ranked_pieces
    )
    model_proto = (
        piece_fields
        + user_defined(USER_DEFINED_SYMBOLS)
        + UNIGRAM_SPEC
        + BYTE_FALLBACK_SPEC
        + KEEP_WHITESPACE_SPEC
    )
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        f"the{first}{second} in {first}"
        for first in USER_DEFINED_SYMBOLS
        for second in [*USER_DEFINED_SYMBOLS, "user", "<turn"]
    ]
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts) and not parity.false_count
    assert codec.decode(ids).to_pylist() == texts


def test_parity_check_detects_incorrectly_rebuilt_tokenizer(model, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces,
        "parse_model",
        lambda model_proto: parse_model(model_proto + UNIGRAM_SPEC),
    )
    _, parity = PieceCodec(model).encode(pa.array(["a", "an unbelievable story"]))
    assert parity.to_pylist() == [True, False]


def test_rejects_unsupported_model_types(model):
    with pytest.raises(ValueError, match="word or character"):
        parse_model(model + WORD_MODEL_SPEC)


def test_edge_case_and_long_texts_round_trip(spark, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 2000) * 500,
        "x" * 100_000,
    ]
    reference = SentencePieceProcessor(model_file=model_file)
    encoded_df = encode(make_documents(spark, texts).coalesce(2), model_file)
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, reference.encode(text or ""), True, True)
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(decode(encoded_df, model_file)) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_decode_handles_null_control_and_invalid_token_ids(spark, model_file):
    hello_id, invalid_byte_id = SentencePieceProcessor(
        model_file=model_file
    ).piece_to_id(["▁Hello", "<0xFF>"])
    rows = [
        (0, None),
        (1, [1, hello_id, 2]),
        (2, [hello_id, None, 99_999]),
        (3, [hello_id, invalid_byte_id]),
    ]
    decoded_df = decode(
        table(spark, rows, "doc_id long, token_ids array<int>").coalesce(1), model_file
    )
    assert collect_sorted_rows(decoded_df) == [
        (0, ""),
        (1, "Hello"),
        (2, "Hello ⁇  ⁇ "),
        (3, "Hello\ufffd"),
    ]


def test_handles_space_marker_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, model_file
):
    docs = (
        make_documents(spark, ["a▁b", "a▁b", "a"], [1, 1, None])
        .coalesce(1)
        .withColumn("token_ids", lit("old"))
    )
    checks = collect_sorted_rows(
        encode(docs, model_file), "doc_id", "parity", "round_trip"
    )
    assert checks == [(None, True, True), (1, True, False), (1, True, False)]
    assert (
        collect_sorted_rows(
            encode(docs, model_file, verify=False), "parity", "round_trip"
        )
        == [(None, None)] * 3
    )
    assert (
        decode(encode(make_documents(spark, []), model_file), model_file).collect()
        == []
    )
