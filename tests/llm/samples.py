"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu pa re si to vu zé cha wi do fö gu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\r\n\x0b\x0c",
    "a",
    "a ",
    " a",
    "a  ",
    "One TWO three",
    "one\ttwo\r\nTHREE  four five\n\n\nsix ",
    "It's  they'll 'd   1234 5.6 ?! ",
    "ÉCOLE école e\u0301cole \u0301x İstanbul ΟΔΟΣ ΟΔΟΣ",
    "no\u00a0 break\u00a0space \u2003 em\u3000 wide\u0085 next\u2028 line\x1c \x1f x",
    "漢字かな交じり文 한국어 🎁🎁 👩‍👩‍👧 𝒜 ꙮ",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x41>",
    "nul\x00byte \x00 \x7f \ufffd",
    *("gap" + " " * width + "here" for width in range(2, 70, 3)),
    "a" * 300,
    "ab" * 100 + " ----------- ..... ===== hehehehe ininin",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with null ``lang`` and ``source``. IDs are sequential from 0 by default."""
    id_text_pairs = zip(ids or range(len(texts)), texts)
    return table(
        spark,
        [
            (doc_id, text, None, None, None if text is None else len(text))
            for doc_id, text in id_text_pairs
        ],
        DOCUMENTS_SCHEMA,
    )
