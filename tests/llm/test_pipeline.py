import random

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.samples import make_documents, generate_text, table
from tests.samples import collect_sorted_rows
from tillroll.llm.corpus import PIECE_MODEL, is_held_out, get_tokenizer_path
from tillroll.llm.sentence_pieces import decode
from tillroll.sources.scratch import materialize

RNG = random.Random(1)
BENCHMARK_ITEM = generate_text(RNG, 40)
CLEAN_TEXTS = [generate_text(RNG, 60) for _ in range(200)]
# The insults and the password are synthetic test data.
TOXIC_TEXTS = [
    f"{generate_text(RNG, 30)} grobnik flarp {generate_text(RNG, 30)}"
    for _ in range(60)
]
LONG_TEXT = generate_text(RNG, 5000)
TEXT_WITH_SECRET = (
    f"{generate_text(RNG, 30)} password=9f3b1c7e5a2d4086bb {generate_text(RNG, 30)}"
)
TEXTS = [
    *CLEAN_TEXTS,
    LONG_TEXT,
    TEXT_WITH_SECRET,
    None,
    "",
    CLEAN_TEXTS[0].encode().upper().decode(),
    f"{LONG_TEXT} ba",
    BENCHMARK_ITEM,
    *TOXIC_TEXTS,
]
EXPECTED_TEXTS = [
    *CLEAN_TEXTS,
    LONG_TEXT,
    TEXT_WITH_SECRET.replace("9f3b1c7e5a2d4086bb", "<SECRET>"),
    None,
]


def write_corpus(spark, data_dir, texts):
    labels_df = table(
        spark,
        [(doc_id, int(text in TOXIC_TEXTS)) for doc_id, text in enumerate(texts)],
        "doc_id long, toxic int",
    )
    tables = {
        "documents": make_documents(spark, texts),
        # Flip the held-out labels to detect any leakage into training.
        "labels": labels_df.withColumn(
            "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
        ),
        "benchmark": table(
            spark, [(0, BENCHMARK_ITEM)] if texts else [], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    decoded_df = decode(
        corpus_pipeline.run(spark, corpus), get_tokenizer_path(PIECE_MODEL)
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(EXPECTED_TEXTS)
    ]


def test_stages_preserve_extra_columns_and_handle_duplicates_and_null_ids(
    spark, corpus
):
    texts = [*TEXTS, CLEAN_TEXTS[1], "stray"]
    docs = make_documents(spark, texts, [*range(len(TEXTS)), 1, None]).coalesce(2)
    docs = docs.withColumns(
        {
            name: lit(name)
            for name in ("score", "row", "leaks", "fingerprint", "token_ids")
        }
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.dtypes == input_dtypes
    expected = [
        (doc_id, text, text and len(text), "row")
        for doc_id, text in [(None, "stray"), *enumerate(EXPECTED_TEXTS)]
    ]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars", "row") == expected
    assert corpus_pipeline.encode(spark, docs, corpus).filter(
        "parity AND round_trip"
    ).count() == len(expected)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
