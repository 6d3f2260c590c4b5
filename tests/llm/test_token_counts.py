import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.samples import collect_sorted_rows
from tillroll.llm import words
from tillroll.llm.corpus import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from tillroll.llm.token_counts import TokenCounter, with_token_counts

TOKENIZER_FILES = [WORD_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL]
FRAGMENTS = [
    *" \n\t\r'.1aAé▁\u0301\u00a0\u2028\u3000\x1c中🎁",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def make_reference_counter(tokenizer_path):
    if tokenizer_path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_preserves_token_counts(name):
    counter = TokenCounter(Path(get_tokenizer_path(name)), batch_bytes=40)
    reference_counter = make_reference_counter(get_tokenizer_path(name))
    assert counter.boundaries.separators

    @settings(max_examples=200, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        assert counter(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_counter, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_for_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 100_000), "x" * 200_000]
    tokenizer_path = get_tokenizer_path(name)
    counts_df = with_token_counts(
        make_documents(spark, texts).coalesce(2), tokenizer_path, batch_bytes=100_000
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(make_reference_counter(tokenizer_path), texts))
    )


def test_texts_are_not_split_when_tokens_span_words(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    tokenizer.add_tokens(["till roll"])
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "phrases.json"))
    assert TokenCounter(tmp_path / "phrases.json")(
        pa.array(["a till roll b"])
    ).to_pylist() == [3]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 500)
    cache = words.BatchCache(
        lambda batch: pa.array([len(item) for item in batch.to_pylist()], pa.int32()),
        batch_bytes=300,
    )
    items = generate_text(random.Random(2), 2000).split()
    assert cache(pa.array(items)).to_pylist() == list(map(len, items))


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs = (
        make_documents(spark, ["a b", "a b", None], [1, 1, None])
        .coalesce(1)
        .withColumn("n_tokens", lit("old"))
    )
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    assert collect_sorted_rows(
        with_token_counts(docs, tokenizer_path), "doc_id", "n_tokens"
    ) == [(None, 0), (1, 2), (1, 2)]
    assert with_token_counts(make_documents(spark, []), tokenizer_path).collect() == []
