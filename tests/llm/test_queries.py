"""Tests for the built-in corpus queries, run against a data directory."""

import zlib

import pytest

from tests.comparison import assert_matches_sql
from tests.samples import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.llm.corpus import read_table

EXPECTED_SCHEMAS = {
    queries.piece_encodings: "doc_id:bigint,token_ids:array<int>,parity:boolean,round_trip:boolean,n_tokens:bigint",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
}


@pytest.fixture(scope="module")
def texts(spark, medium_shop):
    return dict(
        collect_sorted_rows(
            read_table(spark, medium_shop, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.archived_pages])
def test_query_matches_reference_sql(spark, medium_shop, query):
    assert_matches_sql(
        query(spark, medium_shop),
        queries.get_reference_sql(query.__name__),
        medium_shop,
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema_and_one_row_per_input_row(
    spark, small_shop, query
):
    result_df = query(spark, small_shop)
    key_column = result_df.columns[0]
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    input_df = read_table(
        spark, small_shop, "documents" if key_column == "doc_id" else "embeddings"
    )
    assert sorted(row[:1] for row in result_df.collect()) == collect_sorted_rows(
        input_df, key_column
    )


def test_shard_manifest_covers_all_documents(spark, medium_shop, texts):
    manifest = queries.document_shards(spark, medium_shop).orderBy("doc_id").toPandas()
    assert list(manifest.text_crc32) == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]
    assert list(manifest.groupby("shard")["size"].sum()) == pytest.approx(
        [manifest["size"].sum() / 8] * 8, rel=0.06
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_shop, texts
):
    items = collect_sorted_rows(read_table(spark, medium_shop, "benchmark"))
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item_text in items
                if item_text.upper() in text.upper()
            ],
        )
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, medium_shop), "doc_id", "item_ids"
        )
        == expected
    )


def test_secret_report_omits_plaintext_secrets(spark, medium_shop):
    report_df = queries.secret_findings(spark, medium_shop)
    assert report_df.columns == [
        "doc_id",
        "start",
        "end",
        "value_sha256",
        "score",
        "is_secret",
    ]
    assert not report_df.where("is_secret").isEmpty()


def test_cli_writes_query_result(spark, medium_shop, texts, tmp_path):
    main(
        [
            "token_counts",
            "--data-dir",
            medium_shop,
            "--output",
            str(tmp_path / "counts"),
        ],
        spark,
    )
    sizes = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "counts")), "doc_id", "n_bytes"
    )
    assert sizes == [(doc_id, len(text.encode())) for doc_id, text in texts.items()]
