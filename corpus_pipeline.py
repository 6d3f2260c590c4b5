"""Prepare documents for LLM training: filter toxicity, deduplicate, decontaminate, redact secrets, and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and benchmark.
All stages but the last preserve the input columns, including extra ones. Null text is treated as empty, long texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillroll.llm import (
    decontamination,
    secret_scan,
    sentence_pieces,
    simhash,
    toxicity,
)
from tillroll.llm.corpus import (
    PIECE_MODEL,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from tillroll.llm.secret_examples import generate_training_findings
from tillroll.sources.scratch import scratch_scope, make_iteration_materializer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled documents and drop rows scoring 0.5 or higher. No-op without labels."""
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are either all kept or all dropped."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows and recomputing ``n_chars`` where the text changed."""
    packed_df = docs.select(struct("*").alias("row"), "text", "source")
    redacted_df = secret_scan.redact(
        packed_df,
        secret_scan.fit(generate_training_findings(spark)),
        path_column="source",
    )
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return redacted_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and the parity and round-trip check results."""
    return sentence_pieces.encode(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Each stage's scratch tables are cleaned up when it finishes, and at most two results are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_iteration_materializer(spark, "corpus")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
