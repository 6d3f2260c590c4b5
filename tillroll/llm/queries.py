"""Queries that apply each corpus operator to a full table in a data directory. All take ``(spark, data_dir)``."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillroll.llm import (
    decontamination,
    secret_scan,
    sentence_pieces,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tillroll.llm.corpus import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from tillroll.llm.embedding_dedup import near_duplicate_vectors
from tillroll.llm.secret_examples import generate_training_findings
from tillroll.llm.token_counts import with_token_counts
from tillroll.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from tillroll.operators.frames import from_rows
from tillroll.sources.scratch import new_scratch_path

URL_RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]
NUM_SHARDS = 8
CONTEXT_TOKENS = 2048


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching URL rule."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        from_rows(spark, URL_RULES, "rule string, verdict string"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they match the reference library and round-trip."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for eight shards balanced by byte size.

    ``grown_shard`` is always null because adding a shard would require a full reshard.
    """
    checksum = crc32(coalesce("text", lit("")))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    return sharding.assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, linking pairs with a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles are within a Hamming distance of four."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.with_scores(
        documents, toxicity.fit(documents, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate and classify candidate secrets in documents. Values are returned only as SHA-256 digests."""
    model = secret_scan.fit(generate_training_findings(spark))
    findings = secret_scan.scan(
        read_table(spark, data_dir, "documents"), model, path_column="source"
    )
    return findings.select(
        "doc_id",
        "start",
        "end",
        sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and minimum edit distance."""
    annotated = decontamination.with_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return annotated.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = warc.read_archives(index, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counted = with_token_counts(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counted.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


QUERIES = (
    url_verdicts,
    piece_encodings,
    document_shards,
    embedding_duplicates,
    simhash_duplicates,
    toxicity_scores,
    secret_findings,
    benchmark_leaks,
    archived_pages,
    token_counts,
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for query ``name``. Only available for queries that SQL can express."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
