"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct
from xxhash import xxh64_intdigest

from tillroll.llm.batches import map_column, sanitize_text
from tillroll.llm.hamming import BITS, bit_matrix, hamming_links
from tillroll.operators.graphs import connected_components
from tillroll.sources.scratch import materialize

SEED = 42
PIECE_BYTES = 1 << 18
WHITE_SPACE = re.compile(rb"\s")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` as a long, and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. The component id is the
    smallest ``doc_id`` in the connected component, including the row's own. Null texts and texts without words have
    fingerprint 0 and are linked as usual. Rows with a null id are also linked, but never supply the component id.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    simhash = map_column(
        documents.sparkSession,
        sanitize_text("text").cast("binary"),
        compute_fingerprints,
        "long",
    )
    fingerprints = materialize(
        documents.select("doc_id", simhash.alias("fingerprint")), "fingerprints"
    )
    # Deduplicate fingerprints so that each is a single node in the graph.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    roots = connected_components(
        hamming_links(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        roots, col("fingerprint") == col("child"), "left"
    ).select("fingerprint", "first_id", coalesce("parent", "fingerprint").alias("root"))
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    return fingerprints.join(
        with_roots.join(component_ids, "root"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` from each group of near duplicates, unchanged.

    Rows that share an id are deduplicated, keeping the one whose text sorts first. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    dedup_status = groups.groupBy("doc_id").agg(
        F.max(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    affected = materialize(
        dedup_status.filter(~col("stays") | (col("rows") > 1)), "duplicates"
    )
    # The id set grows with the corpus, so it isn't broadcast. A shuffle hash join avoids sorting the texts.
    unaffected = documents.join(
        affected.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    duplicates = documents.join(
        materialize(affected.filter("stays").select("doc_id"), "repeats"),
        "doc_id",
        "left_semi",
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(min_by(struct("*"), sanitize_text("text")).alias("row"))
        .select("row.*")
    )
    return unaffected.unionByName(deduplicated).select(
        *(f"`{name}`" for name in documents.columns)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts, and a text
    with fewer than ``shingle_words`` words forms a single shingle.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
        )
        bit_counts += bit_matrix(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles, one chunk of the text at a time to bound memory use."""
    words, start, word_count = [], 0, 0
    while start < len(text):
        space = WHITE_SPACE.search(text, start + PIECE_BYTES)
        end = space.start() if space else len(text)
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - length + 1, 0) :] + chunk_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
        start = end
        word_count = word_count + len(chunk_words)
    if 0 < word_count < length:
        yield iter([b" ".join(words)])
