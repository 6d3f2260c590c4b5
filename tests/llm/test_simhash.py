import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.brute_force import find_connected_components
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.samples import collect_sorted_rows
from tillroll.llm import hamming, simhash
from tillroll.llm.links import SpanningForest


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


@pytest.mark.parametrize("length", [1, 4])
@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 18])
def test_fingerprints_match_reference_for_any_chunk_size(
    monkeypatch, piece_bytes, length
):
    monkeypatch.setattr(simhash, "PIECE_BYTES", piece_bytes)
    for text in [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 200)]:
        assert simhash.fingerprint(
            (text or "").encode(), length
        ) % 2**64 == reference_simhash(text, length)


def test_groups_match_brute_force_pairwise_comparison(spark, like_a_cluster):
    rng = random.Random(2)
    base_texts = [generate_text(rng, 150) for _ in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{rng.choice(base_texts)} {generate_text(rng, rng.randrange(8))}"
            for _ in range(150)
        ),
    ]
    texts.append(generate_text(rng, 60_000))
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    expected = list(
        zip(
            range(len(texts)),
            fingerprints.view(np.int64).tolist(),
            find_connected_components(within_hamming_distance(fingerprints, 4)),
        )
    )
    assert (
        collect_sorted_rows(simhash.near_duplicate_groups(make_documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize("max_distance", [0, 4, 7])
def test_hamming_search_preserves_connectivity_in_chains_and_dense_clusters(
    spark, max_distance
):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [
        rng.getrandbits(11) << 53 for _ in range(400)
    ]
    for _ in range(800):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), max_distance + rng.randrange(2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    df = table(
        spark,
        [(fingerprint,) for fingerprint in fingerprints.tolist()],
        "fingerprint long",
    )
    edges = hamming.hamming_links(df, max_distance, block_size=16).toArrow()
    forest = SpanningForest(slack=100)
    forest.link(edges["child"].to_numpy(), edges["parent"].to_numpy())
    roots = fingerprints[
        find_connected_components(
            within_hamming_distance(fingerprints.view(np.uint64), max_distance)
        )
    ]
    assert forest.stars().tolist() == [
        fingerprints[fingerprints != roots].tolist(),
        roots[fingerprints != roots].tolist(),
    ]
    assert len(edges) < 8 * len(fingerprints)


def test_allocated_radii_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(4).exponential(size=(50, 3, 5)).cumsum(axis=2)
    valid_radii = [
        radii
        for radii in itertools.product(range(-1, 4), repeat=3)
        if sum(radii) == 4 - 3 + 1
    ]
    expected = [
        min(valid_radii, key=lambda radii: row_costs[range(3), np.add(radii, 1)].sum())
        for row_costs in costs
    ]
    assert list(map(tuple, hamming.allocate_radii(costs, 4).tolist())) == expected


def test_correlated_bits_are_grouped_into_one_skipped_partition():
    rng = np.random.default_rng(5)
    correlated_bits = np.arange(0, 63, 3)
    bits = rng.integers(0, 2, (20_000, 65), np.uint8)
    bits[:, correlated_bits], bits[:, 64] = bits[:, :1], 1
    partitions = hamming.group_bits(bits.T.astype(float) @ bits, 3)
    assert sorted(partitions[0]) == correlated_bits.tolist()
    fingerprints = np.packbits(bits[:, :64], bitorder="little").view(np.int64)
    estimator = hamming.CandidateEstimator(partitions)
    estimator.learn(estimator.histograms(fingerprints))
    assert (hamming.allocate_radii(estimator.costs(fingerprints), 4)[:, 0] == -1).all()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents(
        spark,
        ["a b", "A  b", "a b", "a b", None, " ", "c", "c"],
        [5, 3, 3, None, 8, 9, 1, 1],
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("fingerprint", "component_id", "row", "stays")}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "c"),
        (3, "A  b"),
        (8, None),
    ]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
