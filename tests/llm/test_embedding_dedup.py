import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import find_connected_components
from tests.llm.samples import table
from tests.samples import collect_sorted_rows
from tillroll.llm.cross_polytope import choose_family, hadamard, probes_home_bucket
from tillroll.llm.embedding_dedup import near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert hadamard(np.eye(16)) == pytest.approx(signs / 4)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
@pytest.mark.parametrize("vectors", [100, 10**8])
def test_lsh_meets_target_recall_at_similarity_threshold(dimensions, vectors):
    anchors, directions = map(
        unit, np.random.default_rng(1).standard_normal((2, 2000, dimensions))
    )
    orthogonal = unit(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    family = choose_family(vectors, 0.93, recall=0.99, probes=4)
    neighbours = 0.93 * anchors + (1 - 0.93**2) ** 0.5 * orthogonal
    left, right = (
        family.buckets(side).swapaxes(0, 1) for side in (anchors, neighbours)
    )
    assert (
        np.any(
            [
                probes_home_bucket(a, b) | probes_home_bucket(b, a)
                for a, b in zip(left, right)
            ],
            axis=0,
        ).mean()
        >= 0.975
    )


@pytest.mark.parametrize("block_size", [40, 2048])
def test_matches_brute_force_pairwise_comparison(
    spark, like_a_cluster, configure, block_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((150, 64))
    # Generate one large cluster, small clusters near the similarity threshold, and exact duplicates.
    vectors = centroids[[0] * 150 + list(range(1, 150)) * 2] + rng.normal(
        0, 0.26, (448, 64)
    )
    vectors = np.concatenate([vectors, vectors[[3] * 40 + [200, 200, 301]]])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    components = find_connected_components(adjacency)
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(components)
    ]
    df = table(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )
    assert (
        collect_sorted_rows(
            near_duplicate_vectors(
                df, within="label", recall=1 - 1e-7, block_size=block_size
            )
        )
        == expected
    )


def test_dense_cluster_links_to_neighbour_in_single_row_batch(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal(64) + rng.normal(0, 0.001, (11, 64))
    df = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    assert collect_sorted_rows(near_duplicate_vectors(df)) == [
        (vec_id, 10, 0, vec_id == 0) for vec_id in range(11)
    ]


def test_duplicate_ids_resolve_to_max_row(spark):
    rows = [
        (1, [0.0, 1.0], 0),
        (1, [1.0, 0.0], 0),
        (1, None, 0),
        (2, [1.0, 0.01], 0),
        (3, [0.0, 1.0], 0),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert (
        collect_sorted_rows(
            near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA))
        )
        == expected
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (15, [1e300, 0.0], 1),
        (16, [1e-300, 1e-302], 1),
        (16, [1e-300, 1e-302], 1),
    ]
    conflicting_df = table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {name: lit(0) for name in ("id", "vector", "n_links")}
    )
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        (15, 1, 15, True),
        (16, 1, 15, False),
    ]
    assert (
        collect_sorted_rows(near_duplicate_vectors(conflicting_df, within="label"))
        == expected
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
