import random

import numpy as np
import pytest

from tests.comparison import run_sql
from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.operators import graphs
from tillroll.queries import with_shared_ctes
from tillroll.sources.tables import read_lines

EDGES_SQL = with_shared_ctes(
    "SELECT DISTINCT customerid, stockcode FROM sales WHERE customerid IS NOT NULL AND stockcode IS NOT NULL"
)


def assert_matches_exact_scores(pagerank_df, edges):
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for customer, product in edges:
        adjacency[index[customer], index[product]] = adjacency[
            index[product], index[customer]
        ] = 1
    degrees = adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / degrees, np.full(len(index), 0.15)
    )
    products = sorted({product for _, product in edges})
    assert collect_sorted_rows(pagerank_df) == [
        (p, degrees[index[p]], pytest.approx(scores[index[p]], rel=0.01))
        for p in products
    ]


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_pagerank_matches_exact_scores_on_shop_data(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    edges = [tuple(edge.values()) for edge in run_sql(EDGES_SQL, data_dir).to_pylist()]
    assert_matches_exact_scores(
        graphs.compute_product_pagerank(read_lines(spark, data_dir)), edges
    )


def test_pagerank_with_hub_chain_and_disconnected_component(spark):
    hub_edges = [(0, f"H{i}") for i in range(200)]
    chain_edges = [(1 + i, f"L{i + offset}") for i in range(30) for offset in (0, 1)]
    dense_edges = [
        (100 + customer, f"H{product}")
        for customer in range(20)
        for product in range(20)
    ]
    edges = [*hub_edges, *chain_edges, *dense_edges, (99, "ISLAND")]
    lines_df = make_bronze_df(
        spark,
        [{"customerid": customer, "stockcode": product} for customer, product in edges],
    )
    assert_matches_exact_scores(graphs.compute_product_pagerank(lines_df), edges)


def test_each_long_alias_chain_forms_one_connected_component(spark):
    sorted_codes = [f"A{i:03}" for i in range(70)]
    shuffled_codes = random.Random(6).sample([f"B{i:03}" for i in range(150)], 150)
    chain_rows = [
        {"stockcode": code, "description": f"{code[0]} NAME {position + offset}"}
        for codes in (sorted_codes, shuffled_codes)
        for position, code in enumerate(codes)
        for offset in (0, 1)
    ]
    non_linking_rows = [
        {"stockcode": code, **overrides}
        for code in ("A005", "B005", "ALONE")
        for overrides in (
            {"description": "Damaged"},
            {"description": "???"},
            {"description": "FREE", "unitprice": "0"},
        )
    ]
    groups_df = graphs.find_alias_groups(
        make_bronze_df(spark, [*chain_rows, *non_linking_rows, {"stockcode": "ALONE"}])
    )
    assert collect_sorted_rows(
        groups_df.groupBy("group_code", "group_size").count()
    ) == [
        ("A000", 70, 70),
        ("ALONE", 1, 1),
        ("B000", 150, 150),
    ]
