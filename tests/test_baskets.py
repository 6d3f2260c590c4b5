import random
from collections import Counter
from itertools import combinations

import pytest

from tests.samples import make_bronze_df, collect_sorted_rows, make_wholesale_df
from tillroll.operators import baskets, overlaps


@pytest.fixture(scope="module")
def purchases():
    """Return product sets with skewed sizes, two of which contain the whole catalogue."""
    rng = random.Random(5)
    catalogue = [f"P{i:02}" for i in range(24)]
    sizes = [1, 2, 2, 3, 5, 8, 15] * 20
    weights = [1 / (rank + 1) for rank in range(len(catalogue))]
    return [set(catalogue)] * 2 + [
        set(rng.choices(catalogue, weights, k=size)) for size in sizes
    ]


@pytest.fixture
def lines(spark, purchases, monkeypatch):
    monkeypatch.setattr(overlaps, "SLICE_SIZE", 3)
    monkeypatch.setattr(overlaps, "HUGE_SIZE", 9)
    return make_basket_lines(spark, purchases)


def make_basket_lines(spark, purchases):
    """Build a bronze DataFrame with a separate invoice and customer for each product set."""
    lines = [
        (basket_id, code) for basket_id, codes in enumerate(purchases) for code in codes
    ]
    return make_bronze_df(
        spark,
        [
            {"invoiceno": str(n), "customerid": n, "stockcode": code}
            for n, code in lines
        ],
    )


def count_itemsets(purchases, *sizes):
    return Counter(
        itemset
        for codes in purchases
        for size in sizes
        for itemset in combinations(sorted(codes), size)
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 10])
def test_pair_counts_match_brute_force(lines, purchases, min_baskets):
    expected = sorted(
        (*pair, n)
        for pair, n in count_itemsets(purchases, 2).items()
        if n >= min_baskets
    )
    assert (
        collect_sorted_rows(
            baskets.compute_pair_affinity(lines, min_baskets),
            "stockcode_a",
            "stockcode_b",
            "together",
        )
        == expected
    )


def test_frequent_itemsets_match_brute_force(lines, purchases):
    expected = sorted(
        (list(codes), n)
        for codes, n in count_itemsets(purchases, 2, 3, 4).items()
        if n >= 8
    )
    itemsets_df = baskets.find_frequent_itemsets(lines, min_baskets=3, min_support=0.05)
    assert max(len(codes) for codes, _ in expected) == 4
    assert collect_sorted_rows(itemsets_df, "stockcodes", "baskets") == expected


@pytest.mark.parametrize("percent", [10, 30])
def test_similar_products_match_brute_force_jaccard(lines, purchases, percent):
    counts = count_itemsets(purchases, 1, 2)
    pairs = [
        (*codes, n, counts[codes[:1]], counts[codes[1:]])
        for codes, n in counts.items()
        if len(codes) == 2
    ]
    expected = [
        (a, b, overlap, overlap / (count_a + count_b - overlap))
        for a, b, overlap, count_a, count_b in sorted(pairs)
        if min(count_a, count_b) >= 8
        and 100 * overlap >= percent * (count_a + count_b - overlap)
    ]
    assert (
        expected
        and collect_sorted_rows(
            baskets.find_similar_products(lines, percent, min_buyers=8)
        )
        == expected
    )


def test_full_catalogue_invoice_does_not_cause_pair_explosion(spark):
    # Enumerating all pairs of the invoice's 40,000 products would produce 800 million rows and hang the test.
    product_pairs = [{f"A{i}", f"B{i}"} for i in range(20_000)]
    pairs_df = baskets.compute_pair_affinity(
        make_basket_lines(spark, [set().union(*product_pairs), *product_pairs]),
        min_baskets=2,
    )
    assert pairs_df.filter(
        "together = 2 AND substr(stockcode_a, 2) = substr(stockcode_b, 2)"
    ).count() == len(product_pairs)


def test_multiple_full_catalogue_invoices_do_not_cause_pair_explosion(spark):
    pairs_df = baskets.compute_pair_affinity(
        make_wholesale_df(spark, products=40_000, wholesalers=9, own_buyers=1)
    )
    assert collect_sorted_rows(pairs_df.groupBy("together").count()) == [(10, 20_000)]


def test_wholesalers_do_not_cause_similarity_candidate_explosion(spark):
    pairs_df = baskets.find_similar_products(
        make_wholesale_df(spark, products=40_000, wholesalers=3, own_buyers=7)
    )
    assert collect_sorted_rows(pairs_df.groupBy("similarity").count()) == [
        (1.0, 20_000)
    ]
