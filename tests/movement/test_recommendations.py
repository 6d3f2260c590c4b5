from collections import Counter
from itertools import combinations

import pytest

from tests.comparison import get_query_plan
from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.models import recommendations


def reference_recommendations(purchases, top_k):
    """Yield the top recommendations by brute-force scoring, given each customer's products in purchase order."""
    buyer_counts = Counter(code for codes in purchases.values() for code in codes)
    cooccurrences = Counter()
    for codes in purchases.values():
        for (position, code), (later_position, later_code) in combinations(
            enumerate(codes), 2
        ):
            if later_position - position <= recommendations.CONTEXT_WINDOW_SIZE:
                cooccurrences.update([(code, later_code), (later_code, code)])

    def compute_strength(code, other_code):
        return round(
            max(cooccurrences[code, other_code] - 1, 0)
            / (buyer_counts[code] + recommendations.PRIOR_BUYERS)
            * 10**9
        )

    for customer, codes in purchases.items():
        affinities = {
            candidate: sum(compute_strength(code, candidate) for code in codes) / 10**9
            for candidate in buyer_counts.keys() - set(codes)
        }
        ranked = sorted(
            (-affinity - buyer_counts[candidate] / len(purchases), candidate)
            for candidate, affinity in affinities.items()
        )
        yield from (
            (customer, candidate, rank, -score)
            for rank, (score, candidate) in enumerate(ranked[:top_k], start=1)
        )


@pytest.mark.parametrize("slice_size", [4, 100])
def test_neighbours_are_shuffled_as_arrays_and_scores_match_brute_force(
    spark, monkeypatch, slice_size
):
    monkeypatch.setattr(recommendations, "SLICE_SIZE", slice_size)
    monkeypatch.setattr(recommendations, "BEST_SELLERS", 6)
    purchases = {
        n: [f"P{(n + step * (n % 3 + 1)) % 19:02}" for step in range(n % 18 + 1)]
        for n in range(40)
    }
    lines_df = make_bronze_df(
        spark,
        [
            {"customerid": n, "stockcode": code}
            for n, codes in purchases.items()
            for code in codes
        ],
    )
    result_df = recommendations.recommend(lines_df, count=3)
    assert collect_sorted_rows(result_df) == sorted(
        reference_recommendations(purchases, 3)
    )
    shuffles = [
        node for node in get_query_plan(result_df).split("\n\n") if ") Exchange" in node
    ]
    assert any("strengths#" in node for node in shuffles) and not any(
        "strength#" in node for node in shuffles
    )
