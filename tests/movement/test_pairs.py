from collections import Counter
from itertools import combinations

import pytest

from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.operators import baskets, grouping, overlaps, pair_counts


@pytest.mark.parametrize("huge_size", [9, 100])
def test_array_based_pair_counts_match_brute_force(spark, monkeypatch, huge_size):
    monkeypatch.setattr(overlaps, "HUGE_SIZE", huge_size)
    monkeypatch.setattr(pair_counts, "PACK_SIZE", 3)
    monkeypatch.setattr(grouping, "LARGE_GROUP", 15)
    monkeypatch.setattr(
        grouping, "MAX_ROWS_PER_TASK", 400 // spark.sparkContext.defaultParallelism + 1
    )
    invoices = [
        {f"P{(n + step * (n % 3 + 1)) % 17:02}" for step in range(n % 8 + 1)}
        for n in range(60)
    ]
    invoices.append({f"P{i:02}" for i in range(10)})
    lines_df = make_bronze_df(
        spark,
        [
            {"invoiceno": str(n), "stockcode": c}
            for n, codes in enumerate(invoices)
            for c in codes
        ],
    )
    counts = Counter(
        pair for codes in invoices for pair in combinations(sorted(codes), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert (
        collect_sorted_rows(
            baskets.compute_pair_affinity(lines_df, 3),
            "stockcode_a",
            "stockcode_b",
            "together",
        )
        == expected
    )
