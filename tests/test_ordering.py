import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.samples import collect_sorted_rows
from tillroll.operators.ordering import (
    BLOCK_COLUMN,
    row_number,
    running_max,
    running_sum,
    split_into_blocks,
    with_running_aggregates,
)
from tillroll.operators.quantiles import (
    compute_exact_quantiles,
    compute_iqr_fences,
    value_counts,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot"] * 6 + [None, None, *"abcd"]),
            position,
            rng.choice([None, *range(-40, 40)]),
        )
        for position in range(2000)
    ] + [("single", 0, 5), ("all null", 0, None)]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(
        random.Random(4).sample(rows, len(rows)),
        "key string, position int, amount bigint",
    )


def amounts_by_key(rows):
    groups = defaultdict(list)
    for key, _, amount in rows:
        groups[key].append(amount)
    return groups


def make_null_safe(combine):
    return lambda a, b: b if a is None else a if b is None else combine(a, b)


def test_running_aggregates_match_sequential_scan(table, rows):
    amount = col("amount")
    result_df = with_running_aggregates(
        table,
        ["key"],
        ["position"],
        number=row_number(),
        through=running_sum(amount),
        after=running_sum(amount, inclusive=False, backwards=True),
        best_before=running_max(amount, inclusive=False),
    )
    actual = defaultdict(list)
    for key, _, _, *aggregates in collect_sorted_rows(result_df):
        actual[key].append(tuple(aggregates))
    add = make_null_safe(int.__add__)
    for key, amounts in amounts_by_key(rows).items():
        suffix_sums = [*accumulate([None, *reversed(amounts[1:])], add)][::-1]
        prefix_maxima = accumulate([None, *amounts], make_null_safe(max))
        assert actual[key] == list(
            zip(
                range(1, len(amounts) + 1),
                accumulate(amounts, add),
                suffix_sums,
                prefix_maxima,
            )
        )


def test_global_row_numbers_have_no_gaps(spark):
    numbered_df = with_running_aggregates(
        spark.range(1000), [], [-col("id")], number=row_number()
    )
    assert collect_sorted_rows(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_skewed_key_is_split_across_blocks(table, rows):
    blocks_df = split_into_blocks(table, ["key"], ["position"])
    assert blocks_df.filter("key = 'hot'").select(BLOCK_COLUMN).distinct().count() >= 4
    assert (
        blocks_df.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        < len(rows) / 5
    )


def test_quantiles_match_numpy(table, rows):
    percentiles = {f"p{percent}": percent for percent in (0, 25, 33, 50, 95, 100)}
    result_df = compute_exact_quantiles(
        value_counts(table, ["key"], "amount"), ["key"], **percentiles
    )
    actual = {key: [*map(float, stats)] for key, *stats in result_df.collect()}
    groups = {
        key: [a for a in amounts if a is not None]
        for key, amounts in amounts_by_key(rows).items()
    }
    assert actual == {
        key: pytest.approx(
            [len(values), *np.percentile(values, list(percentiles.values()))]
        )
        for key, values in groups.items()
        if values
    }


def test_iqr_fences_are_exact_for_decimal_prices(spark):
    prices_df = spark.sql("SELECT explode(array(0.1, 0.1, 0.2, 0.3, 0.6)) AS price")
    fences_df = compute_iqr_fences(value_counts(prices_df, [], "price"), [])
    assert fences_df.select(expr("upper_fence = 0.6 AND lower_fence = -0.2")).first()[0]
