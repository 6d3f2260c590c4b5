from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import run_sql
from tests.samples import collect_sorted_rows
from tillroll.operators import sketches
from tillroll.queries import with_shared_ctes
from tillroll.queries.sales import approx_distinct_rollup
from tillroll.sources.tables import read_lines

NUMERIC_VALUES_SQL = with_shared_ctes(
    "SELECT quantity, unitprice, amount AS total_value FROM timed"
)
DISTINCT_COUNTS_SQL = with_shared_ctes("""
    SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month_start) + 1], country, month_start,
        count(*), count(DISTINCT customerid), count(DISTINCT invoiceno)
    FROM (SELECT *, date_trunc('month', line_time)::DATE AS month_start FROM timed)
    GROUP BY CUBE (country, month_start)
    ORDER BY ALL NULLS FIRST
""")


@pytest.fixture(params=["awkward_shop", "large_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_error(spark, shop):
    numeric_table = run_sql(NUMERIC_VALUES_SQL, shop)
    sorted_values = {
        name: sorted(map(float, numeric_table[name].drop_null().to_pylist()))
        for name in numeric_table.column_names
    }
    estimates = collect_sorted_rows(
        sketches.estimate_numeric_quantiles(read_lines(spark, shop))
    )
    assert len(estimates) == 15
    for name, percentile, n, estimate in estimates:
        lower_rank = bisect_left(sorted_values[name], estimate)
        upper_rank = bisect_right(sorted_values[name], estimate)
        assert n == len(sorted_values[name]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.001) * n + 1
            and upper_rank >= (percentile / 100 - 0.001) * n - 1
        )


def test_distinct_estimates_are_within_tolerance_at_every_grain(spark, shop):
    exact_counts = [
        tuple(row.values()) for row in run_sql(DISTINCT_COUNTS_SQL, shop).to_pylist()
    ]
    assert collect_sorted_rows(approx_distinct_rollup(spark, shop)) == [
        (*row[:4], *(pytest.approx(count, rel=0.05) for count in row[4:]))
        for row in exact_counts
    ]


def test_duplicate_sketches_do_not_change_distinct_estimates(spark, medium_shop):
    sketches_df = sketches.build_distinct_sketches(read_lines(spark, medium_shop))
    baseline_df = sketches.roll_up_distinct_sketches(sketches_df)
    duplicated_df = sketches.roll_up_distinct_sketches(sketches_df.union(sketches_df))
    assert collect_sorted_rows(baseline_df.drop("line_count")) == collect_sorted_rows(
        duplicated_df.drop("line_count")
    )
