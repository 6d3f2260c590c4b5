from collections import defaultdict, deque

import pytest

from tests.comparison import run_sql
from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.operators import returns
from tillroll.queries import with_shared_ctes
from tillroll.sources.tables import read_lines

ORDERED_MOVEMENTS_SQL = with_shared_ctes("""
    SELECT line_id, customerid, stockcode, quantity, unitprice
    FROM (FROM sales UNION ALL FROM returned)
    WHERE customerid IS NOT NULL AND stockcode IS NOT NULL AND line_time IS NOT NULL
    ORDER BY line_time, quantity < 0, line_id
""")


def allocate_with_queues(movements):
    queues, sales = defaultdict(deque), []
    for line in movements:
        queue = queues[line["customerid"], line["stockcode"]]
        if line["quantity"] > 0:
            sales.append({**line, "left": line["quantity"]})
            queue.append(sales[-1])
        unallocated_units = max(-line["quantity"], 0)
        while unallocated_units and queue:
            allocated_units = min(unallocated_units, queue[0]["left"])
            unallocated_units, queue[0]["left"] = (
                unallocated_units - allocated_units,
                queue[0]["left"] - allocated_units,
            )
            if not queue[0]["left"]:
                queue.popleft()
    return sorted(
        (s["line_id"], s["quantity"] - s["left"], float(s["left"] * s["unitprice"]))
        for s in sales
    )


def make_daily_movements(spark, *quantities):
    return make_bronze_df(
        spark,
        [
            {
                "invoiceno": "C1" if quantity < 0 else "1",
                "quantity": quantity,
                "invoicedate": f"1/{day}/2023 9:00",
            }
            for day, quantity in enumerate(quantities, start=1)
        ],
    )


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_return_allocation_matches_fifo_reference(spark, like_a_cluster, request, shop):
    data_dir = request.getfixturevalue(shop)
    allocated_df = returns.allocate_returns(read_lines(spark, data_dir))
    expected = allocate_with_queues(
        run_sql(ORDERED_MOVEMENTS_SQL, data_dir).to_pylist()
    )
    assert (
        collect_sorted_rows(allocated_df, "line_id", "returned_units", "kept_value")
        == expected
    )


def test_excess_returns_are_not_allocated_to_later_sales(spark):
    allocated_df = returns.allocate_returns(
        make_daily_movements(spark, -4, 5, -9, 3, 2, -4)
    )
    assert collect_sorted_rows(allocated_df, "line_id", "returned_units") == [
        (20, 5),
        (40, 3),
        (50, 1),
    ]


def test_cancellation_matches_latest_prior_sale(spark):
    matched_df = returns.match_cancellations(
        make_daily_movements(spark, -1, 5, 3, -3, -1, 9)
    )
    assert collect_sorted_rows(
        matched_df, "line_id", "sale_line_id", "minutes_between", "full_reversal"
    ) == [
        (10, None, None, None),
        (40, 30, 1440, True),
        (50, 30, 2880, False),
    ]
