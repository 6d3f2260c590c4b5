"""Tests for report edge cases that rarely occur in real sales data."""

from datetime import date

import pytest

from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.operators import products, profiling, quality, star, trends
from tillroll.plans import dashboard
from tillroll.sources.tables import read_lines


def test_dim_customer_has_unknown_member_without_anonymous_sales(spark):
    lines_df = make_bronze_df(
        spark, [{"country": None}, {"country": "Nowhere", "quantity": 0}]
    )
    countries_df = star.dim_country(lines_df)
    assert collect_sorted_rows(star.dim_customer(lines_df, countries_df)) == [
        ("7.0", 1),
        ("Unknown", None),
    ]
    assert collect_sorted_rows(
        star.dim_customer(lines_df, countries_df, unknown_country="Nowhere")
    ) == [("7.0", 1), ("Unknown", 2)]


def test_equal_quantities_fall_in_middle_bin(spark):
    bins = collect_sorted_rows(
        profiling.build_quantity_histogram(make_bronze_df(spark, [{"quantity": 4}] * 3))
    )
    assert (len(bins), bins[0][1], bins[-1][2]) == (50, 3.5, 4.5)
    assert [(bin_index, count) for bin_index, _, _, count in bins if count] == [(25, 3)]


def test_quantity_on_bin_edge_falls_in_upper_bin(spark):
    bins = collect_sorted_rows(
        profiling.build_quantity_histogram(
            make_bronze_df(spark, [{"quantity": q} for q in (1, 15, 29, 29, 29)])
        )
    )
    assert [(bin_index, count) for bin_index, _, _, count in bins if count] == [
        (0, 1),
        (25, 1),
        (49, 3),
    ]


def test_growth_ratio_is_null_after_missing_month(spark):
    lines_df = make_bronze_df(
        spark,
        [
            {"invoicedate": f"{month}/5/2023 9:00", "quantity": month}
            for month in (1, 2, 4)
        ],
    )
    growth_ratios = collect_sorted_rows(
        trends.compute_monthly_metrics(lines_df), "month_start", "growth_ratio"
    )
    assert growth_ratios == [
        (date(2023, 1, 1), None),
        (date(2023, 2, 1), 2.0),
        (date(2023, 4, 1), None),
    ]


def test_abc_class_ends_exactly_at_revenue_share_threshold(spark):
    lines_df = make_bronze_df(
        spark,
        [
            {"stockcode": code, "quantity": n}
            for code, n in {"P": 80, "Q": 15, "R": 5}.items()
        ],
    )
    assert collect_sorted_rows(
        products.assign_abc_classes(lines_df), "stockcode", "abc_class"
    ) == [("P", "A"), ("Q", "B"), ("R", "C")]


@pytest.mark.parametrize(
    ("percent", "grade"),
    [
        (90, "EXCELENTE"),
        (89, "BOM"),
        (80, "BOM"),
        (70, "REGULAR"),
        (69, "NECESSITA MELHORIAS"),
    ],
)
def test_quality_grade_lower_bound_is_inclusive(spark, percent, grade):
    score_df = quality.compute_quality_score(
        spark.sql(f"SELECT {percent} AS filled, {100 - percent} AS missing"),
        spark.sql(f"SELECT {percent}D AS pct"),
        spark.sql(f"SELECT {100 - percent} AS bad_quantity, 0 AS bad_price"),
        spark.sql(f"SELECT 'quantity' AS column_name, {100 - percent} AS outliers"),
    )
    assert collect_sorted_rows(score_df, "score", "grade") == [
        (pytest.approx(percent), grade)
    ]


def test_dashboard_extracts_reconcile(spark, lake, medium_shop):
    measures_pdf = dashboard.unpivot_extracts(
        dashboard.write_extracts(lake, read_lines(spark, medium_shop))
    ).toPandas()
    kpis = dict(lake.read("dashboard/headline_figures").collect())
    totals = measures_pdf.groupby(["extract", "measure"]).value.sum()
    assert totals["sales_by_country", "gross_sales"] == pytest.approx(
        kpis["Gross Sales"]
    )
    assert totals["sales_by_country", "net_sales"] == pytest.approx(kpis["Net Sales"])
    assert totals["sales_by_country", "units"] == kpis["Product Units Sold"]
    assert totals["wholesale_behaviour", "revenue"] == pytest.approx(
        kpis["Gross Sales"]
    )
    order_sizes = dict(
        collect_sorted_rows(
            lake.read("dashboard/wholesale_behaviour"), "buyer_type", "units_per_order"
        )
    )
    assert (
        order_sizes["Wholesaler"]
        > dashboard.WHOLESALE_ORDER_UNITS
        > order_sizes["Small buyer"]
    )
    top_products_df = products.assign_abc_classes(read_lines(spark, medium_shop)).where(
        "rank_no <= 20"
    )
    assert collect_sorted_rows(
        lake.read("dashboard/best_sellers"), "stockcode"
    ) == collect_sorted_rows(top_products_df, "stockcode")


def test_revenue_bridge_includes_months_without_sales(spark):
    lines_df = make_bronze_df(
        spark,
        [{"unitprice": "100"}, {"unitprice": "50", "invoicedate": "3/9/2023 9:00"}],
    )
    columns = (
        "month_start",
        "previous_revenue",
        "gained_products",
        "lost_products",
        "revenue",
    )
    assert [
        (month.month, *amounts)
        for month, *amounts in collect_sorted_rows(
            trends.compute_revenue_bridge(lines_df), *columns
        )
    ] == [
        (1, 0, 100, 0, 100),
        (2, 100, 0, -100, 0),
        (3, 0, 50, 0, 50),
    ]
