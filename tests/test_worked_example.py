"""End-to-end tests that load a 16-line export into the warehouse and check hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.samples import WORKED_EXAMPLE, collect_sorted_rows, write_export
from tillroll.operators import inspection, profiling, quality, reports, star
from tillroll.plans import load
from tillroll.plans.quality_report import write_quality_report
from tillroll.plans.refresh import refresh
from tillroll.sources.lake import BRONZE_LINES, CLEANING_REPORT, SILVER_LINES, Lake
from tillroll.sources.warehouse import CatalogWarehouse


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return CatalogWarehouse(
        spark, "worked_example", str(tmp_path_factory.mktemp("warehouse"))
    )


@pytest.fixture(scope="module")
def lake(spark, warehouse, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked-example")
    example_lake = Lake(spark, str(base_dir / "lake"))
    refresh(
        write_export(base_dir / "exports" / "data.csv", WORKED_EXAMPLE),
        example_lake,
        warehouse,
    )
    return example_lake


@pytest.fixture(scope="module")
def silver(lake):
    return lake.read(SILVER_LINES)


def get_line_numbers(lines_df):
    """Return each row's 1-based position in WORKED_EXAMPLE, subtracting one for the file's header line."""
    return [line_id - 1 for (line_id,) in collect_sorted_rows(lines_df, "line_id")]


def test_every_stage_is_logged(lake):
    run_log_df = (
        lake.run_log.entries()
        .orderBy("data_execucao")
        .select("camada", "status", "registros_processados")
    )
    assert [tuple(entry) for entry in run_log_df.collect()] == [
        ("bronze", "sucesso", 16),
        ("silver", "sucesso", 16),
        ("gold", "sucesso", 16),
        ("load", "sucesso", 14),
    ]


def test_descriptions_are_filled_and_overwritten(silver):
    descriptions = collect_sorted_rows(
        silver.filter("stockcode LIKE 'P_0'")
        .select("stockcode", "description")
        .distinct()
    )
    assert descriptions == [
        ("P10", "CAFÉ SIGN"),
        ("P20", "BLUE MUG"),
        ("P30", 'TAG, 7" RED'),
        ("P40", None),
    ]


def test_cleaning_report(lake):
    assert lake.read(CLEANING_REPORT).first().asDict() == {
        "n": 16,
        "duplicates": 1,
        "recovered": 2,
        "still_missing": 1,
        "corrected": 1,
        "overwritten": 1,
        "quantity_outliers": 3,
    }


def test_surrogate_keys_are_assigned_in_first_seen_order(lake):
    assert collect_sorted_rows(lake.read("gold/dim_country")) == [
        (1, "United Kingdom"),
        (2, "France"),
        (3, "Germany"),
    ]
    dates = collect_sorted_rows(lake.read("gold/dim_date"))
    assert len(dates) == 9
    assert dates[1] == (2, datetime(2010, 12, 2, 18), 2010, 12, 2, "Thursday", 18)
    assert dates[2][:2] == (3, datetime(2010, 12, 1, 9))


def test_dim_customer_uses_first_seen_country(lake):
    expected = [("101.0", 1), ("102.0", 2), ("103.0", 3), ("Unknown", 1), ("nan", 1)]
    assert collect_sorted_rows(lake.read("gold/dim_customer")) == expected


def test_facts_are_routed_by_transaction_type(silver):
    facts_df = star.prepare_fact_lines(silver)
    assert get_line_numbers(star.filter_facts_by_type(facts_df, "Sale")) == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        15,
        16,
    ]
    assert get_line_numbers(star.filter_facts_by_type(facts_df, "Fee")) == [6, 9]
    assert get_line_numbers(star.filter_facts_by_type(facts_df, "Cancellation")) == [
        10,
        12,
        13,
    ]


def test_recency_counts_whole_days(lake):
    expected = [
        ("101.0", 3, 2, 35.0),
        ("102.0", 1, 1, 19.5),
        ("103.0", 0, 1, 3000.0),
        ("Unknown", 0, 2, 20.0),
    ]
    assert collect_sorted_rows(lake.read("gold/rfm")) == expected


def test_most_purchased_products_excludes_customers_with_conflicting_top_products(lake):
    assert collect_sorted_rows(lake.read("gold/most_purchased_products")) == [
        ("102.0", "P10", 3, 1),
        ("103.0", "P30", 6000, 1),
    ]


def test_warehouse_contains_metrics_and_control_total(lake, warehouse):
    assert dict(
        warehouse.sql("SELECT metric_name, metric_value FROM metrics").collect()
    ) == {
        "Gross Sales": 3074.5,
        "Net Sales": 2966.5,
        "Total Orders": 5,
        "Distinct Customers": 5,
        "Distinct Products": 8,
        "Product Units Sold": 6031,
    }
    assert ("fact_all", 14, 3012.5) in collect_sorted_rows(load.verify_load(warehouse))


def test_reports_return_sorted_rows(silver):
    assert [tuple(row) for row in reports.compute_daily_sales(silver).collect()] == [
        (date(2010, 12, 1), 2, 35.0),
        (date(2010, 12, 2), 1, 37.5),
        (date(2010, 12, 3), 5, -88.0),
        (date(2010, 12, 4), 1, 3010.0),
    ]
    countries = [
        tuple(row) for row in reports.count_customers_by_country(silver).collect()
    ]
    assert countries == [
        ("Germany", 2, 1502.0),
        ("France", 1, 12.5),
        ("United Kingdom", 1, 1.6),
    ]
    products = [
        tuple(row) for row in reports.get_top_products(silver, count=3).collect()
    ]
    assert products == [
        ('TAG, 7" RED', 6010, 3010.0),
        ("BLUE MUG", 8, 32.0),
        ("CAFÉ SIGN", 11, 27.5),
    ]


def test_inspection_queries_return_expected_lines(silver):
    assert get_line_numbers(inspection.find_inconsistent_lines(silver)) == [
        6,
        9,
        10,
        11,
        12,
        13,
        14,
    ]
    assert get_line_numbers(inspection.find_extreme_quantities(silver)) == [15]
    assert get_line_numbers(inspection.duplicate_lines(silver)) == [3]
    assert get_line_numbers(inspection.get_customer_lines(silver, 102)) == [4, 5, 6]
    outliers_df = inspection.quantity_outliers(silver)
    assert get_line_numbers(outliers_df) == [8, 14, 15]
    assert set(collect_sorted_rows(outliers_df, "lower_fence", "upper_fence")) == {
        (-3.625, 7.375)
    }


def test_fillable_null_profile(lake):
    profile_df = profiling.profile_fillable_nulls(lake.read(BRONZE_LINES))
    assert collect_sorted_rows(profile_df) == [
        ("customerid", 1, 5, 5, 6),
        ("description", 1, 2, 7, 3),
    ]


def test_quality_report(lake, silver):
    score = write_quality_report(lake, silver).first()
    assert tuple(score) == (
        16,
        95.625,
        93.75,
        62.5,
        81.25,
        pytest.approx(85.65625),
        "BOM",
    )
    assert collect_sorted_rows(lake.read("quality/consistency")) == [(4, 2, 3, 1, 4)]
    outlier_bounds = collect_sorted_rows(
        lake.read("quality/validity"),
        "column_name",
        "lower_fence",
        "upper_fence",
        "outliers",
    )
    assert outlier_bounds == [
        ("quantity", -4.25, 9.75, 3),
        ("unitprice", -0.875, 8.125, 4),
    ]
    assert collect_sorted_rows(
        quality.missing_values(lake.read("quality/completeness"))
    ) == [("customerid", 6), ("description", 1)]
    assert (
        sum(
            n
            for (n,) in collect_sorted_rows(
                lake.read("quality/quantity_histogram"), "n"
            )
        )
        == 11
    )
