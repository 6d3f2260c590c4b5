"""Test how often each layer scans its large tables, and that scan optimizations preserve edge-case results."""

import pytest

from tests.comparison import assert_matches_sql
from tests.samples import (
    WORKED_EXAMPLE,
    make_bronze_df,
    collect_sorted_rows,
    write_export,
)
from tillroll.operators import cleaning, grouping, marts, star
from tillroll.operators.invoices import compute_routed_subtotals
from tillroll.plans import refresh, update
from tillroll.queries import all_queries, get_reference_sql
from tillroll.sources.lake import CLEANING_REPORT, REJECTED_LINES, SILVER_LINES
from tillroll.sources.tables import read_lines

# Synthetic data: each key is null in at least one line, and the first null stock code also has a null description.
EDGE_CASE_LINES = [
    {"stockcode": None, "description": None},
    {"stockcode": None, "description": "LOOSE", "customerid": 8},
    {"description": None, "invoiceno": None},
    {"description": "", "customerid": None},
    {"stockcode": "P2", "description": None, "quantity": None},
    *({"stockcode": f"P{3 + i % 4}", "invoiceno": str(i % 3)} for i in range(9)),
]


@pytest.fixture(params=["odd", "twice", "empty"])
def odd_lines(spark, request):
    lines_df = make_bronze_df(
        spark, [] if request.param == "empty" else EDGE_CASE_LINES
    )
    return lines_df.union(lines_df) if request.param == "twice" else lines_df


def test_gold_scans_facts_only_twice_with_skewed_customers(
    shop, lake, scans, monkeypatch
):
    monkeypatch.setattr(grouping, "LARGE_GROUP", 145)
    refresh.run_silver_stage(lake, read_lines(lake.spark, shop))
    refresh.run_gold_stage(lake)
    assert scans.count("fact_all") == 2
    assert_matches_sql(
        lake.read("gold/most_purchased_products"),
        get_reference_sql("most_purchased_products"),
        shop,
    )


def test_update_parses_exports_once_and_scans_facts_twice(
    shop, lake, warehouse, tmp_path, large_tables, scans, monkeypatch
):
    monkeypatch.setattr(grouping, "LARGE_GROUP", 145)
    refresh.refresh(read_lines(lake.spark, shop), lake, warehouse)
    scans.clear()
    # Add a sale for a skewed customer key and a deliberately malformed line.
    export_lines = [*WORKED_EXAMPLE, "2000,P1,,1,4/2/2023 9:00,1,1,Avalon", "cut,short"]
    update.update(
        write_export(tmp_path / "inbox" / "new.csv", export_lines), lake, warehouse
    )
    # The three inbox scans list the exports, number their lines and parse them.
    assert (scans.count("inbox"), scans.count("fact_all")) == (3, 2)
    assert collect_sorted_rows(lake.read(REJECTED_LINES), "text") == [("cut,short",)]


@pytest.mark.parametrize("large_group", [2, 7])
def test_splitting_skewed_customers_into_buckets_preserves_summaries(
    odd_lines, monkeypatch, large_group
):
    facts_df = star.prepare_fact_lines(odd_lines)
    sales_counts = marts.count_sales_per_customer(compute_routed_subtotals(odd_lines))
    facts_df = facts_df.union(facts_df.replace("7.0", None, "customerid"))
    expected = collect_sorted_rows(marts.summarise_customer_sales(facts_df))
    monkeypatch.setattr(grouping, "LARGE_GROUP", large_group)
    assert collect_sorted_rows(marts.summarise_customer_sales(facts_df)) == expected
    assert (
        collect_sorted_rows(marts.summarise_customer_sales(facts_df, sales_counts))
        == expected
    )


def test_resumed_refresh_scans_silver_only_for_subtotals_and_facts(
    shop, lake, warehouse, scans
):
    lines_df = read_lines(lake.spark, shop)
    refresh.run_bronze_stage(lake, lines_df, run_id="nightly")
    refresh.run_silver_stage(lake, run_id="nightly")
    scans.clear()
    refresh.refresh(lines_df, lake, warehouse, run_id="nightly")
    assert scans.count("dados_limpos") == 2
    assert_matches_sql(
        lake.read("gold/dim_product"), get_reference_sql("dim_product"), shop
    )


def test_catalogue_descriptions_match_those_computed_from_lines(lake, odd_lines):
    refresh.run_silver_stage(lake, odd_lines)
    refresh.run_gold_stage(lake)
    assert collect_sorted_rows(lake.read(SILVER_LINES)) == collect_sorted_rows(
        cleaning.clean_lines(odd_lines)
    )
    assert collect_sorted_rows(lake.read("gold/dim_product")) == collect_sorted_rows(
        star.dim_product(lake.read(SILVER_LINES))
    )


def test_gold_rebuild_after_update_includes_new_products(
    spark, lake, warehouse, tmp_path
):
    refresh.refresh(make_bronze_df(spark, EDGE_CASE_LINES), lake, warehouse)
    export_lines = [
        "2000,P2,HOOK,1,4/2/2023 9:00,1,1,Avalon",
        "2000,P9,TRAY,1,4/2/2023 9:00,1,1,Avalon",
    ]
    update.update(
        write_export(tmp_path / "inbox" / "new.csv", export_lines), lake, warehouse
    )
    refresh.run_gold_stage(lake)
    products = collect_sorted_rows(lake.read("gold/dim_product"))
    assert products == collect_sorted_rows(star.dim_product(lake.read(SILVER_LINES)))
    assert {(None, None), ("P2", "HOOK"), ("P9", "TRAY")} <= set(products)


def test_gold_derives_products_from_lines_when_catalogue_is_unavailable(spark, lake):
    lines_df = lake.write(
        SILVER_LINES, cleaning.clean_lines(make_bronze_df(spark, [{}]))
    )
    refresh.run_gold_stage(lake)
    assert collect_sorted_rows(lake.read("gold/dim_product")) == collect_sorted_rows(
        lines_df, "stockcode", "description"
    )
    refresh.run_silver_stage(lake, make_bronze_df(spark, [{}]))
    refresh.run_gold_stage(
        lake, cleaning.clean_lines(make_bronze_df(spark, [{"stockcode": "P2"}]))
    )
    assert collect_sorted_rows(lake.read("gold/dim_product"), "stockcode") == [("P2",)]


def test_silver_is_not_rescanned_for_row_count(spark, shop, scans):
    result_df = all_queries()["fact_period_read"](spark, shop)
    # Silver is scanned twice for duplicate detection, once for subtotals and once for facts.
    assert (scans.count("invoice_lines.parquet"), scans.count("dados_limpos")) == (2, 4)
    assert_matches_sql(result_df, get_reference_sql("fact_period_read"), shop)


def test_cleaning_report_matches_silver_table(lake, odd_lines, monkeypatch):
    monkeypatch.setattr(grouping, "LARGE_GROUP", 3)
    logged_count = refresh.run_silver_stage(lake, odd_lines)
    report_df = lake.read(CLEANING_REPORT)
    silver_rows = collect_sorted_rows(lake.read(SILVER_LINES).drop("line_id"))
    assert logged_count == len(silver_rows)
    assert collect_sorted_rows(report_df, "n", "duplicates") == [
        (len(silver_rows), len(silver_rows) - len(set(silver_rows)))
    ]
    repair_stats_df = cleaning.compute_repair_stats(odd_lines)
    assert collect_sorted_rows(
        report_df, *repair_stats_df.columns
    ) == collect_sorted_rows(repair_stats_df)
