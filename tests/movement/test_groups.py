import re

import pytest

from tests.comparison import assert_matches_sql, get_query_plan
from tillroll.operators import grouping, inspection, marts, star
from tillroll.plans import layers, refresh
from tillroll.queries import all_queries, get_reference_sql
from tillroll.sources.lake import CLEANING_REPORT
from tillroll.sources.tables import read_lines


def test_duplicate_detection_shuffles_only_candidate_lines(spark, shop, large_tables):
    candidates_df = inspection.find_duplicate_candidates(read_lines(spark, shop))
    assert spark.read.parquet(*candidates_df.inputFiles()).count() < 100
    result_df = all_queries()["duplicate_lines"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("duplicate_lines"), shop)


def test_most_purchased_products_match_reference_with_skewed_customers(
    spark, lake, awkward_shop, monkeypatch
):
    monkeypatch.setattr(grouping, "LARGE_GROUP", 20)
    refresh.run_silver_stage(lake, read_lines(spark, awkward_shop))
    refresh.run_gold_stage(lake)
    assert_matches_sql(
        lake.read("gold/most_purchased_products"),
        get_reference_sql("most_purchased_products"),
        awkward_shop,
    )


@pytest.mark.parametrize("large_group", [3, grouping.LARGE_GROUP])
def test_invoice_totals_uses_explicit_partition_count(
    spark, awkward_shop, monkeypatch, large_group
):
    monkeypatch.setattr(grouping, "LARGE_GROUP", large_group)
    result_df = all_queries()["invoice_totals"](spark, awkward_shop)
    assert_matches_sql(result_df, get_reference_sql("invoice_totals"), awkward_shop)
    assert "REPARTITION_BY_NUM" in get_query_plan(result_df)


@pytest.fixture
def stored_tables(monkeypatch) -> dict:
    """Capture the DataFrames materialized during duplicate detection, keyed by label."""
    tables = {}
    original_materialize = inspection.materialize

    def materialize_spy(df, label):
        tables[label] = original_materialize(df, label)
        return tables[label]

    monkeypatch.setattr(inspection, "materialize", materialize_spy)
    return tables


def test_duplicate_fingerprint_is_one_bigint_stored_separately_from_lines(
    spark, shop, large_tables, stored_tables
):
    assert_matches_sql(
        all_queries()["duplicate_lines"](spark, shop),
        get_reference_sql("duplicate_lines"),
        shop,
    )
    assert [dtype for _, dtype in stored_tables["fingerprints"].dtypes] == ["bigint"]
    assert stored_tables["sifted"].columns == read_lines(spark, shop).columns


@pytest.mark.parametrize("large_group", [250, grouping.LARGE_GROUP])
def test_silver_counts_duplicates_without_storing_a_row_per_invoice(
    shop, lake, stored_tables, monkeypatch, large_group
):
    monkeypatch.setattr(inspection, "INVOICE_LOTS", 4)
    monkeypatch.setattr(grouping, "LARGE_GROUP", large_group)
    layers.build_silver(lake, read_lines(lake.spark, shop))
    assert lake.read(CLEANING_REPORT).first().duplicates == 5
    assert max(df.count() for df in stored_tables.values()) < 20


def test_sql_reports_shuffles_by_invoice_once(spark, awkward_shop):
    result_df = all_queries()["sql_reports"](spark, awkward_shop)
    assert (
        len(re.findall(r"hashpartitioning\([^)]*invoiceno", get_query_plan(result_df)))
        == 1
    )
    assert_matches_sql(result_df, get_reference_sql("sql_reports"), awkward_shop)


def test_skewed_customer_sales_are_shuffled_once(spark, shop, monkeypatch):
    monkeypatch.setattr(grouping, "LARGE_GROUP", 50)
    summaries_df = marts.summarise_customer_sales(
        star.prepare_fact_lines(read_lines(spark, shop))
    )
    assert not re.search(
        r"hashpartitioning\([^)]*invoiceno", get_query_plan(summaries_df)
    )
    assert_matches_sql(
        marts.most_purchased_from_summaries(summaries_df),
        get_reference_sql("most_purchased_products"),
        shop,
    )


def test_duplicates_are_counted_without_materializing_lines(
    spark, awkward_shop, large_tables, stored_tables
):
    assert_matches_sql(
        all_queries()["uniqueness"](spark, awkward_shop),
        get_reference_sql("uniqueness"),
        awkward_shop,
    )
    assert not any("description" in df.columns for df in stored_tables.values())
