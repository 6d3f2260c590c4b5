import pytest
from pyspark.sql.functions import col, concat, lit, nullif, when

from tests.comparison import assert_matches_sql
from tests.samples import collect_sorted_rows
from tillroll.operators import cleaning, sieve
from tillroll.queries import all_queries, get_reference_sql
from tillroll.sources.scratch import materialize


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(2000).withColumn("key", nullif("id", lit(0)).cast("string"))
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, materialize(df.filter("id % 10 = 0"), "members"), ["key"]
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()


def test_quality_report_joins_only_lines_needing_repair(spark, shop, joined_lines):
    result_df = all_queries()["quality_report"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("quality_report"), shop)
    assert 20 <= sum(joined_lines) < 100


def test_column_completeness_joins_only_lines_needing_repair(spark, shop, joined_lines):
    result_df = all_queries()["column_completeness"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("column_completeness"), shop)
    assert 20 <= sum(joined_lines) < 100


def test_missing_values_joins_only_lines_needing_repair(spark, shop, joined_lines):
    result_df = all_queries()["missing_values"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("missing_values"), shop)
    assert 20 <= sum(joined_lines) < 100


def test_silver_clean_joins_only_lines_needing_repair(spark, shop, joined_lines):
    result_df = all_queries()["silver_clean"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("silver_clean"), shop)
    assert 20 <= sum(joined_lines) < 100


def test_sql_reports_joins_only_lines_needing_repair(spark, shop, joined_lines):
    result_df = all_queries()["sql_reports"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("sql_reports"), shop)
    assert 20 <= sum(joined_lines) < 100


def test_uniqueness_joins_only_lines_needing_repair(spark, shop, joined_lines):
    result_df = all_queries()["uniqueness"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("uniqueness"), shop)
    assert 20 <= sum(joined_lines) < 100


@pytest.fixture
def misnamed_lines(spark, configure):
    """Generate lines for 500 products: 1,000 wrong descriptions for the first, and one null each for the next 50."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    line_id = col("id")
    stockcode = (
        when(line_id < 500, line_id)
        .when(line_id < 1500, 0)
        .otherwise(line_id - 1499)
        .cast("string")
    )
    description = when(line_id < 500, concat(lit("MUG "), stockcode)).when(
        line_id < 1500, "OLD MUG"
    )
    return spark.range(1550).select(
        line_id.alias("line_id"),
        stockcode.alias("stockcode"),
        description.alias("description"),
    )


def test_frequent_wrong_description_is_repaired_without_shuffling_its_lines(
    joined_lines, misnamed_lines
):
    repaired_df = cleaning.repair_descriptions(misnamed_lines)
    assert collect_sorted_rows(repaired_df) == collect_sorted_rows(
        misnamed_lines.withColumn("description", concat(lit("MUG "), "stockcode"))
    )
    assert 50 <= sum(joined_lines) < 100


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_only_products_needing_repair_are_shuffled(
    misnamed_lines, monkeypatch, max_words
):
    lookup_row_counts = []
    original_look_up = cleaning.look_up

    def look_up_spy(df, lookup_df, join_key):
        lookup_row_counts.append(lookup_df.count())
        return original_look_up(df, lookup_df, join_key)

    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    monkeypatch.setattr(cleaning, "look_up", look_up_spy)
    repaired_df = cleaning.repair_descriptions(misnamed_lines)
    assert collect_sorted_rows(repaired_df) == collect_sorted_rows(
        misnamed_lines.withColumn("description", concat(lit("MUG "), "stockcode"))
    )
    assert lookup_row_counts == [50]
