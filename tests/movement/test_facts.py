from tests.comparison import assert_matches_sql, get_query_plan
from tillroll.operators import star
from tillroll.queries import all_queries, get_reference_sql
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_lines


def test_date_key_lookup_does_not_shuffle_facts(spark, shop, large_tables):
    lines_df = read_lines(spark, shop)
    countries_df = materialize(star.dim_country(lines_df), "countries")
    dates_df = materialize(star.dim_date(lines_df), "dates")
    assert "hashpartitioning(coalesce(invoicedate" not in get_query_plan(
        star.fact_table(lines_df, countries_df, dates_df)
    )


def test_fact_period_read_does_not_shuffle(spark, shop, large_tables):
    result_df = all_queries()["fact_period_read"](spark, shop)
    assert "hashpartitioning" not in get_query_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql("fact_period_read"), shop)


def test_large_date_dimension_is_not_broadcast(spark, shop, large_tables, monkeypatch):
    monkeypatch.setattr(star, "BROADCAST_TIMES", 2)
    date_keys_df = star.get_date_key_lookup(
        materialize(star.dim_date(read_lines(spark, shop)), "dates")
    )
    assert "Broadcast" not in get_query_plan(
        spark.range(9).toDF("dateid").join(date_keys_df, "dateid")
    )
