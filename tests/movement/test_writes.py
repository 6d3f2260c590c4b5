from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql
from tests.samples import collect_sorted_rows
from tillroll.queries import all_queries, get_reference_sql
from tillroll.sources.writing import MAX_CONCURRENT_WRITERS_KEY, write_partitioned


def test_writes_partitions_beyond_concurrent_writer_limit_and_restores_config(
    spark, tmp_path
):
    df = spark.range(200, numPartitions=1).withColumn("part", col("id") % 50)
    write_partitioned(df, str(tmp_path / "table"), "part")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table"))
    ) == collect_sorted_rows(df)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_fact_period_read_writes_partitions_without_sorting(
    spark, shop, large_tables, write_sorts
):
    result_df = all_queries()["fact_period_read"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("fact_period_read"), shop)
    assert write_sorts and not any(write_sorts)


def test_resent_lines_merge_writes_partitions_without_sorting(
    spark, shop, large_tables, write_sorts
):
    result_df = all_queries()["resent_lines_merge"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("resent_lines_merge"), shop)
    assert write_sorts and not any(write_sorts)


def test_stream_daily_sales_writes_partitions_without_sorting(
    spark, shop, large_tables, write_sorts
):
    result_df = all_queries()["stream_daily_sales"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("stream_daily_sales"), shop)
    assert write_sorts and not any(write_sorts)


def test_stream_dim_product_writes_partitions_without_sorting(
    spark, shop, large_tables, write_sorts
):
    result_df = all_queries()["stream_dim_product"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("stream_dim_product"), shop)
    assert write_sorts and not any(write_sorts)


def test_stream_fact_routing_writes_partitions_without_sorting(
    spark, shop, large_tables, write_sorts
):
    result_df = all_queries()["stream_fact_routing"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("stream_fact_routing"), shop)
    assert write_sorts and not any(write_sorts)


def test_stream_quick_cancellations_writes_partitions_without_sorting(
    spark, shop, large_tables, write_sorts
):
    result_df = all_queries()["stream_quick_cancellations"](spark, shop)
    assert_matches_sql(result_df, get_reference_sql("stream_quick_cancellations"), shop)
    assert write_sorts and not any(write_sorts)
