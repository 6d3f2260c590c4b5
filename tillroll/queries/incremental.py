"""Incremental load queries. Lines ingested in the last week form the new batch; the rest form the initial load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2

from tillroll.functions.times import day_interval, timestamp_literal
from tillroll.plans import incremental
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_lines, read_table


def warehouse_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products from the invoice lines into the legacy dimension and return it with each row's merge action."""
    dimension = incremental.product_dimension_table(
        spark, new_scratch_path(spark, "dim-product")
    )
    incremental.import_legacy_products(
        dimension, read_table(spark, data_dir, "prior_product")
    )
    changes_df = incremental.merge_products(dimension, read_lines(spark, data_dir))
    previous_description = nvl2("action", "previous_description", "productdescription")
    return (
        dimension.read()
        .join(changes_df, "stockcode", "left")
        .withColumns(
            {
                "previous_description": previous_description,
                "action": coalesce("action", lit("kept")),
            }
        )
    )


def resent_lines_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches into one table, replacing the earlier lines of any resent item."""
    lines_df = read_lines(spark, data_dir)
    table = incremental.delivered_lines_table(
        spark, new_scratch_path(spark, "delivered")
    )
    is_recent = _is_ingested_in_last_week(lines_df)
    incremental.merge_deliveries(table, lines_df.filter(~is_recent))
    incremental.merge_deliveries(table, lines_df.filter(is_recent))
    return incremental.read_current_lines(table).drop("fonte_arquivos")


def daily_sales_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the days affected by the new batch and return the stored daily report."""
    lines_df = read_lines(spark, data_dir)
    report_table = incremental.daily_report_table(
        spark, new_scratch_path(spark, "daily-report")
    )
    is_recent = _is_ingested_in_last_week(lines_df)
    incremental.initialise_daily_sales(report_table, lines_df.filter(~is_recent))
    incremental.restate_daily_sales(report_table, lines_df.filter(is_recent))
    return report_table.read()


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's country history, updated for late-arriving lines in the new batch."""
    lines_df = read_lines(spark, data_dir)
    history_table = incremental.customer_history_table(
        spark, new_scratch_path(spark, "customer-history")
    )
    is_recent = _is_ingested_in_last_week(lines_df)
    incremental.initialise_country_history(history_table, lines_df.filter(~is_recent))
    incremental.update_country_history(history_table, lines_df, is_recent)
    return history_table.read().drop("last_time", "last_line_id")


def _is_ingested_in_last_week(lines_df: DataFrame) -> Column:
    last_ingested_at = lines_df.agg(F.max("data_ingestao")).first()[0]
    return col("data_ingestao") > timestamp_literal(last_ingested_at) - day_interval(7)
