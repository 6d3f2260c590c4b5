"""Streaming jobs, each backfilled from historical data and restarted between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.queries.places import create_scratch_lake
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import LINE_COLUMNS, read_lines, read_table
from tillroll.streaming import aggregates, alerts, facts, ingest
from tillroll.streaming.backfill import backfill, backfill_exports


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every export exactly once and return the resulting bronze table."""
    lake = create_scratch_lake(spark)
    backfill_exports(
        read_table(spark, data_dir, "invoice_csv"),
        partial(ingest.ingest_new_exports, lake),
    )
    return (
        ingest.get_streaming_bronze_table(lake)
        .read()
        .select("file_name", "line_no", *LINE_COLUMNS)
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, invoice counts and revenue per day and country, including late-arriving lines."""
    table = aggregates.daily_sales_table(spark, new_scratch_path(spark, "daily-sales"))
    _backfill_lines(spark, data_dir, partial(aggregates.maintain_daily_sales, table))
    return table.read().drop("batch_id")


def stream_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension incrementally from the invoice line stream."""
    table = aggregates.product_table(spark, new_scratch_path(spark, "products"))
    _backfill_lines(spark, data_dir, partial(aggregates.maintain_products, table))
    return table.read()


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last sale, recency, order count and spend from the invoice line stream."""
    table = aggregates.customer_table(spark, new_scratch_path(spark, "customers"))
    _backfill_lines(spark, data_dir, partial(aggregates.maintain_customers, table))
    return aggregates.current_rfm(table)


def stream_fact_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the invoice line stream to fact rows, using the legacy country keys."""
    table = facts.get_streaming_facts_table(spark, new_scratch_path(spark, "facts"))
    _backfill_lines(
        spark,
        data_dir,
        partial(facts.route_facts, table, read_table(spark, data_dir, "prior_country")),
    )
    return table.read()


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect purchases cancelled by the same customer within a day, regardless of arrival order."""
    table = alerts.alert_table(spark, new_scratch_path(spark, "alerts"))
    _backfill_lines(spark, data_dir, partial(alerts.alert_quick_cancellations, table))
    return table.read()


def stream_run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate and duration per layer over one-week sliding windows of the run log stream."""
    table = aggregates.health_table(spark, new_scratch_path(spark, "health"))
    run_log = read_table(spark, data_dir, "run_log")
    backfill(
        run_log, "run_log", "data_execucao", partial(aggregates.maintain_health, table)
    )
    return table.read()


def _backfill_lines(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], StreamingQuery]
) -> None:
    backfill(read_lines(spark, data_dir), "invoice_lines", "data_ingestao", job)
