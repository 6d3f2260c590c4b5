"""Streaming aggregations for reports and dimensions. Results are independent of batch boundaries and arrival order.

Each has two functions: one defines the target table, and the other starts the job that maintains it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.lines import customer_key, is_sale, line_value
from tillroll.functions.measures import (
    first_non_null,
    is_finite,
    percentage,
    round_currency,
)
from tillroll.functions.times import truncate_to_day
from tillroll.operators.cleaning import dated, parse_times
from tillroll.operators.frames import join_null_safe, filter_not_null, union_all
from tillroll.operators.marts import with_recency
from tillroll.operators.monitoring import is_success
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.scratch import materialize
from tillroll.streaming.runner import for_each_update_batch


def daily_sales_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "data date, country string, line_count bigint, total_vendas bigint, receita_total double, batch_id bigint"
    return KeyedTable(spark, root, schema, ["data", "country"])


def maintain_daily_sales(
    table: KeyedTable, lines: DataFrame, checkpoint: str
) -> StreamingQuery:
    """Maintain line count, invoice count and revenue per day and country."""
    amounts = dated(lines).withColumns(
        {"data": truncate_to_day("invoicedate"), "value": line_value()}
    )
    aggregations = {
        "line_count": count("*"),
        "receita_total": round_currency(F.sum("value")),
    }
    return _maintain_with_invoice_count(
        table, amounts, aggregations, "total_vendas", checkpoint
    )


def customer_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "customerid string, last_sale timestamp_ntz, frequency bigint, monetary double, batch_id bigint"
    return KeyedTable(spark, root, schema, ["customerid"])


def maintain_customers(
    table: KeyedTable, lines: DataFrame, checkpoint: str
) -> StreamingQuery:
    """Maintain last sale time, order count and total spend per customer key."""
    sales = parse_times(lines.filter(is_sale())).withColumns(
        {"customerid": customer_key(), "value": line_value()}
    )
    aggregations = {
        "last_sale": F.max("invoicedate"),
        "monetary": F.sum("value").cast("double"),
    }
    return _maintain_with_invoice_count(
        table, sales, aggregations, "frequency", checkpoint
    )


def current_rfm(table: KeyedTable) -> DataFrame:
    """Return RFM metrics per customer. Recency is computed on read because a new sale can change it for everyone."""
    return with_recency(table.read()).select(
        "customerid", "last_sale", "recency", "frequency", "monetary"
    )


def product_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "stockcode string, productdescription string, description_line_id bigint, first_line_id bigint, "
        "line_count bigint"
    )
    return KeyedTable(spark, root, schema, ["stockcode"])


def maintain_products(
    table: KeyedTable, lines: DataFrame, checkpoint: str
) -> StreamingQuery:
    """Upsert each stock code with its first description in file order, even if lines arrive out of order.

    Aggregating a string column would force each task to sort all its lines, so the state holds only numeric
    aggregates: one row per code, and one per code and description. The product gets the earliest of its stored
    description and those updated in the batch.
    """
    is_total_row = col("description").isNull()
    state = (
        filter_not_null(lines, "stockcode")
        .withColumn("description", _explode_rollup_key("description"))
        .groupBy("stockcode", "description")
        .agg(F.min("line_id").alias("first_line_id"), count("*").alias("line_count"))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        candidates = batch_df.select(
            "stockcode",
            col("description").alias("productdescription"),
            when(~is_total_row, col("first_line_id")).alias("description_line_id"),
            "first_line_id",
            "line_count",
        )
        updates = materialize(_merge_products(candidates), "changed-products")
        existing_df = table.read().join(updates, "stockcode", "left_semi")
        table.upsert(_merge_products(union_all([existing_df, updates])))

    return for_each_update_batch(state, upsert_batch, checkpoint)


def health_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "window_start date, camada string, entries bigint, successes bigint, success_pct double, mean_seconds double"
    return KeyedTable(spark, root, schema, ["window_start", "camada"])


def maintain_health(
    table: KeyedTable, log: DataFrame, checkpoint: str, window_days: int = 7
) -> StreamingQuery:
    """Maintain success rate and mean duration per layer over ``window_days``-day windows that slide at midnight."""
    seconds = col("tempo_segundos")
    health = (
        filter_not_null(log, "camada")
        .groupBy(window("data_execucao", f"{window_days} days", "1 day"), "camada")
        .agg(
            count("*").alias("entries"),
            count_if(is_success()).alias("successes"),
            percentage(count_if(is_success()), count("*")).alias("success_pct"),
            avg(when(is_finite(seconds), seconds)).alias("mean_seconds"),
        )
        .withColumn("window_start", truncate_to_day("window.start"))
    )
    return for_each_update_batch(
        health, lambda batch_df, _: table.upsert(batch_df), checkpoint
    )


def _merge_products(df: DataFrame) -> DataFrame:
    """Merge to one row per stock code. Line counts are cumulative, so the maximum is the code's current total."""
    return df.groupBy("stockcode").agg(
        first_non_null("productdescription", "description_line_id").alias(
            "productdescription"
        ),
        F.min("description_line_id").alias("description_line_id"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("line_count").alias("line_count"),
    )


def _explode_rollup_key(column: str) -> Column:
    """Emulate a rollup: each row counts towards its ``column`` value, and once towards the total, keyed by null."""
    return explode(
        when(col(column).isNull(), array(column)).otherwise(array(column, lit(None)))
    )


def _maintain_with_invoice_count(
    table: KeyedTable,
    df: DataFrame,
    aggregations: dict[str, Column],
    count_col: str,
    checkpoint: str,
) -> StreamingQuery:
    """Maintain ``aggregations`` and an exact distinct invoice count per key of ``table``.

    Streaming has no exact distinct count, and deduplicating would shuffle every line. Instead, a single aggregation
    with a map-side combine keeps one row per key and one per key and invoice. An invoice seen in only one batch is
    new and increments the stored count. The stored batch id prevents double counting when a batch is retried.
    """
    is_total_row = col("invoiceno").isNull()
    state = (
        df.withColumns(
            {
                "invoiceno": _explode_rollup_key("invoiceno"),
                "batch_time": current_timestamp(),
            }
        )
        .groupBy(*table.keys, "invoiceno")
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *(aggregate.alias(name) for name, aggregate in aggregations.items()),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.groupBy(*table.keys).agg(
            count_if(col("is_new") & ~is_total_row).alias("new_invoices"),
            *(
                F.max(when(is_total_row, col(name))).alias(name)
                for name in aggregations
            ),
        )
        table.upsert(
            join_null_safe(
                updates,
                table.read().select(*table.keys, count_col, "batch_id"),
                table.keys,
            )
            .filter(~col("batch_id").eqNullSafe(batch_id))
            .withColumns(
                {
                    count_col: zeroifnull(count_col) + col("new_invoices"),
                    "batch_id": lit(batch_id),
                }
            )
        )

    return for_each_update_batch(state, upsert_batch, checkpoint)
