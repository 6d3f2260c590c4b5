"""Alerts on purchases that are cancelled within a day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import day_interval
from tillroll.operators.frames import union_all
from tillroll.operators.returns import (
    cancelled_within_a_day,
    get_sales_and_returns,
    find_sales_near_returns,
)
from tillroll.streaming.runner import BatchedTable, for_each_batch

_MOVEMENTS_SCHEMA = "line_id bigint, customerid bigint, stockcode string, invoicedate timestamp_ntz, quantity bigint, is_return boolean"


def alert_table(spark: SparkSession, root: str) -> BatchedTable:
    """Return the alerts table, which has one row per (sale, cancellation) pair."""
    schema = (
        "sale_line_id bigint, cancel_line_id bigint, customerid bigint, stockcode string, sale_quantity bigint, "
        "cancel_quantity bigint, minutes_between bigint"
    )
    return BatchedTable(spark, root, schema)


def alert_quick_cancellations(
    alerts: BatchedTable, lines: DataFrame, checkpoint: str
) -> StreamingQuery:
    """Append each (sale, quick cancellation) pair once, in the batch where the second of the two arrives.

    Either line can arrive arbitrarily late, so a stream-stream join would keep every sale in state. Sales and returns
    are stored as Parquet next to the checkpoint instead, and each batch reads only those within a day of its
    event-time range.
    """
    history_table = BatchedTable(
        lines.sparkSession, f"{checkpoint}/movements", _MOVEMENTS_SCHEMA
    )
    is_return = col("is_return")

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history_table.write(batch_df, batch_id)
        lower_bound = new_df.agg(F.min("invoicedate") - day_interval(1)).scalar()
        upper_bound = new_df.agg(F.max("invoicedate") + day_interval(1)).scalar()
        history_df = history_table.read(before=batch_id).filter(
            col("invoicedate").between(lower_bound, upper_bound)
        )
        sales = find_sales_near_returns(
            union_all([history_df, new_df.withColumn("is_new", lit(True))])
        )
        pairs = [
            cancelled_within_a_day(sales, new_df.filter(is_return)),
            cancelled_within_a_day(
                sales.filter("is_new"), history_df.filter(is_return)
            ),
        ]
        alerts.write(union_all(pairs), batch_id)

    return for_each_batch(
        get_sales_and_returns(lines).drop("unitprice"),
        write_alerts,
        f"{checkpoint}/progress",
    )
