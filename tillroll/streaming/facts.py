"""Streaming job that appends to the fact table as invoice lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.star import prepare_fact_lines
from tillroll.streaming.runner import BatchedTable, for_each_batch


def get_streaming_facts_table(spark: SparkSession, root: str) -> BatchedTable:
    """Return the streaming fact table. Each row keeps its source ``line_id`` for lineage."""
    schema = (
        "line_id bigint, invoiceno string, stockcode string, customerid string, countryid bigint, "
        "total_value double, transactiontype string"
    )
    return BatchedTable(spark, root, schema)


def route_facts(
    facts: BatchedTable, countries: DataFrame, lines: DataFrame, checkpoint: str
) -> StreamingQuery:
    """Append the sales, fees and cancellations in ``lines``, using each country's lowest key in ``countries``."""
    country_keys = countries.groupBy("country").agg(
        F.min("countryid").alias("countryid")
    )
    fact_df = (
        prepare_fact_lines(lines)
        .join(country_keys, "country", "left")
        .select(*facts.read().columns)
    )
    return for_each_batch(fact_df, facts.write, checkpoint)
