"""The four standard reports. They cover all lines, including fees and cancellations as signed amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, desc_nulls_last, lit, when
from pyspark.sql.types import TimestampNTZType

from tillroll.functions.lines import line_value
from tillroll.functions.measures import (
    first_non_null,
    rounded_currency_mean,
    round_currency,
)
from tillroll.functions.times import truncate_to_day
from tillroll.operators.cleaning import parse_times
from tillroll.operators.frames import filter_not_null, union_all
from tillroll.operators.invoices import compute_invoice_subtotals


def count_records(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("total_registros"))


def get_top_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue, merging stock codes that share a canonical description.

    The canonical description is the code's first non-null one. It is resolved on the aggregated totals to avoid a
    join against the lines.
    """
    sums = [F.sum("units").alias("units"), F.sum("value").alias("value")]
    description_totals = lines.groupBy("stockcode", "description").agg(
        F.min("line_id").alias("line_id"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("value"),
    )
    fallback_key = when(col("stockcode").isNull(), col("description"))
    stockcode_totals = description_totals.groupBy("stockcode", fallback_key).agg(
        first_non_null("description").alias("produto"), *sums
    )
    return (
        filter_not_null(stockcode_totals, "produto")
        .groupBy("produto")
        .agg(
            F.sum("units").alias("quantidade_total_vendida"),
            round_currency(F.sum("value")).alias("receita_total"),
        )
        .orderBy(desc_nulls_last("receita_total"), "produto")
        .limit(count)
    )


def compute_daily_sales(lines: DataFrame) -> DataFrame:
    """Compute invoice count and revenue per day, in date order. Undated lines come first, under a null date."""
    if isinstance(lines.schema["invoicedate"].dataType, TimestampNTZType):
        # Daily subtotals are already partitioned as the distinct invoice count requires, avoiding a second shuffle.
        lines = lines.withColumn("invoicedate", truncate_to_day("invoicedate"))
    return (
        parse_times(compute_invoice_subtotals(lines))
        .groupBy(truncate_to_day("invoicedate").alias("data"))
        .agg(
            count_distinct("invoiceno").alias("total_vendas"),
            round_currency(F.sum("value")).alias("receita_total"),
        )
        .orderBy("data")
    )


def count_customers_by_country(lines: DataFrame) -> DataFrame:
    """Return the count of known customers and their mean line value per country, most customers first."""
    return (
        filter_not_null(lines, "customerid")
        .select(col("country").alias("pais"), "customerid", line_value().alias("value"))
        .groupBy("pais")
        .agg(
            count_distinct("customerid").alias("total_clientes"),
            rounded_currency_mean(F.sum("value"), F.count("value")).alias(
                "ticket_medio"
            ),
        )
        .orderBy(desc("total_clientes"), "pais")
    )


def build_standard_reports(lines: DataFrame) -> DataFrame:
    """Union all four reports into one table with columns ``report``, ``label``, ``n`` and ``amount``."""

    def to_report_schema(
        report_name: str,
        df: DataFrame,
        label: Column,
        count_column: str,
        amount: Column,
    ) -> DataFrame:
        return df.select(
            lit(report_name), label.cast("string"), count_column, amount.cast("double")
        ).toDF("report", "label", "n", "amount")

    revenue = col("receita_total")
    return union_all(
        [
            to_report_schema(
                "total", count_records(lines), lit("all"), "total_registros", lit(None)
            ),
            to_report_schema(
                "top_products",
                get_top_products(lines),
                col("produto"),
                "quantidade_total_vendida",
                revenue,
            ),
            to_report_schema(
                "daily",
                compute_daily_sales(lines),
                col("data"),
                "total_vendas",
                revenue,
            ),
            to_report_schema(
                "countries",
                count_customers_by_country(lines),
                col("pais"),
                "total_clientes",
                col("ticket_medio"),
            ),
        ]
    )
