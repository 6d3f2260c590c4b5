"""Invoice-level aggregations of line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from tillroll.functions.lines import (
    is_adjustment,
    is_cancellation,
    is_fee,
    line_value,
    classify_line,
)
from tillroll.functions.measures import first_non_null, total
from tillroll.operators.cleaning import parse_times
from tillroll.operators.frames import filter_not_null
from tillroll.operators.grouping import aggregate_skewed_groups
from tillroll.sources.scratch import materialize


def compute_invoice_subtotals(lines: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute ``line_count``, ``units`` and ``value`` per invoice number, invoice time and ``group_cols``.

    Time-based reports start here. An invoice's lines are contiguous in the files, so partial aggregation combines them
    before the shuffle. Timestamp parsing and invoice counting then run on a fraction of the rows.
    """
    return lines.groupBy("invoiceno", "invoicedate", *group_cols).agg(
        *_subtotal_aggregates()
    )


def compute_routed_subtotals(lines: DataFrame) -> DataFrame:
    """Compute invoice subtotals by ``route``, customer and country, with each group's minimum ``line_id``.

    The result holds everything the gold layer needs from the lines except product data.
    """
    return lines.groupBy(
        "invoiceno",
        "invoicedate",
        classify_line().alias("route"),
        "customerid",
        "country",
    ).agg(F.min("line_id").alias("line_id"), *_subtotal_aggregates())


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Return one header per invoice with its kind, earliest time, first non-null customer and country, and totals."""
    invoice_lines = filter_not_null(lines, "invoiceno")
    subtotals = invoice_lines.groupBy(
        "invoiceno", "invoicedate", "customerid", "country", is_fee().alias("is_fee")
    ).agg(
        F.min("line_id").alias("line_id"),
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("value"),
    )
    headers = (
        parse_times(subtotals)
        .groupBy("invoiceno")
        .agg(
            F.min("invoicedate").alias("invoice_time"),
            first_non_null("customerid").alias("customerid"),
            first_non_null("country").alias("country"),
            F.sum("line_count").alias("line_count"),
            total("units", ~col("is_fee")).alias("units"),
            total("value", ~col("is_fee")).cast("double").alias("goods_value"),
            total("value", col("is_fee")).cast("double").alias("fee_value"),
        )
    )
    headers = materialize(headers, "headers")
    product_counts = aggregate_skewed_groups(
        invoice_lines.filter(~is_fee()),
        "invoiceno",
        headers,
        _count_products_per_invoice,
    )
    return headers.join(product_counts, "invoiceno", "left").select(
        "invoiceno",
        when(is_cancellation(), "Cancellation")
        .when(is_adjustment(), "Adjustment")
        .otherwise("Order")
        .alias("kind"),
        "invoice_time",
        "customerid",
        "country",
        "line_count",
        zeroifnull("products").alias("products"),
        "units",
        "goods_value",
        "fee_value",
    )


def _count_products_per_invoice(product_lines: DataFrame) -> DataFrame:
    return product_lines.groupBy("invoiceno").agg(
        count_distinct("stockcode").alias("products")
    )


def _subtotal_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("value"),
    ]
