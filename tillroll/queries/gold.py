"""Queries that compute each gold table independently."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.lines import CANCELLATION, FEE, SALE
from tillroll.operators import marts, star
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_lines


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, with surrogate keys in order of first appearance."""
    return star.dim_country(read_lines(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension of invoice timestamps and calendar attributes, keyed in order of first appearance."""
    return star.dim_date(read_lines(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with the first known description of each stock code."""
    return star.dim_product(read_lines(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with the first country of each customer key in the facts."""
    lines_df = read_lines(spark, data_dir)
    return star.dim_customer(lines_df, star.dim_country(lines_df))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales facts, including the invoice timestamp for each date key."""
    return star.filter_facts_by_type(_build_facts(read_lines(spark, data_dir)), SALE)


def fact_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee facts: delivery charges and marketplace fees on regular invoices, regardless of sign."""
    return star.filter_facts_by_type(
        _build_facts(read_lines(spark, data_dir)), FEE
    ).drop("invoicedate")


def fact_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation and adjustment facts, excluding cancelled delivery charges."""
    return star.filter_facts_by_type(
        _build_facts(read_lines(spark, data_dir)), CANCELLATION
    ).drop("invoicedate")


def routing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for each transaction type and for lines excluded from the facts."""
    return star.routing_reconciliation(read_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value."""
    return marts.customer_rfm(read_lines(spark, data_dir))


def customer_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and invoice counts per customer and product, flagging each customer's top products."""
    return marts.compute_customer_product_totals(read_lines(spark, data_dir))


def most_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product that ranks first for a customer by both units and invoice count."""
    return marts.most_purchased_products(read_lines(spark, data_dir))


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net sales, and counts of orders, customers, products and units sold."""
    return marts.business_metrics(read_lines(spark, data_dir))


def _build_facts(lines_df: DataFrame) -> DataFrame:
    countries_df, dates_df = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize(star.dim_country(lines_df), "countries"),
        lambda: materialize(star.dim_date(lines_df), "dates"),
    )
    return star.fact_table(lines_df, countries_df, dates_df)
