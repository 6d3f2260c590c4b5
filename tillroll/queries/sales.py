"""Sales reports: by day, month and hour, by country, and per invoice."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import invoices, reports, sketches, trends
from tillroll.plans import dashboard
from tillroll.queries.places import create_scratch_lake
from tillroll.sources.tables import read_lines


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.get_top_products(read_lines(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and revenue per day."""
    return reports.compute_daily_sales(read_lines(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean line value per country."""
    return reports.count_customers_by_country(read_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per invoice, with its goods and fee totals."""
    return invoices.invoice_totals(read_lines(spark, data_dir))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly KPIs, with month-over-month growth."""
    return trends.compute_monthly_metrics(read_lines(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price, and products gained and lost."""
    return trends.compute_revenue_bridge(read_lines(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with moving averages and peak days."""
    return trends.compute_daily_revenue_trend(read_lines(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units and revenue by weekday and hour."""
    return trends.compute_weekday_hour_sales(read_lines(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per country and month, then merge them to estimate distinct customers and invoices at every grain."""
    distinct_sketches = sketches.build_distinct_sketches(read_lines(spark, data_dir))
    return sketches.roll_up_distinct_sketches(
        create_scratch_lake(spark).write("gold/distinct_summaries", distinct_sketches)
    )


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's summary tables and return all their metrics in long format."""
    return dashboard.unpivot_extracts(
        dashboard.write_extracts(
            create_scratch_lake(spark), read_lines(spark, data_dir)
        )
    )
