"""Customer queries: value, purchase behaviour, returns and predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import recommendations, repurchase, segments
from tillroll.operators import customers, returns
from tillroll.sources.tables import read_lines


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score known customers from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(read_lines(spark, data_dir))


def customer_buying_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order size, purchase cadence and share of bulk purchases."""
    return customers.build_buying_profile(read_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers and revenue by month for each monthly acquisition cohort."""
    return customers.compute_cohort_retention(read_lines(spark, data_dir))


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lines with a chronological running total of the amount billed."""
    return customers.compute_running_balance(read_lines(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the purchase it most likely reverses."""
    return returns.match_cancellations(read_lines(spark, data_dir))


def returns_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to sales and compute each sale's net value."""
    return returns.allocate_returns(read_lines(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.cluster_customers_by_rfm(read_lines(spark, data_dir))


def customer_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each customer's predicted repurchase probability against the outcome in the last 90 days."""
    return repurchase.backtest_repurchase(read_lines(spark, data_dir))


def customer_repurchase_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repurchase probability for the next 90 days."""
    return repurchase.predict_repurchase(read_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer from earlier sales and backtest them on the last 90 days."""
    return recommendations.backtest_recommendations(read_lines(spark, data_dir))
