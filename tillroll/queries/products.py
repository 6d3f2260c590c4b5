"""Product queries: sales performance, product relationships and demand forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import demand
from tillroll.operators import baskets, graphs, products, returns, sketches
from tillroll.sources.tables import read_lines


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ten best-selling products with their share of its sales."""
    return products.get_top_products_by_country(read_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.assign_abc_classes(read_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's typical price over time."""
    return products.build_price_history(read_lines(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the units and value sold and returned per product."""
    return returns.compute_return_rates(read_lines(spark, data_dir))


def stock_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units written off per product and month, valued at the typical price at the time."""
    return products.compute_stock_write_offs(read_lines(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.2% of all units sold, using a fixed-size heavy hitters sketch."""
    return sketches.find_heavy_hitters(read_lines(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products bought on the same invoice."""
    return baskets.compute_pair_affinity(read_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought on the same invoice."""
    return baskets.find_frequent_itemsets(read_lines(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought by largely the same customers."""
    return baskets.find_similar_products(read_lines(spark, data_dir))


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product."""
    return graphs.find_alias_groups(read_lines(spark, data_dir))


def product_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the customer-product purchase graph."""
    return graphs.compute_product_pagerank(read_lines(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's demand forecast against actual sales in the last 28 days."""
    return demand.backtest_demand(read_lines(spark, data_dir)).drop(
        "expected_units", "order_units"
    )


def product_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's likely and mean demand for the next 28 days, and the stock for a 90% service level."""
    return demand.forecast_demand(read_lines(spark, data_dir))
