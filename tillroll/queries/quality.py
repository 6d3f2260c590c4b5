"""Data quality queries: quality scores, profiling and row-level inspection."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.anomalies import anomaly_scores
from tillroll.operators import cleaning, inspection, profiling, quality, sketches
from tillroll.plans.quality_report import write_quality_report
from tillroll.queries.places import create_scratch_lake
from tillroll.sources.tables import (
    SCHEMAS,
    read_parquet_or_empty,
    read_lines,
    table_path,
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every section of the quality report and return the score and grade."""
    return write_quality_report(
        create_scratch_lake(spark), _read_clean_lines(spark, data_dir)
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated and missing values in each silver column."""
    return quality.column_completeness(_read_clean_lines(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver columns with missing values, ordered by descending missing count."""
    return quality.missing_values(column_completeness(spark, data_dir))


def uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate silver lines and the uniqueness percentage."""
    return quality.compute_uniqueness(_read_clean_lines(spark, data_dir))


def consistency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that lack a positive quantity or price, or are cancellations, adjustments or fees."""
    return quality.count_inconsistencies(read_lines(spark, data_dir))


def quality_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, invalid values, duplicates and late arrivals per ingestion run."""
    return quality.compute_quality_by_delivery(read_lines(spark, data_dir))


def validity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quantity and price outliers, using IQR bounds computed from the positive values."""
    return profiling.count_validity_outliers(read_lines(spark, data_dir))


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of the positive quantities up to the 95th percentile."""
    return profiling.build_quantity_histogram(read_lines(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for the numeric columns, with exact quartiles."""
    return profiling.describe_numeric(read_lines(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of quantity, price and line value in one pass, within a small rank error."""
    return sketches.estimate_numeric_quantiles(read_lines(spark, data_dir))


def null_mix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether null customers can be filled by invoice, and null descriptions by stock code."""
    return profiling.profile_fillable_nulls(read_lines(spark, data_dir))


def repair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descriptions that the repair fills, corrects and leaves missing."""
    return cleaning.compute_repair_stats(read_lines(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's description variants and whether the repair keeps the most frequent one."""
    return cleaning.find_description_variants(read_lines(spark, data_dir))


def customer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each line without a customer, infer the customer from its invoice."""
    return cleaning.infer_missing_customers(read_lines(spark, data_dir))


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines in file order, with the total line count."""
    return inspection.preview(read_lines(spark, data_dir))


def inconsistent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver lines that are not regular sales, with the reason."""
    return inspection.find_inconsistent_lines(_read_clean_lines(spark, data_dir))


def extreme_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver lines with more than 5000 units."""
    return inspection.find_extreme_quantities(_read_clean_lines(spark, data_dir))


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze lines of the product that benefits most from the description repair."""
    bronze = read_lines(spark, data_dir)
    return inspection.get_product_lines(
        bronze, inspection.find_most_repairable_product(bronze)
    )


def outlier_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver lines of the customer with the largest line quantity, to check for a cancellation."""
    bronze = read_lines(spark, data_dir)
    return inspection.get_customer_lines(
        cleaning.clean_lines(bronze), inspection.find_max_quantity_customer(bronze)
    )


def quantity_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose quantity is outside the table-wide IQR bounds."""
    return inspection.quantity_outliers(read_lines(spark, data_dir))


def product_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose quantity is unusually large for their product."""
    return inspection.find_product_quantity_outliers(read_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate silver line, with the original it duplicates."""
    return inspection.duplicate_lines(_read_clean_lines(spark, data_dir))


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order line as a data entry error, a test entry or a genuine line type, using reviews as labels."""
    reviews = read_parquet_or_empty(
        spark, table_path(data_dir, "line_reviews"), SCHEMAS["line_reviews"]
    )
    return anomaly_scores(read_lines(spark, data_dir), reviews)


def _read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_lines(spark, data_dir))
