"""Detect keying errors and test entries, and distinguish them from genuine bulk orders.

An IQR outlier rule only detects that a quantity is large. This model fits baselines that could explain it: each
product's typical price and quantity, shop-wide lot sizes and volume discounts, and each customer's quantities on other
invoices. A large quantity with such a precedent is a bulk order, unless a later cancellation fully reversed it.

Each line is assigned a price and quantity pattern and prior label probabilities. Manual reviews then update the priors,
using the labels of lines with the same pattern and the descriptions of confirmed test entries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    percentile,
    rint,
    row_number,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.lines import is_adjustment, is_cancellation, is_fee
from tillroll.operators.frames import filter_not_null, union_all
from tillroll.operators.returns import match_cancellations
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import materialize

# Deviations are scaled by each product's spread. Values at or above this threshold are outliers.
OUTLIER_THRESHOLD = 4.0
# Minimum spread on the log scale. Without it, any discount on a fixed-price product would be an outlier.
MIN_PRICE_SPREAD = 0.4
MIN_QUANTITY_SPREAD = 0.7
# A quantity is an established lot size once this many customers have ordered it.
MIN_LOT_CUSTOMERS = 5
# Volume discounts are fitted per log2 size class and shrunk towards the next smaller class with this weight, in lines.
DISCOUNT_PRIOR_LINES = 2
# Weight of a line's prior, as a pseudo-count of reviews of its pattern.
PRIOR_REVIEW_COUNT = 2
# Valid review labels. Any other finding is ignored.
GENUINE, KEYING_ERROR, TEST_ENTRY = FINDINGS = ("genuine", "keying_error", "test_entry")


def anomaly_scores(bronze: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """Return each order's product lines with an anomaly ``score`` from 0 to 1 and a ``verdict``.

    A line scoring 0.5 or more is a ``keying error`` or a ``test entry``. Any other is a ``write-off`` (stock removed),
    ``free of charge``, a ``bulk order`` or ``ordinary``. ``reviews`` has a ``finding`` for each reviewed ``line_id``.
    """
    lines = _with_priors(_with_deviations(bronze))
    if reviews is not None:
        lines = _update_priors_from_reviews(materialize(lines, "guesses"), reviews)
    score = least(col(KEYING_ERROR) + col(TEST_ENTRY), lit(1.0))
    verdict = (
        when(
            score >= 0.5,
            when(col(TEST_ENTRY) >= col(KEYING_ERROR), "test entry").otherwise(
                "keying error"
            ),
        )
        .when(col("quantity") < 0, "write-off")
        .when(col("unitprice") <= 0, "free of charge")
        .when(col("quantity_deviation") >= OUTLIER_THRESHOLD, "bulk order")
        .otherwise("ordinary")
    )
    return lines.withColumns({"score": score, "verdict": verdict}).drop(
        "pattern", "wording", KEYING_ERROR, TEST_ENTRY
    )


def _with_deviations(bronze: DataFrame) -> DataFrame:
    """Return product lines with their price and quantity deviations, and the ``unexplained`` quantity deviation."""
    product_lines = filter_not_null(
        bronze, "stockcode", "quantity", "unitprice"
    ).filter(~(is_cancellation() | is_adjustment() | is_fee()))
    sales = product_lines.filter((col("quantity") > 0) & (col("unitprice") > 0))
    (product_baselines, discount), lot_sizes, customer_baselines, reversals = (
        run_concurrently(
            bronze.sparkSession,
            lambda: _fit_baselines(sales),
            lambda: materialize(_lot_sizes(sales), "lots"),
            lambda: materialize(_customer_quantity_baselines(sales), "habits"),
            lambda: materialize(_find_reversed_sales(bronze), "reversals"),
        )
    )
    # Most quantities are too small to be outliers for any product, so they skip the precedent joins.
    is_large = col("quantity") >= math.floor(
        math.exp(OUTLIER_THRESHOLD * MIN_QUANTITY_SPREAD)
    )
    precedent = (
        when(col("is_reversed"), None)
        .when(col("is_lot"), col("quantity"))
        .otherwise(col("habit"))
    )
    large_lines = (
        product_lines.filter(is_large)
        .join(lot_sizes, "quantity", "left")
        .join(customer_baselines, "customerid", "left")
        .join(reversals, "line_id", "left")
        .select(*product_lines.columns, precedent.alias("precedent"))
    )
    return (
        union_all([product_lines.filter(~is_large), large_lines])
        .join(product_baselines, "stockcode", "left")
        .withColumns(
            {
                "price_deviation": (_log_price_ratio() - discount)
                / col("price.spread"),
                "quantity_deviation": _scaled_quantity_excess(col("lot.centre")),
                "unexplained": _scaled_quantity_excess(
                    greatest("lot.centre", log("precedent"))
                ),
            }
        )
    )


def _with_priors(lines: DataFrame) -> DataFrame:
    """Return lines with their ``pattern``, description hash (``wording``) and prior label probabilities."""
    price = col("unitprice")
    quantity = col("quantity")
    price_category = (
        when(price <= 0, "no price")
        .when(price < 0.01, "token price")
        .when(price != F.round(price, 2), "split penny")
        .when(col("price_deviation") >= OUTLIER_THRESHOLD, "high price")
        .when(col("price_deviation") <= -OUTLIER_THRESHOLD, "low price")
    )
    quantity_category = (
        when(quantity < 0, "booked out")
        .when(quantity == 0, "no units")
        .when(col("unexplained") >= OUTLIER_THRESHOLD, "unexplained bulk")
        .when(col("quantity_deviation") >= OUTLIER_THRESHOLD, "bulk")
    )
    max_deviation = greatest(F.abs("price_deviation"), "unexplained", lit(0.0))
    keying_error_prior = when(quantity == 0, 0.75).otherwise(
        1 - F.pow(0.5, F.pow(max_deviation / OUTLIER_THRESHOLD, 2))
    )
    is_free = (quantity > 0) & (price < 0.01)
    return lines.select(
        "line_id",
        "invoiceno",
        "stockcode",
        "customerid",
        "quantity",
        "unitprice",
        "price_deviation",
        "quantity_deviation",
        concat_ws(", ", price_category, quantity_category).alias("pattern"),
        xxhash64(lower(trim("description"))).alias("wording"),
        when(is_free, 0.0).otherwise(keying_error_prior).alias(KEYING_ERROR),
        when(is_free, 0.75).otherwise(0.0).alias(TEST_ENTRY),
    )


def _update_priors_from_reviews(priors: DataFrame, reviews: DataFrame) -> DataFrame:
    """Update priors from the review labels for each pattern. Descriptions that indicate test entries override them."""
    finding = col("finding")
    findings = reviews.select("line_id", lower(trim(finding)).alias("finding")).filter(
        finding.isin(*FINDINGS)
    )
    reviewed = materialize(priors.join(findings, "line_id"), "reviewed")
    pattern_counts = reviewed.groupBy("pattern").agg(
        count("*").alias("reviews"),
        *(count_if(finding == label).alias(f"found_{label}") for label in FINDINGS[1:]),
    )
    # Count distinct products and subtract one, so that a product's own name never becomes a test entry indicator.
    test_product_count = count_distinct(when(finding == TEST_ENTRY, col("stockcode")))
    description_scores = reviewed.groupBy("wording").agg(
        ((test_product_count - 1) / count_distinct("stockcode")).alias("mark")
    )

    def compute_posterior(label: str) -> Column:
        smoothed_count = zeroifnull(f"found_{label}") + PRIOR_REVIEW_COUNT * col(label)
        return (
            smoothed_count
            / (zeroifnull("reviews") + PRIOR_REVIEW_COUNT)
            * (1 - zeroifnull("mark"))
        )

    return (
        priors.join(
            broadcast(pattern_counts), "pattern", "left"
        )  # Safe to broadcast: at most 30 patterns.
        .join(
            materialize(description_scores.filter(col("mark") > 0), "marks"),
            "wording",
            "left",
        )
        .withColumns(
            {
                KEYING_ERROR: compute_posterior(KEYING_ERROR),
                TEST_ENTRY: compute_posterior(TEST_ENTRY) + zeroifnull("mark"),
            }
        )
        .select(*priors.columns)
    )


def _scaled_quantity_excess(log_baseline: Column) -> Column:
    return (log("quantity") - log_baseline) / col("lot.spread")


def _log_price_ratio() -> Column:
    return log("unitprice") - col("price.centre")


def _fit_baselines(sales: DataFrame) -> tuple[DataFrame, Column]:
    """Return the product baselines and the typical shop-wide log price ratio for a line's quantity."""
    counts = materialize(
        sales.groupBy("stockcode", "unitprice", "quantity").count(), "terms"
    )
    product_baselines = materialize(_product_baselines(counts), "norms")
    size_class = floor(log2("quantity")).cast("int")
    median_ratios = (
        counts.join(product_baselines, "stockcode")
        .groupBy(
            size_class.alias("size_class"),
            _quantize_log(_log_price_ratio()).alias("ratio"),
        )
        .agg(F.sum("count").alias("lines"))
        .groupBy("size_class")
        .agg(
            percentile("ratio", 0.5, col("lines")).alias("ratio"),
            F.sum("lines").alias("lines"),
        )
    )
    stats_by_class = {
        row.size_class: (row.ratio, row.lines) for row in median_ratios.collect()
    }

    def apply_shrinkage(prior_ratio: float, class_index: int) -> float:
        ratio, line_count = stats_by_class.get(class_index, (0, 0))
        return (ratio * line_count + prior_ratio * DISCOUNT_PRIOR_LINES) / (
            line_count + DISCOUNT_PRIOR_LINES
        )

    smoothed_ratios = list(accumulate(range(64), apply_shrinkage, initial=0.0))[1:]
    return product_baselines, get(lit(smoothed_ratios), size_class)


def _quantize_log(log_value: Column) -> Column:
    """Round to the nearest 0.01, which limits a median's aggregation state to a few thousand distinct values."""
    return rint(100 * log_value) / 100


def _product_baselines(counts: DataFrame) -> DataFrame:
    """Estimate each product's centre and spread of log price and quantity, using quartiles for outlier robustness."""

    def compute_baseline(column: str, min_spread: float) -> Column:
        quartiles = percentile(
            _quantize_log(log(column)), [0.25, 0.5, 0.75], col("count")
        )
        # The IQR of a normal distribution is 1.349 standard deviations.
        spread = greatest((quartiles[2] - quartiles[0]) / 1.349, lit(min_spread))
        return struct(quartiles[1].alias("centre"), spread.alias("spread"))

    return counts.groupBy("stockcode").agg(
        compute_baseline("unitprice", MIN_PRICE_SPREAD).alias("price"),
        compute_baseline("quantity", MIN_QUANTITY_SPREAD).alias("lot"),
    )


def _lot_sizes(sales: DataFrame) -> DataFrame:
    customer_counts = sales.groupBy("quantity").agg(
        count_distinct("customerid").alias("customers")
    )
    return customer_counts.select(
        "quantity", (col("customers") >= MIN_LOT_CUSTOMERS).alias("is_lot")
    ).filter("is_lot")


def _customer_quantity_baselines(sales: DataFrame) -> DataFrame:
    """Return the largest quantity each customer has reached on two invoices, so that no line is its own precedent."""
    invoice_maxima = (
        filter_not_null(sales, "customerid")
        .groupBy("customerid", "invoiceno")
        .agg(F.max("quantity").alias("habit"))
    )
    rank = row_number().over(Window.partitionBy("customerid").orderBy(desc("habit")))
    return (
        invoice_maxima.withColumn("place", rank)
        .filter(col("place") == 2)
        .select("customerid", "habit")
    )


def _find_reversed_sales(lines: DataFrame) -> DataFrame:
    """Find sales that were fully reversed by a cancellation. A cancellation only matches the latest preceding sale."""
    full_reversals = match_cancellations(lines).filter(
        col("quantity") + col("sale_quantity") == 0
    )
    return full_reversals.select(
        col("sale_line_id").alias("line_id"), lit(True).alias("is_reversed")
    ).distinct()
