"""Data quality reports that list lines for review. They never remove rows from a layer."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, desc, floor, lit, pmod, xxhash64

from tillroll.functions.lines import (
    has_non_positive_price,
    has_non_positive_quantity,
    is_adjustment,
    is_cancellation,
    is_fee,
    is_sale,
)
from tillroll.operators.frames import join_null_safe, filter_not_null
from tillroll.operators.grouping import aggregate_skewed_groups
from tillroll.operators.quantiles import compute_iqr_fences, value_counts
from tillroll.operators.reports import count_records
from tillroll.operators.sieve import exceeds_broadcast_threshold, split_by_bloom_filter
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import EXPORT_COLUMNS, LINE_COLUMNS

DISPLAY_COLUMNS = ("line_id", *EXPORT_COLUMNS)
OUTLIER_COLUMNS = ("line_id", "invoiceno", "stockcode", "customerid", "quantity")
# Invoices are counted and partitioned in this many hash buckets, so the size table doesn't grow with the invoice count.
INVOICE_LOTS = 1 << 14


def preview(df: DataFrame, count: int = 5, order: str = "line_id") -> DataFrame:
    """Return the first ``count`` rows sorted by ``order``, each with the table's total row count."""
    return (
        df.orderBy(order)
        .limit(count)
        .withColumn("total_registros", count_records(df).scalar())
    )


def find_inconsistent_lines(silver: DataFrame) -> DataFrame:
    """Return lines that are not regular sales, with a flag for each reason."""
    flags = {
        "is_cancellation": is_cancellation(),
        "is_adjustment": is_adjustment(),
        "bad_quantity": has_non_positive_quantity(),
        "bad_price": has_non_positive_price(),
        "is_fee": is_fee(),
    }
    return (
        silver.filter(reduce(operator.or_, flags.values()))
        .select(*DISPLAY_COLUMNS)
        .withColumns(flags)
    )


def find_extreme_quantities(silver: DataFrame, threshold: int = 5000) -> DataFrame:
    """Return lines whose quantity exceeds ``threshold``. Large returns (negative quantities) are not included."""
    return silver.filter(col("quantity") > threshold).select(*DISPLAY_COLUMNS)


def get_product_lines(bronze: DataFrame, stockcode: str | None) -> DataFrame:
    """Return one product's lines, each with the product's count of missing descriptions."""
    lines = bronze.filter(col("stockcode") == stockcode).select(*DISPLAY_COLUMNS)
    return lines.withColumn(
        "missing_descriptions",
        lines.agg(count_if(col("description").isNull())).scalar(),
    )


def find_most_repairable_product(bronze: DataFrame) -> str | None:
    """Return the stock code with the most missing descriptions that can be imputed."""
    top_row = (
        filter_not_null(bronze, "stockcode")
        .groupBy("stockcode")
        .agg(
            count_if(col("description").isNull()).alias("missing"),
            F.count("description").alias("filled"),
        )
        .filter((col("missing") > 0) & (col("filled") > 0))
        .orderBy(desc("missing"), "stockcode")
        .first()
    )
    return top_row.stockcode if top_row else None


def get_customer_lines(silver: DataFrame, customerid: int | None) -> DataFrame:
    """Return all lines for one customer, including cancellations."""
    return silver.filter(col("customerid") == customerid).select(*DISPLAY_COLUMNS)


def find_max_quantity_customer(lines: DataFrame) -> int | None:
    """Return the ID of the known customer with the largest quantity on a single line."""
    top_row = (
        filter_not_null(lines, "customerid", "quantity")
        .orderBy(desc("quantity"), "line_id")
        .select("customerid")
        .first()
    )
    return top_row.customerid if top_row else None


def quantity_outliers(lines: DataFrame) -> DataFrame:
    """Return lines whose quantity lies outside the global interquartile range (IQR) fences."""
    fences = compute_iqr_fences(value_counts(lines, [], "quantity"), []).first()
    lower = lit(fences.lower_fence)
    upper = lit(fences.upper_fence)
    return lines.filter(
        (col("quantity") < ceil(lower)) | (col("quantity") > floor(upper))
    ).select(
        *OUTLIER_COLUMNS,
        lower.cast("double").alias("lower_fence"),
        upper.cast("double").alias("upper_fence")
    )


def find_product_quantity_outliers(lines: DataFrame) -> DataFrame:
    """Return sales whose quantity exceeds their product's upper IQR fence, so routine bulk orders aren't flagged."""
    sales = filter_not_null(lines.filter(is_sale()), "stockcode")
    fences = compute_iqr_fences(
        value_counts(sales, ["stockcode"], "quantity"), ["stockcode"]
    )
    return (
        sales.join(
            materialize(fences.select("stockcode", "n", "upper_fence"), "fences"),
            "stockcode",
        )
        .filter(col("quantity") > col("upper_fence"))
        .select(
            *OUTLIER_COLUMNS,
            col("n").alias("product_sales"),
            col("upper_fence").cast("double")
        )
    )


def duplicate_lines(silver: DataFrame) -> DataFrame:
    """Return lines that match an earlier line on every column but ``line_id``, with the ID of the first occurrence.

    Ingestion time is also compared, so a line resent in a later ingestion batch is not a duplicate.
    """
    candidates = materialize(find_duplicate_candidates(silver), "suspects")
    first_occurrences = candidates.groupBy(*LINE_COLUMNS).agg(
        F.min("line_id").alias("first_line_id")
    )
    return (
        join_null_safe(
            candidates,
            materialize(first_occurrences, "originals"),
            LINE_COLUMNS,
            "inner",
        )
        .filter(col("line_id") > col("first_line_id"))
        .select("line_id", "first_line_id", *EXPORT_COLUMNS)
    )


def invoice_bucket() -> Column:
    """Return the hash bucket that partitions lines for duplicate detection. It is the same in bronze and silver."""
    return pmod(_delivery_invoice_hash(), lit(INVOICE_LOTS))


def lot_sizes(lines: DataFrame) -> DataFrame:
    """Return a materialized table of ``line_count`` per ``invoice_bucket``, with the bucket in the ``_lot`` column."""
    return materialize(
        lines.groupBy(invoice_bucket().alias("_lot")).agg(
            F.count("*").alias("line_count")
        ),
        "lot-sizes",
    )


def find_duplicate_candidates(
    lines: DataFrame, roughly: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """Return a small superset of the lines duplicated within an ingestion batch, shuffling only a few bytes per line.

    The fingerprint excludes the columns that cleaning rewrites. Fingerprints from the same invoice and batch differ
    only in their two lowest bytes and are shuffled together, so the other bytes compress to almost nothing.

    Setting ``roughly`` allows more false positives but avoids materializing or shuffling full lines, which is cheaper
    when only their hashes are needed. Pass the output of ``lot_sizes`` as ``sizes`` to skip the counting pass.
    """
    item_hash = F.hash("stockcode", "quantity", "unitprice", "customerid").bitwiseAND(
        0xFFFF
    )
    hash_cols = {
        "_fingerprint": _delivery_invoice_hash().bitwiseXOR(item_hash),
        "_lot": invoice_bucket(),
    }

    def find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*hash_cols)
            .count()
            .filter(col("count") > 1)
            .select("_fingerprint")
        )

    hashed_lines = lines.withColumns(hash_cols)
    sizes = lot_sizes(lines) if sizes is None else sizes
    duplicate_fingerprints = materialize(
        aggregate_skewed_groups(
            hashed_lines, "_lot", sizes, find_duplicate_fingerprints
        ),
        "fingerprints",
    )
    if exceeds_broadcast_threshold(duplicate_fingerprints):
        candidates, _ = split_by_bloom_filter(
            hashed_lines, duplicate_fingerprints, ["_fingerprint"]
        )
        if roughly:
            return candidates.drop(*hash_cols)
        # Materialize to stop Spark from pushing the join below the Bloom filter and shuffling every line.
        hashed_lines = materialize(candidates.drop(*hash_cols), "sifted").withColumns(
            hash_cols
        )
    return hashed_lines.join(duplicate_fingerprints, "_fingerprint", "left_semi").drop(
        *hash_cols
    )


def _delivery_invoice_hash() -> Column:
    return xxhash64("data_ingestao", "invoiceno")
