"""Expressions for classifying invoice lines and computing their value.

The predicates never return null, so they are safe to negate: a line without an invoice number is not a cancellation.
String comparisons are sensitive to case and whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

# Stock codes for service fees rather than goods, and the subset that are delivery charges.
FEE_CODES = ("C2", "DOT", "POST", "AMAZONFEE")
DELIVERY_CODES = ("C2", "DOT", "POST")

# Invoice number prefixes that mark a reversal.
CANCELLATION_PREFIX = "C"
ADJUSTMENT_PREFIX = "A"

# Line categories. The first three are the fact table's transaction types; the others are excluded from it.
SALE = "Sale"
FEE = "Fee"
CANCELLATION = "Cancellation"
CANCELLED_CHARGE = "Cancelled charge"
NOT_POSITIVE = "Not positive"
TRANSACTION_TYPES = (SALE, FEE, CANCELLATION)
LINE_CATEGORIES = (*TRANSACTION_TYPES, CANCELLED_CHARGE, NOT_POSITIVE)

# Placeholder keys for lines without a customer ID: one for sales, one for fees and cancellations.
UNKNOWN_SALE_CUSTOMER_KEY = "Unknown"
UNKNOWN_NON_SALE_CUSTOMER_KEY = "nan"


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def is_cancellation() -> Column:
    return null_as_false(col("invoiceno").startswith(CANCELLATION_PREFIX))


def is_adjustment() -> Column:
    return null_as_false(col("invoiceno").startswith(ADJUSTMENT_PREFIX))


def is_fee() -> Column:
    return null_as_false(col("stockcode").isin(*FEE_CODES))


def has_non_positive_quantity() -> Column:
    return null_as_false(col("quantity") <= 0)


def has_non_positive_price() -> Column:
    return null_as_false(col("unitprice") <= 0)


def is_sale() -> Column:
    """Check whether the line has a positive quantity and price and is not a cancellation, adjustment or fee."""
    return (
        _is_positive("quantity")
        & _is_positive("unitprice")
        & ~(is_cancellation() | is_adjustment() | is_fee())
    )


def is_return() -> Column:
    """Check whether the line has a negative quantity on a cancellation invoice."""
    return null_as_false(col("quantity") < 0) & is_cancellation()


def classify_line() -> Column:
    """Classify the line as one of ``LINE_CATEGORIES``."""
    reversal_category = when(
        col("stockcode").isin(*DELIVERY_CODES), CANCELLED_CHARGE
    ).otherwise(CANCELLATION)
    return (
        when(is_cancellation() | is_adjustment(), reversal_category)
        .when(is_fee(), FEE)
        .when(_is_positive("quantity") & _is_positive("unitprice"), SALE)
        .otherwise(NOT_POSITIVE)
    )


def line_value() -> Column:
    """Return quantity times unit price as an exact signed decimal, so that sums don't depend on partitioning."""
    return col("quantity") * col("unitprice")


def customer_key(transaction_type: Column | None = None) -> Column:
    """Build the star schema's string customer key, e.g. ``17850.0`` for customer 17850.

    A null customer ID maps to the placeholder for ``transaction_type``, which defaults to a sale.
    """
    placeholder = lit(UNKNOWN_SALE_CUSTOMER_KEY)
    if transaction_type is not None:
        placeholder = when(
            transaction_type == SALE, UNKNOWN_SALE_CUSTOMER_KEY
        ).otherwise(UNKNOWN_NON_SALE_CUSTOMER_KEY)
    return coalesce(concat(col("customerid").cast("string"), lit(".0")), placeholder)


def _is_positive(col_name: str) -> Column:
    # Avoid coalesce, which would prevent predicate pushdown to the Parquet reader.
    return col(col_name).isNotNull() & (col(col_name) > 0)
