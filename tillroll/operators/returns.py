"""Match cancellations to the sales they reverse. A cancellation never references its original invoice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.lines import (
    null_as_false,
    is_fee,
    is_return,
    is_sale,
    line_value,
)
from tillroll.functions.measures import ratio, total
from tillroll.functions.times import truncate_to_day, elapsed_minutes
from tillroll.operators.cleaning import dated
from tillroll.operators.frames import filter_not_null
from tillroll.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.sources.scratch import materialize

# Sales and returns are matched per customer and product in timestamp order; sales sort first on ties.
_CUSTOMER_PRODUCT_KEYS = ["customerid", "stockcode"]
_ORDER_COLUMNS = ["invoicedate", "is_return", "line_id"]


def compute_return_rates(lines: DataFrame) -> DataFrame:
    """Compute sold and returned units and value per product, and the return rate, which may exceed 1."""
    product_lines = filter_not_null(lines, "stockcode").filter(
        (col("unitprice") > 0) & ~is_fee() & (is_sale() | is_return())
    )
    is_sold = col("quantity") > 0
    is_returned = col("quantity") < 0
    return (
        product_lines.groupBy("stockcode")
        .agg(
            total("quantity", is_sold).alias("sold_units"),
            F.abs(total("quantity", is_returned)).alias("returned_units"),
            total(line_value(), is_sold).cast("double").alias("sold_value"),
            F.abs(total(line_value(), is_returned))
            .cast("double")
            .alias("returned_value"),
        )
        .withColumn("return_rate", ratio(col("returned_units"), col("sold_units")))
    )


def get_sales_and_returns(lines: DataFrame) -> DataFrame:
    """Select the sales and returns that have a customer, a product and a timestamp. Supports streaming input."""
    transactions = dated(
        filter_not_null(lines, *_CUSTOMER_PRODUCT_KEYS).filter(is_sale() | is_return())
    )
    return transactions.select(
        "line_id",
        *_CUSTOMER_PRODUCT_KEYS,
        "invoicedate",
        "quantity",
        "unitprice",
        is_return().alias("is_return"),
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each return to the latest sale at or before it for the same customer and product, if any.

    This as-of join forward-fills the latest sale, so returns are never joined to all earlier sales.
    """
    sale = when(
        ~col("is_return"), struct("invoicedate", "line_id", "quantity", "unitprice")
    )
    is_full_reversal = (col("quantity") + col("sale.quantity") == 0) & (
        col("unitprice") == col("sale.unitprice")
    )
    matches = (
        with_running_aggregates(
            _get_transactions_with_returns(lines),
            _CUSTOMER_PRODUCT_KEYS,
            _ORDER_COLUMNS,
            sale=running_max(sale),
        )
        .filter(col("is_return") & col("sale").isNotNull())
        .select(
            "line_id",
            col("sale.line_id").alias("sale_line_id"),
            col("sale.quantity").alias("sale_quantity"),
            elapsed_minutes(col("sale.invoicedate"), col("invoicedate")).alias(
                "minutes_between"
            ),
            null_as_false(is_full_reversal).alias("full_reversal"),
        )
    )
    return (
        lines.filter(is_return())
        .select("line_id", *_CUSTOMER_PRODUCT_KEYS, "quantity")
        .join(matches, "line_id", "left")
    )


def allocate_returns(lines: DataFrame) -> DataFrame:
    """Allocate returns to earlier sales in FIFO order, giving each sale its returned units and retained value.

    No queue has to be simulated. The returned units that no earlier sale covers equal the largest deficit of the
    running net quantity. The remaining units are allocated to the oldest sales first.
    """
    quantity = col("quantity")
    ledger = with_running_aggregates(
        _get_transactions_with_returns(lines),
        _CUSTOMER_PRODUCT_KEYS,
        _ORDER_COLUMNS,
        net=running_sum(quantity),
        sold_before=running_sum(greatest(quantity, lit(0)), inclusive=False),
    )
    ledger = materialize(ledger, "ledger")
    unmatched_units = greatest(-F.min("net"), lit(0))
    allocated_totals = ledger.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
        (-total(quantity, col("is_return")) - unmatched_units).alias("taken")
    )
    allocations = (
        ledger.filter(~col("is_return"))
        .join(materialize(allocated_totals, "taken"), _CUSTOMER_PRODUCT_KEYS)
        .select(
            "line_id",
            least(quantity, col("taken") - zeroifnull("sold_before")).alias(
                "returned_units"
            ),
        )
        .filter(col("returned_units") > 0)
    )
    returned_units = zeroifnull("returned_units")
    return (
        get_sales_and_returns(lines)
        .filter(~col("is_return"))
        .join(materialize(allocations, "shares"), "line_id", "left")
        .select(
            "line_id",
            *_CUSTOMER_PRODUCT_KEYS,
            "quantity",
            returned_units.alias("returned_units"),
            ((quantity - returned_units) * col("unitprice"))
            .cast("double")
            .alias("kept_value"),
        )
    )


def find_sales_near_returns(transactions: DataFrame) -> DataFrame:
    """Find a small superset of the sales whose customer and product have a return on the same or the next day.

    Takes the output of ``get_sales_and_returns``. A Bloom filter avoids shuffling or sorting the sales.
    """
    keys = [*_CUSTOMER_PRODUCT_KEYS, "day"]
    with_day = transactions.withColumn("day", truncate_to_day("invoicedate"))
    return_keys = (
        with_day.filter(col("is_return"))
        .select(*keys)
        .withColumn("day", _day_or_day_before())
    )
    candidate_sales, _ = split_by_bloom_filter(
        with_day.filter(~col("is_return")),
        materialize(return_keys, "return-days"),
        keys,
    )
    return candidate_sales.drop("day")


def cancelled_within_a_day(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Join each sale to the returns for the same customer and product at most 24 hours later.

    Both inputs come from ``get_sales_and_returns``. The day is part of the join key, so a return is only compared
    with sales from the same or the previous day.
    """

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *_CUSTOMER_PRODUCT_KEYS,
            truncate_to_day("invoicedate").alias("day"),
            struct(*df.columns).alias(name),
        )

    minutes = elapsed_minutes(col("sale.invoicedate"), col("cancel.invoicedate"))
    return (
        prepare_join_side(sales, "sale")
        .join(
            prepare_join_side(returns, "cancel").withColumn(
                "day", _day_or_day_before()
            ),
            [*_CUSTOMER_PRODUCT_KEYS, "day"],
        )
        .filter(minutes.between(0, 24 * 60))
        .select(
            col("sale.line_id").alias("sale_line_id"),
            col("cancel.line_id").alias("cancel_line_id"),
            *_CUSTOMER_PRODUCT_KEYS,
            col("sale.quantity").alias("sale_quantity"),
            col("cancel.quantity").alias("cancel_quantity"),
            minutes.alias("minutes_between"),
        )
    )


def _day_or_day_before() -> Column:
    return explode(array(date_sub("day", 1), "day"))


def _get_transactions_with_returns(lines: DataFrame) -> DataFrame:
    """Select the transactions of the few customer-product pairs that have a return. Only those need sorting."""
    return_keys = (
        filter_not_null(lines, *_CUSTOMER_PRODUCT_KEYS)
        .filter(is_return())
        .select(*_CUSTOMER_PRODUCT_KEYS)
        .distinct()
    )
    return get_sales_and_returns(
        lines.join(
            materialize(return_keys, "returned"), _CUSTOMER_PRODUCT_KEYS, "left_semi"
        )
    )
