"""Gold-layer data marts: customer RFM, most purchased products and business metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.lines import (
    CANCELLATION,
    FEE,
    SALE,
    TRANSACTION_TYPES,
    customer_key,
    is_sale,
    line_value,
    classify_line,
)
from tillroll.functions.measures import total
from tillroll.functions.times import elapsed_days
from tillroll.operators import grouping
from tillroll.operators.cleaning import parse_times
from tillroll.operators.frames import (
    cast_to_double,
    join_null_safe,
    filter_not_null,
    union_all,
)
from tillroll.operators.invoices import compute_invoice_subtotals
from tillroll.sources.scratch import materialize

GROSS_SALES = "Gross Sales"
# Salt buckets per ``LARGE_GROUP`` rows of a skewed customer. Smaller buckets leave headroom for a popular product.
BUCKETS_PER_LARGE_GROUP = 10


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer key. All anonymous sales count as one customer."""
    return customer_rfm_from_subtotals(
        parse_times(compute_invoice_subtotals(lines.filter(is_sale()), "customerid"))
    )


def customer_rfm_from_subtotals(orders: DataFrame) -> DataFrame:
    """Derive the ``customer_rfm`` result from sales invoice subtotals with parsed timestamps."""
    return cast_to_double(rfm_from_orders(orders), "monetary").withColumn(
        "customerid", customer_key()
    )


def rfm_from_orders(orders: DataFrame) -> DataFrame:
    """Compute RFM per customer ID from invoice subtotals with parsed timestamps, keeping ``monetary`` exact."""
    customers = orders.groupBy("customerid").agg(
        F.max("invoicedate").alias("last_sale"),
        count_distinct("invoiceno").alias("frequency"),
        F.sum("value").alias("monetary"),
    )
    return with_recency(materialize(customers, "customers")).select(
        "customerid", "recency", "frequency", "monetary"
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``recency``: whole days from a customer's ``last_sale`` to the latest sale across all customers."""
    return customers.withColumn(
        "recency",
        elapsed_days(col("last_sale"), customers.agg(F.max("last_sale")).scalar()),
    )


def compute_customer_product_totals(lines: DataFrame) -> DataFrame:
    """Count units and invoices per customer key and product, flagging the customer's top product by each measure."""
    totals = materialize(_aggregate_purchases(lines), "purchases")
    top_products = _find_top_products(totals).select(
        "customerid",
        col("by_units.stockcode").alias("by_units"),
        col("by_invoices.stockcode").alias("by_invoices"),
    )
    return totals.join(materialize(top_products, "leaders"), "customerid").select(
        *totals.columns,
        (col("stockcode") == col("by_units")).alias("top_by_units"),
        (col("stockcode") == col("by_invoices")).alias("top_by_invoices"),
    )


def most_purchased_products(lines: DataFrame) -> DataFrame:
    """Return each customer's top product, omitting customers whose top products by units and by invoices differ."""
    return most_purchased_from_summaries(
        _find_top_products(_aggregate_purchases(lines))
    )


def count_sales_per_customer(subtotals: DataFrame) -> DataFrame:
    """Count sale facts per customer key as ``line_count``, from the output of ``compute_routed_subtotals``."""
    counts = (
        subtotals.filter(col("route") == SALE)
        .groupBy("customerid")
        .agg(F.sum("line_count").alias("line_count"))
    )
    return counts.withColumn("customerid", customer_key())


def summarise_customer_sales(
    facts: DataFrame, sale_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate sale facts per customer into ``total_value`` and the inputs to ``most_purchased_from_summaries``.

    One pass sums the sales, and a second finds the top products for both regular and skewed customers. Passing the
    output of ``count_sales_per_customer`` as ``sale_counts`` avoids a third pass to detect skew. The counts affect
    only partitioning, never the result.
    """
    sales = facts.filter(col("transactiontype") == SALE)
    line_count = count("*").alias("line_count")
    sales = _with_salt_bucket(
        sales,
        (
            sales.groupBy("customerid").agg(line_count)
            if sale_counts is None
            else sale_counts
        ),
    )
    total_value = F.sum("total_value").alias("total_value")
    bucket_totals = materialize(
        sales.groupBy("customerid", "_lot").agg(line_count, total_value), "buyer-totals"
    )
    top_products = grouping.aggregate_skewed_groups(
        sales,
        "_lot",
        bucket_totals,
        _find_top_products_per_bucket,
        _find_top_products_in_skewed_buckets,
    )
    top_product_aggs = (F.min(name).alias(name) for name in ("by_units", "by_invoices"))
    return (
        union_all([top_products, bucket_totals])
        .groupBy("customerid")
        .agg(*top_product_aggs, total_value)
        .withColumn("transactiontype", lit(SALE))
    )


def most_purchased_from_summaries(summaries: DataFrame) -> DataFrame:
    """``most_purchased_products`` from the result of ``sale_summaries``."""
    matched = summaries.filter(
        col("by_units.stockcode") == col("by_invoices.stockcode")
    )
    return matched.select(
        "customerid",
        "by_units.stockcode",
        "by_units.unitssold",
        "by_invoices.transactions",
    )


def business_metrics(lines: DataFrame) -> DataFrame:
    """Compute the six business KPIs, as rows of ``metrics`` and ``value``.

    The customer count matches the customer dimension, including its placeholder rows. The product count includes fee
    codes and codes that never sold.
    """
    subtotals = lines.groupBy(
        classify_line().alias("route"), "invoiceno", "customerid"
    ).agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("value"))
    return metrics_from_subtotals(subtotals, products=lines)


def metrics_from_subtotals(subtotals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the business KPIs from subtotals by route, invoice and customer, and any table with all stock codes."""
    is_sale_route = col("route") == SALE
    is_fact = col("route").isin(*TRANSACTION_TYPES)
    placeholder_count = 1 + least(
        count_if(is_fact & ~is_sale_route & col("customerid").isNull()), lit(1)
    )
    metrics = {
        GROSS_SALES: _gross_sales(),
        "Net Sales": _net_sales(),
        "Total Orders": count_distinct(when(is_sale_route, col("invoiceno"))),
        "Distinct Customers": count_distinct(when(is_fact, col("customerid")))
        + placeholder_count,
        "Distinct Products": products.agg(count_distinct("stockcode")).scalar(),
        "Product Units Sold": total("units", is_sale_route),
    }
    wide_df = subtotals.agg(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    return wide_df.unpivot([], list(metrics), "metrics", "value")


def compute_fact_subtotals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute invoice subtotals by ``route``, customer and ``group_cols`` for lines that belong in the fact table."""
    return compute_invoice_subtotals(
        lines.filter(classify_line().isin(*TRANSACTION_TYPES)),
        classify_line().alias("route"),
        "customerid",
        *group_cols,
    )


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for exact gross and net sales, orders, known customers and units.

    They apply to any grouping of the output of ``compute_fact_subtotals``.
    """
    is_sale_route = col("route") == SALE
    return [
        _gross_sales().alias("gross_sales"),
        _net_sales().alias("net_sales"),
        count_distinct(when(is_sale_route, col("invoiceno"))).alias("order_count"),
        count_distinct(when(is_sale_route, col("customerid"))).alias("customer_count"),
        total("units", is_sale_route).alias("units"),
    ]


def _gross_sales() -> Column:
    return total("value", col("route") == SALE)


def _net_sales() -> Column:
    """Return gross sales plus signed cancellations, minus fees."""
    return (
        _gross_sales()
        + total("value", col("route") == CANCELLATION)
        - total("value", col("route") == FEE)
    )


def _aggregate_purchases(lines: DataFrame) -> DataFrame:
    return _aggregate_product_totals(
        filter_not_null(lines.filter(is_sale()), "stockcode")
    ).withColumn("customerid", customer_key())


def _aggregate_product_totals(sales: DataFrame, *group_cols: str) -> DataFrame:
    agg_exprs = F.sum("quantity").alias("unitssold"), count_distinct("invoiceno").alias(
        "transactions"
    )
    return sales.groupBy(*group_cols, "customerid", "stockcode").agg(*agg_exprs)


def _with_salt_bucket(sales: DataFrame, sale_counts: DataFrame) -> DataFrame:
    """Add a salt bucket as ``_lot``: one per customer, or several for a skewed customer.

    Sales with the same customer and product always share a bucket.
    """
    bucket_count = ceil(
        col("line_count") * BUCKETS_PER_LARGE_GROUP / grouping.LARGE_GROUP
    ).alias("_lot_count")
    # Small enough to broadcast: at most one row for every ``LARGE_GROUP`` sales.
    skewed_customers = sale_counts.filter(
        col("line_count") > grouping.LARGE_GROUP
    ).select("customerid", bucket_count)
    joined = join_null_safe(
        sales, broadcast(materialize(skewed_customers, "large-buyers")), ["customerid"]
    )
    bucket = F.hash("customerid", pmod(xxhash64("stockcode"), "_lot_count"))
    return joined.select(
        bucket.alias("_lot"),
        "stockcode",
        "invoiceno",
        "customerid",
        "quantity",
        "total_value",
    )


def _find_top_products_per_bucket(sales: DataFrame) -> DataFrame:
    """Find the top products within each bucket. This needs no shuffle once the sales are partitioned by bucket."""
    return _find_top_products(_aggregate_product_totals(sales, "_lot"), "_lot")


def _find_top_products_in_skewed_buckets(sales: DataFrame) -> DataFrame:
    """Find the top products in buckets that one product makes too large for a task. Spark splits them by invoice."""
    return _find_top_products(_aggregate_product_totals(sales))


def _find_top_products(purchases: DataFrame, *group_cols: str) -> DataFrame:
    """Find each customer's top product by units and by invoices, breaking ties by lowest stock code.

    Both come from a single aggregation, which supports partial aggregation before the shuffle.
    """

    def top_product_by(measure: str) -> Column:
        sort_key = struct((-col(measure)).alias("shortfall"), "stockcode", measure)
        return F.min(when(col("stockcode").isNotNull(), sort_key))

    return purchases.groupBy(*group_cols, "customerid").agg(
        top_product_by("unitssold").alias("by_units"),
        top_product_by("transactions").alias("by_invoices"),
    )
