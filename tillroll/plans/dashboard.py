"""Small summary tables that a business dashboard can query without scanning the invoice lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, greatest, lit, when

from tillroll.functions.lines import is_sale
from tillroll.functions.measures import ratio, total
from tillroll.operators.cleaning import get_first_descriptions
from tillroll.operators.customers import BULK_UNITS
from tillroll.operators.frames import cast_to_double, union_all
from tillroll.operators.invoices import compute_invoice_subtotals
from tillroll.operators.marts import (
    business_metrics,
    compute_fact_subtotals,
    sales_aggregates,
)
from tillroll.operators.products import aggregate_product_sales
from tillroll.parallel import run_concurrently
from tillroll.sources.lake import Lake

# Minimum average units per order for a customer to be classified as a wholesaler.
WHOLESALE_ORDER_UNITS = 250


def write_extracts(lake: Lake, lines: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the extracts under ``dashboard/`` in the lake and return the stored tables by name."""
    extracts = {
        "headline_figures": business_metrics(lines),
        "sales_by_country": sales_by_country(lines),
        "best_sellers": get_best_sellers(lines),
        "wholesale_behaviour": wholesale_behaviour(lines),
    }
    write_jobs = (
        partial(lake.write, f"dashboard/{name}", df) for name, df in extracts.items()
    )
    return dict(zip(extracts, run_concurrently(lake.spark, *write_jobs)))


def unpivot_extracts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Unpivot each extract into rows of ``extract``, ``label`` (its first column), ``measure`` and ``value``."""

    def unpivot_extract(name: str, df: DataFrame) -> DataFrame:
        measures = [
            col(column).cast("double").alias(column)
            for column, dtype in df.dtypes
            if dtype != "string"
        ]
        labelled = df.select(
            lit(name).alias("extract"), col(df.columns[0]).alias("label"), *measures
        )
        return labelled.unpivot(["extract", "label"], None, "measure", "value")

    return union_all(unpivot_extract(name, df) for name, df in extracts.items())


def sales_by_country(lines: DataFrame) -> DataFrame:
    """Aggregate gross and net sales, orders, known customers and units by country."""
    country_sales = (
        compute_fact_subtotals(lines, "country")
        .groupBy("country")
        .agg(*sales_aggregates())
    )
    return cast_to_double(country_sales, "gross_sales", "net_sales")


def get_best_sellers(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` products by sales revenue."""
    top_products = (
        aggregate_product_sales(lines)
        .orderBy(desc("revenue"), "stockcode")
        .limit(top_n)
    )
    return top_products.join(get_first_descriptions(lines), "stockcode", "left").select(
        "stockcode", "productdescription", "units", col("revenue").cast("double")
    )


def wholesale_behaviour(lines: DataFrame) -> DataFrame:
    """Compare order size and bulk revenue share across wholesalers, small buyers and anonymous buyers."""
    subtotals = compute_invoice_subtotals(
        lines.filter(is_sale()),
        "customerid",
        (col("quantity") >= BULK_UNITS).alias("bulk"),
    )
    customer_totals = subtotals.groupBy("customerid").agg(
        count_distinct("invoiceno").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("value").alias("revenue"),
        total("value", col("bulk")).alias("bulk_revenue"),
    )
    buyer_type = (
        when(col("customerid").isNull(), "Anonymous")
        .when(
            col("units") >= WHOLESALE_ORDER_UNITS * greatest("orders", lit(1)),
            "Wholesaler",
        )
        .otherwise("Small buyer")
    )
    return customer_totals.groupBy(buyer_type.alias("buyer_type")).agg(
        count("customerid").alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
        ratio(F.sum("units"), F.sum("orders")).alias("units_per_order"),
        ratio(F.sum("revenue"), F.sum("orders")).alias("revenue_per_order"),
        ratio(F.sum("bulk_revenue"), F.sum("revenue")).alias("bulk_share"),
    )
