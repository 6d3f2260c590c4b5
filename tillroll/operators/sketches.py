"""Approximate aggregations using fixed-size sketches, for tables where exact computation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tillroll.functions.lines import is_sale, line_value
from tillroll.functions.times import truncate_to_month
from tillroll.operators.cleaning import parse_times
from tillroll.operators.frames import filter_not_null
from tillroll.operators.invoices import compute_invoice_subtotals


def estimate_numeric_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantity, price and line value quantiles in one pass, within a relative rank error of ``rank_error``."""
    columns = {
        "quantity": col("quantity"),
        "unitprice": col("unitprice"),
        "total_value": line_value(),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            percentile_approx(name, probabilities, int(2 / rank_error)).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    return (
        lines.select(
            *(value.cast("double").alias(name) for name, value in columns.items())
        )
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select("column_name", "pct", "n", get("estimates", "index").alias("estimate"))
    )


def build_distinct_sketches(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of customers and invoices per country and month.

    With 14 bits of precision, a sketch uses up to 16 kB and has a standard error of 0.8%.
    """
    return (
        parse_times(compute_invoice_subtotals(lines, "country", "customerid"))
        .groupBy("country", truncate_to_month("invoicedate").alias("month_start"))
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("customerid", precision_bits).alias("customers"),
            # Add a prefix because the sketch ignores empty strings, which are valid invoice numbers here.
            hll_sketch_agg(concat(lit("#"), "invoiceno"), precision_bits).alias(
                "invoices"
            ),
        )
    )


def roll_up_distinct_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by country and month, by country, by month, and overall.

    ``sketches`` can combine ``build_distinct_sketches`` output from any number of batches.
    """
    grain = lit(["country_month", "country", "month", "total"])[
        grouping_id().cast("int")
    ]
    return (
        sketches.cube("country", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            _merged_estimate("customers").alias("approx_customers"),
            _merged_estimate("invoices").alias("approx_invoices"),
        )
        .select(
            "grain",
            "country",
            "month_start",
            "line_count",
            "approx_customers",
            "approx_invoices",
        )
    )


def find_heavy_hitters(
    lines: DataFrame, inverse_support: int = 500, num_stages: int = 2
) -> DataFrame:
    """Find products with at least ``1 / inverse_support`` of all units sold, without aggregating every product.

    Uses a multistage filter (Estan and Varghese, 2002). The first pass sums units into a fixed number of hash buckets
    per stage. All of a heavy hitter's buckets must reach the threshold, so the second pass aggregates only the few
    products that meet this condition. There are no false negatives, and the reported units are exact.
    """
    sales = filter_not_null(lines.filter(is_sale()), "stockcode")
    width = 64 * inverse_support

    def hash_to_bucket(stage: int) -> Column:
        return stage * width + pmod(xxhash64(lit(stage), "stockcode"), lit(width))

    # At most inverse_support buckets per stage can reach the threshold. Take one extra row for the grand total.
    top_buckets = (
        sales.select(
            explode(array(*map(hash_to_bucket, range(num_stages)))).alias("counter"),
            "quantity",
        )
        .rollup("counter")
        .agg(F.sum("quantity").alias("units"))
        .orderBy(desc("units"))
        .take(1 + num_stages * inverse_support)
    )
    units_by_bucket = dict(top_buckets)
    total_units = units_by_bucket.pop(None, 0) // num_stages
    threshold = -(-total_units // inverse_support)
    heavy_buckets = [
        bucket for bucket, units in units_by_bucket.items() if units >= threshold
    ]
    for stage in range(num_stages):
        sales = sales.filter(hash_to_bucket(stage).isin(heavy_buckets))
    return (
        sales.groupBy("stockcode")
        .agg(
            F.sum("quantity").alias("approx_units"),
            lit(total_units).cast("bigint").alias("total_units"),
        )
        .filter(col("approx_units") >= threshold)
    )


def _merged_estimate(sketch_column: str) -> Column:
    # A sketch's estimate can depend on insertion order. Unioning the sketch with itself removes that dependence.
    merged = hll_union_agg(sketch_column)
    return hll_sketch_estimate(hll_union(merged, merged))
