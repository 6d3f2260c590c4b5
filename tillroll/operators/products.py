"""Product revenue rankings, price history and stock write-offs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    lag,
    last,
    lead,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.lines import NOT_POSITIVE, is_sale, line_value, classify_line
from tillroll.functions.measures import ratio
from tillroll.functions.times import truncate_to_month
from tillroll.operators.cleaning import dated, get_first_descriptions
from tillroll.operators.frames import join_null_safe, filter_not_null, union_all
from tillroll.operators.ordering import row_number, running_sum, with_running_aggregates
from tillroll.sources.scratch import materialize


def aggregate_product_sales(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the ``units`` and exact ``revenue`` of sales per stock code and ``group_columns``."""
    return (
        filter_not_null(lines.filter(is_sale()), "stockcode")
        .groupBy(*group_columns, "stockcode")
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("revenue"))
    )


def get_top_products_by_country(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return each country's top products by revenue, with their share of its revenue.

    Spark applies the rank limit in every task before the shuffle, so the home country doesn't skew the window.
    """
    product_totals = materialize(
        aggregate_product_sales(lines, "country"), "country-products"
    )
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(desc("revenue"), "stockcode")
    )
    top_products = product_totals.withColumn("rank_no", rank).filter(
        col("rank_no") <= count
    )
    country_totals = product_totals.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    return (
        join_null_safe(top_products, country_totals, ["country"], "inner")
        .join(get_first_descriptions(lines), "stockcode", "left")
        .select(
            "country",
            "rank_no",
            "stockcode",
            col("productdescription").alias("description"),
            "units",
            col("revenue").cast("double"),
            ratio(col("revenue"), col("country_revenue")).alias("revenue_share"),
        )
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes.

    Class A covers the first ``a_percent`` of cumulative revenue; A and B together cover ``b_percent``.
    """
    revenue = col("revenue")
    ranked = with_running_aggregates(
        aggregate_product_sales(lines).drop("units"),
        [],
        [-revenue, "stockcode"],
        rank_no=row_number(),
        through=running_sum(revenue),
        after=running_sum(revenue, inclusive=False, backwards=True),
    )
    total_revenue = col("through") + zeroifnull("after")
    preceding_revenue = col("through") - revenue
    return ranked.select(
        "stockcode",
        revenue.cast("double"),
        "rank_no",
        ratio(col("through"), total_revenue).alias("cumulative_share"),
        when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build the validity periods of each product's modal price.

    A month's modal price is the one on the most sale lines, with ties going to the lowest. Months without sales don't
    end a period. The windows process one row per product and month.
    """
    modal_prices = (
        dated(filter_not_null(lines.filter(is_sale()), "stockcode"))
        .groupBy(
            "stockcode",
            truncate_to_month("invoicedate").alias("valid_from"),
            "unitprice",
        )
        .count()
        .groupBy("stockcode", "valid_from")
        .agg(min_by("unitprice", struct(-col("count"), "unitprice")).alias("unitprice"))
    )
    month_window = Window.partitionBy("stockcode").orderBy("valid_from")
    months_left = (
        F.count("*").over(Window.partitionBy("stockcode"))
        - F.row_number().over(month_window)
        + 1
    )
    price_changes = modal_prices.withColumns(
        {
            "months_left": months_left,
            "is_change": ~col("unitprice").eqNullSafe(
                lag("unitprice").over(month_window)
            ),
        }
    ).filter("is_change")
    return price_changes.select(
        "stockcode",
        "valid_from",
        lead("valid_from").over(month_window).alias("valid_to"),
        "unitprice",
        (col("months_left") - lead("months_left", default=0).over(month_window)).alias(
            "selling_months"
        ),
    )


def compute_stock_write_offs(lines: DataFrame) -> DataFrame:
    """Aggregate write-offs (negative quantities that aren't cancellations) per product and month.

    These lines are not loaded into any fact table. Most have no price, so they are valued at the product's modal
    price as of that month, if there is one.
    """
    write_off_lines = filter_not_null(lines, "stockcode").filter(
        (col("quantity") < 0) & (classify_line() == NOT_POSITIVE)
    )
    write_offs = (
        dated(write_off_lines)
        .groupBy("stockcode", truncate_to_month("invoicedate").alias("month_start"))
        .agg(F.count("*").alias("line_count"), (-F.sum("quantity")).alias("units"))
    )
    write_offs = materialize(write_offs, "write-offs")
    prices = build_price_history(
        join_null_safe(lines, write_offs, ["stockcode"], "left_semi")
    )
    timeline = union_all(
        [
            prices.select(
                "stockcode", col("valid_from").alias("month_start"), "unitprice"
            ),
            write_offs,
        ]
    )
    as_of_window = Window.partitionBy("stockcode").orderBy(
        "month_start", asc_nulls_first("units")
    )
    priced = timeline.withColumn(
        "usual_price", last("unitprice", ignorenulls=True).over(as_of_window)
    )
    lost_value = (col("units") * col("usual_price")).cast("double")
    return filter_not_null(priced, "units").select(
        *write_offs.columns, "usual_price", lost_value.alias("lost_value")
    )
