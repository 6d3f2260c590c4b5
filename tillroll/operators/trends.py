"""Sales trends. Window functions run on pre-aggregated data, with one row per month, day or hour of the week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    date_sub,
    explode,
    first,
    hour,
    lead,
    lit,
    month,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from tillroll.functions.lines import null_as_false, is_sale, line_value
from tillroll.functions.measures import ratio, total
from tillroll.functions.times import (
    WEEKDAYS,
    truncate_to_day,
    truncate_to_month,
    weekday_name,
)
from tillroll.operators.cleaning import dated
from tillroll.operators.frames import (
    cast_to_double,
    filter_not_null,
    from_values,
    union_all,
)
from tillroll.operators.invoices import compute_invoice_subtotals
from tillroll.operators.marts import compute_fact_subtotals, sales_aggregates


def compute_monthly_metrics(lines: DataFrame) -> DataFrame:
    """Compute monthly sales KPIs. ``growth_ratio`` compares gross sales with the previous calendar month."""
    monthly_sales = (
        dated(compute_fact_subtotals(lines))
        .groupBy(truncate_to_month("invoicedate").alias("month_start"))
        .agg(*sales_aggregates())
    )
    prior_month_window = Window.orderBy(
        year("month_start") * 12 + month("month_start")
    ).rangeBetween(-1, -1)
    growth = ratio(col("gross_sales"), first("gross_sales").over(prior_month_window))
    return cast_to_double(
        monthly_sales.withColumn("growth_ratio", growth), "gross_sales", "net_sales"
    )


def compute_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in product revenue into four additive effects.

    Products sold in both months contribute a volume effect, at the prior month's average price, and a price effect,
    which is the remainder. Products sold in only one of the two count as gained or lost. A month without sales is
    included only if both the prior month and some later month have sales.
    """
    monthly_sales = (
        dated(filter_not_null(lines.filter(is_sale()), "stockcode"))
        .groupBy("stockcode", truncate_to_month("invoicedate").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("value"))
    )
    is_current_month = col("months_later") == 0
    month_over_month = (
        monthly_sales.withColumn("months_later", explode(lit([0, 1])))
        .groupBy("stockcode", add_months("month", "months_later").alias("month_start"))
        .agg(
            total("units", is_current_month).alias("units_now"),
            total("value", is_current_month).alias("now"),
            total("units", ~is_current_month).alias("units_before"),
            total("value", ~is_current_month).alias("before"),
        )
    )
    current_revenue = col("now")
    prior_revenue = col("before")
    sold_in_both_months = (current_revenue > 0) & (prior_revenue > 0)
    current_units = col("units_now")
    prior_units = col("units_before")
    current_price = ratio(current_revenue, current_units)
    prior_price = ratio(prior_revenue, prior_units)
    bridge = month_over_month.groupBy("month_start").agg(
        F.sum(prior_revenue).alias("previous_revenue"),
        total((current_units - prior_units) * prior_price, sold_in_both_months).alias(
            "volume_effect"
        ),
        total((current_price - prior_price) * current_units, sold_in_both_months).alias(
            "price_effect"
        ),
        total(current_revenue, prior_revenue == 0).alias("gained_products"),
        total(-prior_revenue, current_revenue == 0).alias("lost_products"),
        F.sum(current_revenue).alias("revenue"),
    )
    is_after_last_sale = col("month_start") == F.max("month_start").over(
        Window.partitionBy()
    )
    return cast_to_double(
        bridge.withColumn("ended", is_after_last_sale)
        .filter(~col("ended"))
        .drop("ended"),
        *bridge.columns[1:]
    )


def compute_daily_revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute revenue and moving averages for every day from the first sale to the last.

    A day is flagged as a peak if its revenue exceeds twice the average of the preceding 28 days.
    """
    daily_sales = (
        dated(compute_invoice_subtotals(lines.filter(is_sale())))
        .groupBy(truncate_to_day("invoicedate").alias("day"))
        .agg(F.sum("value").alias("value"))
    )
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    gap_filled_sales = (
        daily_sales.withColumn("until", gap_end)
        .withColumn("sale_day", explode(sequence(unix_date("day"), unix_date("until"))))
        .withColumn("sale_day", date_from_unix_date("sale_day"))
        .select(
            "sale_day",
            when(col("sale_day") == col("day"), col("value"))
            .otherwise(0)
            .alias("revenue"),
        )
    )
    day_window = Window.orderBy("sale_day")
    day_number = row_number().over(day_window)
    revenue_7d = when(
        day_number >= 7, F.sum("revenue").over(day_window.rowsBetween(-6, 0))
    )
    prior_revenue_28d = when(
        day_number > 28, F.sum("revenue").over(day_window.rowsBetween(-28, -1))
    )
    return gap_filled_sales.select(
        "sale_day",
        col("revenue").cast("double"),
        ratio(revenue_7d, lit(7)).alias("mean_7"),
        ratio(prior_revenue_28d, lit(28)).alias("prior_mean_28"),
        null_as_false(col("revenue") * 28 > prior_revenue_28d * 2).alias("is_peak"),
    )


def compute_weekday_hour_sales(lines: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue for each of the 168 hours of the week."""
    orders = dated(compute_invoice_subtotals(lines.filter(is_sale()))).withColumns(
        {"weekday": weekday_name("invoicedate"), "hour": hour("invoicedate")}
    )
    weekday_hour_grid = from_values(lines.sparkSession, "weekday", WEEKDAYS).withColumn(
        "hour", explode(lit(list(range(24))))
    )
    hourly_sales = (
        union_all([orders, weekday_hour_grid])
        .groupBy("weekday", "hour")
        .agg(
            count_distinct("invoiceno").alias("order_count"),
            total("units").alias("units"),
            total("value").alias("revenue"),
        )
        .withColumn(
            "revenue_share",
            ratio(col("revenue"), F.sum("revenue").over(Window.partitionBy())),
        )
    )
    return cast_to_double(hourly_sales, "revenue")
