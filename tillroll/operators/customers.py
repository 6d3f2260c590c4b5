"""Purchase analytics for known customers: RFM scores, buying profiles, cohort retention and running balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    lag,
    lit,
    month,
    sequence,
    when,
    year,
    zeroifnull,
)

from tillroll.functions.lines import is_sale, line_value
from tillroll.functions.measures import ratio, total
from tillroll.functions.times import truncate_to_day, truncate_to_month
from tillroll.operators.cleaning import dated
from tillroll.operators.frames import cast_to_double, filter_not_null, union_all
from tillroll.operators.invoices import compute_invoice_subtotals
from tillroll.operators.marts import rfm_from_orders
from tillroll.operators.ordering import row_number, running_sum, with_running_aggregates
from tillroll.operators.quantiles import compute_exact_quantiles, value_counts
from tillroll.sources.scratch import materialize

# A line with at least this many units is a bulk purchase.
BULK_UNITS = 500


def get_customer_orders(lines: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Return invoice subtotals for sales that have a customer ID and a timestamp."""
    return dated(
        compute_invoice_subtotals(
            filter_not_null(lines.filter(is_sale()), "customerid"),
            "customerid",
            *group_cols
        )
    )


def compute_known_customer_rfm(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and exact monetary value from ``get_customer_orders``."""
    return rfm_from_orders(get_customer_orders(lines))


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Assign RFM quintile scores (1 to 5) by the share of customers ranked strictly lower. Ties get the same score."""
    customers = compute_known_customer_rfm(lines)
    rank_exprs = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    common_type = customers.schema["monetary"].dataType
    unpivoted = customers.withColumns(
        {name: expr.cast(common_type) for name, expr in rank_exprs.items()}
    ).unpivot(customers.columns, list(rank_exprs), "measure", "value")
    ranked = with_running_aggregates(
        value_counts(unpivoted, ["measure"], "value"),
        ["measure"],
        ["value"],
        worse=running_sum(col("weight"), inclusive=False),
        others=running_sum(col("weight"), backwards=True),
    ).withColumn("worse", zeroifnull("worse"))
    scores = ranked.select(
        "measure",
        "value",
        F.expr("int(1 + 5 * worse div (worse + others))").alias("score"),
    )
    scored = (
        unpivoted.join(scores, ["measure", "value"])
        .groupBy(*customers.columns)
        .agg(
            *(
                F.max(when(col("measure") == name, col("score"))).alias(name)
                for name in rank_exprs
            )
        )
    )
    return cast_to_double(scored, "monetary").withColumn(
        "segment", concat_ws("", *rank_exprs)
    )


def build_buying_profile(lines: DataFrame, bulk_units: int = BULK_UNITS) -> DataFrame:
    """Compute order size, purchase cadence and bulk share per customer to separate wholesalers from small buyers."""
    orders = get_customer_orders(
        filter_not_null(lines, "invoiceno"),
        (col("quantity") >= bulk_units).alias("is_bulk"),
    )
    orders = materialize(orders, "orders")
    totals = orders.groupBy("customerid").agg(
        F.sum("units").alias("units"),
        F.sum("value").cast("double").alias("revenue"),
        ratio(total("value", col("is_bulk")), F.sum("value")).alias("bulk_share"),
    )
    invoices = orders.groupBy("customerid", "invoiceno").agg(
        F.sum("value").alias("order_value")
    )
    medians = compute_exact_quantiles(
        value_counts(invoices, ["customerid"], "order_value"), ["customerid"], median=50
    )
    # There is one row per customer and day, so the date range bounds the size of each window partition.
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("customerid").orderBy("day"))
    )
    purchase_cadence = (
        orders.select("customerid", truncate_to_day("invoicedate").alias("day"))
        .distinct()
        .withColumn("gap", gap_days)
        .groupBy("customerid")
        .agg(count("*").alias("buying_days"), F.max("gap").alias("max_gap_days"))
    )
    return (
        totals.join(medians, "customerid")
        .join(purchase_cadence, "customerid")
        .select(
            "customerid",
            col("n").alias("order_count"),
            "units",
            "revenue",
            col("median").cast("double").alias("median_order_value"),
            "buying_days",
            "max_gap_days",
            "bulk_share",
        )
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each cohort, defined by first purchase month."""
    monthly_activity = materialize(
        get_customer_orders(lines)
        .groupBy("customerid", truncate_to_month("invoicedate").alias("month"))
        .agg(F.sum("value").alias("value")),
        "activity",
    )
    cohorts = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
    )
    cohort_activity = cohorts.groupBy(
        "cohort_month", _months_from_cohort("month").alias("months_since")
    ).agg(count("*").alias("customers"), F.sum("value").alias("value"))
    # From here on there is one row per cohort month and activity month.
    cohort_activity = materialize(cohort_activity, "cohorts")
    last_month = cohort_activity.agg(
        F.max(add_months("cohort_month", "months_since"))
    ).scalar()
    month_spine = (
        cohort_activity.filter(col("months_since") == 0)
        .withColumn("last_month", last_month)
        .select(
            "cohort_month",
            col("customers").alias("cohort_size"),
            explode(sequence(lit(0), _months_from_cohort("last_month"))).alias(
                "months_since"
            ),
        )
    )
    return (
        union_all([cohort_activity, month_spine])
        .groupBy("cohort_month", "months_since")
        .agg(
            F.max("cohort_size").alias("cohort_size"),
            total("customers").alias("active_customers"),
            total("value").cast("double").alias("revenue"),
            ratio(total("customers"), F.max("cohort_size")).alias("retention"),
        )
    )


def compute_running_balance(lines: DataFrame) -> DataFrame:
    """Number each customer's lines chronologically and compute the running total billed."""
    entries = dated(filter_not_null(lines, "customerid")).select(
        "line_id",
        "customerid",
        col("invoicedate").alias("line_time"),
        "quantity",
        "unitprice",
    )
    value = zeroifnull(line_value())
    balances = with_running_aggregates(
        entries,
        ["customerid"],
        ["line_time", "line_id"],
        entry_no=row_number(),
        balance=running_sum(value),
    )
    return balances.select(
        "line_id",
        "customerid",
        "line_time",
        "entry_no",
        value.cast("double").alias("total_value"),
        col("balance").cast("double"),
    )


def _months_from_cohort(month_col: str) -> Column:
    return (
        (year(month_col) - year("cohort_month")) * 12
        + month(month_col)
        - month("cohort_month")
    )
