"""Forecast each product's unit demand over the next four weeks, for inventory planning.

The forecast multiplies four fitted components: the expected shop-wide number of sale lines, based on the recent level
and last year's seasonality; the product's recent share of all lines; its typical quantity per line; and a correction
factor fitted on the latest periods. Counting lines instead of units keeps a single huge order from skewing the trend.

Demand is lumpy, so there are three correction factors. ``forecast_units`` is the median, which minimizes error but
underestimates in aggregate. ``expected_units`` is the mean, for budgeting. ``order_units`` is the stock needed to meet
the target service level.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    percentile,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from tillroll.functions.lines import is_sale
from tillroll.functions.measures import total
from tillroll.functions.times import truncate_to_day
from tillroll.operators.cleaning import dated
from tillroll.operators.frames import filter_not_null
from tillroll.sources.scratch import materialize

PERIOD_DAYS = 28
PERIODS_PER_YEAR = 13
TRAINING_PERIODS = 3
# Exponential decay factor: the weight of each period relative to the one after it.
DECAY = 0.7
# Number of expected demand buckets, each with its own correction factors.
NUM_DEMAND_BUCKETS = 7
# Fraction of the current level added to both terms of the seasonal ratio, so low volume last year can't dominate it.
SEASONALITY_PRIOR = 0.1
SERVICE_LEVEL = 0.9


def forecast_demand(
    lines: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Return the three forecasts per product for the 28 days after the latest sale, with the previous 28 days' units."""
    return _forecast(_aggregate_sales_by_period(lines), service_level).drop(
        "actual_units"
    )


def backtest_demand(
    lines: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Hold out the last 28 days, forecast them from earlier sales, and include ``actual_units`` for comparison."""
    return _forecast(
        _aggregate_sales_by_period(lines).withColumn("age", col("age") - 1),
        service_level,
    )


def _aggregate_sales_by_period(lines: DataFrame) -> DataFrame:
    """Aggregate sales by product and period. ``age`` is 0 for the period ending on the day of the latest sale."""
    sales = filter_not_null(lines.filter(is_sale()), "stockcode")
    last_day = (
        dated(sales.select("invoicedate").distinct())
        .agg(F.max(unix_date(truncate_to_day("invoicedate"))))
        .first()[0]
    )
    age = floor(
        (lit(last_day) - unix_date(truncate_to_day("invoicedate"))) / PERIOD_DAYS
    )
    period_sales = (
        dated(sales)
        .groupBy("stockcode", age.alias("age"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(log("quantity")).alias("log_units"),
        )
    )
    return materialize(period_sales, "periods")


def _forecast(period_sales: DataFrame, service_level: float) -> DataFrame:
    """Forecast the period with age -1. Any sales in that period are used only to populate ``actual_units``."""
    age = col("age")
    # Safe to collect: one row per four weeks of history.
    lines_by_age = Counter(
        dict(period_sales.filter(age >= 0).groupBy("age").agg(F.sum("lines")).collect())
    )
    target_totals = {
        -1: _estimate_total_lines(lines_by_age),
        **{
            target_age: lines_by_age[target_age]
            for target_age in range(TRAINING_PERIODS)
        },
    }
    period_estimates = [
        struct(
            _expected_lines(lines_by_age, target_age, total_lines).alias("lines"),
            total("units", age == target_age).alias("actual"),
        )
        for target_age, total_lines in target_totals.items()
    ]
    products = period_sales.groupBy("stockcode").agg(
        exp(try_divide(total("log_units", age >= 0), total("lines", age >= 0))).alias(
            "lot"
        ),
        period_estimates[0].alias("next"),
        array(*period_estimates[1:]).alias("past"),
    )
    products = materialize(filter_not_null(products, "lot"), "outlooks")
    return products.select(
        "stockcode",
        col("past")[0]["actual"].alias("previous_units"),
        col("next.actual").alias("actual_units"),
        *(
            (
                col("next.lines") * col("lot") * factors[_demand_bucket("next.lines")]
            ).alias(name)
            for name, factors in _fit_correction_factors(
                products, service_level
            ).items()
        ),
    )


def _expected_lines(
    lines_by_age: Counter, target_age: int, total_lines: float
) -> Column:
    """Allocate ``total_lines`` for period ``target_age`` by each product's decay-weighted share of earlier periods."""
    weighted_total_lines = sum(
        line_count * DECAY ** (age - target_age)
        for age, line_count in lines_by_age.items()
        if age > target_age
    )
    weighted_product_lines = total(
        col("lines") * F.pow(DECAY, col("age") - target_age), col("age") > target_age
    )
    return (
        weighted_product_lines / weighted_total_lines * total_lines
        if weighted_total_lines
        else lit(0.0)
    )


def _estimate_total_lines(lines_by_age: Counter) -> float:
    """Estimate the next period's shop-wide line count as the recent level times last year's seasonal ratio.

    The ratio is damped according to the total weight of the periods in last year's level. It has no effect if the
    history doesn't cover those periods, and gains weight with each one that is covered.
    """

    def compute_weights(start_age: int) -> dict[int, float]:
        ages = range(
            start_age,
            min(start_age + PERIODS_PER_YEAR, max(lines_by_age, default=-1) + 1),
        )
        return {age: (1 - DECAY) * DECAY ** (age - start_age) for age in ages}

    def compute_level(start_age: int) -> float:
        return sum(
            lines_by_age[age] * weight
            for age, weight in compute_weights(start_age).items()
        ) / (sum(compute_weights(start_age).values()) or 1)

    prior = SEASONALITY_PRIOR * compute_level(0) + 1
    seasonal_ratio = (lines_by_age[PERIODS_PER_YEAR - 1] + prior) / (
        compute_level(PERIODS_PER_YEAR) + prior
    )
    return compute_level(0) * seasonal_ratio ** sum(
        compute_weights(PERIODS_PER_YEAR).values()
    )


def _fit_correction_factors(
    products: DataFrame, service_level: float
) -> dict[str, Column]:
    """Fit a correction factor for each forecast column and demand bucket on the training periods.

    Slow movers sell nothing in most periods, so their median is near 0. Actual-to-expected ratios are quantized to
    relative steps of one percent, which bounds the percentile aggregation state.
    """
    samples = products.select("lot", inline("past")).withColumn(
        "expected", col("lines") * col("lot")
    )
    error_ratio = zeroifnull(exp(F.round(log(col("actual") / col("expected")), 2)))
    factors = {
        "forecast_units": percentile(error_ratio, 0.5, ceil(col("expected") * 100)),
        "expected_units": F.sum(col("actual").cast("double")) / F.sum("expected"),
        "order_units": percentile(error_ratio, service_level),
    }
    by_bucket = samples.filter(col("expected") > 0).groupBy(_demand_bucket("lines"))
    fitted = dict(
        by_bucket.agg(
            struct(*(factor.alias(name) for name, factor in factors.items()))
        ).collect()
    )
    return {
        name: lit(
            [
                fitted[bucket][name] if bucket in fitted else 1.0
                for bucket in range(NUM_DEMAND_BUCKETS)
            ]
        )
        for name in factors
    }


def _demand_bucket(expected_lines: str) -> Column:
    """Return the log2 demand bucket: 0 below 0.5 expected lines, then one bucket per doubling."""
    return least(
        floor(log2(greatest(col(expected_lines) * 4, lit(1)))),
        lit(NUM_DEMAND_BUCKETS - 1),
    ).cast("int")
