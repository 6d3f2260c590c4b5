"""Exact quantiles and interquartile range (IQR) fences.

Spark's ``percentile`` collects every distinct value of a group in one task's memory. Here the values are counted
first and ranked in blocks, which scales to skewed groups and to columns with billions of distinct IDs. Decimal
arithmetic prevents rounding errors from turning a price that lies exactly on a fence into an outlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, zeroifnull
from pyspark.sql.types import DecimalType

from tillroll.functions.measures import total
from tillroll.operators.frames import filter_not_null
from tillroll.operators.ordering import running_sum, with_running_aggregates

# Wide enough for any 64-bit integer and any unit price.
EXACT_DECIMAL_TYPE = DecimalType(24, 4)


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences (``weight``) of each non-null ``value`` of ``column``, grouped by ``keys``."""
    return (
        filter_not_null(df, column)
        .groupBy(*keys, col(column).alias("value"))
        .agg(count("*").alias("weight"))
    )


def compute_exact_quantiles(
    counts: DataFrame, keys: Sequence[str], **percentiles: int
) -> DataFrame:
    """Compute the count ``n`` and one column per named percentile from ``value_counts``, grouped by ``keys``.

    Percentile p is interpolated linearly at position ``p / 100 * (n - 1)`` of the sorted values.
    """
    ranked = with_running_aggregates(
        counts,
        keys,
        ["value"],
        through=running_sum(col("weight")),
        after=running_sum(col("weight"), inclusive=False, backwards=True),
    ).withColumn("n", col("through") + zeroifnull("after"))
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *(
            _interpolate_quantile(percentile).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def compute_iqr_fences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, the quartiles and the fences 1.5 IQR beyond them from ``value_counts``, grouped by ``keys``."""
    fence_offset = (col("q3") - col("q1")) * expr("1.5BD")
    return compute_exact_quantiles(counts, keys, q1=25, q3=75).withColumns(
        {
            "lower_fence": col("q1") - fence_offset,
            "upper_fence": col("q3") + fence_offset,
        }
    )


def count_iqr_outliers(counts: DataFrame) -> int:
    """Count the values outside the IQR fences, given ungrouped ``value_counts``."""
    fences = compute_iqr_fences(counts, []).first()
    is_within_fences = col("value").between(
        lit(fences.lower_fence), lit(fences.upper_fence)
    )
    return counts.agg(total("weight", ~is_within_fences)).first()[0]


def _interpolate_quantile(percentile: int) -> Column:
    rank = expr(f"(n - 1) * {percentile:d} div 100")
    fraction = ((F.max("n") - 1) * percentile % 100).cast("decimal(2,0)") * expr(
        "0.01BD"
    )
    lower = _value_at_rank(rank)
    upper = _value_at_rank(rank + 1)
    return lower * (expr("1BD") - fraction) + coalesce(upper, lower) * fraction


def _value_at_rank(rank: Column) -> Column:
    """Return the value at a zero-based position in the sorted values."""
    return F.min(when(col("through") > rank, col("value")))
