"""Column profiling: fillable nulls and numeric distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    stddev_samp,
    struct,
)

from tillroll.functions.measures import ratio, total
from tillroll.operators.frames import (
    cast_to_double,
    filter_not_null,
    from_values,
    union_all,
)
from tillroll.operators.quantiles import (
    EXACT_DECIMAL_TYPE,
    compute_exact_quantiles,
    compute_iqr_fences,
    value_counts,
)
from tillroll.sources.scratch import materialize


def profile_group_nulls(df: DataFrame, column: str, group_column: str) -> DataFrame:
    """Summarize in one row whether nulls in ``column`` could be filled from rows with the same ``group_column``.

    Nulls are fillable in the ``mixed_groups``, which contain both null and non-null values.
    """
    groups = df.groupBy(group_column).agg(
        count_if(col(column).isNull()).alias("nulls"), count(column).alias("values")
    )
    has_null = col(group_column).isNotNull() & (col("nulls") > 0)
    has_value = col(group_column).isNotNull() & (col("values") > 0)
    return groups.agg(
        lit(column).alias("checked_column"),
        count_if(has_null & has_value).alias("mixed_groups"),
        count_if(has_null).alias("groups_with_null"),
        count_if(has_value).alias("groups_with_value"),
        total("nulls").alias("null_rows"),
    )


def profile_fillable_nulls(bronze: DataFrame) -> DataFrame:
    """Run ``profile_group_nulls`` for customer IDs by invoice and for descriptions by stock code."""
    return union_all(
        [
            profile_group_nulls(bronze, "customerid", "invoiceno"),
            profile_group_nulls(bronze, "description", "stockcode"),
        ]
    )


def describe_numeric(
    lines: DataFrame, columns: Sequence[str] = ("quantity", "unitprice", "customerid")
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles, one row per column."""
    quantiles = compute_exact_quantiles(
        value_counts_by_column(lines, columns),
        ["column_name"],
        min_value=0,
        p25=25,
        p50=50,
        p75=75,
        max_value=100,
    ).drop("n")
    moments = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            ratio(F.sum(col(name).cast(EXACT_DECIMAL_TYPE)), count(name)).alias("mean"),
            stddev_samp(name).alias("std"),
        )
        for name in columns
    ]
    summary = lines.agg(array(*moments).alias("moments")).select(inline("moments"))
    return summary.join(
        cast_to_double(quantiles, *quantiles.columns[1:]), "column_name", "left"
    )


def count_validity_outliers(
    lines: DataFrame, columns: Sequence[str] = ("quantity", "unitprice")
) -> DataFrame:
    """Compute each column's IQR fences from its positive values, and count all values outside them."""
    return validity_from_counts(
        materialize(value_counts_by_column(lines, columns), "value-counts"), columns
    )


def validity_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``count_validity_outliers``, but from the materialized result of ``value_counts_by_column``."""
    fences = compute_iqr_fences(counts.filter(col("value") > 0), ["column_name"])
    stat_columns = ("q1", "q3", "lower_fence", "upper_fence")
    is_outlier = ~col("value").between(col("lower_fence"), col("upper_fence"))
    outliers = (
        union_all([counts, from_values(counts.sparkSession, "column_name", columns)])
        .join(
            broadcast(fences), "column_name", "left"
        )  # Safe to broadcast: one row per column.
        .groupBy("column_name", *stat_columns)
        .agg(total("weight", is_outlier).alias("outliers"))
    )
    return cast_to_double(outliers, *stat_columns)


def build_quantity_histogram(
    lines: DataFrame, bins: int = 50, max_percentile: int = 95
) -> DataFrame:
    """Build an equal-width histogram of the positive quantities up to ``max_percentile`` of all quantities.

    Empty bins are included, and the last bin includes its upper edge. If all quantities in range are equal, the bins
    span one unit around that value.
    """
    return histogram_from_counts(
        materialize(value_counts(lines, [], "quantity"), "value-counts"),
        bins,
        max_percentile,
    )


def histogram_from_counts(
    counts: DataFrame, bins: int = 50, max_percentile: int = 95
) -> DataFrame:
    """``quantity_histogram`` from the stored counts of each quantity."""
    counts = counts.select(col("value").cast("bigint"), "weight")
    upper_bound = (
        compute_exact_quantiles(counts, [], ceiling=max_percentile).first().ceiling
    )
    counts_in_range = counts.filter((col("value") > 0) & (col("value") <= upper_bound))
    min_value, max_value = counts_in_range.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        # No values are in range, so the histogram has no bins.
        bins, min_value, max_value = 0, 0, 0
    if min_value == max_value:
        start = min_value - 0.5
        span = 1
        bin_index = lit(bins // 2)
    else:
        start, span = min_value, max_value - min_value
        bin_index = least(
            expr(f"(value - {start}BD) * {bins} div {span}BD"), lit(bins - 1)
        )
    all_bins = counts.sparkSession.range(bins, numPartitions=1).toDF("bin")
    return (
        union_all([all_bins, counts_in_range.select(bin_index.alias("bin"), "weight")])
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(total("weight").alias("n"))
        .select(
            "bin",
            (start + col("bin") * float(span) / bins).alias("lo"),
            (start + (col("bin") + 1) * float(span) / bins).alias("hi"),
            "n",
        )
        .orderBy("bin")
    )


def value_counts_by_column(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``value_counts`` for several numeric columns in a single pass, keyed by ``column_name``."""
    counts = lines.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("weight")
    )
    decimal_counts = counts.withColumns(
        {name: col(name).cast(EXACT_DECIMAL_TYPE) for name in columns}
    )
    return filter_not_null(
        decimal_counts.unpivot("weight", list(columns), "column_name", "value"), "value"
    )
