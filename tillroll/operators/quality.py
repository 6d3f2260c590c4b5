"""Data quality metrics: completeness, uniqueness, consistency, validity and their weighted score."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    when,
    xxhash64,
)

from tillroll.functions.lines import (
    has_non_positive_price,
    has_non_positive_quantity,
    is_adjustment,
    is_cancellation,
    is_fee,
)
from tillroll.functions.measures import percentage, total
from tillroll.functions.times import truncate_to_day
from tillroll.operators.cleaning import parse_times
from tillroll.operators.frames import union_all
from tillroll.operators.inspection import lot_sizes, find_duplicate_candidates
from tillroll.sources.tables import EXPORT_COLUMNS, LINE_COLUMNS

# The weight of each quality dimension in the score, and the minimum score for each grade.
SCORE_WEIGHTS = {
    "completude": 0.35,
    "unicidade": 0.25,
    "consistencia": 0.20,
    "validade": 0.20,
}
GRADE_THRESHOLDS = {"EXCELENTE": 90, "BOM": 80, "REGULAR": 70, "NECESSITA MELHORIAS": 0}


def compute_quality_counts(silver: DataFrame) -> DataFrame:
    """Compute the line count ``n``, non-null counts per column and inconsistency counts as one row, in one pass."""
    return silver.agg(
        count("*").alias("n"),
        *(count(name).alias(name) for name in LINE_COLUMNS),
        *_inconsistency_aggregates(),
    )


def column_completeness(silver: DataFrame) -> DataFrame:
    """Count non-null and null values per column, least complete column first."""
    return completeness_from_counts(compute_quality_counts(silver))


def completeness_from_counts(counts: DataFrame) -> DataFrame:
    """Like ``column_completeness``, but from the result of ``compute_quality_counts``."""
    return (
        counts.unpivot("n", list(LINE_COLUMNS), "column_name", "filled")
        .select(
            "column_name",
            "filled",
            (col("n") - col("filled")).alias("missing"),
            percentage(col("filled"), col("n")).alias("pct"),
        )
        .orderBy("pct", "column_name")
    )


def missing_values(completeness: DataFrame) -> DataFrame:
    """Filter the result of ``column_completeness`` to columns with nulls, highest null count first."""
    return (
        completeness.filter(col("missing") > 0)
        .select("column_name", "missing")
        .orderBy(desc("missing"), "column_name")
    )


def compute_uniqueness(silver: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Return one row with the line count ``n``, the number of ``duplicates`` and the percentage of distinct lines.

    Duplicate candidates are compared by a 128-bit hash. For 10^12 lines, the probability of any collision is about
    1 in 10^15. Passing precomputed ``lot_sizes`` as ``sizes`` saves a pass over the lines.
    """
    sizes = lot_sizes(silver) if sizes is None else sizes
    # Spark's hash functions skip nulls, so the null positions must be hashed as well.
    null_mask = sum(
        col(name).isNull().cast("int") * (1 << i) for i, name in enumerate(LINE_COLUMNS)
    )
    hashes = xxhash64(null_mask, *LINE_COLUMNS), xxhash64(
        *reversed(LINE_COLUMNS), null_mask
    )
    candidates = find_duplicate_candidates(silver, roughly=True, sizes=sizes)
    duplicates = candidates.groupBy(*hashes).count().agg(total(col("count") - 1))
    counts = sizes.agg(total("line_count").alias("n")).withColumn(
        "duplicates", duplicates.scalar()
    )
    return counts.withColumn("pct", percentage(col("n") - col("duplicates"), col("n")))


def count_inconsistencies(lines: DataFrame) -> DataFrame:
    """Return one row with the line count for each type of inconsistency. A line may match several types."""
    return lines.agg(*_inconsistency_aggregates())


def compute_quality_score(
    completeness: DataFrame,
    uniqueness: DataFrame,
    consistency: DataFrame,
    validity: DataFrame,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """Return one row with the four quality dimensions (0 to 100), their weighted ``score`` and its ``grade``.

    Takes the results of ``column_completeness``, ``compute_uniqueness``, ``count_inconsistencies`` and
    ``count_validity_outliers``. A line whose quantity and price are both non-positive lowers consistency twice; only
    quantity outliers lower validity. The score is null if there are no lines.
    """
    violations = consistency.select(col("bad_quantity") + col("bad_price")).scalar()
    outliers = (
        validity.filter(col("column_name") == "quantity").select("outliers").scalar()
    )
    cells = col("filled") + col("missing")
    n = col("n")
    return (
        completeness.agg(
            F.max(cells).alias("n"),
            percentage(F.sum("filled"), F.sum(cells)).alias("completude"),
        )
        .withColumns(
            {
                "unicidade": uniqueness.select("pct").scalar(),
                "consistencia": percentage(greatest(n - violations, lit(0)), n),
                "validade": percentage(n - outliers, n),
            }
        )
        .withColumn(
            "score", sum(col(name) * weight for name, weight in weights.items())
        )
        .withColumn("grade", _score_to_grade(col("score")))
    )


def compute_quality_by_delivery(
    bronze: DataFrame, allowed_lag_days: int = 1
) -> DataFrame:
    """Count missing values, non-positive values, duplicates and late-arriving lines per ingestion run."""
    counts_by_timestamp = bronze.groupBy("data_ingestao", "invoicedate").agg(
        count("*").alias("line_count"),
        count_if(col("customerid").isNull()).alias("missing_customer"),
        count_if(col("description").isNull()).alias("missing_description"),
        count_if(has_non_positive_quantity() | has_non_positive_price()).alias(
            "not_positive"
        ),
    )
    candidate_counts = (
        find_duplicate_candidates(bronze)
        .groupBy("data_ingestao", *EXPORT_COLUMNS)
        .count()
    )
    duplicate_counts = candidate_counts.select(
        "data_ingestao", (col("count") - 1).alias("duplicates")
    )
    lag = col("lag")
    return (
        union_all([parse_times(counts_by_timestamp), duplicate_counts])
        .withColumn(
            "lag",
            datediff(truncate_to_day("data_ingestao"), truncate_to_day("invoicedate")),
        )
        .groupBy("data_ingestao")
        .agg(
            *(
                total(name).alias(name)
                for name in ("line_count", "missing_customer", "missing_description")
            ),
            total("line_count", lag.isNull()).alias("missing_time"),
            *(total(name).alias(name) for name in ("not_positive", "duplicates")),
            total("line_count", lag > allowed_lag_days).alias("late_lines"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def _inconsistency_aggregates() -> list[Column]:
    return [
        count_if(has_non_positive_quantity()).alias("bad_quantity"),
        count_if(has_non_positive_price()).alias("bad_price"),
        count_if(is_cancellation()).alias("cancellations"),
        count_if(is_adjustment()).alias("adjustments"),
        count_if(is_fee()).alias("fees"),
    ]


def _score_to_grade(score: Column) -> Column:
    # Round to ten decimal places so floating-point error can't drop a score of exactly 90 to a lower grade.
    rounded_score = F.round(score, 10)
    return coalesce(
        *(
            when(rounded_score >= threshold, grade)
            for grade, threshold in GRADE_THRESHOLDS.items()
        )
    )
