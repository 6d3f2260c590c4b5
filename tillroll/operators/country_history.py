"""Customer country history as a type 2 slowly changing dimension (SCD).

An *interval* covers consecutive lines of one customer, ordered by timestamp and line ID, that have the same country.
Single lines, monthly versions and full versions are all intervals, so one merge builds each level from the previous one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillroll.functions.times import truncate_to_month
from tillroll.operators.cleaning import dated
from tillroll.operators.frames import filter_not_null, union_all
from tillroll.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from tillroll.sources.scratch import materialize

INTERVAL_COLUMNS = (
    "customerid",
    "country",
    "valid_from",
    "last_time",
    "last_line_id",
    "lowest_line_id",
    "line_count",
)
_ORDER_COLUMNS = ["last_time", "last_line_id"]


def build_line_intervals(lines: DataFrame) -> DataFrame:
    """Build one interval for each line that has a customer, a country and a timestamp."""
    return _to_intervals(
        dated(filter_not_null(lines, "customerid", "country")),
        "line_id",
        lit(1).cast("bigint"),
    )


def build_minute_intervals(lines: DataFrame) -> DataFrame:
    """Build one interval per customer and minute: the same history as ``build_line_intervals`` in far fewer rows.

    Line order only matters in the rare minutes with multiple countries, which fall back to one interval per line.
    """
    valid_lines = filter_not_null(lines, "customerid", "country").withColumn(
        "written", col("invoicedate")
    )
    minute_window = Window.partitionBy("customerid", "invoicedate")
    minute_groups = valid_lines.groupBy("customerid", "country", "written").agg(
        col("written").alias("invoicedate"),
        F.max("line_id").alias("line_id"),
        F.min("line_id").alias("lowest"),
        count("*").alias("lines"),
    )
    is_mixed = F.min("country").over(minute_window) != F.max("country").over(
        minute_window
    )
    minute_groups = materialize(
        dated(minute_groups).withColumn("is_mixed", is_mixed), "minutes"
    )
    mixed_minutes = materialize(
        minute_groups.filter("is_mixed").select("customerid", "written"),
        "mixed-minutes",
    )
    mixed_lines = valid_lines.join(
        mixed_minutes, ["customerid", "written"], "left_semi"
    )
    return union_all(
        [
            _to_intervals(
                minute_groups.filter(~col("is_mixed")), "lowest", col("lines")
            ),
            build_line_intervals(mixed_lines),
        ]
    )


def build_monthly_versions(lines: DataFrame) -> DataFrame:
    """Build country versions within each ``month``, so that a late-arriving line only affects its own month."""
    return _merge_adjacent_intervals(
        build_minute_intervals(lines).withColumn(
            "month", truncate_to_month("last_time")
        ),
        ["customerid", "month"],
    )


def build_country_versions(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals with the same country into numbered versions, each valid until the next begins."""
    versions = _merge_adjacent_intervals(
        intervals.select(*INTERVAL_COLUMNS), ["customerid"]
    )
    next_versions = versions.select(
        "customerid",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["customerid", "version_no"], "left")


def _merge_adjacent_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    previous = running_max(struct(*_ORDER_COLUMNS, "country"), inclusive=False)
    with_previous = with_running_aggregates(
        intervals, keys, _ORDER_COLUMNS, previous=previous
    )
    country_changed = (~col("country").eqNullSafe(col("previous.country"))).cast("int")
    last_line = F.max(struct(*_ORDER_COLUMNS))
    merged = (
        with_running_aggregates(
            with_previous, keys, _ORDER_COLUMNS, version_no=running_sum(country_changed)
        )
        .groupBy(*keys, "version_no", "country")
        .agg(
            F.min("valid_from").alias("valid_from"),
            last_line["last_time"].alias("last_time"),
            last_line["last_line_id"].alias("last_line_id"),
            F.min("lowest_line_id").alias("lowest_line_id"),
            F.sum("line_count").alias("line_count"),
        )
    )
    return materialize(merged, "runs")


def _to_intervals(df: DataFrame, lowest_line_id: str, line_count: Column) -> DataFrame:
    columns = (
        "customerid",
        "country",
        "invoicedate",
        "invoicedate",
        "line_id",
        lowest_line_id,
        line_count,
    )
    return df.select(*columns).toDF(*INTERVAL_COLUMNS)
