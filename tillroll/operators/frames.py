"""DataFrame helpers shared across operators."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import StructType


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where none of ``columns`` is null. Unlike ``dropna``, this is pushed down to the Parquet reader."""
    return rows.filter(
        reduce(operator.and_, (col(name).isNotNull() for name in columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def from_values(spark: SparkSession, column: str, values: Sequence) -> DataFrame:
    """Create a DataFrame with one row per value, as a spine for report rows that must appear even without data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame for a job report. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = (struct(*map(lit, row)).cast(StructType.fromDDL(schema)) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. The key columns appear once, taken from ``rows``.

    This join does not share a shuffle with adjacent aggregations, so Spark can always split a skewed partition.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join a materialized lookup ``table`` that has one row per string ``key``.

    Intended for results that many queries build on. Deduplicating on the key lets Spark eliminate the join from
    queries that use none of the new columns. Rebalancing and casting the join key to binary keep the join from sharing
    a shuffle with an upstream or downstream aggregation, which would stop Spark from splitting a skewed partition.
    """
    keyed = table.withColumn("_key", col(key).cast("binary")).drop(key)
    deduplicated = keyed.dropDuplicates(["_key"]).hint("rebalance")
    return rows.join(deduplicated, col(key).cast("binary") == col("_key"), "left").drop(
        "_key"
    )


def cast_to_double(rows: DataFrame, *columns: str) -> DataFrame:
    """Cast exact decimal columns to double for output, keeping their names and positions."""
    return rows.withColumns({name: col(name).cast("double") for name in columns})
