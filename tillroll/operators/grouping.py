"""Helpers for aggregations that gain little from map-side partial aggregation, such as distinct and pair counts."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod, xxhash64

from tillroll.functions.measures import total
from tillroll.operators.frames import join_null_safe, union_all
from tillroll.sources.scratch import materialize

# Target rows per task, maximum average rows per task, and the row count above which a group is treated as skewed.
ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 2_000_000
LARGE_GROUP = 100_000
# Above this many partitions, Spark buffers and sorts its shuffle output.
SHUFFLE_BYPASS_THRESHOLD = 200

AggregateFn = Callable[[DataFrame], DataFrame]


def task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks for aggregating ``size`` rows, with at least one per core."""
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), SHUFFLE_BYPASS_THRESHOLD
    )
    return max(
        min(math.ceil(size / ROWS_PER_TASK), max_tasks),
        spark.sparkContext.defaultParallelism,
    )


def aggregate_in_bounded_tasks(
    df: DataFrame, keys: Sequence[str], size: int, agg_fn: AggregateFn
) -> DataFrame:
    """Repartition ``df`` by ``keys`` and apply ``agg_fn``, which aggregates ``size`` rows within those keys.

    Input too large for task memory is split into batches by a hash of the first key. Each batch rescans ``df`` and
    shuffles only its own rows. More shuffle partitions mean fewer batches.
    """
    num_tasks = task_count(df.sparkSession, size)
    num_batches = math.ceil(size / (num_tasks * MAX_ROWS_PER_TASK))
    if num_batches <= 1:
        return agg_fn(df.repartition(num_tasks, *keys))
    batches = (
        df.filter(pmod(xxhash64(keys[0]), lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    )
    return union_all(
        materialize(agg_fn(batch.repartition(num_tasks, *keys)), "turn")
        for batch in batches
    )


def aggregate_skewed_groups(
    df: DataFrame,
    key: str,
    sizes: DataFrame,
    agg_fn: AggregateFn,
    skewed_agg_fn: AggregateFn | None = None,
) -> DataFrame:
    """Apply ``agg_fn``, which must aggregate each ``key`` independently, handling skewed groups separately.

    ``sizes`` is a materialized table of ``line_count`` per key. Regular groups are shuffled once, each to a single
    partition, however many aggregations follow. Skewed groups use ``skewed_agg_fn`` if given. Otherwise they use
    ``agg_fn`` with Spark's default plan, which distributes them across tasks.
    """
    is_skewed = col("line_count") > LARGE_GROUP
    size, num_skewed_groups = sizes.agg(
        total("line_count", ~is_skewed), count_if(is_skewed)
    ).first()
    if not num_skewed_groups:
        return aggregate_in_bounded_tasks(df, [key], size, agg_fn)
    skewed_keys = broadcast(sizes.filter(is_skewed).select(key))
    regular_df, skewed_df = (
        join_null_safe(df, skewed_keys, [key], how)
        for how in ("left_anti", "left_semi")
    )
    return union_all(
        [
            aggregate_in_bounded_tasks(regular_df, [key], size, agg_fn),
            (skewed_agg_fn or agg_fn)(skewed_df),
        ]
    )
