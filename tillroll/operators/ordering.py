"""Running totals and row numbers over groups of any size.

A standard window sends a whole group to one task, which fails for skewed keys (such as the customer with a third of
all lines) and for global row numbering. This module range-partitions the rows into blocks of roughly equal size, so a
skewed group spans many blocks. Running aggregates are computed within each block and then combined with an offset
from the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
)

from tillroll.operators.frames import join_null_safe
from tillroll.sources.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a cumulative aggregate of ``value`` over a group's rows, up to the current row.

    ``combine`` merges two partial results, either of which may be null. ``inclusive`` includes the current row;
    ``backwards`` starts from the group's last row instead of its first.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    backwards: bool = False


def running_sum(
    value: Column, *, inclusive: bool = True, backwards: bool = False
) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), inclusive, backwards
    )


def running_max(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, inclusive)


def row_number() -> RunningAggregate:
    """Return a running aggregate that numbers rows from 1 as 64-bit integers."""
    return running_sum(lit(1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``keys`` (or over all rows if ``keys`` is empty).

    ``order`` lists ascending sort expressions, which must uniquely identify each row within a group.
    """
    blocks = split_into_blocks(df, keys, order)
    partial_results = blocks.withColumns(
        {
            name: _aggregate_over_window(
                spec, spec.value, [*keys, BLOCK_COLUMN], order, spec.inclusive
            )
            for name, spec in aggregates.items()
        }
    )
    # Blocks never share a file, so a single file means a single block, which needs no offsets.
    if len(blocks.inputFiles()) == 1:
        return partial_results.drop(BLOCK_COLUMN)
    # Only a block's first and last groups can span blocks, so this broadcasts at most two rows per shuffle partition.
    offsets = broadcast(_compute_block_offsets(blocks, keys, aggregates))
    return (
        join_null_safe(partial_results, offsets, [*keys, BLOCK_COLUMN])
        .withColumns(
            {
                name: spec.combine(col(_offset_column_name(name)), col(name))
                for name, spec in aggregates.items()
            }
        )
        .drop(BLOCK_COLUMN, *map(_offset_column_name, aggregates))
    )


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, and add the partition ID as ``BLOCK_COLUMN``.

    Range boundaries are sampled, so the result is materialized to ensure that every later read sees the same blocks.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        ),
        "blocks",
    )


def _compute_block_offsets(
    blocks: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute each group's per-block offsets from its other blocks, dropping rows where all offsets are null."""
    block_totals = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    offset_cols = [
        _aggregate_over_window(
            spec, col(name), keys, [BLOCK_COLUMN], inclusive=False
        ).alias(_offset_column_name(name))
        for name, spec in aggregates.items()
    ]
    return block_totals.select(*keys, BLOCK_COLUMN, *offset_cols).dropna(
        how="all", subset=[*map(_offset_column_name, aggregates)]
    )


def _aggregate_over_window(
    spec: RunningAggregate,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str | Column],
    inclusive: bool,
) -> Column:
    direction = desc if spec.backwards else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return spec.aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )


def _offset_column_name(name: str) -> str:
    return f"_carried_{name}"
