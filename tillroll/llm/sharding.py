"""Shuffle documents into shards of nearly equal byte size using sample-based range partitioning.

Documents are ordered by text hash, then by id hash. A size-weighted sample provides the boundaries of many small
ranges. Their actual sizes are then computed, oversized ranges are resampled and split, and consecutive ranges are
merged into shards. No task processes more than a range.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillroll.llm.batches import get_data_bytes, map_column
from tillroll.sources.scratch import materialize

# A sort key is 32 hex digits: the text hash followed by the id hash.
KEY_DTYPE = np.dtype("S32")
TEXT_PART_DTYPE = np.dtype("S16")
SAMPLES_PER_RANGE = 16
# A range is oversized when it exceeds this multiple of its target byte size.
MAX_SKEW_FACTOR = 2
MAX_PASSES = 20


def assign_shards(
    documents: DataFrame, num_shards: int, ranges_per_shard: int = 256
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot``, its contiguous zero-based index in the shard.

    The size is the UTF-8 byte length of ``text`` plus 1, so 1 for null or empty text. A shard deviates from its target
    size by at most ``2 / ranges_per_shard`` of the target or one document, whichever is larger. Identical texts are
    adjacent, and are only split up if their range is oversized. Rows with the same ``doc_id`` and text count as one
    large document, but each gets its own slot. With few documents, shards may be empty. The result is independent of
    input partitioning and row order.

    The splitters and their sample scale with ``num_shards * ranges_per_shard``, not with the data size.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    spark = documents.sparkSession
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    key = concat(*(lpad(F.hex(xxhash64(name)), 16, "0") for name in ("text", "doc_id")))
    keyed = documents.select(
        key.alias("key"), size.alias("size"), struct("*").alias("row")
    )
    weights = keyed.groupBy("key").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    splitters, sizes, counts = _choose_splitters(
        materialize(weights, "shard-keys"), num_shards * ranges_per_shard
    )

    # Assign each range to the shard that contains its byte midpoint.
    shard = (
        ((np.cumsum(sizes) - sizes / 2) * num_shards / max(sizes.sum(), 1))
        .astype(np.int32)
        .clip(max=num_shards - 1)
    )
    offsets = np.cumsum(counts) - counts
    range_lookup = {
        "range": np.arange(len(sizes)),
        "shard": shard,
        "first": offsets - offsets[np.searchsorted(shard, shard)],
    }
    slot = (
        col("first") + row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    passthrough_names = [
        name
        for name in documents.columns
        if name.lower() not in ("size", "shard", "slot")
    ]
    passthrough_columns = [
        col("row")[name].alias(f"column_{index}")
        for index, name in enumerate(passthrough_names)
    ]
    return (
        keyed.select(
            *passthrough_columns, "size", "key", _range_partition_id(spark, splitters)
        )
        .join(
            broadcast(spark.createDataFrame(pa.table(range_lookup))), "range"
        )  # One row per range.
        .withColumn("slot", slot)
        .drop("range", "key", "first")
        .toDF(*passthrough_names, "size", "shard", "slot")
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _choose_splitters(
    weights: DataFrame, num_ranges: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys at which ranges start, and the byte size and row count of each range."""
    target_bytes = (weights.agg(F.sum("size")).first()[0] or 1) / num_ranges
    # Initial boundaries fall between distinct texts. Only oversized ranges may be split between identical texts.
    splitters = np.unique(
        _sample_weighted_quantiles(weights, target_bytes, seed=0).astype(
            TEXT_PART_DTYPE
        )
    ).astype(KEY_DTYPE)
    for seed in range(1, MAX_PASSES):
        bucketed = weights.select(
            "*", _range_partition_id(weights.sparkSession, splitters)
        )
        totals = (
            bucketed.groupBy("range")
            .agg(F.sum("size"), F.sum("rows"), count("*"))
            .toArrow()
        )
        sizes, row_counts, key_counts = range_stats = np.zeros(
            (3, len(splitters) + 1), np.int64
        )
        range_stats[:, totals["range"].to_numpy()] = [
            column.to_numpy() for column in totals.columns[1:]
        ]
        oversized = np.flatnonzero(
            (sizes > MAX_SKEW_FACTOR * target_bytes) & (key_counts > 1)
        ).tolist()
        if not oversized:
            return splitters, sizes, row_counts
        splitters = np.union1d(
            splitters,
            _sample_weighted_quantiles(
                bucketed.filter(col("range").isin(oversized)), target_bytes / 2, seed
            ),
        )
    raise RuntimeError(f"Some ranges are still overfull after {MAX_PASSES} passes")


def _sample_weighted_quantiles(
    weights: DataFrame, target_bytes: float, seed: int
) -> np.ndarray:
    """Return keys about ``target_bytes`` apart, from a sample drawn with probability proportional to size."""
    step = target_bytes / SAMPLES_PER_RANGE
    uniform_draw = pmod(xxhash64("key", lit(seed)), lit(1 << 52)) / (1 << 52)
    sample = (
        weights.filter(uniform_draw * step < col("size"))
        .select("key", "size")
        .toArrow()
        .sort_by("key")
    )
    keys = sample["key"].to_numpy().astype(KEY_DTYPE)
    sample_weights = np.maximum(sample["size"].to_numpy(), step)
    crosses_quantile = np.diff(np.cumsum(sample_weights) // target_bytes, prepend=0) > 0
    # Isolate any key that fills a whole range by adding a boundary right after it.
    successors = [
        b"%032X" % min(int(key, 16) + 1, 16**32 - 1)
        for key in keys[sample_weights >= target_bytes]
    ]
    return np.concatenate([keys[crosses_quantile], np.array(successors, KEY_DTYPE)])


def _range_partition_id(spark: SparkSession, splitters: np.ndarray) -> Column:
    def find_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                splitters, get_data_bytes(keys).view(KEY_DTYPE), side="right"
            )
        )

    return map_column(spark, col("key"), find_range_ids, "long").alias("range")
