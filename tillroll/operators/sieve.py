"""Bloom filter pre-filtering for shuffle joins in which only a few rows match.

A Bloom filter of the other side's join keys is broadcast instead of that side. It has no false negatives, so results
stay exact. Its size is bounded: exceeding its capacity only lets more false positives through to the join.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillroll.sources import files
from tillroll.sources.scratch import materialize

# The filter is a table of 64-bit words. Each key sets a few bits in one of them.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_WORDS = 1 << 19
# When planning a join, Spark may estimate a table at this multiple of its size on disk.
SIZE_INFLATION_FACTOR = 3


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def exceeds_broadcast_threshold(materialized_df: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled but this result of ``materialize`` may exceed the threshold."""
    spark = materialized_df.sparkSession
    folders = {path.rpartition("/")[0] for path in materialized_df.inputFiles()}
    return (
        0
        < get_broadcast_threshold(spark)
        < SIZE_INFLATION_FACTOR
        * sum(files.get_folder_size(spark, folder) for folder in folders)
    )


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows that may match ``build_df`` on ``keys`` and rows that definitely don't.

    ``build_df`` must be materialized. Matching is null-safe. The keys must have the same types on both sides.
    """
    num_words = min(build_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright("_digest", 6 * BITS_PER_KEY), lit(num_words))
    bits = (
        expr(f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bitmap = (
        build_df.withColumn("_digest", key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    bitmap = broadcast(materialize(bitmap, "sieve"))
    joined = probe_df.withColumn("_digest", key_hash).join(
        bitmap, word_index == col("_word"), "left"
    )
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.filter(may_match).select(*probe_df.columns), joined.filter(
        ~may_match
    ).select(*probe_df.columns)
