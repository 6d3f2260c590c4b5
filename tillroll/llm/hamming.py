"""Exact Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into partitions, each with a search radius (-1 skips the partition). If the sum of (radius + 1)
exceeds the maximum distance, every neighbour is within the radius in at least one partition (Qin et al., 2018).
Radii are allocated per fingerprint to minimise the expected number of candidates. Correlated bits are grouped
together, which confines hot keys to a few partitions that the search can then skip.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from tillroll.llm.batches import map_batches, map_column, get_offsets
from tillroll.llm.links import SpanningForest
from tillroll.sources.scratch import materialize

BITS = 64
HISTOGRAM_BITS = 12
MAX_RADIUS = 3


def hamming_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Return edges that form the same connected components as all fingerprint pairs within ``max_distance``.

    Each edge links a ``child`` to a smaller ``parent``. ``fingerprints`` must be materialized and distinct.
    Fingerprints that share a partition's bits are grouped into blocks of about ``block_size``, so hot keys are
    compared block by block across many tasks without producing a row per pair.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    spark = fingerprints.sparkSession
    cooccurrence = _sum_counters(fingerprints, _joint_counts, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    partitions = group_bits(
        cooccurrence, partition_count(int(cooccurrence[-1, -1]), max_distance)
    )
    estimator = CandidateEstimator(partitions)
    estimator.learn(_sum_counters(fingerprints, estimator.histograms, estimator.cells))

    def compute_radii(values: pa.Array) -> pa.Array:
        radii = allocate_radii(estimator.costs(values.to_numpy()), max_distance)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * len(partitions), radii.ravel()
        )

    masks = array(*(lit(_bit_mask(bits)).cast("long") for bits in partitions))
    key = col("fingerprint").bitwiseAND(masks[col("part")]).alias("key")
    hot_keys = (
        fingerprints.withColumn("part", explode(lit(list(range(len(partitions))))))
        .groupBy("part", key)
        .agg(ceil(count("*") / block_size).alias("slices"))
        .filter(col("slices") > 1)
    )
    part_radii = posexplode(
        map_column(spark, col("fingerprint"), compute_radii, "array<int>")
    ).alias("part", "radius")
    blocks = (
        fingerprints.select("fingerprint", part_radii)
        .select("*", key)
        .join(materialize(hot_keys, "crowds"), ["part", "key"], "left")
        .groupBy(
            "part",
            "key",
            "radius",
            pmod(xxhash64("fingerprint"), "slices").alias("slice"),
        )
        .agg(
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
            collect_list("fingerprint").alias("members"),
        )
        .withColumn("block", monotonically_increasing_id())
    )
    blocks = materialize(blocks, "blocks")
    candidates = _candidate_blocks(
        blocks, _build_flip_masks(spark, partitions), max_distance
    )
    return map_batches(
        candidates,
        lambda batches: _verify_candidates(batches, max_distance),
        "child long, parent long",
    )


def partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose a partition count that keeps each partition wide enough to be selective, at a typical radius of 1 or 2."""
    selective_count = round(BITS / math.log2(max(num_fingerprints, 2)))
    return min(
        max(selective_count, math.ceil((max_distance + 1) / 3)), (max_distance + 3) // 2
    )


def group_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Greedily group the most correlated bits into ``num_partitions`` partitions of nearly equal width.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. The last index is an extra, always-set bit.
    """
    joint_probs = cooccurrence / max(cooccurrence[-1, -1], 1)
    covariance = joint_probs[:-1, :-1] - np.outer(
        joint_probs[-1, :-1], joint_probs[-1, :-1]
    )
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        width = len(unassigned) // remaining
        selected = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


class CandidateEstimator:
    """Estimates how many fingerprints lie within each radius of a given one, per partition.

    A partition is too wide for one histogram, so it is split into segments with one histogram each. The segments are
    assumed to be independent.
    """

    def __init__(self, partitions: list[np.ndarray]):
        self._runs = [
            np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
            for bits in partitions
        ]
        self.cells = sum(map(len, self._runs)) << HISTOGRAM_BITS
        self._total, self._shares = 0, []

    def histograms(self, values: np.ndarray) -> np.ndarray:
        """Return the concatenated segment histograms for ``learn``. Results can be summed across batches."""
        bits = bit_matrix(values)
        segments = itertools.chain(*self._runs)
        return np.concatenate(
            [
                np.bincount(_histogram_bins(bits, seg), minlength=1 << HISTOGRAM_BITS)
                for seg in segments
            ]
        )

    def learn(self, histograms: np.ndarray) -> None:
        counts = iter(histograms.reshape(-1, 1 << HISTOGRAM_BITS))
        self._total = max(histograms[: 1 << HISTOGRAM_BITS].sum(), 1)
        self._shares = [
            [
                _counts_by_distance(next(counts), len(seg)) / self._total
                for seg in segments
            ]
            for segments in self._runs
        ]

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Return the search cost (probes plus expected candidates) by value, partition and radius, starting at -1."""
        bits = bit_matrix(values)
        costs = np.zeros((len(values), len(self._runs), MAX_RADIUS + 2))
        for part, (segments, pmf_tables) in enumerate(zip(self._runs, self._shares)):
            pmf = np.eye(1, MAX_RADIUS + 1)
            for seg, pmf_table in zip(segments, pmf_tables):
                seg_pmf = pmf_table[_histogram_bins(bits, seg)]
                pmf = np.stack(
                    [
                        (pmf[:, : d + 1] * seg_pmf[:, d::-1]).sum(axis=1)
                        for d in range(MAX_RADIUS + 1)
                    ],
                    1,
                )
            probe_counts = [
                math.comb(sum(map(len, segments)), distance)
                for distance in range(MAX_RADIUS + 1)
            ]
            costs[:, part, 1:] = np.cumsum(self._total * pmf + probe_counts, axis=1)
        return costs


def allocate_radii(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each value's lowest-cost radii that guarantee full recall, using dynamic programming over partitions."""
    num_values, num_partitions, num_radii = costs.shape
    budget = max_distance + 1
    min_costs = np.full((num_values, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for part in range(num_partitions):
        option_costs = np.full((num_radii, num_values, budget + 1), np.inf)
        for allocated in range(min(num_radii, budget + 1)):
            option_costs[allocated, :, allocated:] = (
                min_costs[:, : budget + 1 - allocated] + costs[:, part, allocated, None]
            )
        min_costs = option_costs.min(axis=0)
        choices.append(option_costs.argmin(axis=0))
    radii = np.zeros((num_values, num_partitions), np.int32)
    remaining = np.full(num_values, budget)
    for part in reversed(range(num_partitions)):
        allocated = choices[part][np.arange(num_values), remaining]
        radii[:, part], remaining = allocated - 1, remaining - allocated
    return radii


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _candidate_blocks(
    blocks: DataFrame, flip_masks: DataFrame, max_distance: int
) -> DataFrame:
    """Return the members of each block pair matched by a probe, pruned by a lower bound on Hamming distance."""
    probes = blocks.join(flip_masks, ["part", "radius"]).select(
        "part",
        col("key").bitwiseXOR(col("flip")).alias("key"),
        *(col(name).alias(f"probe_{name}") for name in ("block", "in_all", "in_any")),
    )
    # Count bits set in every member of one block and no member of the other. The bound is exact for two singletons.
    lower_bound = expr("bit_count((probe_in_all & ~in_any) | (in_all & ~probe_in_any))")
    is_self_pair = expr("(probe_in_any | in_any) = (probe_in_all & in_all)")
    pairs = probes.join(blocks.drop("members"), ["part", "key"]).filter(
        (lower_bound <= max_distance) & ~is_self_pair
    )
    multi_member_blocks = blocks.filter(col("in_all") != col("in_any")).select(
        "block", "members"
    )
    # Block pairs are small rows but expensive to compare, so pin the partition count to prevent coalescing by size.
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        pairs.repartition(shuffle_partitions, "probe_block")
        .join(
            multi_member_blocks.toDF("probe_block", "probe_members"),
            "probe_block",
            "left",
        )
        .join(multi_member_blocks, "block", "left")
        .select(
            coalesce("probe_members", array("probe_in_all")).alias("left"),
            coalesce("members", array("in_all")).alias("right"),
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = SpanningForest()
        sides = (
            np.split(side.flatten().to_numpy(), get_offsets(side)[1:-1])
            for side in batch.columns
        )
        for left, right in zip(*sides):
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            forest.link(left[rows], right[columns])
        yield pa.record_batch(list(forest.stars()), names=["child", "parent"])


def _build_flip_masks(spark: SparkSession, partitions: list[np.ndarray]) -> DataFrame:
    """Build a broadcast table of XOR masks per partition and radius. It has under 50,000 rows for any partitioning."""
    rows = [
        {"part": part, "radius": radius, "flip": _bit_mask(flipped)}
        for part, bits in enumerate(partitions)
        for distance in range(MAX_RADIUS + 1)
        for flipped in itertools.combinations(bits, distance)
        for radius in range(distance, MAX_RADIUS + 1)
    ]
    return broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(rows), "part int, radius int, flip long"
        )
    )


def _sum_counters(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    num_cells: int,
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-size count arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(num_cells, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(fingerprints, count_partition, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(num_cells, np.int64)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _joint_counts(values: np.ndarray) -> np.ndarray:
    bits = np.column_stack([bit_matrix(values), np.ones(len(values))])
    return (bits.T @ bits).astype(np.int64).ravel()


def _counts_by_distance(counts: np.ndarray, width: int) -> np.ndarray:
    """For each ``width``-bit value, sum the histogram counts at each Hamming distance from 0 to ``MAX_RADIUS``."""
    values = np.arange(1 << width)
    masks_by_distance = (
        values[np.bitwise_count(values) == distance]
        for distance in range(MAX_RADIUS + 1)
    )
    return np.stack(
        [counts[values[:, None] ^ masks].sum(axis=1) for masks in masks_by_distance],
        axis=1,
    )


def _histogram_bins(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _bit_mask(bits: np.ndarray | tuple) -> int:
    """Return a signed 64-bit mask with only the given bit positions set."""
    return sum(-(1 << BITS - 1) if bit == BITS - 1 else 1 << int(bit) for bit in bits)
