"""Near-duplicate vector detection using cross-polytope LSH, with candidates verified by exact cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    balanced_ranges,
    concatenated_ranges,
    map_batches,
    map_column,
    get_offsets,
)
from tillroll.llm.cross_polytope import (
    AXES,
    TABLE_SHIFT,
    HashFamily,
    choose_family,
    probes_home_bucket,
)
from tillroll.llm.links import SpanningForest
from tillroll.operators.frames import filter_not_null
from tillroll.operators.graphs import connected_components
from tillroll.sources.scratch import materialize

STRIP_ROWS = 256
PROBES_SCHEMA = "id long, bucket long, is_home boolean, is_spare boolean"
TILE_KEYS = ["length", "label", "bucket", "tile"]
# Tiles with up to this many pairs use batched pairwise dot products; larger tiles use matrix multiplication.
SMALL_TILE_PAIRS = 256
COMPONENTS_PER_BATCH = 1 << 21


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    probes: int = 4,
    block_size: int = 2048,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with its neighbour count (``n_links``), the smallest id in its component
    (``component_id``), and whether it has that id (``kept``).

    Two ``embedding`` values are linked only if their double-precision cosine similarity is at least ``min_cosine``
    and they match on length and on the ``within`` column, if given. A pair at the threshold is found with probability
    ``recall``. More similar pairs have higher recall, and identical vectors are always found.

    Vectors that are null, empty or zero, have a null or non-finite component, or have a null ``within`` value are
    never linked. Duplicate ids are resolved by keeping the greatest vector. Rows with a null id are dropped.

    Large buckets are compared in tiles of up to about ``block_size`` squared pairs, which emit counts instead of pairs.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 1 <= probes <= AXES):
        raise ValueError(
            f"min_cosine must be in (0, 1], recall in (0, 1) and probes from 1 to {AXES}"
        )
    vectors = _deduplicate_by_id(embeddings, col(within) if within else lit(0))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite
        & exists("vector", lambda value: value != 0)
        & col("label").isNotNull()
    )
    # Deduplicate identical vectors before searching, using the smallest id as the representative.
    grouped = vectors.filter(is_valid).groupBy("label", "vector")
    distinct = materialize(
        grouped.agg(F.min("vec_id").alias("id"), count("*").alias("copies")), "vectors"
    )

    max_label_size = (
        distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    family = choose_family(max_label_size, min_cosine, recall, probes)
    tiles = (
        _assign_tiles(distinct, family, block_size)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_links(batch, offsets, family, min_cosine)
            for batch, offsets in _rebatch_by_tile(batches)
        )

    links = materialize(
        map_batches(tiles, compare_tiles, "id long, links long, parent long"),
        "vector-links",
    )
    degrees = materialize(
        links.groupBy("id").agg(F.sum("links").alias("links")), "degrees"
    )
    roots = connected_components(links.select(col("id").alias("child"), "parent"))
    exact_duplicates = materialize(
        distinct.filter(col("copies") > 1), "repeated-vectors"
    )
    component_id = coalesce("parent", "id")
    return (
        vectors.join(exact_duplicates, ["label", "vector"], "left")
        .withColumn("id", coalesce("id", "vec_id"))
        .join(degrees, "id", "left")
        .join(roots, col("id") == col("child"), "left")
        .fillna({"links": 0, "copies": 1})
        .select(
            "vec_id",
            (col("links") + col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )


def _deduplicate_by_id(embeddings: DataFrame, label: Column) -> DataFrame:
    """Return one ``vector`` and ``label`` per ``vec_id``. Only vectors with duplicate ids are grouped and compared."""
    row = struct(col("embedding").alias("vector"), label.alias("label"))
    df = filter_not_null(
        embeddings.select(col("vec_id").cast("long").alias("vec_id"), row.alias("row")),
        "vec_id",
    )
    duplicate_ids = materialize(
        df.groupBy("vec_id").count().filter(col("count") > 1), "repeated-ids"
    )
    max_rows = (
        df.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
    )
    return (
        df.join(duplicate_ids, "vec_id", "left_anti")
        .unionByName(max_rows)
        .select("vec_id", "row.*")
    )


def _shared_bucket_probes(distinct: DataFrame, family: HashFamily) -> DataFrame:
    """Return each vector's bucket probes, dropping nearly all singleton buckets, which account for most rows.

    Sorting makes a bucket's probes adjacent. Two per batch are enough to show that the bucket is shared. The rest are
    marked ``is_spare``: they are always retained, so they can be salted across tasks to avoid skew from hot buckets.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (
                _hash_vectors(batch["vector"], family)
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
            )
            buckets = (hashes ^ batch["scope"].to_numpy()[:, None]).ravel()
            order = np.argsort(buckets)
            buckets, (row_indices, probe_indices) = buckets[order], np.divmod(
                order, hashes.shape[1]
            )
            is_spare = np.zeros(len(buckets), bool)
            is_spare[2:] = buckets[2:] == buckets[:-2]
            ids = batch["id"].take(row_indices)
            is_home = probe_indices % family.probes == 0
            yield pa.record_batch(
                {"id": ids, "bucket": buckets, "is_home": is_home, "is_spare": is_spare}
            )

    def drop_singleton_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            # Keep the first and last rows, since their buckets may span a batch boundary.
            same_bucket = np.concatenate([[True], buckets[1:] == buckets[:-1], [True]])
            yield batch.filter(
                pc.or_(batch["is_spare"], same_bucket[:-1] | same_bucket[1:])
            )

    # Scope buckets by label and vector length. Hash collisions are harmless because the tile keys include both.
    scope = pmod(xxhash64("label", size("vector")), lit(1 << TABLE_SHIFT))
    probes = map_batches(
        distinct.select("id", "vector", scope.alias("scope")),
        generate_probes,
        PROBES_SCHEMA,
    )
    sorted_probes = probes.repartition(
        "bucket", when(col("is_spare"), col("id"))
    ).sortWithinPartitions("bucket")
    return map_batches(sorted_probes, drop_singleton_buckets, PROBES_SCHEMA).drop(
        "is_spare"
    )


def _assign_tiles(
    distinct: DataFrame, family: HashFamily, block_size: int
) -> DataFrame:
    """Assign vectors to tiles as queries (``seeks``) or targets (``resides``), skipping buckets with no pairs.

    Each bucket is a grid with queries split by row and targets by column, so each query-target pair is in one tile.
    """
    probes = materialize(_shared_bucket_probes(distinct, family), "visits")
    # Scale tiles with bucket size to parallelise medium buckets without replicating very large ones too many times.
    tile_size = least(greatest(8 * sqrt("seekers"), lit(STRIP_ROWS)), lit(block_size))
    grids = (
        probes.groupBy("bucket")
        .agg(count("*").alias("seekers"), count_if("is_home").alias("residents"))
        .filter((col("residents") > 0) & (col("seekers") > 1))
        .select(
            "bucket",
            ceil(col("seekers") / tile_size).alias("height"),
            ceil(col("residents") / tile_size).alias("width"),
        )
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    row_start = pmod(xxhash64("id"), height) * width
    column = pmod(xxhash64("id"), width)
    row_tiles = sequence(row_start, row_start + width - 1)
    col_tiles = sequence(column, height * width - 1, width)
    # The list is bounded: a vector has at most one row per hash table and probe.
    probe_list = collect_list(struct("bucket", "is_home", "height", "width")).alias(
        "visits"
    )
    candidates = distinct.join(
        probes.join(materialize(grids, "buckets"), "bucket")
        .groupBy("id")
        .agg(probe_list),
        "id",
    )
    # Rehashing the candidates is cheaper than storing and shuffling the buckets of all vectors.
    hashes = map_column(
        distinct.sparkSession,
        col("vector"),
        lambda vectors: _hash_vectors(vectors, family),
        "array<long>",
    )
    return (
        candidates.withColumns({"buckets": hashes, "length": size("vector")})
        .select(
            "id", "label", "length", "copies", "vector", "buckets", inline("visits")
        )
        .withColumn(
            "tile",
            explode(
                when(col("is_home"), array_union(row_tiles, col_tiles)).otherwise(
                    row_tiles
                )
            ),
        )
        .withColumn("seeks", tile - tile % width == row_start)
        .withColumn("resides", col("is_home") & (tile % width == column))
        .drop("height", "width", "is_home")
    )


def _hash_vectors(vectors: pa.Array, family: HashFamily) -> pa.Array:
    lengths = np.diff(get_offsets(vectors))
    buckets = np.zeros((len(vectors), family.tables, family.probes), np.int64)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.split(indices, range(STRIP_ROWS, len(indices), STRIP_ROWS)):
            buckets[chunk] = family.buckets(_scale_vectors(vectors.take(chunk)))
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * family.tables * family.probes, buckets.ravel()
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted rows into batches of complete tiles of one vector length, yielding each with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = np.append(
            0,
            np.unique(
                np.concatenate([_find_change_indices(rows[name]) for name in TILE_KEYS])
            ),
        )
        boundaries = np.unique([0, *_find_change_indices(rows["length"]), offsets[-1]])
        for start, end in zip(boundaries, boundaries[1:]):
            yield rows[start:end], offsets[
                (offsets >= start) & (offsets <= end)
            ] - start
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _find_change_indices(values: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.not_equal(values[1:], values[:-1])) + 1


def _compute_links(
    batch: pa.RecordBatch, offsets: np.ndarray, family: HashFamily, min_cosine: float
) -> pa.RecordBatch:
    """Return the link count and smallest connected id for each linked vector in these tiles.

    A pair can appear in several tiles. It is counted only in the first hash table where it collides, and, if both
    vectors find each other there, only for the query with the smaller id.
    """
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    tables = batch["bucket"].to_numpy() >> TABLE_SHIFT
    buckets = (
        batch["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(ids), family.tables, family.probes)
    )
    nodes, node_indices = np.unique(ids, return_inverse=True)
    degrees = np.zeros(len(nodes), np.int64)
    forest = SpanningForest()
    for left, right in _iter_similar_pairs(batch, offsets, min_cosine):
        for table in range(family.tables):
            query_buckets = buckets[left, table]
            target_buckets = buckets[right, table]
            is_mutual = probes_home_bucket(target_buckets, query_buckets)
            is_current_table = tables[left] == table
            should_count = is_current_table & ((ids[left] < ids[right]) | ~is_mutual)
            np.add.at(
                degrees, node_indices[left[should_count]], copies[right[should_count]]
            )
            np.add.at(
                degrees, node_indices[right[should_count]], copies[left[should_count]]
            )
            forest.link(
                node_indices[left[should_count]], node_indices[right[should_count]]
            )
            is_unmatched = ~(
                is_mutual | probes_home_bucket(query_buckets, target_buckets)
            )
            left = left[is_unmatched]
            right = right[is_unmatched]
            if not len(left):
                break
    children, roots = forest.stars()
    parents = nodes.copy()
    parents[children] = nodes[roots]
    return pa.record_batch({"id": nodes, "links": degrees, "parent": parents}).filter(
        degrees > 0
    )


def _iter_similar_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of query-target pairs that share a tile and meet ``min_cosine``, in bounded chunks."""
    vectors = _scale_vectors(batch["vector"])
    sq_norms = np.vecdot(vectors, vectors)
    queries = np.flatnonzero(batch["seeks"])
    targets = np.flatnonzero(batch["resides"])
    query_offsets = np.searchsorted(queries, offsets)
    target_offsets = np.searchsorted(targets, offsets)
    heights = np.diff(query_offsets)
    widths = np.diff(target_offsets)
    is_small = heights * widths <= SMALL_TILE_PAIRS

    target_starts = np.repeat(target_offsets[:-1], heights)
    target_counts = np.repeat(widths * is_small, heights)
    cumulative_cost = np.cumulative_sum(
        target_counts * vectors.shape[1], include_initial=True
    )
    for start, end in balanced_ranges(cumulative_cost, COMPONENTS_PER_BATCH):
        left = np.repeat(queries[start:end], target_counts[start:end])
        right = targets[
            concatenated_ranges(target_starts[start:end], target_counts[start:end])
        ]
        is_similar = (
            np.vecdot(vectors[left], vectors[right])
            / np.sqrt(sq_norms[left] * sq_norms[right])
            >= min_cosine
        )
        yield left[is_similar], right[is_similar]

    for tile in np.flatnonzero(~is_small):
        right = targets[target_offsets[tile] : target_offsets[tile + 1]]
        tile_queries = queries[query_offsets[tile] : query_offsets[tile + 1]]
        for left in np.split(
            tile_queries, range(STRIP_ROWS, len(tile_queries), STRIP_ROWS)
        ):
            cosines = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            )
            left_matches, right_matches = np.nonzero(cosines >= min_cosine)
            yield left[left_matches], right[right_matches]


def _scale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaling each by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
