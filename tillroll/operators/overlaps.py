"""Set similarity join that finds product pairs sharing enough groups, where a group is an invoice or a customer.

A full self-join within each group would be dominated by the largest groups, which are the least informative. Prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids that without losing a pair: each product's largest groups form a
suffix that is excluded from candidate generation. The suffix is shorter than the required overlap, so every qualifying
pair still co-occurs in a prefix group. Pairs that can't reach the required overlap even with the whole suffix are
pruned, and the rest are verified by looking up each suffix group. Wholesalers who buy the whole catalogue therefore
generate no candidates, as long as there are fewer of them than the required overlap.

Chance co-occurrences are pruned before the pairs are shuffled: each product has a bitmap of its hashed groups, and two
bitmaps give an upper bound on the overlap (Sandes, Teodoro and Melo, 2020).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.measures import total
from tillroll.operators.frames import union_all
from tillroll.sources.scratch import materialize

# Groups with more products than this are salted into slices to spread the self-join across tasks.
SLICE_SIZE = 128
# Groups with at least this many products are huge: ranked individually, and worth any number of suffix lookups.
HUGE_SIZE = 2048
RANKS_PER_CLASS = 4096
# This many co-occurrences in prefix groups rarely happen by chance.
MIN_PREFIX_OVERLAP = 5
# The columns of a product's bitmap, 64 bits each.
BITMAP_COLUMNS = tuple(f"bits_{word}" for word in range(8))


def find_overlapping_products(
    memberships: DataFrame,
    min_groups: int,
    must_share: Callable[[Column, Column], Column],
    least_partner: Callable[[Column], Column],
) -> DataFrame:
    """Find exactly the product pairs that reach their required overlap.

    ``memberships`` must be materialized, distinct rows of ``stockcode`` and ``group``. Only products in at least
    ``min_groups`` groups are considered. ``must_share`` maps the group counts of two products to their required
    overlap, and must be non-decreasing. ``least_partner`` maps a product's group count to the minimum group count of
    a qualifying partner.

    Returns ``stockcode_a`` < ``stockcode_b``, ``shared``, and the group counts ``groups_a`` and ``groups_b``.
    """
    sized_memberships = memberships.join(
        _assign_group_size_classes(memberships), "group"
    ).drop("group")
    products = _build_product_index(
        sized_memberships,
        min_groups,
        lambda groups: must_share(groups, least_partner(groups)),
    )
    members = materialize(
        sized_memberships.join(products, "stockcode").drop("stockcode"), "members"
    )
    is_suffix = col("size_class") > col("last_class")
    candidates = materialize(
        _generate_candidate_pairs(members.filter(~is_suffix), must_share), "candidates"
    )
    suffix_matches = (
        candidates.join(
            members.filter(is_suffix).select(col("product").alias("a"), "group_id"), "a"
        )
        .join(
            members.select(col("product").alias("b"), "group_id"),
            ["b", "group_id"],
            "left_semi",
        )
        .select("a", "b", lit(1).alias("shared"))
    )
    pairs = (
        union_all([candidates, suffix_matches])
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    return resolve_pair_stockcodes(pairs, products).filter(
        col("shared") >= must_share(col("groups_a"), col("groups_b"))
    )


def resolve_pair_stockcodes(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the ``product`` IDs ``a`` and ``b`` with their stock codes and group counts, the lower code first."""
    for side in "ab":
        product_info = struct("stockcode", "groups").alias(f"about_{side}")
        pairs = pairs.join(
            products.select(col("product").alias(side), product_info), side
        )
    first = least("about_a", "about_b")
    second = greatest("about_a", "about_b")
    return pairs.select(
        first["stockcode"].alias("stockcode_a"),
        second["stockcode"].alias("stockcode_b"),
        "shared",
        first["groups"].alias("groups_a"),
        second["groups"].alias("groups_b"),
    )


def _assign_group_size_classes(memberships: DataFrame) -> DataFrame:
    """Assign each group an ID and a logarithmic size class, with four classes per doubling.

    Classes of huge groups are subdivided by hash, so exceeding the suffix limit by one group doesn't move the whole
    class into the prefix.
    """
    rank = when(
        col("count") >= HUGE_SIZE, pmod(xxhash64("group"), lit(RANKS_PER_CLASS - 1)) + 1
    ).otherwise(0)
    groups = (
        memberships.groupBy("group")
        .count()
        .select(
            "group",
            monotonically_increasing_id().alias("group_id"),
            ((4 * log2("count")).cast("int") * RANKS_PER_CLASS + rank)
            .cast("int")
            .alias("size_class"),
            ceil(col("count") / SLICE_SIZE).cast("int").alias("slices"),
        )
    )
    return materialize(groups, "groups")


def _build_product_index(
    sized_memberships: DataFrame,
    min_groups: int,
    min_overlap_fn: Callable[[Column], Column],
) -> DataFrame:
    """Compute each product's ID, bitmap, last prefix size class (``last_class``) and suffix length (``held``).

    The suffix consists of whole size classes, which bounds the window size per product however popular it is.
    Huge groups can fill the suffix up to one less than the product's minimum overlap. Other groups have a lower limit,
    so that a pair must still co-occur several times in the prefix, since a single co-occurrence is often chance.
    """
    product_window = Window.partitionBy("stockcode")
    min_overlap = min_overlap_fn(F.sum("count").over(product_window))
    prefix_overlap = least(ceil(min_overlap / 2), lit(MIN_PREFIX_OVERLAP))
    max_suffix_length = when(
        col("size_class") % RANKS_PER_CLASS > 0, min_overlap - 1
    ).otherwise(min_overlap - prefix_overlap)
    is_suffix = (
        F.sum("count").over(product_window.orderBy(desc("size_class")))
        <= max_suffix_length
    )
    word_index = pmod(F.hash("group_id"), lit(len(BITMAP_COLUMNS)))
    bit = expr("shiftleft(1L, int(xxhash64(group_id) & 63))")
    bitmap = (
        bit_or(when(word_index == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(BITMAP_COLUMNS)
    )
    products = (
        sized_memberships.groupBy("stockcode", "size_class")
        .agg(count("*").alias("count"), *bitmap)
        .withColumn("is_held", is_suffix)
        .groupBy("stockcode")
        .agg(
            F.sum("count").alias("groups"),
            total("count", col("is_held")).alias("held"),
            F.max(when(~col("is_held"), col("size_class"))).alias("last_class"),
            *(bit_or(name).alias(name) for name in BITMAP_COLUMNS),
        )
        .filter(col("groups") >= min_groups)
        .withColumn("collisions", col("groups") - sum(map(bit_count, BITMAP_COLUMNS)))
        .withColumn("product", monotonically_increasing_id())
    )
    return materialize(products, "products")


def _generate_candidate_pairs(
    prefix_members: DataFrame, must_share: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the pairs that may still qualify, with their prefix overlap as ``shared``.

    Product ``a`` is the one whose prefix ends first, so all uncounted shared groups are in its suffix.
    """
    # The self-join multiplies rows, so fix the partition count to stop AQE from coalescing its small input.
    num_partitions = int(
        prefix_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["group_id", "slice"]
    salted = prefix_members.withColumn("slice", pmod(F.hash("product"), "slices"))
    replicated = prefix_members.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    a_precedes_b = (col("a.last_class") < col("b.last_class")) | (
        (col("a.last_class") == col("b.last_class"))
        & (col("a.product") < col("b.product"))
    )
    required_overlap = must_share(col("a.groups"), col("b.groups"))
    common_bits = sum(
        bit_count(col(f"a.{name}").bitwiseAND(col(f"b.{name}")))
        for name in BITMAP_COLUMNS
    )
    overlap_upper_bound = common_bits + least("a.collisions", "b.collisions")
    return (
        salted.repartition(num_partitions, *join_keys)
        .alias("a")
        .join(
            replicated.repartition(num_partitions, *join_keys).alias("b").hint("merge"),
            join_keys,
        )
        .filter(a_precedes_b & (required_overlap <= overlap_upper_bound))
        .groupBy(
            col("a.product").alias("a"),
            col("b.product").alias("b"),
            (required_overlap - col("a.held")).alias("needed"),
        )
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= col("needed"))
        .drop("needed")
    )
