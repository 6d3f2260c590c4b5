"""Exact co-occurrence counts of product pairs within moderately sized groups.

Most pairs occur once, so shuffling one row per pair would be wasteful. Instead, products get integer IDs, and the IDs
of each product's more popular partners are shuffled as arrays. Pairs are only exploded in the task that counts them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    when,
)

from tillroll.functions.measures import total
from tillroll.operators import grouping
from tillroll.operators.frames import union_all
from tillroll.operators.ordering import row_number, with_running_aggregates
from tillroll.operators.overlaps import resolve_pair_stockcodes
from tillroll.sources.scratch import materialize

# Maximum number of products per chunk.
PACK_SIZE = 32
# Number of salt buckets used to spread a hot product's partner lists across tasks.
HOT_KEY_SALT_BUCKETS = 64


def count_product_pairs(
    memberships: DataFrame, products: DataFrame, min_shared: int
) -> DataFrame:
    """Return the pairs sharing at least ``min_shared`` groups, given distinct rows of ``stockcode`` and ``group``.

    Only products in ``products`` are counted. It must be materialized and hold their group counts in ``groups``.
    The output columns match ``find_overlapping_products``.
    """
    ranked_products = with_running_aggregates(
        products, [], [-col("groups"), "stockcode"], product=row_number()
    )
    ranked_products = materialize(
        ranked_products.withColumn("product", col("product").cast("int")), "products"
    )
    member_count, hot_key_count = ranked_products.agg(
        total("groups"), count_if(col("groups") > grouping.LARGE_GROUP)
    ).first()
    members = memberships.join(ranked_products, "stockcode").select("group", "product")
    chunks = materialize(
        grouping.aggregate_in_bounded_tasks(
            members, ["group"], member_count, _chunk_group_members
        ),
        "packs",
    )
    chunk_size = size("pack").cast("bigint")
    cooccurrence_count = chunks.agg(
        total(chunk_size * (col("pack_no") * PACK_SIZE + (chunk_size - 1) / 2))
    ).first()[0]
    is_hot_key = col("a") <= hot_key_count
    meets_min_shared = col("shared") >= min_shared
    partner_lists = _build_partner_lists(
        chunks, grouping.task_count(chunks.sparkSession, member_count)
    ).select(
        "a",
        when(is_hot_key, pmod(F.hash("group"), lit(HOT_KEY_SALT_BUCKETS)))
        .otherwise(0)
        .alias("slice"),
        "partners",
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        pairs = df.select("a", "slice", explode("partners").alias("b"))
        return (
            pairs.groupBy("a", "slice", "b")
            .agg(count("*").alias("shared"))
            .filter(is_hot_key | meets_min_shared)
        )

    counts = grouping.aggregate_in_bounded_tasks(
        partner_lists, ["a", "slice"], int(cooccurrence_count), count_pairs
    )
    return resolve_pair_stockcodes(
        counts.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_min_shared),
        ranked_products,
    )


def _chunk_group_members(members: DataFrame) -> DataFrame:
    """Split each group's products, in ascending order, into chunks (``pack``) indexed by ``pack_no``."""
    position = F.row_number().over(Window.partitionBy("group").orderBy("product")) - 1
    slots = (
        F.max(when(col("slot") == slot, col("product"))) for slot in range(PACK_SIZE)
    )
    return (
        members.withColumn("place", position)
        .withColumns(
            {
                "pack_no": expr(f"place div {PACK_SIZE}"),
                "slot": col("place") % PACK_SIZE,
            }
        )
        .groupBy("group", "pack_no")
        .agg(F.slice(array(*slots), 1, count("*").cast("int")).alias("pack"))
    )


def _build_partner_lists(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """List the ``partners`` preceding each product ``a`` in a group, from its own chunk and each earlier one."""
    within_chunk = chunks.select(
        "group", "pack", posexplode("pack").alias("slot", "a")
    ).filter(col("slot") > 0)
    earlier_chunks = chunks.filter(size("pack") == PACK_SIZE).toDF(
        "group", "earlier_no", "partners"
    )
    # The self-join multiplies rows, so fix the partition count to stop AQE from coalescing its small input.
    later_chunks = chunks.filter(col("pack_no") > 0).repartition(
        num_partitions, "group"
    )
    across_chunks = later_chunks.join(earlier_chunks, "group").filter(
        col("earlier_no") < col("pack_no")
    )
    return union_all(
        [
            within_chunk.select(
                "group", "a", F.slice("pack", 1, col("slot")).alias("partners")
            ),
            across_chunks.select("group", explode("pack").alias("a"), "partners"),
        ]
    )
