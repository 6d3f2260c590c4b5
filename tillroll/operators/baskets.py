"""Market basket analysis: products bought on the same invoice or by the same customer. All results are exact."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    count_distinct,
    element_at,
    greatest,
    lit,
    size,
)

from tillroll.functions.lines import is_sale
from tillroll.functions.measures import ratio
from tillroll.operators import overlaps
from tillroll.operators.frames import join_null_safe, filter_not_null, union_all
from tillroll.operators.grouping import aggregate_skewed_groups
from tillroll.operators.pair_counts import count_product_pairs
from tillroll.sources.scratch import materialize


def get_product_memberships(lines: DataFrame, group_column: str) -> DataFrame:
    """Materialize and return the distinct (``stockcode``, ``group``) pairs in the sales."""
    sales = filter_not_null(lines.filter(is_sale()), "stockcode", group_column).select(
        "stockcode", col(group_column).alias("group")
    )
    group_sizes = materialize(
        sales.groupBy("group").agg(count("*").alias("line_count")), "group-lines"
    )
    return materialize(
        aggregate_skewed_groups(sales, "group", group_sizes, lambda df: df.distinct()),
        "memberships",
    )


def compute_pair_affinity(lines: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur on at least ``min_baskets`` invoices."""
    baskets = get_product_memberships(lines, "invoiceno")
    basket_count = baskets.agg(count_distinct("group")).scalar()
    pair_count = col("shared")
    count_a = col("groups_a")
    count_b = col("groups_b")
    return find_frequent_pairs(baskets, min_baskets).select(
        "stockcode_a",
        "stockcode_b",
        pair_count.alias("together"),
        count_a.alias("baskets_a"),
        count_b.alias("baskets_b"),
        ratio(pair_count, count_a).alias("confidence_ab"),
        ratio(pair_count, count_b).alias("confidence_ba"),
        ratio(
            pair_count.cast("double") * basket_count, count_a.cast("double") * count_b
        ).alias("lift"),
    )


def find_frequent_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Find product pairs that share at least ``min_shared`` groups in the output of ``get_product_memberships``.

    Pairs are not enumerated for huge groups. These groups only affect pairs of their own products, which are found
    by prefix filtering instead.
    """
    products = memberships.groupBy("stockcode").agg(count("*").alias("groups"))
    products = materialize(
        products.filter(col("groups") >= min_shared), "frequent-products"
    )
    huge_groups = materialize(
        memberships.groupBy("group").count().filter(col("count") >= overlaps.HUGE_SIZE),
        "huge-groups",
    )
    if huge_groups.isEmpty():
        return count_product_pairs(memberships, products, min_shared)
    huge_group_products = materialize(
        memberships.join(huge_groups, "group", "left_semi")
        .select("stockcode")
        .distinct(),
        "in-huge",
    )
    huge_group_pairs = overlaps.find_overlapping_products(
        materialize(
            memberships.join(huge_group_products, "stockcode", "left_semi"),
            "memberships",
        ),
        min_groups=min_shared,
        must_share=lambda groups_a, groups_b: lit(min_shared),
        least_partner=lambda groups: lit(min_shared),
    )
    other_pairs = count_product_pairs(
        memberships.join(huge_groups, "group", "left_anti"), products, min_shared
    )
    for side in "ab":
        flags = huge_group_products.select(
            col("stockcode").alias(f"stockcode_{side}"),
            lit(True).alias(f"in_huge_{side}"),
        )
        other_pairs = other_pairs.join(flags, f"stockcode_{side}", "left")
    other_pairs = other_pairs.filter(
        col("in_huge_a").isNull() | col("in_huge_b").isNull()
    )
    return huge_group_pairs.unionByName(other_pairs.select(*huge_group_pairs.columns))


def find_frequent_itemsets(
    lines: DataFrame,
    min_baskets: int = 20,
    min_support: float = 0.005,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that meet both ``min_baskets`` and ``min_support``.

    Uses Apriori: only frequent itemsets are extended, one product at a time. Support is counted by checking invoices
    for each candidate's added product, so an invoice's subsets are never enumerated.
    """
    sales = filter_not_null(lines.filter(is_sale()), "stockcode", "invoiceno")
    basket_count = sales.select("invoiceno").distinct().count()
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    # A product with fewer lines than the threshold can't be frequent, so prune its lines before the shuffle.
    candidate_products = materialize(
        sales.groupBy("stockcode").count().filter(col("count") >= threshold), "popular"
    )
    baskets = get_product_memberships(
        join_null_safe(sales, candidate_products, ["stockcode"], "left_semi"),
        "invoiceno",
    )
    pairs = find_frequent_pairs(baskets, threshold).select(
        array("stockcode_a", "stockcode_b").alias("stockcodes"),
        col("shared").alias("baskets"),
    )
    levels = [materialize(pairs, "sets")]
    supporting_invoices = _find_supporting_invoices(
        levels[0],
        baskets.select(array("stockcode").alias("stockcodes"), "group"),
        baskets,
    )
    for _ in range(3, max_size + 1):
        supporting_invoices = materialize(
            _find_supporting_invoices(
                _generate_candidate_itemsets(levels[-1]), supporting_invoices, baskets
            ),
            "holders",
        )
        support_counts = supporting_invoices.groupBy("stockcodes").agg(
            count("*").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(col("baskets") >= threshold), "sets")
        )
    return union_all(levels).select(
        "stockcodes",
        size("stockcodes").alias("set_size"),
        "baskets",
        ratio(col("baskets"), lit(basket_count)).alias("support"),
    )


def find_similar_products(
    lines: DataFrame, min_percent: int = 30, min_buyers: int = 10
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of at least ``min_percent`` percent."""
    pairs = find_jaccard_pairs(
        get_product_memberships(lines, "customerid"), min_percent, min_buyers
    )
    return pairs.withColumnRenamed("shared", "shared_buyers")


def find_jaccard_pairs(
    memberships: DataFrame, min_percent: int, min_groups: int
) -> DataFrame:
    """Find pairs whose Jaccard ``similarity`` reaches ``min_percent``, among products in at least ``min_groups`` groups."""

    def min_overlap(groups_a: Column, groups_b: Column) -> Column:
        return ceil((groups_a + groups_b) * min_percent / (100 + min_percent))

    def min_partner_size(groups: Column) -> Column:
        return greatest(ceil(groups * min_percent / 100), lit(min_groups))

    pairs = overlaps.find_overlapping_products(
        memberships, min_groups, min_overlap, min_partner_size
    )
    union_size = col("groups_a") + col("groups_b") - col("shared")
    return pairs.select(
        "stockcode_a",
        "stockcode_b",
        "shared",
        ratio(col("shared"), union_size).alias("similarity"),
    )


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates of size k + 1 whose k-item prefix and suffix are both in ``itemsets``."""
    left = itemsets.select(
        F.slice("stockcodes", 2, size("stockcodes")).alias("core"), "stockcodes"
    )
    right = itemsets.select(
        _itemset_prefix().alias("core"), element_at("stockcodes", -1).alias("last")
    )
    return left.join(right, "core").select(
        array_append("stockcodes", col("last")).alias("stockcodes")
    )


def _find_supporting_invoices(
    itemsets: DataFrame, prefix_invoices: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Find the invoices that contain each itemset, given those that contain its prefix (all but the last product)."""
    extensions = itemsets.select(
        "stockcodes",
        _itemset_prefix().alias("stem"),
        element_at("stockcodes", -1).alias("stockcode"),
    )
    return (
        prefix_invoices.withColumnRenamed("stockcodes", "stem")
        .join(extensions, "stem")
        .join(baskets, ["stockcode", "group"], "left_semi")
        .select("stockcodes", "group")
    )


def _itemset_prefix() -> Column:
    return F.slice("stockcodes", 1, size("stockcodes") - 1)
