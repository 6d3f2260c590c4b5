"""Graph algorithms on products, linked by shared names or to their buyers. Every iteration step is materialized."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillroll.operators.baskets import get_product_memberships
from tillroll.operators.frames import join_null_safe, filter_not_null, union_all
from tillroll.sources.scratch import materialize, make_iteration_materializer

# Far more than any input needs: connected components halves paths each iteration, and PageRank converges in about ten.
MAX_ITERATIONS = 100


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm does not converge within ``MAX_ITERATIONS``."""


def find_alias_groups(bronze: DataFrame) -> DataFrame:
    """Group the stock codes of relisted products by linking codes transitively through shared product names.

    Only uppercase descriptions on lines with a positive price count as names, so staff notes don't link unrelated codes.
    """
    is_product_name = col("description").rlike(r"\A[^A-Za-z]*+[A-Z][^a-z]*+\z")
    priced_lines = filter_not_null(bronze, "stockcode").filter(col("unitprice") > 0)
    names = materialize(
        priced_lines.select("stockcode", "description")
        .distinct()
        .filter(is_product_name),
        "names",
    )
    # Linking each code to the smallest code with the same name yields the same components as linking every pair.
    min_codes = names.groupBy("description").agg(
        F.min("stockcode").alias("parent"), count("*").alias("codes")
    )
    edges = names.join(
        materialize(min_codes.filter(col("codes") > 1), "hubs"), "description"
    )
    roots = connected_components(
        edges.select(col("stockcode").alias("child"), "parent")
    )
    group_sizes = materialize(
        roots.groupBy("parent").agg((count("*") + 1).alias("group_size")), "group-sizes"
    )
    return (
        names.select("stockcode")
        .distinct()
        .join(roots.withColumnRenamed("child", "stockcode"), "stockcode", "left")
        .withColumn("parent", coalesce("parent", "stockcode"))
        .join(group_sizes, "parent", "left")
        .select("stockcode", col("parent").alias("group_code"), "group_size")
        .fillna({"group_size": 1})
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges from a ``child`` to a smaller ``parent``.

    This alternates the large-star and small-star steps of Kiveris et al. (2014). Path lengths halve in each iteration,
    and the number of edges never grows.
    """
    materialize_edges = make_iteration_materializer(edges.sparkSession, "links")
    edges = materialize_edges(_drop_self_loops(edges))
    for _ in range(MAX_ITERATIONS):
        if _is_star_forest(edges):
            return edges
        grandparents = _get_min_parents(edges).toDF("parent", "lowest")
        large_star_edges = join_null_safe(edges, grandparents, ["parent"]).select(
            "child", coalesce("lowest", "parent").alias("parent")
        )
        large_star_edges = materialize_edges(large_star_edges)
        min_parents = _get_min_parents(large_star_edges)
        parent_edges = join_null_safe(large_star_edges, min_parents, ["child"]).select(
            "parent", "lowest"
        )
        edges = materialize_edges(
            _drop_self_loops(min_parents.union(parent_edges).toDF("child", "parent"))
        )
    raise ConvergenceError(f"The components still change after {MAX_ITERATIONS} passes")


def compute_product_pagerank(
    lines: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute product PageRank on the undirected customer-product graph, scaled to average 1 over all nodes.

    Each iteration propagates scores from products to customers and back. Every score is a weighted sum of the nodes'
    constant terms (``floor``), which do not depend on other scores. So once no residual exceeds ``tolerance`` times
    its constant term, every score's relative error is provably within ``tolerance``. Momentum (Polyak, 1964) gives
    convergence in a few iterations regardless of graph topology.
    """
    edges = get_product_memberships(lines, "customerid")
    reset_prob = 1 - damping
    sqrt_spectral_gap = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + sqrt_spectral_gap) ** 2
    momentum = ((1 - sqrt_spectral_gap) / (1 + sqrt_spectral_gap)) ** 2
    products = _compute_initial_scores(edges, damping)
    materialize_customers, materialize_products = (
        make_iteration_materializer(lines.sparkSession, "scores") for _ in range(2)
    )
    for _ in range(MAX_ITERATIONS):
        customers = (
            edges.join(
                products.select(
                    "stockcode", (col("guess") / col("buyers")).alias("share")
                ),
                "stockcode",
            )
            .groupBy("group")
            .agg(
                ((reset_prob + damping * F.sum("share")) / count("*")).alias("share"),
                count("*").alias("products"),
            )
        )
        updated_scores = (
            edges.join(materialize_customers(customers), "group")
            .groupBy("stockcode")
            .agg(
                (reset_prob + damping * F.sum("share")).alias("score"),
                (reset_prob + damping * F.sum(reset_prob / col("products"))).alias(
                    "floor"
                ),
            )
        )
        residual = col("score") - col("guess")
        step = step_size * residual + momentum * col("step")
        products = materialize_products(
            updated_scores.join(
                products.select("stockcode", "buyers", "guess", "step"), "stockcode"
            ).select(
                "stockcode",
                "buyers",
                "score",
                (F.abs(residual) > tolerance * col("floor")).alias("unsettled"),
                (col("guess") + step).alias("guess"),
                step.alias("step"),
            )
        )
        if products.filter("unsettled").isEmpty():
            return products.select("stockcode", "buyers", "score")
    raise ConvergenceError(f"The scores still change after {MAX_ITERATIONS} sweeps")


def _compute_initial_scores(edges: DataFrame, damping: float) -> DataFrame:
    """Estimate initial product scores, assuming every customer-product edge contributes equally."""
    products = materialize(
        edges.groupBy("stockcode").agg(count("*").alias("buyers")), "buyers"
    )
    customer_count = edges.agg(count_distinct("group")).scalar()
    score_per_edge = products.agg(
        (customer_count + damping * count("*")) / (1 + damping) / F.sum("buyers")
    ).first()[0]
    return products.withColumns(
        {
            "guess": 1 - damping + damping * col("buyers") * score_per_edge,
            "step": lit(0.0),
        }
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("child") != col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = union_all(
        [
            edges.withColumnRenamed("child", "node"),
            edges.select(col("parent").alias("node")),
        ]
    )
    degrees = endpoints.groupBy("node").agg(
        count("parent").alias("parents"), count("*").alias("links")
    )
    return degrees.filter((col("parents") > 0) & (col("links") > 1)).isEmpty()
