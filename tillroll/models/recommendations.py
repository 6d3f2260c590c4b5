"""Product recommendations for each customer, using item-to-item collaborative filtering.

Two products co-occur when they are close together in a customer's sequence of first purchases. Pairs are only generated
within a small sliding window, so every purchase is used and the cost stays linear even for wholesalers. The model keeps
a fixed number of neighbours per product, so its size is linear in the size of the catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    nvl2,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.functions.lines import null_as_false, is_sale
from tillroll.functions.measures import total
from tillroll.functions.times import day_interval
from tillroll.operators.cleaning import dated
from tillroll.operators.frames import filter_not_null, union_all
from tillroll.operators.grouping import aggregate_in_bounded_tasks, task_count
from tillroll.operators.ordering import row_number, with_running_aggregates
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import materialize

# Maximum distance between paired products in a customer's first purchases, and number of neighbours kept per product.
CONTEXT_WINDOW_SIZE = 3
MAX_NEIGHBOURS = 20
# Smoothing term added to each product's buyer count, so that a few chance co-occurrences don't score highly.
PRIOR_BUYERS = 10
# Weight of a product that every customer buys, relative to one that always co-occurs with a purchased product.
POPULARITY_WEIGHT = 1.0
# Strengths have nine decimal places and are summed as scaled integers.
STRENGTH_SCALE = 10**9
# Customers with more products than this are split into slices across tasks to limit skew.
SLICE_SIZE = 16_384
# Size of the best-seller pool, large enough to leave nearly every customer enough unpurchased candidates.
BEST_SELLERS = 256


def recommend(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products that each known customer has never bought."""
    sales = filter_not_null(lines.filter(is_sale()), "customerid", "stockcode")
    purchases = sales.groupBy("customerid", "stockcode").agg(
        F.min("line_id").alias("first")
    )
    return recommend_from_purchases(materialize(purchases, "purchases"), count)


def backtest_recommendations(
    lines: DataFrame, count: int = 10, holdout_days: int = 90
) -> DataFrame:
    """Recommend from the sales before the last ``holdout_days``; ``hit`` flags products bought during the holdout."""
    purchases = (
        dated(filter_not_null(lines.filter(is_sale()), "customerid", "stockcode"))
        .groupBy("customerid", "stockcode")
        .agg(
            F.min(struct("invoicedate", "line_id")).alias("first"),
            F.max("invoicedate").alias("last_sale"),
        )
    )
    purchases = materialize(purchases, "purchases")
    cutoff = materialize(
        purchases.agg(
            (F.max("last_sale") - day_interval(holdout_days)).alias("cutoff")
        ),
        "cutoff",
    )
    in_training = col("first.invoicedate") <= cutoff.scalar()
    holdout = purchases.filter(~in_training).select(
        "customerid", "stockcode", lit(True).alias("hit")
    )
    return (
        recommend_from_purchases(purchases.filter(in_training).drop("last_sale"), count)
        .join(holdout, ["customerid", "stockcode"], "left")
        .withColumn("hit", null_as_false(col("hit")))
    )


def recommend_from_purchases(purchases: DataFrame, count: int) -> DataFrame:
    """Recommend from materialized, distinct (``customerid``, ``stockcode``) pairs, with ``first`` as the sort key.

    A product's score is the sum of its strengths as a neighbour of the customer's purchases, plus its popularity. Only
    neighbours and the most popular products can rank at the top, so the rest of the catalogue is not scored. Each
    product's neighbours are joined to its buyers as a single row of arrays and only exploded in the scoring task.
    """
    pairs, popularity = run_concurrently(
        purchases.sparkSession,
        lambda: count_cooccurrences(purchases),
        lambda: _rank_by_popularity(purchases),
    )
    customers = (
        purchases.join(
            broadcast(popularity.filter(col("place") <= BEST_SELLERS)),
            "stockcode",
            "left",
        )
        .groupBy("customerid")
        .agg(F.count("*").alias("products"), F.count("place").alias("best_sellers"))
    )
    customers = materialize(customers, "customers")
    customer_count, purchase_count = customers.agg(
        F.count("customerid"), total("products")
    ).first()
    neighbour_candidates = purchases.join(
        _build_candidate_lists(select_top_neighbours(pairs, popularity), popularity),
        "stockcode",
    )
    popular_candidates = _get_popular_candidates(
        customers, popularity, count
    ).withColumns(
        {
            "codes": array("stockcode"),
            "strengths": array(lit(0)),
            "buyers": array("buyers"),
        }
    )
    candidates = union_all(
        df.select("customerid", "codes", "strengths", "buyers")
        for df in (neighbour_candidates, popular_candidates)
    )
    top_per_slice = aggregate_in_bounded_tasks(
        _salt_candidates(candidates, customers),
        ["customerid", "slice"],
        purchase_count * MAX_NEIGHBOURS + customer_count * count,
        lambda df: _select_top_n(
            _score_candidates(df, customer_count), count, "customerid", "slice"
        ),
    )
    return _select_top_n(top_per_slice, count, "customerid").select(
        "customerid", "stockcode", "rank_no", "score"
    )


def count_cooccurrences(purchases: DataFrame) -> DataFrame:
    """Count ``customers`` per co-occurring (``stockcode``, ``neighbour``), in both directions, keeping counts above 1."""
    customer_sizes = materialize(
        purchases.groupBy("customerid").count(), "customer-sizes"
    )
    is_skewed = col("count") > SLICE_SIZE
    purchase_count, skewed_count = customer_sizes.agg(
        total("count"), count_if(is_skewed)
    ).first()
    num_partitions = task_count(
        purchases.sparkSession, purchase_count * CONTEXT_WINDOW_SIZE
    )
    skewed_customers = broadcast(customer_sizes.filter(is_skewed))
    contexts = _with_next_purchases(
        purchases.join(skewed_customers, "customerid", "left_anti"),
        num_partitions,
        ["customerid"],
        ["first", "stockcode"],
    )
    if skewed_count:
        skewed_purchases = purchases.join(skewed_customers, "customerid", "left_semi")
        numbered = with_running_aggregates(
            skewed_purchases, ["customerid"], ["first", "stockcode"], place=row_number()
        )
        # Overlap each slice with the start of the next, so that no pair is lost at the boundary.
        primary_slice = expr(f"place div {SLICE_SIZE}")
        overlap_slice = expr(f"(place - {CONTEXT_WINDOW_SIZE}) div {SLICE_SIZE}")
        sliced = numbered.withColumn(
            "slice", explode(sequence(overlap_slice, primary_slice))
        )
        sliced = _with_next_purchases(
            sliced, num_partitions, ["customerid", "slice"], ["place"]
        )
        contexts = union_all([contexts, sliced.filter(col("slice") == primary_slice)])
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "stockcode", "neighbour"
    )
    return (
        contexts.select("stockcode", explode("ahead").alias("neighbour"))
        .filter(col("neighbour").isNotNull())
        .groupBy(
            least("stockcode", "neighbour").alias("low"),
            greatest("stockcode", "neighbour").alias("high"),
        )
        .agg(F.count("*").alias("customers"))
        .filter(col("customers") > 1)
        .select(symmetric_pairs, "customers")
    )


def select_top_neighbours(pairs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each product's top neighbours with their ``strength``.

    Strength is the co-occurrence count, minus one to discount chance, divided by the product's smoothed buyer count.
    """
    rank = F.row_number().over(
        Window.partitionBy("stockcode").orderBy(desc("customers"), "neighbour")
    )
    # Decimal sums are order-independent, so ties in the ranking don't depend on the partitioning.
    strength = ((col("customers") - 1) / (col("buyers") + PRIOR_BUYERS)).cast(
        "decimal(10,9)"
    )
    top_pairs = pairs.withColumn("rank", rank).filter(col("rank") <= MAX_NEIGHBOURS)
    return top_pairs.join(popularity, "stockcode").select(
        "stockcode", "neighbour", strength.alias("strength")
    )


def _with_next_purchases(
    purchases: DataFrame, num_partitions: int, keys: list[str], order: list[str]
) -> DataFrame:
    """Add ``ahead``, an array of the next ``CONTEXT_WINDOW_SIZE`` stock codes, null-padded past the last purchase."""
    window = Window.partitionBy(*keys).orderBy(*order)
    next_codes = array(
        *(
            lead("stockcode", offset).over(window)
            for offset in range(1, CONTEXT_WINDOW_SIZE + 1)
        )
    )
    return purchases.repartition(num_partitions, *keys).withColumn("ahead", next_codes)


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Count each product's ``buyers`` and add its rank by descending count as ``place``."""
    products = purchases.groupBy("stockcode").agg(F.count("*").alias("buyers"))
    return materialize(
        with_running_aggregates(
            products, [], [-col("buyers"), "stockcode"], place=row_number()
        ),
        "popularity",
    )


def _build_candidate_lists(neighbours: DataFrame, popularity: DataFrame) -> DataFrame:
    """Collect each product's neighbours into parallel ``codes``, ``strengths`` and ``buyers`` arrays.

    The product itself is included with a null strength.
    """
    buyer_counts = popularity.select(col("stockcode").alias("neighbour"), "buyers")
    edges = neighbours.withColumn(
        "strength", (col("strength") * STRENGTH_SCALE).cast("int")
    )
    edges = union_all(
        [
            edges.join(buyer_counts, "neighbour"),
            buyer_counts.withColumn("stockcode", col("neighbour")),
        ]
    )
    rank = F.row_number().over(
        Window.partitionBy("stockcode").orderBy("strength", "neighbour")
    )
    entry = struct("neighbour", "strength", "buyers")
    elements = (
        F.max(when(col("rank") == index + 1, entry))
        for index in range(MAX_NEIGHBOURS + 1)
    )
    packed = (
        edges.withColumn("rank", rank)
        .groupBy("stockcode")
        .agg(array_compact(array(*elements)).alias("all"))
    )
    packed = packed.select("stockcode", "all.neighbour", "all.strength", "all.buyers")
    return materialize(
        packed.toDF("stockcode", "codes", "strengths", "buyers"), "offers"
    )


def _salt_candidates(candidates: DataFrame, customers: DataFrame) -> DataFrame:
    """Replicate each candidate row once per distinct salt (``slice``) that its codes hash to."""
    slice_counts = customers.select(
        "customerid", ceil(col("products") / SLICE_SIZE).alias("slices")
    ).filter("slices > 1")
    salts = nvl2(
        "slices", array_distinct(transform("codes", _salt_for_code)), array(lit(0))
    )
    return candidates.join(broadcast(slice_counts), "customerid", "left").withColumn(
        "slice", explode(salts)
    )


def _salt_for_code(code: Column) -> Column:
    return zeroifnull(pmod(F.hash(code), "slices"))


def _score_candidates(candidates: DataFrame, customer_count: int) -> DataFrame:
    """Compute the ``score`` of each candidate product that the customer has not already bought."""
    strength, buyers = (get(name, col("place")) for name in ("strengths", "buyers"))
    return (
        candidates.select("*", posexplode("codes").alias("place", "stockcode"))
        .filter(col("slice") == _salt_for_code(col("stockcode")))
        .groupBy("customerid", "slice", "stockcode")
        .agg(
            (
                F.sum(strength) / STRENGTH_SCALE
                + POPULARITY_WEIGHT * (F.max(buyers) / customer_count)
            ).alias("score"),
            bool_or(strength.isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )


def _select_top_n(scored: DataFrame, count: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc("score"), "stockcode")
    )
    return scored.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def _get_popular_candidates(
    customers: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each customer's ``count`` most popular unpurchased products.

    A customer who has bought n products gets the top n + ``count``. Only purchased best sellers count towards n, as
    long as enough unpurchased best sellers remain.
    """
    chunk_size = 4096
    purchased_best_sellers = when(
        col("best_sellers") + count <= BEST_SELLERS, col("best_sellers")
    )
    rank_limits = customers.withColumn(
        "reach", purchased_best_sellers.otherwise(col("products")) + count
    )
    ranks = rank_limits.withColumn(
        "start", explode(sequence(lit(1), "reach", lit(chunk_size)))
    ).select(
        "customerid",
        explode(sequence("start", least(col("start") + chunk_size - 1, "reach"))).alias(
            "place"
        ),
    )
    return ranks.join(popularity, "place").select("customerid", "stockcode", "buyers")
