"""Bronze-to-silver cleaning: standardize product descriptions and parse invoice timestamps. No lines are dropped."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    levenshtein,
    log2,
    min_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from tillroll.functions.measures import first_non_null, total
from tillroll.functions.times import parse_invoice_time
from tillroll.operators.frames import (
    join_null_safe,
    filter_not_null,
    look_up,
    union_all,
)
from tillroll.operators.sieve import (
    get_broadcast_threshold,
    exceeds_broadcast_threshold,
    split_by_bloom_filter,
)
from tillroll.sources.scratch import materialize


def clean_lines(bronze: DataFrame) -> DataFrame:
    """Transform bronze invoice lines to silver."""
    return parse_times(repair_descriptions(bronze))


def parse_times(lines: DataFrame) -> DataFrame:
    """Parse ``invoicedate`` as a timestamp, or null if it is unparseable. Silver lines are returned unchanged."""
    if not _has_string_invoice_date(lines):
        return lines
    return lines.withColumn("invoicedate", parse_invoice_time(col("invoicedate")))


def dated(lines: DataFrame) -> DataFrame:
    """Parse ``invoicedate`` like ``parse_times``, and drop rows with a null timestamp.

    The parsing is wrapped in a generator (``explode``) so that it is evaluated once, here. Otherwise Spark would
    inline it into every downstream filter and push those down to the raw lines.
    """
    if _has_string_invoice_date(lines):
        lines = lines.withColumn(
            "invoicedate", explode(array(parse_invoice_time(col("invoicedate"))))
        )
    return filter_not_null(lines, "invoicedate")


def repair_descriptions(bronze: DataFrame) -> DataFrame:
    """Set each line's description to the first one seen for its stock code, overwriting any existing value.

    Lines without a stock code are unchanged. The operation is idempotent.
    """
    description_counts = materialize(
        count_descriptions(filter_not_null(bronze, "stockcode")), "wordings"
    )
    return with_descriptions(
        bronze, first_descriptions_from_counts(description_counts), description_counts
    )


def with_descriptions(
    lines: DataFrame, products: DataFrame, description_counts: DataFrame | None = None
) -> DataFrame:
    """Set each line's description to the ``productdescription`` of its stock code, if ``products`` has one.

    If the catalogue is too large to broadcast, only the descriptions that correct the most lines are broadcast.
    Most lines need no correction, so only a small remainder is shuffled. Pass the materialized result of
    ``count_descriptions(lines)`` as ``description_counts`` to avoid an extra scan.
    """
    products = materialize(products, "descriptions")
    resolved_description = coalesce("productdescription", "description")

    def apply_description(joined: DataFrame) -> DataFrame:
        return joined.withColumn("description", resolved_description).select(
            *lines.columns
        )

    if not exceeds_broadcast_threshold(products):
        return apply_description(look_up(lines, products, "stockcode"))
    description_counts = (
        count_descriptions(lines) if description_counts is None else description_counts
    )
    keys = ["stockcode", "description"]
    mismatches = description_counts.join(products, "stockcode").filter(
        ~resolved_description.eqNullSafe(col("description"))
    )
    mismatches = materialize(
        mismatches.select(*keys, "productdescription", "line_count"), "wrong-wordings"
    )
    broadcast_products = broadcast(_select_products_to_broadcast(mismatches))
    rare_mismatches = mismatches.join(broadcast_products, "stockcode", "left_anti")
    candidate_lines, other_lines = split_by_bloom_filter(lines, rare_mismatches, keys)
    # Bloom filter false positives may not match here: they are already correct, or fixed by ``broadcast_products``.
    shuffled = look_up(
        candidate_lines,
        rare_mismatches.select("stockcode", "productdescription"),
        "stockcode",
    )
    return apply_description(
        union_all([other_lines, apply_description(shuffled)]).join(
            broadcast_products, "stockcode", "left"
        )
    )


def get_first_descriptions(lines: DataFrame) -> DataFrame:
    """Return the first description in file order as ``productdescription``, for each stock code that has one."""
    return first_descriptions_from_counts(
        count_descriptions(filter_not_null(lines, "stockcode", "description"))
    )


def count_descriptions(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``first_line_id`` per stock code and description, including nulls.

    Selecting a string per group forces a sort-based aggregation. This pre-aggregation reduces the lines without a sort.
    """
    return lines.groupBy("stockcode", "description").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def compute_repair_stats(bronze: DataFrame) -> DataFrame:
    """Return a single-row summary of the changes that ``repair_descriptions`` makes.

    ``recovered``, ``still_missing`` and ``overwritten`` count lines; ``corrected`` is the decrease in the number of
    distinct descriptions.
    """
    return repair_stats_from_counts(materialize(count_descriptions(bronze), "wordings"))


def repair_stats_from_counts(description_counts: DataFrame) -> DataFrame:
    """Return the ``compute_repair_stats`` summary from the materialized result of ``count_descriptions``."""
    before = col("description")
    after = coalesce("productdescription", "description")
    return join_null_safe(
        description_counts,
        first_descriptions_from_counts(description_counts),
        ["stockcode"],
    ).agg(
        total("line_count", before.isNull() & after.isNotNull()).alias("recovered"),
        total("line_count", after.isNull()).alias("still_missing"),
        (count_distinct(before) - count_distinct(after)).alias("corrected"),
        total("line_count", before != after).alias("overwritten"),
    )


def find_description_variants(bronze: DataFrame) -> DataFrame:
    """Return the conflicting descriptions of each product that has more than one.

    If ``is_chosen`` and ``is_most_frequent`` are true on different rows, the repair keeps a less common variant.
    The ``edit_distance`` to the chosen description distinguishes typos from different names.
    """
    description_counts = materialize(
        count_descriptions(filter_not_null(bronze, "stockcode", "description")),
        "wordings",
    )
    conflicts = (
        description_counts.groupBy("stockcode")
        .agg(
            count("*").alias("variants"),
            min_by("description", "first_line_id").alias("chosen"),
            min_by("first_line_id", struct(-col("line_count"), "first_line_id")).alias(
                "usual_line_id"
            ),
        )
        .filter(col("variants") > 1)
    )
    return description_counts.join(
        materialize(conflicts, "contested"), "stockcode"
    ).select(
        *description_counts.columns,
        (col("description") == col("chosen")).alias("is_chosen"),
        (col("first_line_id") == col("usual_line_id")).alias("is_most_frequent"),
        levenshtein("description", "chosen").alias("edit_distance"),
    )


def infer_missing_customers(lines: DataFrame) -> DataFrame:
    """Infer each missing customer ID from the invoice's other lines, if they have exactly one distinct customer."""
    invoice_customers = (
        filter_not_null(lines, "invoiceno")
        .select("invoiceno", "customerid")
        .distinct()
        .groupBy("invoiceno")
        .agg(
            count("customerid").alias("candidates"),
            F.min("customerid").alias("candidate"),
            bool_or(col("customerid").isNull()).alias("has_gap"),
        )
        .filter(col("has_gap") & (col("candidates") > 0))
    )
    candidate_count = zeroifnull("candidates")
    return (
        lines.filter(col("customerid").isNull())
        .join(materialize(invoice_customers, "buyers"), "invoiceno", "left")
        .select(
            "line_id",
            "invoiceno",
            candidate_count.alias("candidates"),
            when(candidate_count == 1, col("candidate")).alias("recovered_customerid"),
            when(candidate_count == 0, "anonymous")
            .when(candidate_count == 1, "recovered")
            .otherwise("ambiguous")
            .alias("outcome"),
        )
    )


def first_descriptions_from_counts(description_counts: DataFrame) -> DataFrame:
    """Derive each stock code's ``productdescription`` from the result of ``count_descriptions``."""
    first_description = first_non_null("description", "first_line_id").alias(
        "productdescription"
    )
    return (
        filter_not_null(description_counts, "stockcode")
        .groupBy("stockcode")
        .agg(first_description)
    )


def _select_products_to_broadcast(mismatches: DataFrame) -> DataFrame:
    """Select the products with the most frequent of the materialized ``mismatches``, up to the broadcast threshold."""
    # Four buckets per doubling of the count give at most 253 rows to collect.
    bucket = floor(4 * log2("line_count"))
    text_bytes = F.sum(octet_length("stockcode") + octet_length("productdescription"))
    bucket_sizes = dict(
        sorted(mismatches.groupBy(bucket).agg(text_bytes).collect(), reverse=True)
    )
    threshold = get_broadcast_threshold(mismatches.sparkSession)
    selected_buckets = [
        bucket_id
        for bucket_id, cumulative_size in zip(
            bucket_sizes, accumulate(bucket_sizes.values())
        )
        if cumulative_size <= threshold
    ]
    return (
        mismatches.filter(bucket.isin(selected_buckets))
        .select("stockcode", "productdescription")
        .dropDuplicates(["stockcode"])
    )


def _has_string_invoice_date(lines: DataFrame) -> bool:
    return isinstance(lines.schema["invoicedate"].dataType, StringType)
