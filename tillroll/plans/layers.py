"""Jobs that build the bronze, silver and gold layers. Each overwrites its tables and returns the line count."""

import logging
import math
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit

from tillroll.functions.lines import SALE
from tillroll.functions.measures import total
from tillroll.functions.times import truncate_to_day, timestamp_literal
from tillroll.operators import cleaning, marts, quality, star
from tillroll.operators.frames import from_rows, filter_not_null
from tillroll.operators.inspection import invoice_bucket
from tillroll.operators.invoices import compute_routed_subtotals
from tillroll.operators.quantiles import count_iqr_outliers
from tillroll.parallel import run_concurrently
from tillroll.sources import exports
from tillroll.sources.lake import (
    BRONZE_LINES,
    CATALOGUE,
    CLEANING_REPORT,
    FACTS,
    REJECTED_LINES,
    SILVER_LINES,
    SUBTOTALS,
    Lake,
    months_in_range,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import EXPORT_COLUMNS, LINE_COLUMNS

logger = logging.getLogger(__name__)

SOURCE_LABEL = "shop/invoice-export"


class ControlTotalError(RuntimeError):
    """Raised when independently computed sales totals do not reconcile."""


def ingest_exports(
    lake: Lake,
    source: str,
    source_label: str = SOURCE_LABEL,
    ingested_at: datetime | None = None,
    line_end: str = "\n",
) -> int:
    """Ingest the exports under ``source`` into the bronze layer and quarantine malformed lines."""
    records = exports.read_records(
        exports.scan_exports(lake.spark.read, source, line_end)
    )
    bronze, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(
            BRONZE_LINES, get_accepted_lines(records, source_label, ingested_at)
        ),
        lambda: lake.write(REJECTED_LINES, get_rejected_lines(records)),
    )
    return bronze.count()


def get_accepted_lines(
    records: DataFrame, source_label: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Return accepted records as bronze lines, with the ingestion timestamp and source label."""
    return records.filter(col("verdict") == exports.STATUS_ACCEPTED).select(
        "line_id",
        "file_name",
        "line_no",
        *EXPORT_COLUMNS,
        timestamp_literal(ingested_at).alias("data_ingestao"),
        lit(source_label).alias("fonte_arquivos"),
    )


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return rejected records with their file name, line number, rejection reason and text for troubleshooting."""
    return records.filter(col("verdict") != exports.STATUS_ACCEPTED).select(
        "file_name",
        "line_no",
        col("verdict").alias("reason"),
        col("rejected_text").alias("text"),
    )


def store_bronze(lake: Lake, lines: DataFrame) -> int:
    """Write externally ingested lines to the bronze layer."""
    return lake.write(BRONZE_LINES, lines).count()


def build_silver(lake: Lake, bronze: DataFrame) -> int:
    """Build the silver lines, the product catalogue and a one-row cleaning report.

    The report covers description repairs, duplicates and outliers. No lines are dropped.
    """
    description_counts, quantity_counts, bucket_sizes = (
        _count_descriptions_and_quantities(bronze)
    )

    def write_lines() -> dict[str, int]:
        lines = bronze.select("line_id", *LINE_COLUMNS)
        catalogue = lake.write(CATALOGUE, star.dim_product(lines, description_counts))
        enriched = cleaning.with_descriptions(lines, catalogue, description_counts)
        silver = lake.write(SILVER_LINES, cleaning.parse_times(enriched))
        return (
            quality.compute_uniqueness(silver, bucket_sizes)
            .drop("pct")
            .first()
            .asDict()
        )

    uniqueness_stats, repair_stats, outlier_count = run_concurrently(
        lake.spark,
        write_lines,
        lambda: cleaning.repair_stats_from_counts(description_counts).first().asDict(),
        lambda: count_iqr_outliers(quantity_counts),
    )
    report = {**uniqueness_stats, **repair_stats, "quantity_outliers": outlier_count}
    schema = ", ".join(f"{name} bigint" for name in report)
    lake.write(CLEANING_REPORT, from_rows(lake.spark, [tuple(report.values())], schema))
    logger.info("Cleaning report: %s", report)
    return report["n"]


def build_gold(
    lake: Lake, silver: DataFrame, catalogue: DataFrame | None = None
) -> int:
    """Build the eight gold tables and reconcile gross sales against the stored facts.

    The silver lines are scanned for the facts and for the invoice subtotals, which feed five more tables. Without a
    stored ``catalogue``, they are also scanned for the product dimension. A single aggregation of the stored facts
    provides both the most purchased products and the control total.
    """

    def write_gold(name: str, df: DataFrame) -> DataFrame:
        return lake.write(f"gold/{name}", df)

    def write_dimensions_and_facts() -> DataFrame:
        countries, dates = run_concurrently(
            lake.spark,
            lambda: write_gold("dim_country", star.dim_country(subtotals)),
            lambda: write_gold("dim_date", star.dim_date(subtotals)),
        )
        facts, _ = run_concurrently(
            lake.spark,
            lambda: lake.write(FACTS, star.fact_table(silver, countries, dates)),
            lambda: write_gold("dim_customer", star.dim_customer(subtotals, countries)),
        )
        return materialize(
            marts.summarise_customer_sales(
                facts, marts.count_sales_per_customer(subtotals)
            ),
            "sale-summaries",
        )

    subtotals, products = run_concurrently(
        lake.spark,
        lambda: lake.write(SUBTOTALS, compute_routed_subtotals(silver)),
        lambda: write_gold(
            "dim_product", star.dim_product(silver) if catalogue is None else catalogue
        ),
    )
    sales_summaries, metrics, line_count, _ = run_concurrently(
        lake.spark,
        write_dimensions_and_facts,
        lambda: write_gold(
            "metrics", marts.metrics_from_subtotals(subtotals, products)
        ),
        lambda: subtotals.agg(total("line_count")).first()[0],
        lambda: write_gold(
            "rfm",
            marts.customer_rfm_from_subtotals(subtotals.filter(col("route") == SALE)),
        ),
    )
    run_concurrently(
        lake.spark,
        lambda: write_gold(
            "most_purchased_products",
            marts.most_purchased_from_summaries(sales_summaries),
        ),
        lambda: check_gross_sales(metrics, sales_summaries),
    )
    return line_count


def read_period_facts(lake: Lake, first_day: date, last_day: date) -> DataFrame:
    """Read facts with their ``invoicedate`` for an inclusive date range, pruning other months' partitions."""
    lake.require_finished("gold")
    bounds = (lit(day.isoformat()).cast("date") for day in (first_day, last_day))
    dates = lake.read("gold/dim_date").filter(
        truncate_to_day("invoicedate").between(*bounds)
    )
    facts = lake.read(FACTS, months_in_range(first_day, last_day))
    return facts.join(star.get_date_key_lookup(dates), "dateid").select(
        *facts.columns, "invoicedate"
    )


def check_gross_sales(metrics: DataFrame, facts: DataFrame) -> None:
    """Raise ``ControlTotalError`` if gross sales computed from the lines differ from the total of the sale facts."""
    reported_total = (
        metrics.filter(col("metrics") == marts.GROSS_SALES).select("value").scalar()
    )
    fact_total, reported_total = (
        star.filter_facts_by_type(facts, SALE)
        .agg(total("total_value"), reported_total)
        .first()
    )
    if not math.isclose(fact_total, reported_total, rel_tol=1e-9):
        raise ControlTotalError(
            f"Gross sales are {reported_total}, but the sale facts add up to {fact_total}"
        )


def _count_descriptions_and_quantities(
    bronze: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute and materialize description counts, quantity value counts and invoice bucket sizes in one pass."""
    description_keys = ["stockcode", "description"]
    is_quantity_group = col("by_quantity")
    lines = bronze.withColumn("_lot", invoice_bucket())
    counts = lines.groupingSets(
        [description_keys, ["quantity"], ["_lot"]],
        *description_keys,
        "quantity",
        "_lot",
    ).agg(
        (grouping("quantity") == 0).alias("by_quantity"),
        count("*").alias("line_count"),
        F.min("line_id").alias("first_line_id"),
    )
    counts = materialize(counts, "line-counts")
    quantity_counts = (
        filter_not_null(counts.filter(is_quantity_group), "quantity")
        .select("quantity", "line_count")
        .toDF("value", "weight")
    )
    description_counts = counts.filter(~is_quantity_group & col("_lot").isNull()).drop(
        "quantity", "by_quantity", "_lot"
    )
    return (
        description_counts,
        quantity_counts,
        filter_not_null(counts, "_lot").select("_lot", "line_count"),
    )
