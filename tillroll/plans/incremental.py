"""Idempotent jobs that incrementally update stored tables from new deliveries.

Each job writes only changed rows. When a change depends on earlier lines, a smaller auxiliary table under the same
root identifies them, which avoids scanning the full history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_distinct,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tillroll.functions.measures import round_currency
from tillroll.functions.times import truncate_to_day, truncate_to_month
from tillroll.operators import country_history, star
from tillroll.operators.cleaning import dated
from tillroll.operators.frames import join_null_safe, filter_not_null, union_all
from tillroll.operators.invoices import compute_invoice_subtotals
from tillroll.operators.sieve import exceeds_broadcast_threshold, split_by_bloom_filter
from tillroll.parallel import run_concurrently
from tillroll.sources.keyed_table import KeyedTable, get_distinct_months
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import LINE_COLUMNS, SCHEMAS
from tillroll.sources.warehouse import Warehouse

# Business key of an invoice item, used to detect redeliveries.
ITEM_KEYS = ["invoiceno", "stockcode"]


def product_dimension_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the product dimension table, with one row per stock code."""
    return KeyedTable(
        spark, root, "stockcode string, productdescription string", ["stockcode"]
    )


def import_legacy_products(dimension: KeyedTable, products: DataFrame) -> None:
    """Deduplicate and upsert a legacy product table, keeping the minimum description for each stock code."""
    description = F.min("productdescription").alias("productdescription")
    dimension.upsert(
        filter_not_null(products, "stockcode").groupBy("stockcode").agg(description)
    )


def merge_products(dimension: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert new products and changed descriptions from ``lines``. A description is never overwritten with null.

    Returns the changed stock codes with their ``action`` and ``previous_description``.
    """
    existing = (
        dimension.read()
        .toDF("stockcode", "previous_description")
        .withColumn("action", lit("updated"))
    )
    description = col("productdescription")
    changes = (
        star.dim_product(filter_not_null(lines, "stockcode"))
        .join(existing, "stockcode", "left")
        .filter(
            col("action").isNull()
            | (
                description.isNotNull()
                & ~description.eqNullSafe(col("previous_description"))
            )
        )
        .fillna({"action": "inserted"})
    )
    changes = materialize(changes, "product-changes")
    dimension.upsert(changes)
    return changes.drop("productdescription")


def extend_dates(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append missing invoice timestamps to ``dim_date``, preserving existing keys because stored facts use them."""
    warehouse.append(
        "dim_date", star.build_new_date_rows(warehouse.table("dim_date"), lines)
    )


def delivered_lines_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of all delivered lines. Superseded lines are kept and flagged so replays can be detected."""
    schema = f"{SCHEMAS['invoice_lines']}, replaced_lines bigint, is_current boolean"
    return KeyedTable(
        spark, root, schema, ["line_id"], by_month="data_ingestao", snapshot_every=365
    )


def merge_deliveries(table: KeyedTable, batch: DataFrame) -> None:
    """Merge complete deliveries of bronze lines in any order. Lines from each item's latest delivery are current."""
    index = _auxiliary_table(
        table,
        "invoices",
        "invoiceno string, data_ingestao timestamp_ntz",
        ["invoiceno", "data_ingestao"],
    )
    lines = batch.select("line_id", *LINE_COLUMNS)
    invoices = materialize(lines.select(*index.keys).distinct(), "load-invoices")
    # The batch contains complete deliveries, so only other deliveries need checking for conflicting lines.
    other_deliveries = (
        index.read()
        .join(invoices, "invoiceno", "left_semi")
        .join(invoices, index.keys, "left_anti")
    )
    other_deliveries = materialize(other_deliveries, "earlier-invoices")
    if months := get_distinct_months(other_deliveries, "data_ingestao"):
        conflicts = (
            table.read(months)
            .join(other_deliveries, index.keys, "left_semi")
            .join(lines, ITEM_KEYS, "left_semi")
        )
        lines = union_all(
            [lines, materialize(conflicts.select(*lines.columns), "rivals")]
        )
    is_current = col("latest").isNull() | (col("data_ingestao") == col("latest"))
    merged = _with_redelivery_columns(lines)
    # Write the index first: if the second write fails, orphaned index entries are harmless.
    index.upsert(invoices)
    table.upsert(
        merged.withColumns(
            {"replaced_lines": zeroifnull("replaced_lines"), "is_current": is_current}
        )
    )


def read_current_lines(table: KeyedTable) -> DataFrame:
    """Read the lines of ``delivered_lines_table`` that have not been superseded by a later delivery."""
    return table.read().filter("is_current").drop("is_current")


def daily_report_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the daily sales table. ``receita_anterior`` and ``status`` describe each day's latest restatement."""
    schema = "data date, total_vendas bigint, receita_total double, receita_anterior double, status string"
    return KeyedTable(spark, root, schema, ["data"])


def initialise_daily_sales(report: KeyedTable, lines: DataFrame) -> None:
    """Run the initial load of the daily report from ``lines``."""
    subtotals = _subtotals_table(report)
    subtotals.upsert(_compute_daily_subtotals(lines))
    report.upsert(
        _aggregate_daily_report(subtotals.read().withColumn("is_recent", lit(False)))
    )


def restate_daily_sales(report: KeyedTable, batch: DataFrame) -> None:
    """Recompute and upsert only the days affected by ``batch``, which must contain complete deliveries.

    A late-arriving line may belong to an invoice that was already counted, so each day is recomputed from its invoice
    subtotals. Only subtotals for the affected months are read.
    """
    subtotals = _subtotals_table(report)
    incoming = materialize(_compute_daily_subtotals(batch), "recent-subtotals")
    existing = (
        subtotals.read(get_distinct_months(incoming, "data"))
        .join(incoming.select("data").distinct(), "data", "left_semi")
        .join(incoming.select("data_ingestao").distinct(), "data_ingestao", "left_anti")
    )
    flagged_subtotals = (
        df.withColumn("is_recent", lit(df is incoming)) for df in (existing, incoming)
    )
    report.upsert(_aggregate_daily_report(union_all(flagged_subtotals)))
    subtotals.upsert(incoming)


def customer_history_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the SCD Type 2 customer dimension table.

    Late-arriving lines can only add versions, so upserts never leave stale rows.
    """
    schema = (
        "customerid bigint, version_no bigint, country string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "line_count bigint, last_time timestamp_ntz, last_line_id bigint"
    )
    return KeyedTable(spark, root, schema, ["customerid", "version_no"])


def initialise_country_history(history: KeyedTable, lines: DataFrame) -> None:
    """Run the initial load of the customer country history from ``lines``."""
    monthly_versions = country_history.build_monthly_versions(lines)
    run_concurrently(
        history.spark,
        lambda: _monthly_versions_table(history).upsert(monthly_versions),
        lambda: history.upsert(
            country_history.build_country_versions(monthly_versions)
        ),
    )


def update_country_history(
    history: KeyedTable, lines: DataFrame, is_recent: Column
) -> None:
    """Update the versions affected by the lines matching ``is_recent``.

    Only months in which a customer has a recent line are recomputed. The stored monthly versions track the minimum
    line ID for those months, so files of ``lines`` containing only lower IDs are skipped.
    """
    monthly_versions = _monthly_versions_table(history)
    keys = ["customerid", "month"]
    incoming = country_history.build_line_intervals(lines.filter(is_recent)).withColumn(
        "month", truncate_to_month("last_time")
    )
    affected_months = materialize(
        incoming.groupBy(*keys).agg(F.min("lowest_line_id").alias("lowest_line_id")),
        "touched",
    )
    to_recompute = union_all(
        [
            affected_months,
            monthly_versions.read().join(affected_months, keys, "left_semi"),
        ]
    )
    min_line_id = to_recompute.agg(F.min("lowest_line_id")).first()[0]
    candidates = dated(lines.filter(col("line_id") >= min_line_id)).withColumn(
        "month", truncate_to_month("invoicedate")
    )
    monthly_versions.upsert(
        country_history.build_monthly_versions(
            candidates.join(affected_months, keys, "left_semi")
        )
    )
    versions = country_history.build_country_versions(
        monthly_versions.read().join(affected_months, "customerid", "left_semi")
    )
    existing = history.read()
    history.upsert(join_null_safe(versions, existing, existing.columns, "left_anti"))


def _auxiliary_table(
    table: KeyedTable,
    name: str,
    schema: str,
    keys: list[str],
    by_month: str | None = None,
) -> KeyedTable:
    return KeyedTable(table.spark, f"{table.root}/{name}", schema, keys, by_month)


def _subtotals_table(report: KeyedTable) -> KeyedTable:
    schema = (
        "data date, invoiceno string, data_ingestao timestamp_ntz, value decimal(38,4)"
    )
    return _auxiliary_table(
        report,
        "subtotals",
        schema,
        ["data", "invoiceno", "data_ingestao"],
        by_month="data",
    )


def _monthly_versions_table(history: KeyedTable) -> KeyedTable:
    schema = f"{history.schema.replace('valid_to timestamp_ntz', 'month date')}, lowest_line_id bigint"
    return _auxiliary_table(
        history, "runs", schema, ["customerid", "month", "version_no"]
    )


def _with_redelivery_columns(lines: DataFrame) -> DataFrame:
    """Left join the ``_find_redelivered_items`` columns without shuffling the many lines that have no match."""
    redelivered = _find_redelivered_items(lines)
    if not exceeds_broadcast_threshold(redelivered):
        return lines.join(redelivered, ITEM_KEYS, "left")
    candidates, unmatched = split_by_bloom_filter(lines, redelivered, ITEM_KEYS)
    return union_all([candidates.join(redelivered, ITEM_KEYS, "left"), unmatched])


def _find_redelivered_items(lines: DataFrame) -> DataFrame:
    """Find items in multiple deliveries, with their ``latest`` delivery and superseded line count (``replaced_lines``).

    The item key is nearly unique per line, but few invoices span deliveries, so filter to those invoices first.
    """
    invoice_flags = lines.groupBy("invoiceno").agg(
        (F.min("data_ingestao") < F.max("data_ingestao")).alias("is_split")
    )
    split_invoices = materialize(invoice_flags.filter("is_split"), "split-invoices")
    items = (
        join_null_safe(
            filter_not_null(lines, *ITEM_KEYS),
            split_invoices,
            ["invoiceno"],
            "left_semi",
        )
        .groupBy(*ITEM_KEYS, "data_ingestao")
        .count()
        .groupBy(*ITEM_KEYS)
        .agg(
            F.max("data_ingestao").alias("latest"),
            (F.sum("count") - max_by("count", "data_ingestao")).alias("replaced_lines"),
        )
    )
    return materialize(items.filter(col("replaced_lines") > 0), "resent")


def _compute_daily_subtotals(lines: DataFrame) -> DataFrame:
    subtotals = dated(compute_invoice_subtotals(lines, "data_ingestao"))
    return subtotals.groupBy(
        truncate_to_day("invoicedate").alias("data"), "invoiceno", "data_ingestao"
    ).agg(F.sum("value").alias("value"))


def _aggregate_daily_report(subtotals: DataFrame) -> DataFrame:
    is_recent = col("is_recent")
    return subtotals.groupBy("data").agg(
        count_distinct("invoiceno").alias("total_vendas"),
        round_currency(F.sum("value")).alias("receita_total"),
        round_currency(F.sum(when(~is_recent, col("value")))).alias("receita_anterior"),
        when(bool_and(is_recent), "new")
        .when(bool_or(is_recent), "restated")
        .otherwise("untouched")
        .alias("status"),
    )
