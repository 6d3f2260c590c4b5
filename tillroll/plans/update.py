"""Daily incremental update: process only new exports, producing the same layers as a full refresh."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillroll.functions.lines import SALE
from tillroll.functions.measures import total
from tillroll.operators import cleaning, marts, star
from tillroll.operators.frames import join_null_safe, filter_not_null, union_all
from tillroll.operators.invoices import compute_routed_subtotals
from tillroll.parallel import run_concurrently
from tillroll.plans import layers, load, refresh
from tillroll.sources import exports, files
from tillroll.sources.lake import (
    BRONZE_LINES,
    CATALOGUE,
    FACTS,
    REJECTED_LINES,
    SILVER_LINES,
    SUBTOTALS,
    Lake,
    invoice_month,
)
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.tables import LINE_COLUMNS, read_parquet_or_empty
from tillroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Ledger of ingested exports. It is stored in a hidden folder inside bronze so that rebuilding bronze discards it.
LEDGER = f"{BRONZE_LINES}/_ledger/exports"
LEDGER_SCHEMA = "file_name string, line_id bigint"
DERIVED_LAYERS = ("silver", "gold", "load")
# Tables whose row counts are included in the control totals, mapped to the columns to sum.
CONTROL_TOTAL_COLUMNS = {
    BRONZE_LINES: (),
    SILVER_LINES: (),
    "gold/dim_country": (),
    "gold/dim_date": (),
    "gold/dim_customer": ("countryid",),
    "gold/dim_product": (),
    FACTS: ("dateid", "countryid"),
    "gold/rfm": ("recency", "frequency"),
    "gold/most_purchased_products": ("unitssold",),
}


def update(
    source: str,
    lake: Lake,
    warehouse: Warehouse,
    source_label: str = layers.SOURCE_LABEL,
    line_end: str = "\n",
) -> None:
    """Load exports with new file names from ``source`` into a lake and warehouse built by ``refresh``.

    New lines are numbered after the existing ones. Existing keys are preserved, as are the silver and fact files,
    except in month partitions where descriptions are backfilled. Resubmitting an export is a no-op. If an update is
    interrupted, the next one ingests the remaining exports and rebuilds the layers downstream of bronze.
    """
    all_layers_finished = all(map(lake.finished_by, ("bronze", *DERIVED_LAYERS)))
    updater = _IncrementalUpdate(lake, is_ledger_sound=bool(lake.finished_by("bronze")))
    for layer in DERIVED_LAYERS:
        lake.mark_started(layer)
    # The stages share one scratch scope because they pass intermediate tables downstream.
    with scratch_scope(lake.spark):
        refresh.run_stage(
            lake,
            "bronze",
            None,
            lambda: updater.extend_bronze(source, source_label, line_end),
        )
        if all_layers_finished:
            refresh.run_stage(lake, "silver", None, updater.extend_silver)
            refresh.run_stage(lake, "gold", None, updater.extend_gold)
            refresh.run_stage(
                lake, "load", None, lambda: updater.extend_warehouse(warehouse)
            )
        else:
            logger.warning(
                "The last run on %s didn't finish, so its layers are rebuilt from bronze",
                lake.root,
            )
            refresh.run_silver_stage(lake)
            refresh.run_gold_stage(lake)
            refresh.run_load_stage(lake, warehouse)


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return row counts, column sums and metrics as ``kind``, ``name``, ``value`` rows for comparing lake states."""
    totals_dfs = [
        lake.read("gold/metrics")
        .select(lit("metric"), "metrics", "value")
        .toDF("kind", "name", "value")
    ]
    for table, sum_columns in CONTROL_TOTAL_COLUMNS.items():
        name = table.partition("/")[2]
        aggs = [
            ("rows", name, count("*")),
            *(("sum", f"{name}.{column}", total(column)) for column in sum_columns),
        ]
        if table == SILVER_LINES:
            aggs.append(
                ("nulls", f"{name}.description", count_if(col("description").isNull()))
            )
        structs = (
            struct(
                lit(kind).alias("kind"),
                lit(label).alias("name"),
                value.cast("double").alias("value"),
            )
            for kind, label, value in aggs
        )
        totals_dfs.append(
            lake.read(table)
            .agg(array(*structs).alias("figures"))
            .select(inline("figures"))
        )
    return union_all(totals_dfs)


class _IncrementalUpdate:
    """Stages of one incremental update. Each returns its processed row count and keeps new rows for later stages."""

    def __init__(self, lake: Lake, is_ledger_sound: bool):
        self.lake = lake
        self.is_ledger_sound = is_ledger_sound
        self.added: dict[str, DataFrame] = {}
        self.products: DataFrame | None = None
        self.line_count = 0

    def extend_bronze(self, source: str, source_label: str, line_end: str) -> int:
        lake, ledger_df = self.lake, self._ledger()
        # Collects only one row per new file to the driver.
        new_files = (
            exports.list_exports(lake.spark.read, source)
            .join(ledger_df, "file_name", "left_anti")
            .collect()
        )
        scanned_df = exports.scan_exports(lake.spark.read, source, line_end)
        max_line_id = ledger_df.agg(F.max("line_id")).first()[0] or 0
        records_df = exports.read_records(
            scanned_df.filter(col("path").isin([file.path for file in new_files])),
            max_line_id,
        )
        records_df = materialize(records_df, "new-records")
        accepted_df = self.added[BRONZE_LINES] = layers.get_accepted_lines(
            records_df, source_label
        )
        lake.append(BRONZE_LINES, accepted_df)
        rejected_df = materialize(
            layers.get_rejected_lines(records_df), "new-rejections"
        )
        lake.append(REJECTED_LINES, rejected_df)
        lake.append(LEDGER, _build_ledger_entries([accepted_df, rejected_df]))
        self.line_count = accepted_df.count()
        return self.line_count

    def extend_silver(self) -> int:
        lines_df = self.added[BRONZE_LINES].select("line_id", *LINE_COLUMNS)
        description_counts_df = materialize(
            cleaning.count_descriptions(lines_df), "wordings"
        )
        existing_df = (
            self.lake.read("gold/dim_product")
            .toDF("stockcode", "stored")
            .withColumn("is_stored", lit(True))
        )
        products_df = (
            union_all(
                [
                    existing_df,
                    star.dim_product(lines_df, description_counts_df).toDF(
                        "stockcode", "offered"
                    ),
                ]
            )
            .groupBy("stockcode")
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in ("stored", "offered", "is_stored")
                )
            )
        )
        products_df = materialize(products_df, "products")
        # The null stock code keeps the description of its very first line, even if that description is null.
        needs_description = col("is_stored").isNull() | (
            col("stored").isNull() & col("stockcode").isNotNull()
        )
        description = (
            when(needs_description, col("offered"))
            .otherwise(col("stored"))
            .alias("productdescription")
        )
        self.products = self.lake.write(
            CATALOGUE, products_df.select("stockcode", description)
        )
        self._describe_old_lines(
            filter_not_null(
                products_df.filter(needs_description), "is_stored", "offered"
            ).select("stockcode", description)
        )
        self._add(
            SILVER_LINES,
            cleaning.parse_times(
                cleaning.with_descriptions(
                    lines_df, self.products, description_counts_df
                )
            ),
        )
        return self.line_count

    def extend_gold(self) -> int:
        lake = self.lake
        lines_df = self.added[SILVER_LINES]
        new_subtotals_df = self._add(SUBTOTALS, compute_routed_subtotals(lines_df))
        products_df, *_ = run_concurrently(
            lake.spark,
            lambda: lake.write("gold/dim_product", self.products),
            lambda: self._add(
                "gold/dim_country",
                star.build_new_country_rows(
                    lake.read("gold/dim_country"), new_subtotals_df
                ),
            ),
            lambda: self._add(
                "gold/dim_date",
                star.build_new_date_rows(
                    lake.read("gold/dim_date"), new_subtotals_df, with_null=True
                ),
            ),
        )
        countries_df, dates_df, subtotals_df = map(
            lake.read, ("gold/dim_country", "gold/dim_date", SUBTOTALS)
        )
        run_concurrently(
            lake.spark,
            lambda: self._revise_favourites(
                self._add(FACTS, star.fact_table(lines_df, countries_df, dates_df)),
                subtotals_df,
            ),
            lambda: lake.write(
                "gold/dim_customer", star.dim_customer(subtotals_df, countries_df)
            ),
            lambda: lake.write(
                "gold/rfm",
                marts.customer_rfm_from_subtotals(
                    subtotals_df.filter(col("route") == SALE)
                ),
            ),
            lambda: lake.write(
                "gold/metrics", marts.metrics_from_subtotals(subtotals_df, products_df)
            ),
        )
        return self.line_count

    def extend_warehouse(self, warehouse: Warehouse) -> int:
        def overwrite_table(name: str) -> None:
            load.store(
                warehouse,
                name,
                load.read_gold(warehouse.spark, self.lake.gold_paths()[name]),
                replace=True,
            )

        # The country and date dimensions are append-only, whereas existing customer and product rows can change.
        run_concurrently(
            warehouse.spark,
            lambda: load.store(
                warehouse, "dim_country", self.added["gold/dim_country"]
            ),
            lambda: load.store(warehouse, "dim_date", self.added["gold/dim_date"]),
            lambda: overwrite_table("dim_customer"),
            lambda: overwrite_table("dim_product"),
        )
        facts_df = self.added[FACTS].drop("invoicedate")
        run_concurrently(
            warehouse.spark,
            lambda: load.store(warehouse, load.FACT_TABLE, facts_df),
            lambda: overwrite_table("metrics"),
        )
        return facts_df.count()

    def _add(self, table: str, df: DataFrame) -> DataFrame:
        self.added[table] = materialize(df, "new-rows")
        self.lake.append(table, self.added[table])
        return self.added[table]

    def _ledger(self) -> DataFrame:
        """Return each ingested export's maximum line ID. A missing or unreliable ledger is rebuilt from bronze."""
        lake = self.lake
        if self.is_ledger_sound and files.exists(lake.spark, lake.path(LEDGER)):
            return lake.read(LEDGER)
        paths = map(lake.path, (BRONZE_LINES, REJECTED_LINES))
        return lake.write(
            LEDGER,
            _build_ledger_entries(
                [
                    read_parquet_or_empty(lake.spark, path, LEDGER_SCHEMA)
                    for path in paths
                ]
            ),
        )

    def _describe_old_lines(self, new_descriptions_df: DataFrame) -> None:
        """Backfill null descriptions in silver, rewriting only the affected month partitions."""
        if new_descriptions_df.isEmpty():
            return
        affected_df = (
            self.lake.read(SILVER_LINES)
            .filter(col("description").isNull())
            .join(new_descriptions_df, "stockcode", "left_semi")
        )
        months = [
            month
            for (month,) in affected_df.select(invoice_month()).distinct().collect()
        ]
        backfilled_df = cleaning.with_descriptions(
            self.lake.read(SILVER_LINES, months), new_descriptions_df
        )
        self.lake.replace_months(SILVER_LINES, backfilled_df)

    def _revise_favourites(
        self, new_facts_df: DataFrame, subtotals_df: DataFrame
    ) -> None:
        table = "gold/most_purchased_products"
        buyers_df = materialize(
            star.filter_facts_by_type(new_facts_df, SALE)
            .select("customerid")
            .distinct(),
            "buyers",
        )
        buyer_facts_df = join_null_safe(
            self.lake.read(FACTS), buyers_df, ["customerid"], "left_semi"
        )
        updated_df = marts.most_purchased_from_summaries(
            marts.summarise_customer_sales(
                buyer_facts_df, marts.count_sales_per_customer(subtotals_df)
            )
        )
        unchanged_df = self.lake.read(table).join(buyers_df, "customerid", "left_anti")
        self.lake.write(
            table, materialize(unchanged_df.unionByName(updated_df), "favourites")
        )


def _build_ledger_entries(dfs: list[DataFrame]) -> DataFrame:
    return union_all(dfs).groupBy("file_name").agg(F.max("line_id").alias("line_id"))
