"""Queries that build the lake layers, individually or as part of the daily refresh."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.frames import union_all
from tillroll.plans import layers, load, refresh, update
from tillroll.queries.places import create_scratch_lake, create_scratch_warehouse
from tillroll.sources.exports import audit_exports, restore_exports
from tillroll.sources.lake import BRONZE_LINES, FACTS, REJECTED_LINES, SILVER_LINES
from tillroll.sources.scratch import materialize, new_scratch_path
from tillroll.sources.tables import LINE_COLUMNS, read_lines, read_table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each export before loading: check its header and count empty, malformed and valid lines."""
    return audit_exports(read_table(spark, data_dir, "invoice_csv"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports and return the stored bronze lines."""
    lake = create_scratch_lake(spark)
    refresh.run_bronze_stage(lake, _prepare_export_folder(spark, data_dir))
    return lake.read(BRONZE_LINES).select("file_name", "line_no", *LINE_COLUMNS)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports and return the quarantined lines with their file, line number and rejection reason."""
    lake = create_scratch_lake(spark)
    refresh.run_bronze_stage(lake, _prepare_export_folder(spark, data_dir))
    return lake.read(REJECTED_LINES)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean descriptions, parse timestamps and return the stored silver lines."""
    lake = create_scratch_lake(spark)
    refresh.run_silver_stage(lake, read_lines(spark, data_dir))
    return lake.read(SILVER_LINES)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight gold tables and return the stored facts."""
    lake = create_scratch_lake(spark)
    refresh.run_gold_stage(lake, clean_lines(read_lines(spark, data_dir)))
    return lake.read(FACTS)


def fact_period_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then read only the fact partition for the last closed (second latest) month."""
    lake = create_scratch_lake(spark)
    refresh.run_silver_stage(lake, read_lines(spark, data_dir))
    refresh.run_gold_stage(lake)
    months = lake.months(FACTS)
    if len(months) < 2:
        return layers.read_period_facts(lake, date.max, date.min)
    year, month = divmod(months[-2], 100)
    return layers.read_period_facts(
        lake, date(year, month, 1), date(year, month, monthrange(year, month)[1])
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from exports to warehouse and return the logged counts, table row counts and metrics."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    refresh.refresh(_prepare_export_folder(spark, data_dir), lake, warehouse)

    def build_section(
        kind: str, df: DataFrame, name_column: str, value: Column
    ) -> DataFrame:
        return df.select(lit(kind), name_column, value.cast("double")).toDF(
            "kind", "name", "value"
        )

    return union_all(
        [
            build_section(
                "log", lake.run_log.entries(), "camada", col("registros_processados")
            ),
            build_section(
                "table", load.verify_load(warehouse), "table_name", col("row_count")
            ),
            build_section(
                "metric",
                warehouse.table("metrics"),
                "metric_name",
                F.round("metric_value", 2),
            ),
        ]
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical data, apply the new exports incrementally and return control totals before and after."""
    lake = create_scratch_lake(spark)
    warehouse = create_scratch_warehouse(spark)
    refresh.refresh(read_lines(spark, data_dir), lake, warehouse)
    before_df = materialize(
        update.compute_control_totals(lake).withColumnRenamed("value", "value_before"),
        "figures",
    )
    update.update(_prepare_export_folder(spark, data_dir), lake, warehouse)
    return before_df.join(
        update.compute_control_totals(lake).withColumnRenamed("value", "value_after"),
        ["kind", "name"],
    )


def _prepare_export_folder(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_scratch_path(spark, "exports")
    restore_exports(read_table(spark, data_dir, "invoice_csv"), export_dir)
    return export_dir
