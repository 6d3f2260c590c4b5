"""Warehouse load, validation and reporting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.operators import constraints, reports, star
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.frames import from_rows
from tillroll.parallel import run_concurrently
from tillroll.plans import incremental, load
from tillroll.queries.places import create_scratch_lake, create_scratch_warehouse
from tillroll.sources.lake import REJECTED_ROWS
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import (
    legacy_star_paths,
    read_lines,
    read_legacy_star,
    read_table,
)


def warehouse_create_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed tables, insert the legacy facts, and return the rows that satisfy the constraints."""
    warehouse = create_scratch_warehouse(spark)
    load.create_schema(warehouse)
    facts = read_table(spark, data_dir, "prior_fact")
    load.insert_checked(
        warehouse, load.FACT_TABLE, facts, quarantine=new_scratch_path(spark, "refused")
    )
    return warehouse.table(load.FACT_TABLE)


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy gold tables in two consecutive runs and return the results of each load."""
    gold_paths = legacy_star_paths(data_dir)
    warehouse = create_scratch_warehouse(spark)
    run_log = create_scratch_lake(spark).run_log
    report_rows = [
        (run_no, *result)
        for run_no in (1, 2)
        for result in load.append_gold(gold_paths, warehouse, run_log)
    ]
    schema = "run_no int, table_name string, load_order int, status string, rows_loaded bigint, rows_after bigint"
    return from_rows(spark, report_rows, schema)


def warehouse_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy gold data to typed tables twice, then overwrite them; return an audit of each load."""
    gold_paths = legacy_star_paths(data_dir)
    warehouse = create_scratch_warehouse(spark)
    lake = create_scratch_lake(spark)
    load.create_schema(warehouse)
    report_rows = []
    for run_no, replace in enumerate((False, False, True), start=1):
        results = load.load_typed_and_log(
            gold_paths, warehouse, lake.run_log, lake.path(REJECTED_ROWS), replace
        )
        audits = run_concurrently(
            spark,
            *(
                load.audit_typed(warehouse, result.table_name).first
                for result in results
            )
        )
        report_rows += [
            (run_no, *result, *audit) for result, audit in zip(results, audits)
        ]
    schema = (
        "run_no int, table_name string, rows_loaded bigint, rows_refused bigint, rows_after bigint, "
        "distinct_keys bigint, stamped_rows bigint, total_vendas double"
    )
    return from_rows(spark, report_rows, schema)


def warehouse_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the dimensions and ``fact`` with the legacy tables, and return the row counts and control total."""
    paths = legacy_star_paths(data_dir)
    warehouse = create_scratch_warehouse(spark)
    dimension_paths = {
        name: path for name, path in paths.items() if name.startswith("dim_")
    }
    load.replace_gold({**dimension_paths, "fact": paths[load.FACT_TABLE]}, warehouse)
    return load.verify_load(warehouse)


def warehouse_extend_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new invoice timestamps to the legacy date dimension, preserving its existing surrogate keys."""
    warehouse = create_scratch_warehouse(spark)
    legacy_dates = read_table(spark, data_dir, "prior_date")
    warehouse.replace("dim_date", legacy_dates.distinct())
    incremental.extend_dates(warehouse, read_lines(spark, data_dir))
    is_existing = col("dateid") <= legacy_dates.agg(F.max("dateid")).scalar()
    return warehouse.table("dim_date").withColumn(
        "is_new", ~is_existing.eqNullSafe(True)
    )


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver to a warehouse and run the four standard reports against the published table."""
    return reports.build_standard_reports(
        load.publish_silver(
            create_scratch_warehouse(spark), clean_lines(read_lines(spark, data_dir))
        )
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each foreign key of the legacy star schema."""
    return constraints.count_foreign_key_violations(read_legacy_star(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the legacy star schema that violate each key, not-null, length and range constraint."""
    return constraints.count_constraint_violations(read_legacy_star(spark, data_dir))


def star_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up legacy gross and net sales by country, year and month, with subtotals."""
    tables = read_legacy_star(spark, data_dir)
    return star.compute_sales_rollup(
        tables["fact_all"], tables["dim_country"], tables["dim_date"]
    )
