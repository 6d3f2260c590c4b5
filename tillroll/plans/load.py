"""Load gold tables into a warehouse. ``gold_paths`` maps each table name to its Parquet location."""

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillroll.functions.times import timestamp_literal
from tillroll.operators.constraints import (
    split_by_unique_keys,
    split_by_rules,
    to_warehouse_columns,
    with_declared_columns,
)
from tillroll.operators.frames import union_all
from tillroll.parallel import run_concurrently
from tillroll.sources import files
from tillroll.sources.lake import MONTH_COLUMN
from tillroll.sources.run_log import RunLog
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.warehouse_schema import FOREIGN_KEYS, TABLES

logger = logging.getLogger(__name__)

FACT_TABLE = "fact_all"
SILVER_TABLE = "dados_limpos"
LOADED = "loaded"
SKIPPED = "skipped"


class TableLoadResult(NamedTuple):
    """Result of appending to one table."""

    table_name: str
    load_order: int
    status: str
    rows_loaded: int
    rows_after: int


class TypedLoadResult(NamedTuple):
    """Result of loading one table with all constraints enforced."""

    table_name: str
    rows_loaded: int
    rows_refused: int


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read a gold table and rename its columns to match the warehouse schema."""
    return to_warehouse_columns(spark.read.parquet(path).drop(MONTH_COLUMN))


def replace_gold(gold_paths: Mapping[str, str], warehouse: Warehouse) -> None:
    """Overwrite each warehouse table in ``gold_paths``, dimensions first. The load is idempotent."""
    spark = warehouse.spark
    tables = {name: read_gold(spark, path) for name, path in gold_paths.items()}
    jobs = {
        name: partial(store, warehouse, name, df, replace=True)
        for name, df in tables.items()
    }
    run_concurrently(
        spark, *(job for name, job in jobs.items() if name.startswith("dim_"))
    )
    run_concurrently(
        spark, *(job for name, job in jobs.items() if not name.startswith("dim_"))
    )


def append_gold(
    gold_paths: Mapping[str, str],
    warehouse: Warehouse,
    run_log: RunLog,
    quarantine: str | None = None,
) -> list[TableLoadResult]:
    """Append the gold tables in load order and log the fact row count. Missing tables are skipped with a warning.

    Rows are written with ``store``, or to the typed tables with ``insert_checked`` if ``quarantine`` is set.
    Appending the same folder twice duplicates the rows; use ``replace_gold`` for an idempotent load.
    """
    spark = warehouse.spark
    results: list[TableLoadResult] = []

    def append_table(name: str) -> str:
        if not _gold_table_exists(spark, gold_paths, name):
            return SKIPPED
        if quarantine:
            insert_checked(
                warehouse, name, read_gold(spark, gold_paths[name]), quarantine
            )
        else:
            store(warehouse, name, read_gold(spark, gold_paths[name]))
        return LOADED

    def append_all_tables() -> int:
        if quarantine:
            create_schema(warehouse)
        counts_before = get_row_counts(warehouse, TABLES)
        statuses = {name: append_table(name) for name in TABLES}
        counts_after = get_row_counts(warehouse, TABLES)
        for order, (name, status) in enumerate(statuses.items(), start=1):
            results.append(
                TableLoadResult(
                    name,
                    order,
                    status,
                    counts_after[name] - counts_before[name],
                    counts_after[name],
                )
            )
        return counts_after[FACT_TABLE] - counts_before[FACT_TABLE]

    run_log.record("load", append_all_tables)
    return results


def load_typed(
    gold_paths: Mapping[str, str],
    warehouse: Warehouse,
    quarantine: str,
    replace: bool = False,
) -> list[TypedLoadResult]:
    """Append gold to the typed tables, or ``replace`` their rows, enforcing types, unique keys and foreign keys.

    Rejected rows are appended to ``quarantine/<table>`` with the violated rule. Dimension rows are therefore
    deduplicated by key, while duplicate facts are all loaded. Missing tables are skipped with a warning.
    """
    spark, results = warehouse.spark, []
    create_schema(warehouse)
    for name, spec in TABLES.items():
        existing_df = (
            warehouse.table(name).limit(0) if replace else warehouse.table(name)
        )
        if not _gold_table_exists(spark, gold_paths, name):
            if replace:
                warehouse.refill(name, materialize(existing_df, "no-rows"))
            continue
        source_df = read_gold(spark, gold_paths[name])
        parent_tables = {
            fk.column: warehouse.table(fk.parent)
            for fk in FOREIGN_KEYS.values()
            if fk.child == name
        }
        valid_df, invalid_df = split_by_rules(source_df, spec, parent_tables)
        accepted_df, duplicates_df = split_by_unique_keys(valid_df, spec, existing_df)
        rejected_df = materialize(union_all([invalid_df, duplicates_df]), "refused")
        source_count, rejected_count, *_ = run_concurrently(
            spark,
            source_df.count,
            rejected_df.count,
            partial(_store_typed, warehouse, name, accepted_df, replace),
            partial(_write_to_quarantine, rejected_df, f"{quarantine}/{name}"),
        )
        results.append(
            TypedLoadResult(name, source_count - rejected_count, rejected_count)
        )
    return results


def load_typed_and_log(
    gold_paths: Mapping[str, str],
    warehouse: Warehouse,
    run_log: RunLog,
    quarantine: str,
    replace: bool = False,
) -> list[TypedLoadResult]:
    """Run ``load_typed`` and record the number of loaded fact rows in the run log."""
    results: list[TypedLoadResult] = []

    def load_tables() -> int:
        results.extend(load_typed(gold_paths, warehouse, quarantine, replace))
        return sum(
            result.rows_loaded for result in results if result.table_name == FACT_TABLE
        )

    run_log.record("load", load_tables)
    return results


def store(
    warehouse: Warehouse, name: str, rows: DataFrame, replace: bool = False
) -> None:
    """Append ``rows`` to a table, or ``replace`` its contents, without checking unique or foreign keys.

    Tables created by ``create_schema`` keep their types and have their serial key and load timestamp populated; a
    value that doesn't fit its column type fails the load. Rows are written to any other table unchanged.
    """
    if is_typed(warehouse, name):
        _store_typed(
            warehouse, name, with_declared_columns(rows, TABLES[name]), replace
        )
    else:
        (warehouse.replace if replace else warehouse.append)(name, rows)


def is_typed(warehouse: Warehouse, name: str) -> bool:
    """Return whether the table was created by ``create_schema``."""
    return name in TABLES and TABLES[name].load_time in warehouse.columns(name)


def publish_silver(warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
    """Create or replace ``dados_limpos`` to expose the silver lines to ad hoc ``warehouse.sql`` queries."""
    warehouse.replace(SILVER_TABLE, silver_df)
    logger.info("The warehouse holds %s", ", ".join(warehouse.table_names()))
    return warehouse.table(SILVER_TABLE)


def get_row_counts(warehouse: Warehouse, table_names: Collection[str]) -> Counter:
    """Return the row count of each given table, computed in the warehouse. Missing tables count as 0."""
    existing_tables = [name for name in warehouse.table_names() if name in table_names]
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS n FROM {name}"
        for name in existing_tables
    )
    return Counter(dict(warehouse.sql(query).collect()) if existing_tables else {})


def verify_load(warehouse: Warehouse) -> DataFrame:
    """Return each warehouse table's row count and, for facts, the total value across all transaction types."""
    check_dfs = []
    for name in warehouse.table_names():
        control_total_sql = (
            "sum(total_value)"
            if "total_value" in warehouse.table(name).columns
            else "NULL"
        )
        totals_df = warehouse.sql(
            f"SELECT count(*) AS row_count, {control_total_sql} AS total_vendas FROM {name}"
        )
        check_dfs.append(
            totals_df.select(
                lit(name).alias("table_name"),
                "row_count",
                col("total_vendas").cast("double"),
            )
        )
    return union_all(check_dfs)


def create_schema(warehouse: Warehouse) -> None:
    """Create the six typed tables if they don't exist."""
    for name, spec in TABLES.items():
        warehouse.create(name, spec)


def insert_checked(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    quarantine: str,
    loaded_at: datetime | None = None,
) -> None:
    """Insert rows that pass the typed table's row-level constraints, and append the rest to ``quarantine/name``."""
    accepted_df, rejected_df = split_by_rules(to_warehouse_columns(rows), TABLES[name])
    run_concurrently(
        rows.sparkSession,
        lambda: _store_typed(warehouse, name, accepted_df, loaded_at=loaded_at),
        lambda: _write_to_quarantine(rejected_df, f"{quarantine}/{name}", loaded_at),
    )


def audit_typed(warehouse: Warehouse, name: str) -> DataFrame:
    """Return a one-row audit of a typed table, including its control total.

    The counts of rows, distinct primary keys and non-null load timestamps must all match.
    """
    spec = TABLES[name]
    control_total_sql = "sum(total_value)" if name == FACT_TABLE else "NULL"
    counts_sql = f"count(DISTINCT {spec.columns()[0].name}) AS distinct_keys, count({spec.load_time}) AS stamped_rows"
    audit_df = warehouse.sql(
        f"SELECT count(*) AS rows_after, {counts_sql}, {control_total_sql} AS total_vendas FROM {name}"
    )
    return audit_df.withColumn("total_vendas", col("total_vendas").cast("double"))


def _store_typed(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    replace: bool = False,
    loaded_at: datetime | None = None,
) -> None:
    """Add the serial key and load timestamp, cast to the table's schema and write the rows.

    Appended serial keys start above the current maximum. They are unique but not consecutive, which avoids a shuffle.
    """
    spec = TABLES[name]
    if spec.serial_key:
        max_key = (
            0
            if replace
            else warehouse.sql(
                f"SELECT max({spec.serial_key}) AS highest FROM {name}"
            ).first()[0]
        )
        rows = rows.withColumn(
            spec.serial_key, monotonically_increasing_id() + (max_key or 0) + 1
        )
    timestamped_df = rows.withColumn(spec.load_time, timestamp_literal(loaded_at))
    typed_df = timestamped_df.select(
        *(col(field.name).cast(field.read_type) for field in spec.columns())
    )
    (warehouse.refill if replace else warehouse.append)(name, typed_df)


def _write_to_quarantine(
    refused: DataFrame, path: str, refused_at: datetime | None = None
) -> None:
    refused.withColumn("refused_at", timestamp_literal(refused_at)).write.parquet(
        path, mode="append"
    )


def _gold_table_exists(
    spark: SparkSession, gold_paths: Mapping[str, str], name: str
) -> bool:
    if name in gold_paths and files.exists(spark, gold_paths[name]):
        return True
    logger.warning("Skipping %s, which the gold folder doesn't have", name)
    return False
