"""Tests that daily incremental updates match a full refresh, however the exports are split across runs."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank

from tests.comparison import run_sql
from tests.samples import (
    WORKED_EXAMPLE,
    make_line_rows,
    collect_sorted_rows,
    write_export,
    write_data_dir,
)
from tillroll.operators import star
from tillroll.plans.refresh import refresh
from tillroll.plans.update import CONTROL_TOTAL_COLUMNS, compute_control_totals, update
from tillroll.queries import get_reference_sql
from tillroll.queries.layers import incremental_refresh
from tillroll.sources.lake import FACTS, GOLD_TABLES, REJECTED_LINES, SILVER_LINES, Lake
from tillroll.sources.warehouse import CatalogWarehouse
from tillroll.sources.warehouse_schema import TABLES

# The later exports contain the first description for P40, late-arriving lines, nulls, a customer's first sale after a
# fee, and a deliberately malformed line.
EXPORTS = {
    "1.csv": [
        *WORKED_EXAMPLE,
        "900,,,1,10/1/2010 8:00,1,105,Spain",
        "901,POST,POSTAGE,1,10/1/2010 8:00,1,104,Spain",
    ],
    "2.csv": [
        "1010,P40,HOOK,2,1/5/2011 9:00,1.5,104,Italy",
        "1001,P30,X,50,12/1/2010 8:26,1,101,France",
        "cut,short",
    ],
    "3.csv": [
        "1011,,LOOSE,1,never,2,,",
        "1011,P50,,1,1/6/2011 9:00,2,,Italy",
        "1012,P50,TRAY,1,1/6/2011 9:00,2,106,",
    ],
}


def write_exports(export_dir, *file_names):
    return [
        write_export(export_dir / file_name, EXPORTS[file_name])
        for file_name in file_names
    ][0]


def snapshot_tables(lake, warehouse):
    lake_tables = [
        SILVER_LINES,
        REJECTED_LINES,
        *(f"gold/{name}" for name in GOLD_TABLES),
    ]
    tables = {name: lake.read(name) for name in lake_tables} | {
        name: warehouse.table(name) for name in TABLES
    }
    # line_id only guarantees order: a file's malformed last line leaves a gap in a full refresh but not in an update.
    tables[SILVER_LINES] = tables[SILVER_LINES].withColumn(
        "line_id", rank().over(Window.orderBy("line_id"))
    )
    tables["figures"] = compute_control_totals(lake)
    return {
        name: collect_sorted_rows(df.drop("data_ingestao"))
        for name, df in tables.items()
    }


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("rebuilt")
    lake = Lake(spark, str(base_dir / "lake"))
    warehouse = CatalogWarehouse(spark, "rebuilt", str(base_dir / "warehouse"))
    refresh(write_exports(base_dir / "exports", *EXPORTS), lake, warehouse)
    return snapshot_tables(lake, warehouse)


def test_updates_match_full_refresh_without_rewriting_unchanged_partitions(
    lake, warehouse, tmp_path, rebuilt
):
    def get_file_mtimes():
        patterns = (f"{SILVER_LINES}/*=201010/*.parquet", f"{FACTS}/*/*.parquet")
        return {
            path: path.stat().st_mtime_ns
            for pattern in patterns
            for path in Path(lake.root).glob(pattern)
        }

    refresh(write_exports(tmp_path / "exports", "1.csv"), lake, warehouse)
    mtimes_before = get_file_mtimes()
    for file_name in ("2.csv", "3.csv", "3.csv"):
        update(write_exports(tmp_path / "exports", file_name), lake, warehouse)
    assert snapshot_tables(lake, warehouse) == rebuilt
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes().items()
    logged_counts = [
        count
        for _, count in collect_sorted_rows(
            lake.run_log.entries(), "data_execucao", "registros_processados"
        )
    ]
    assert logged_counts[4:] == [2] * 4 + [3] * 4 + [0] * 4


def test_update_recovers_from_failure_without_data_loss_or_duplicates(
    lake, warehouse, tmp_path, monkeypatch, rebuilt
):
    def fail(*_):
        raise OSError("An outage made up for the test")

    refresh(write_exports(tmp_path / "exports", "1.csv"), lake, warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(star, "dim_customer", fail)
        update(write_exports(tmp_path / "exports", "2.csv"), lake, warehouse)
    update(write_exports(tmp_path / "exports", "3.csv"), lake, warehouse)
    assert snapshot_tables(lake, warehouse) == rebuilt


def expected_control_totals(data_dir):
    """Compute the expected control totals of a full refresh from each table's reference SQL."""
    query_names = {
        "dados_brutos": "silver_clean",
        "dados_limpos": "silver_clean",
        "fact_all": "gold_star_build",
    }
    query_names["rfm"] = "customer_rfm"
    metrics = run_sql(get_reference_sql("business_metrics"), data_dir).to_pylist()
    totals = {("metric", row["metrics"]): row["value"] for row in metrics}
    for table, sum_columns in CONTROL_TOTAL_COLUMNS.items():
        name = table.partition("/")[2]
        rows = run_sql(get_reference_sql(query_names.get(name, name)), data_dir)
        totals["rows", name] = len(rows)
        totals |= {
            ("sum", f"{name}.{column}"): sum(rows[column].drop_null().to_pylist())
            for column in sum_columns
        }
        if table == SILVER_LINES:
            totals["nulls", f"{name}.description"] = rows["description"].null_count
    return totals
