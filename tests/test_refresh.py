import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import get_query_plan
from tests.samples import (
    make_bronze_df,
    make_line_rows,
    collect_sorted_rows,
    write_data_dir,
)
from tillroll.operators import marts, star
from tillroll.plans.layers import (
    ControlTotalError,
    check_gross_sales,
    read_period_facts,
)
from tillroll.plans.refresh import (
    run_gold_stage,
    run_load_stage,
    refresh,
    run_silver_stage,
)
from tillroll.queries import get_reference_sql
from tillroll.queries.layers import full_refresh
from tillroll.sources.lake import FACTS, GOLD_TABLES, SILVER_LINES, IncompleteLayerError
from tillroll.sources.warehouse_schema import TABLES


def get_run_log_entries(lake):
    return [
        entry[1:]
        for entry in collect_sorted_rows(
            lake.run_log.entries(), "data_execucao", "camada", "status"
        )
    ]


def get_layer_mtimes(lake, *layers):
    return {
        path: path.stat().st_mtime_ns
        for layer in layers
        for path in Path(lake.path(layer)).rglob("*.parquet")
    }


def fail(*_):
    raise OSError("An outage made up for the test")


def test_failed_refresh_resumes_and_matches_uninterrupted_run(
    spark, lake, warehouse, monkeypatch
):
    bronze_df = make_bronze_df(
        spark,
        [
            {},
            {"stockcode": "POST", "customerid": None},
            {"invoiceno": "C1"},
            {"quantity": 0},
        ],
    )

    def snapshot_tables():
        gold_rows = {
            f"gold/{name}": collect_sorted_rows(lake.read(f"gold/{name}"))
            for name in GOLD_TABLES
        }
        return gold_rows | {
            name: collect_sorted_rows(warehouse.table(name)) for name in TABLES
        }

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(star, "fact_table", fail)
        refresh(bronze_df, lake, warehouse, run_id="monday")
    assert get_run_log_entries(lake) == [
        ("bronze", "sucesso"),
        ("silver", "sucesso"),
        ("gold", "falha"),
    ]
    assert get_layer_mtimes(lake, "gold") and warehouse.table_names() == []

    mtimes_before = get_layer_mtimes(lake, "bronze", "silver")
    refresh(bronze_df, lake, warehouse, run_id="monday")
    assert get_run_log_entries(lake)[3:] == [("gold", "sucesso"), ("load", "sucesso")]
    assert get_layer_mtimes(lake, "bronze", "silver") == mtimes_before
    resumed_snapshot = snapshot_tables()

    refresh(bronze_df, lake, warehouse, run_id="monday")
    assert len(get_run_log_entries(lake)) == 5

    refresh(bronze_df, lake, warehouse, run_id="tuesday")
    assert [layer for layer, _ in get_run_log_entries(lake)[5:]] == [
        "bronze",
        "silver",
        "gold",
        "load",
    ]
    assert snapshot_tables() == resumed_snapshot


def test_read_period_facts_prunes_month_partitions(spark, lake):
    timestamps = [
        "1/31/2023 9:00",
        "2/1/2023 0:00",
        "2/28/2023 23:59",
        "3/1/2023 0:00",
        "3/2/2023 0:00",
        "never",
    ]
    bronze_df = make_bronze_df(
        spark, [{"invoicedate": timestamp} for timestamp in timestamps]
    )
    run_silver_stage(lake, bronze_df)
    run_gold_stage(lake)
    assert lake.months(SILVER_LINES) == lake.months(FACTS) == [202301, 202302, 202303]
    assert lake.read(SILVER_LINES).columns == bronze_df.columns and lake.read(
        FACTS
    ).count() == len(timestamps)
    period_df = read_period_facts(lake, date(2023, 2, 2), date(2023, 3, 1))
    assert collect_sorted_rows(period_df, "dateid", "invoicedate") == [
        (3, datetime(2023, 2, 28, 23, 59)),
        (4, datetime(2023, 3, 1)),
    ]
    assert re.search(
        r"PartitionFilters: .*IN \(202302,202303\)", get_query_plan(period_df)
    )


def test_load_rejects_incomplete_gold_layer(lake, warehouse):
    lake.mark_started("gold")
    with pytest.raises(IncompleteLayerError):
        run_load_stage(lake, warehouse)
    assert get_run_log_entries(lake) == [("load", "falha")]


def test_stage_failure_is_logged_and_skips_downstream_stages(lake, warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        refresh(str(tmp_path / "nothing delivered"), lake, warehouse)
    assert collect_sorted_rows(
        lake.run_log.entries(), "camada", "status", "registros_processados"
    ) == [("bronze", "falha", None)]


def test_log_entries_are_headerless_csv(lake):
    lake.run_log.append("gold", "falha", 1.239, None)
    (log_file,) = Path(lake.run_log.path).rglob("*.csv")
    assert log_file.read_text().partition(",")[2] == "gold,falha,1.24,\n"


def test_check_gross_sales_raises_on_control_total_mismatch(spark):
    bronze_df = make_bronze_df(spark, [{}, {"quantity": 3}])
    metrics_df = marts.business_metrics(bronze_df)
    facts_df = star.prepare_fact_lines(bronze_df)
    check_gross_sales(metrics_df, facts_df)
    with pytest.raises(ControlTotalError):
        check_gross_sales(metrics_df, facts_df.filter("quantity = 3"))
