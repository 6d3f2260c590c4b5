import pytest

from tests.samples import WORKED_EXAMPLE, collect_sorted_rows, write_export
from tillroll.cli import main
from tillroll.sources.lake import BRONZE_LINES, IncompleteLayerError
from tillroll.streaming.aggregates import product_table


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_nightly_pipeline_runs_as_separate_tasks(run, lake, tmp_path):
    source = write_export(tmp_path / "exports" / "first.csv", WORKED_EXAMPLE[:9])
    lake_args = ("--lake", lake.root)
    warehouse_args = (
        "--warehouse",
        tmp_path / "warehouse",
        "--database",
        "separate_tasks",
    )
    run("ingest-new", "--source", source, *lake_args)
    write_export(tmp_path / "exports" / "another.csv", WORKED_EXAMPLE[9:])
    run("ingest-new", "--source", source, *lake_args)
    run(
        "stream",
        "products",
        "--arrivals",
        lake.path(BRONZE_LINES),
        "--target",
        lake.path("products"),
    )
    assert product_table(lake.spark, lake.path("products/table")).read().count() == 8
    run("silver", *lake_args)
    run("gold", *lake_args)
    run("load", *lake_args, *warehouse_args, "--mode", "checked")
    assert "3012.50" in run(
        "sql", *warehouse_args, "SELECT sum(total_value) FROM fact_all"
    )
    assert "BLUE MUG" in run("reports", *lake_args, *warehouse_args)
    assert "BOM" in run("quality", *lake_args)
    assert "100.0" in run("monitor", *lake_args)
    assert (
        run(
            "facts", *lake_args, "--first-day", "2010-12-02", "--last-day", "2010-12-02"
        ).count("|1002")
        == 3
    )
    run("dashboard", *lake_args)
    assert ("Net Sales", 2966.5) in collect_sorted_rows(
        lake.read("dashboard/headline_figures")
    )


def test_query_writes_result_to_output_path(run, spark, awkward_shop, tmp_path):
    run(
        "query",
        "routing_reconciliation",
        "--data-dir",
        awkward_shop,
        "--output",
        tmp_path / "routes",
    )
    assert spark.read.parquet(str(tmp_path / "routes")).count() == 5


@pytest.mark.parametrize(
    "command", [["quality"], ["dashboard"], ["reports", "--warehouse", "unused"]]
)
def test_reports_fail_on_incomplete_silver_layer(run, lake, command):
    lake.mark_started("silver")
    with pytest.raises(IncompleteLayerError):
        run(*command, "--lake", lake.root)
