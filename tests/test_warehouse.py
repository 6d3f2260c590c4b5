import logging
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.plans import load, refresh
from tillroll.sources.tables import legacy_star_paths, read_table
from tillroll.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tillroll.sources.warehouse_schema import TABLES


def test_create_schema_is_idempotent(spark, warehouse, tmp_path):
    load.create_schema(warehouse)
    products_df = spark.sql("SELECT 'P1' AS StockCode, 'MUG' AS ProductDescription")
    load.insert_checked(
        warehouse,
        "dim_product",
        products_df,
        str(tmp_path / "refused"),
        datetime(2024, 1, 1),
    )
    load.create_schema(warehouse)
    assert warehouse.table_names() == sorted(TABLES)
    assert collect_sorted_rows(warehouse.table("dim_product")) == [
        ("P1", "MUG", None, datetime(2024, 1, 1))
    ]
    assert warehouse.table("metrics").dtypes == [
        ("metric_name", "string"),
        ("metric_value", "decimal(20,2)"),
        ("calculated_at", "timestamp_ntz"),
    ]


def test_every_fact_is_loaded_or_quarantined_with_violated_constraint(
    spark, warehouse, awkward_shop, tmp_path
):
    facts_df = read_table(spark, awkward_shop, "prior_fact")
    load.create_schema(warehouse)
    for _ in range(2):
        load.insert_checked(
            warehouse, "fact_all", facts_df.repartition(3), str(tmp_path)
        )
    loaded_df = warehouse.table("fact_all")
    quarantined_df = spark.read.parquet(str(tmp_path / "fact_all"))
    fact_ids = [fact_id for (fact_id,) in collect_sorted_rows(loaded_df, "fact_id")]
    assert (
        len(set(fact_ids))
        == len(fact_ids)
        == 2 * facts_df.count() - quarantined_df.count()
        and fact_ids[0] > 0
    )
    assert (Decimal("1.01"), Decimal("-1.01")) in collect_sorted_rows(
        loaded_df, "unitprice", "total_value"
    )
    assert {
        violations.split(", ")[0]
        for (violations,) in collect_sorted_rows(quarantined_df, "broken_rules")
    } == {
        "invoiceno length",
        "invoiceno not_null",
        "quantity range",
        "total_value range",
        "transactiontype length",
        "unitprice range",
    }


def test_append_skips_missing_table_and_logs_fact_count(
    lake, warehouse, awkward_shop, caplog
):
    with caplog.at_level(logging.WARNING):
        load_results = load.append_gold(
            legacy_star_paths(awkward_shop), warehouse, lake.run_log
        )
    assert load_results[-2:] == [
        ("fact_all", 5, "loaded", 13, 13),
        ("metrics", 6, "skipped", 0, 0),
    ]
    assert "metrics" in caplog.text
    assert collect_sorted_rows(
        lake.run_log.entries(), "camada", "registros_processados"
    ) == [("load", 13)]


def test_append_with_quarantine_counts_only_valid_rows(lake, warehouse, awkward_shop):
    load_results = load.append_gold(
        legacy_star_paths(awkward_shop),
        warehouse,
        lake.run_log,
        quarantine=lake.path("refused"),
    )
    assert [result.rows_loaded for result in load_results] == [4, 3, 4, 5, 7, 0]


def test_warehouse_create_append_refresh_lifecycle(spark, lake, warehouse):
    def describe_tables():
        return {
            name: collect_sorted_rows(
                spark.sql(f"DESCRIBE {warehouse.database}.{name}")
            )
            for name in TABLES
        }

    bronze_df = make_bronze_df(spark, [{}, {"quantity": 3, "unitprice": "1.005"}])
    load.create_schema(warehouse)
    initial_schemas = describe_tables()
    refresh.run_silver_stage(lake, bronze_df)
    refresh.run_gold_stage(lake)
    load.append_gold(lake.gold_paths(), warehouse, lake.run_log)
    first_load_rows = collect_sorted_rows(warehouse.table("fact_all"))
    load.append_gold(lake.gold_paths(), warehouse, lake.run_log)
    assert collect_sorted_rows(warehouse.table("fact_all"))[:2] == first_load_rows
    assert collect_sorted_rows(load.audit_typed(warehouse, "fact_all")) == [
        (4, 4, 4, 11.04)
    ]

    refresh.refresh(
        bronze_df.union(make_bronze_df(spark, [{"line_id": 99, "quantity": 2**31}])),
        lake,
        warehouse,
    )
    assert (
        describe_tables() == initial_schemas
        and ("invoiceno", "varchar(50)", None) in initial_schemas["fact_all"]
    )
    assert collect_sorted_rows(load.audit_typed(warehouse, "fact_all")) == [
        (2, 2, 2, 5.52)
    ]
    assert collect_sorted_rows(load.audit_typed(warehouse, "metrics")) == [
        (6, 6, 6, None)
    ]
    assert collect_sorted_rows(lake.read("refused/fact_all"), "broken_rules") == [
        ("quantity range",)
    ]


def test_typed_load_reports_unique_and_foreign_key_violations(
    spark, warehouse, awkward_shop, tmp_path
):
    load.load_typed(
        legacy_star_paths(awkward_shop), warehouse, str(tmp_path / "refused")
    )
    assert collect_sorted_rows(warehouse.table("dim_country"), "countryid") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "refused" / "dim_country")),
        "countryid",
        "broken_rules",
    ) == [
        (1, "country unique"),
        (2, "country not_null"),
        (4, "country unique"),
        (5, "country length"),
    ]
    violations = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "refused" / "fact_all")), "broken_rules"
    )
    assert ("countryid reference, dateid reference",) in violations


def test_replace_overwrites_table_and_lowercases_column_names(spark, lake, warehouse):
    warehouse.replace("metrics", spark.range(5))
    lake.write(
        "gold/metrics", spark.sql("SELECT 'Gross Sales' AS Metrics, 1.5D AS Value")
    )
    for _ in range(2):
        load.replace_gold({"metrics": lake.path("gold/metrics")}, warehouse)
    loaded_rows = [row.asDict() for row in warehouse.table("metrics").collect()]
    assert loaded_rows == [{"metric_name": "Gross Sales", "metric_value": 1.5}]


def test_warehouse_runs_ad_hoc_sql(spark, warehouse):
    load.publish_silver(
        warehouse, make_bronze_df(spark, [{"quantity": 2}, {"quantity": 3}])
    )
    assert warehouse.sql("SELECT sum(quantity) FROM dados_limpos").first()[0] == 5
    ordered_df = warehouse.sql(
        "WITH sold AS (SELECT quantity FROM dados_limpos) SELECT * FROM sold ORDER BY 1 DESC;"
    )
    assert [row.quantity for row in ordered_df.collect()] == [3, 2]
    assert spark.catalog.currentDatabase() == "default"


def test_warehouse_discovers_tables_not_registered_in_catalog(spark, warehouse):
    load.create_schema(warehouse)
    warehouse.replace("notes", spark.range(3))
    reopened = CatalogWarehouse(
        spark, f"{warehouse.database}_again", warehouse.location
    )
    assert reopened.table_names() == warehouse.table_names()
    assert reopened.table("notes").count() == 3
    assert reopened.table("fact_all").dtypes == warehouse.table("fact_all").dtypes


def test_warehouse_rejects_existing_database_at_different_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already exists"):
        CatalogWarehouse(spark, warehouse.database, str(tmp_path / "elsewhere"))


def test_warehouse_location_supports_special_characters(spark, tmp_path):
    warehouse = CatalogWarehouse(
        spark, "oddly_placed", f"file://{tmp_path}/the shop's data/"
    )
    warehouse.create("metrics", TABLES["metrics"])
    assert collect_sorted_rows(load.verify_load(warehouse)) == [("metrics", 0, None)]


@pytest.fixture
def jdbc_writes(monkeypatch):
    """Mock JDBC writes and capture their options, since the tests do not start a database."""
    writes = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: writes.append(options)
    )
    monkeypatch.setattr(JdbcWarehouse, "table_names", lambda _: [])
    return writes


def test_jdbc_loads_dimensions_first_and_limits_connections(
    spark, awkward_shop, jdbc_writes
):
    gold_paths = {
        name: path
        for name, path in reversed(legacy_star_paths(awkward_shop).items())
        if name != "metrics"
    }
    load.replace_gold(gold_paths, JdbcWarehouse(spark, "jdbc:made-up", connections=4))
    assert [write["dbtable"] for write in jdbc_writes][4:] == ["fact_all"]
    assert {
        (write["format"], write["mode"], write["numPartitions"])
        for write in jdbc_writes
    } == {("jdbc", "overwrite", "4")}


def test_jdbc_tables_are_created_with_varchar_lengths(spark, jdbc_writes):
    load.create_schema(JdbcWarehouse(spark, "jdbc:made-up"))
    assert [write["dbtable"] for write in jdbc_writes] == list(TABLES)
    assert (jdbc_writes[0]["mode"], jdbc_writes[0]["createTableColumnTypes"]) == (
        "ignore",
        "country varchar(100)",
    )


def test_jdbc_uses_partitioned_read_for_large_table(spark, monkeypatch):
    reads, bounds_df = [], spark.sql("SELECT 3, 900")
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _, **options: reads.append(options) or bounds_df
    )
    JdbcWarehouse(spark, "jdbc:made-up", connections=4).table("dados_limpos")
    partition_options = [
        reads[-1][name]
        for name in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    ]
    assert partition_options == ["line_id", 3, 900, "4"]
