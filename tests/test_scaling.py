"""Scalability tests: column pruning, predicate pushdown, skew joins and intermediate tables in shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparison import get_query_plan
from tillroll.operators import cleaning, inspection, products
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_checkpoint_folder,
)
from tillroll.sources.tables import read_lines


def test_sales_report_prunes_columns_and_pushes_down_filters(spark, small_shop):
    plan = get_query_plan(
        products.aggregate_product_sales(read_lines(spark, small_shop))
    )
    assert (
        "struct<invoiceno:string,stockcode:string,quantity:bigint,unitprice:decimal(18,4)>"
        in plan
    )
    assert "GreaterThan(quantity,0)" in plan


def test_silver_filter_is_pushed_down_to_bronze_without_shuffling_lines(
    spark, small_shop
):
    plan = get_query_plan(
        inspection.find_extreme_quantities(
            cleaning.clean_lines(read_lines(spark, small_shop))
        )
    )
    assert "GreaterThan(quantity,5000)" in plan
    assert "BroadcastHashJoin" in plan and "hashpartitioning(cast(stockcode" not in plan


def test_description_repair_join_is_eliminated_when_unused(spark, small_shop):
    assert "Join" not in get_query_plan(
        products.aggregate_product_sales(
            cleaning.clean_lines(read_lines(spark, small_shop))
        )
    )


def test_description_repair_uses_skew_join_when_broadcast_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).cast("string")
    lines_df = spark.range(100_000, numPartitions=8).select(
        col("id").alias("line_id"),
        skewed_key.alias("stockcode"),
        lit("MUG").alias("description"),
    )
    description_counts_df = cleaning.count_descriptions(
        cleaning.repair_descriptions(lines_df)
    )
    assert sum(row.line_count for row in description_counts_df.collect()) == 100_000
    assert "skew=true" in get_query_plan(description_counts_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in paths)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_folder(session)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
