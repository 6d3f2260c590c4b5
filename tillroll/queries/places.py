"""Empty scratch lakes and warehouses for queries that write tables."""

import uuid

from pyspark.sql import SparkSession

from tillroll.sources.lake import Lake
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.warehouse import CatalogWarehouse


def create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_scratch_warehouse(spark: SparkSession) -> CatalogWarehouse:
    """Create a warehouse with a unique database name to isolate queries that share a session."""
    return CatalogWarehouse(
        spark, f"tillroll_{uuid.uuid4().hex[:12]}", new_scratch_path(spark, "warehouse")
    )
