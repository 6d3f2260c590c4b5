"""Spark session settings shared across tests."""

# Make small datasets use the same query plans as large ones: multiple shuffle partitions and no automatic broadcasts.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
