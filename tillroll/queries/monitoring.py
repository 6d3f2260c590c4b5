"""Pipeline monitoring queries over the run log."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import monitoring
from tillroll.sources.run_log import parse_entries
from tillroll.sources.tables import read_table


def run_log_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the CSV run log: success rate, mean duration in seconds per layer and entry count per status."""
    return monitoring.summarise_log(
        parse_entries(read_table(spark, data_dir, "run_log_csv"))
    )


def run_log_slow_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful stage run with its layer's mean duration over the preceding 30 days."""
    return monitoring.flag_slow_stages(read_table(spark, data_dir, "run_log"))


def run_log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's outages (consecutive failures) and their time to recovery."""
    return monitoring.find_outages(read_table(spark, data_dir, "run_log"))
