"""The run log: headerless CSV with one entry per successful or failed stage run."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from tillroll.functions.csv_fields import (
    as_integer,
    as_number,
    has_field_count,
    split_fields,
)
from tillroll.functions.times import timestamp_literal

logger = logging.getLogger(__name__)

SUCCESS = "sucesso"
FAILURE = "falha"

# End timestamp, layer, status, duration in seconds and number of rows processed.
LOG_COLUMNS = (
    "data_execucao",
    "camada",
    "status",
    "tempo_segundos",
    "registros_processados",
)


@dataclass(frozen=True)
class RunLog:
    """A run log at ``path``. Each entry is written to its own file, so concurrent writers can't corrupt a line."""

    spark: SparkSession
    path: str

    def record(self, layer: str, run_stage: Callable[[], int]) -> int:
        """Run a stage that returns its row count, and log the outcome. Failures are logged and re-raised."""
        start_time = time.monotonic()
        try:
            row_count = run_stage()
        except Exception:
            self.append(layer, FAILURE, time.monotonic() - start_time, None)
            raise
        self.append(layer, SUCCESS, time.monotonic() - start_time, row_count)
        logger.info("Stage %s finished with %d rows", layer, row_count)
        return row_count

    def append(
        self, layer: str, status: str, seconds: float, row_count: int | None
    ) -> None:
        entry = self.spark.range(1, numPartitions=1).select(
            timestamp_literal(),
            lit(layer),
            lit(status),
            lit(f"{seconds:.2f}"),
            lit(row_count).cast("bigint"),
        )
        writer = entry.toDF(*LOG_COLUMNS).write.option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        )
        writer.csv(f"{self.path}/{uuid.uuid4().hex}")

    def entries(self) -> DataFrame:
        return parse_entries(
            self.spark.read.text(self.path, recursiveFileLookup=True).toDF("raw_line")
        )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse log entries from ``raw_line``, keeping only lines with five fields and a numeric or null duration."""
    line = col("raw_line")
    fields = lines.filter(has_field_count(line, len(LOG_COLUMNS))).select(
        inline(array(split_fields(line, LOG_COLUMNS)))
    )
    seconds = as_number(col("tempo_segundos"), "double")
    return fields.filter(col("tempo_segundos").isNull() | seconds.isNotNull()).select(
        col("data_execucao").try_cast("timestamp_ntz").alias("data_execucao"),
        "camada",
        "status",
        seconds.alias("tempo_segundos"),
        as_integer(col("registros_processados")).alias("registros_processados"),
    )
