"""Shared streaming utilities: the file source, query startup, and append-only tables partitioned by batch.

Every job processes the available data and then stops, so it can be run on a schedule. Its checkpoint tracks the
processed files. An interrupted batch is retried with the same id and rows, and every sink is idempotent. Always
reset a table and its checkpoint together.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import changed_settings
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.tables import SCHEMAS, read_parquet_or_empty

MAX_BATCH_BYTES = 16 << 30

# RocksDB with changelog checkpointing, so a batch uploads only its changes. An executor's stores share a memory budget.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir``, using the declared schema of ``table``.

    A backlog is split into multiple batches, which also limits how much data a hot key can send to a single task.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that processes all available data and then stops."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its id."""
    return start(
        df.writeStream.foreachBatch(_with_scratch_cleanup(handler)), checkpoint
    )


def for_each_update_batch(
    agg_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, calling ``handler`` with each batch's updated rows.

    Arbitrarily late data is accepted, so there is no watermark and state is never evicted. State is therefore kept on
    disk in RocksDB, unless the session overrides this. The query copies the configuration at startup, so the
    session's settings are restored afterwards.
    """
    spark = agg_df.sparkSession
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with changed_settings(spark, defaults):
        return start(
            agg_df.writeStream.outputMode("update").foreachBatch(
                _with_scratch_cleanup(handler)
            ),
            checkpoint,
        )


def _with_scratch_cleanup(
    handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return wrapper


@dataclass(frozen=True)
class BatchedTable:
    """An append-only Parquet table partitioned by batch id. A retried batch overwrites its own partition."""

    spark: SparkSession
    root: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        path = f"{self.root}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch id less than ``before``."""
        df = read_parquet_or_empty(
            self.spark, self.root, f"{self.schema}, batch bigint"
        )
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )
