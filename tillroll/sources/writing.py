"""Helpers for writing Parquet tables."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

PARQUET_VERSION_KEY = "parquet.writer.version"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Maximum open files per task, and the bytes buffered per file.
MAX_CONCURRENT_WRITERS = 32
ROW_GROUP_BYTES = 16 << 20

_active_writes: Counter[SparkSession] = Counter()
_lock = Lock()


def build_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer using Zstandard and Parquet v2 delta encodings, unless the session sets a codec or version.

    Delta encoding stores increasing values such as line ids in a few bits each.
    """
    conf = df.sparkSession.conf
    writer = df.write.option(
        "compression", conf.get("spark.sql.parquet.compression.codec", "zstd")
    )
    return writer.option(PARQUET_VERSION_KEY, conf.get(PARQUET_VERSION_KEY, "v2"))


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, mode: str = "error", **options: str
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``, which should have low cardinality.

    By default Spark sorts each task's rows by partition value, spilling to disk if needed. Here a task keeps a writer
    open per partition instead, and sorts the remaining rows only once it reaches ``MAX_CONCURRENT_WRITERS``.
    """
    writer = (
        build_compressed_writer(df)
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .options(**options)
    )
    with _enable_concurrent_writers(df.sparkSession):
        writer.parquet(path, mode=mode, partitionBy=partition_col)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers unless already configured. Threads share the setting, so it is reference-counted."""
    with _lock:
        manages_conf = (
            spark in _active_writes
            or spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
        )
        if manages_conf:
            spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
