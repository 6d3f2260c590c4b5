"""Helpers for running NumPy and Arrow code on executors in size-limited batches.

The first use of the map functions sets a byte limit for Arrow batches, unless the session already configures one.
"""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillroll.sources import files
from tillroll.sources.scratch import new_scratch_path

# Spark's default lets a text batch reach tens of megabytes, and the JVM and Python each hold several copies of it.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_LIMIT = "4m"


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to each batch of ``column`` through an Arrow UDF. The other columns stay in the JVM.

    Each task gets its own copy of ``func``, so it can keep state across batches.
    """
    _prepare_executors(spark)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        _release_memory()

    return process_batches(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the executors."""
    _prepare_executors(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def sanitize_text(col_name: str) -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list and the final end offset, relative to the first element."""
    offsets = _raw_offsets(values)
    return (offsets - offsets[0]).astype(np.int64)


def get_data_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``texts``."""
    offsets = _raw_offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def balanced_ranges(offsets: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive ranges of similar total size, each exceeding ``limit`` by at most one item."""
    num_ranges = max(1, -(-int(offsets[-1]) // limit))
    split_points = np.searchsorted(
        offsets, offsets[-1] * np.arange(1, num_ranges) / num_ranges
    )
    boundaries = np.unique(
        np.concatenate([[0], split_points, [len(offsets) - 1]])
    ).tolist()
    return list(zip(boundaries, boundaries[1:]))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _raw_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    dtype = np.int64 if is_large else np.int32
    return np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)[
        values.offset :
    ]


def _release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_executors(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_LIMIT)
    _ship_library(spark)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. A no-op when run from an archive, as ``--py-files`` ships that."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = files.qualify_path(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
