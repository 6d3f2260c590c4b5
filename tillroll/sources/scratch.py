"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files
from tillroll.sources.writing import build_compressed_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access. It is deleted when the application exits."""
    return _new_path(_application_folder(spark, get_checkpoint_folder(spark)), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, and is also used to prepare lookup tables for joins with the invoice lines. Spark knows
    the actual size of a stored table, so it broadcasts a small one without shuffling the lines. A large one uses a
    shuffle join, where adaptive query execution splits skewed partitions; it can't do so directly above an aggregation.
    """
    return _store(rows, _table_path(rows.sparkSession, label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize`` and ``make_iteration_materializer`` tables on exit, even after an error.

    Use it around jobs that write their output elsewhere: DataFrames built on these tables can't be read afterwards.
    Tables created outside any scope last until the application exits. Each thread has its own scope.
    """
    with files.short_lived_folder(spark, get_checkpoint_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def make_iteration_materializer(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for iterative jobs. To bound storage, only the last two results stay readable."""
    paths = itertools.cycle([_table_path(spark, label), _table_path(spark, label)])
    return lambda rows: _store(rows, next(paths))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _table_path(spark: SparkSession, label: str) -> str:
    folder = _scope_folder.get()
    return _new_path(folder, label) if folder else new_scratch_path(spark, label)


def _new_path(folder: str, label: str) -> str:
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


def _store(rows: DataFrame, scratch_path: str) -> DataFrame:
    build_compressed_writer(rows).parquet(scratch_path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temporary_folder(spark, parent)
