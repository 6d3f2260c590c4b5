"""Backfill a streaming job by replaying historical data in chunks, in its original arrival order."""

import math
from collections.abc import Callable
from itertools import pairwise
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, width_bucket, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import changed_settings
from tillroll.sources import files
from tillroll.sources.exports import restore_exports
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.writing import write_partitioned
from tillroll.streaming.runner import MAX_BATCH_BYTES, read_parquet_stream

# Maximum input bytes per state store partition in one batch.
BYTES_PER_STORE = 32 << 20


def backfill(
    history_df: DataFrame,
    table: str,
    arrival_col: str,
    job: Callable[[DataFrame, str], StreamingQuery],
    instalments: int = 3,
) -> None:
    """Replay ``history_df`` (rows of ``table``) through ``job(stream, checkpoint)`` in equal ranges of ``arrival_col``.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = history_df.sparkSession
    staging_dir = new_scratch_path(spark, "instalments")
    bucketed_df = history_df.withColumn(
        "instalment", _bucket_by_time(history_df, arrival_col, instalments)
    )
    write_partitioned(bucketed_df, staging_dir, "instalment")
    _replay_staged_batches(
        spark,
        staging_dir,
        instalments,
        lambda input_dir, checkpoint: job(
            read_parquet_stream(spark, input_dir, table), checkpoint
        ),
    )


def backfill_exports(
    archive: DataFrame, job: Callable[[str, str], StreamingQuery], instalments: int = 2
) -> None:
    """Replay archived exports through ``job(input_dir, checkpoint)`` as whole files, in file name order."""
    staging_dir = new_scratch_path(archive.sparkSession, "exports")
    restore_exports(archive, staging_dir)
    _replay_staged_batches(archive.sparkSession, staging_dir, instalments, job)


def _replay_staged_batches(
    spark: SparkSession,
    staging_dir: str,
    instalments: int,
    job: Callable[[str, str], StreamingQuery],
) -> None:
    input_dir = new_scratch_path(spark, "inbox")
    checkpoint = new_scratch_path(spark, "checkpoint")
    subdirs = files.list_subfolders(spark, staging_dir)
    bounds = [i * len(subdirs) // instalments for i in range(instalments + 1)]
    chunks = [subdirs[start:end] for start, end in pairwise(bounds)]
    sizes = [
        sum(
            files.get_folder_size(spark, quote(f"{staging_dir}/{name}"))
            for name in chunk
        )
        for chunk in chunks
    ]
    conf = _get_state_store_conf(spark, min(max(sizes), MAX_BATCH_BYTES))
    for chunk in chunks:
        for name in chunk:
            files.move_into(spark, f"{staging_dir}/{name}", input_dir)
        if chunk:
            with changed_settings(spark, conf):
                query = job(input_dir, checkpoint)
            query.awaitTermination()


def _get_state_store_conf(spark: SparkSession, batch_bytes: int) -> dict[str, str]:
    """Choose the shuffle partition count, which permanently fixes a stream's number of state stores.

    Small batches gain nothing from more than one store per core. Large batches need more, since each task holds all
    of its partition's keys for the batch in memory.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    return {
        conf_key: str(
            max(
                min(cores, int(spark.conf.get(conf_key))),
                math.ceil(batch_bytes / BYTES_PER_STORE),
            )
        )
    }


def _bucket_by_time(df: DataFrame, time_col: str, count: int) -> Column:
    day = unix_date(col(time_col).cast("date"))
    min_day, max_day = df.agg(zeroifnull(F.min(day)), zeroifnull(F.max(day))).first()
    return width_bucket(day, lit(min_day), lit(max_day + 1), count)
