"""Tests that a scratch scope deletes its own intermediate tables on exit and leaves others intact."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tillroll.parallel import run_concurrently
from tillroll.plans import layers, refresh
from tillroll.sources import files
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.streaming.runner import for_each_batch


def stored_file(spark):
    return materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()[0]


def test_scratch_scope_cleans_up_only_its_own_and_child_job_tables(spark):
    existing_path = stored_file(spark)
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        outer_path = stored_file(spark)
        with scratch_scope(spark):
            (inner_path,) = run_concurrently(spark, lambda: stored_file(spark))
            unrelated_path = pool.submit(stored_file, spark).result()
        assert files.exists(spark, outer_path) and not files.exists(spark, inner_path)
    assert [
        files.exists(spark, path)
        for path in (existing_path, unrelated_path, outer_path)
    ] == [True, True, False]


def test_failed_stage_cleans_up_scratch_tables(spark, lake, monkeypatch):
    paths = []

    def failing_build(*args):
        paths.append(stored_file(spark))
        raise OSError("A crash made up for the test")

    monkeypatch.setattr(layers, "build_gold", failing_build)
    with pytest.raises(OSError, match="made up"):
        refresh.run_gold_stage(lake, spark.range(0))
    assert not files.exists(spark, paths[0])


def test_stream_cleans_up_scratch_tables_for_each_batch(spark, tmp_path):
    input_dir, paths = str(tmp_path / "inbox"), []
    spark.range(4, numPartitions=2).write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )

    def process_batch(batch_df, batch_id):
        paths.extend(materialize(batch_df, "batch").inputFiles())

    for_each_batch(
        stream_df, process_batch, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert [files.exists(spark, path) for path in paths] == [False, False]
