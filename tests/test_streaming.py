"""Tests for streaming jobs with out-of-order input and a failure between the sink write and the checkpoint commit."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.samples import WORKED_EXAMPLE, collect_sorted_rows, write_export
from tillroll.queries import get_reference_sql
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming import aggregates, alerts, facts, ingest
from tillroll.streaming.backfill import backfill
from tillroll.streaming.runner import BatchedTable, read_parquet_stream


def run_with_sink_failure(start_query):
    """Run a query whose sink fails after writing, so the micro-batch is replayed on restart."""

    def inject_failure(write_fn):
        def write_and_fail(*args):
            write_fn(*args)
            raise OSError("A crash made up for the test")

        return write_and_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", inject_failure(KeyedTable.upsert))
        patch.setattr(BatchedTable, "write", inject_failure(BatchedTable.write))
        start_query().awaitTermination()


@pytest.fixture
def stream(spark, configure, awkward_shop, tmp_path):
    """Stream a table's shuffled edge-case rows to a job in two batches. The second fails once and is retried."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run_job(job, table_name="invoice_lines"):
        rows = pq.read_table(table_path(awkward_shop, table_name))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def start_query():
            return job(
                read_parquet_stream(spark, str(input_dir), table_name),
                str(tmp_path / "checkpoint"),
            )

        pq.write_table(rows[len(rows) // 2 :], input_dir / "first.parquet")
        start_query().awaitTermination()
        pq.write_table(rows[: len(rows) // 2], input_dir / "second.parquet")
        run_with_sink_failure(start_query)
        start_query().awaitTermination()

    return run_job


@pytest.mark.parametrize(
    ("name", "describe", "job", "source"),
    [
        (
            "stream_daily_sales",
            aggregates.daily_sales_table,
            aggregates.maintain_daily_sales,
            "invoice_lines",
        ),
        (
            "stream_dim_product",
            aggregates.product_table,
            aggregates.maintain_products,
            "invoice_lines",
        ),
        (
            "stream_quick_cancellations",
            alerts.alert_table,
            alerts.alert_quick_cancellations,
            "invoice_lines",
        ),
        (
            "stream_run_log_health",
            aggregates.health_table,
            aggregates.maintain_health,
            "run_log",
        ),
    ],
)
def test_sink_table_matches_reference_sql(
    spark, stream, awkward_shop, tmp_path, name, describe, job, source
):
    table = describe(spark, str(tmp_path / "table"))
    stream(partial(job, table), source)
    assert not table.read().isEmpty()
    assert_matches_sql(
        table.read().drop("batch_id"), get_reference_sql(name), awkward_shop
    )


def test_fact_routing_matches_reference_sql(spark, stream, awkward_shop, tmp_path):
    table = facts.get_streaming_facts_table(spark, str(tmp_path / "table"))
    stream(
        partial(
            facts.route_facts, table, read_table(spark, awkward_shop, "prior_country")
        )
    )
    assert_matches_sql(
        table.read(), get_reference_sql("stream_fact_routing"), awkward_shop
    )


def test_backfill_uses_one_state_store_per_core_and_preserves_session_conf(
    spark, configure, awkward_shop, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    table = aggregates.health_table(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    queries = []

    def job(run_log_df, checkpoint):
        queries.append(aggregates.maintain_health(table, run_log_df, checkpoint))
        return queries[-1]

    backfill(
        read_table(spark, awkward_shop, "run_log"),
        "run_log",
        "data_execucao",
        job,
        instalments=2,
    )
    state_store_counts = [
        query.lastProgress.stateOperators[0].numShufflePartitions for query in queries
    ]
    assert state_store_counts == [spark.sparkContext.defaultParallelism] * 2
    assert spark.conf.getAll == original_conf


def test_each_export_is_ingested_exactly_once(lake, tmp_path):
    start_query = partial(
        ingest.ingest_new_exports,
        lake,
        str(tmp_path / "inbox"),
        str(tmp_path / "checkpoint"),
    )
    write_export(tmp_path / "inbox" / "b.csv", WORKED_EXAMPLE[:2])
    start_query().awaitTermination()
    write_export(tmp_path / "inbox" / "a.csv", ["cut,short", WORKED_EXAMPLE[2]])
    run_with_sink_failure(start_query)
    for _ in range(2):
        start_query().awaitTermination()
    ingested_rows = collect_sorted_rows(
        ingest.get_streaming_bronze_table(lake).read(),
        "line_id",
        "file_name",
        "line_no",
    )
    assert [row[1:] for row in ingested_rows] == [
        ("b.csv", 2),
        ("b.csv", 3),
        ("a.csv", 3),
    ]
    assert collect_sorted_rows(ingest.get_streaming_quarantine_table(lake).read()) == [
        ("a.csv", 2, "bad_shape", "cut,short")
    ]
