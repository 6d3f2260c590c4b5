"""Incremental ingestion of exports into bronze, instead of a nightly full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.parallel import run_concurrently
from tillroll.plans.layers import SOURCE_LABEL, get_accepted_lines, get_rejected_lines
from tillroll.sources.exports import read_records, scan_exports
from tillroll.sources.lake import BRONZE_LINES, REJECTED_LINES, Lake
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.runner import BatchedTable, for_each_batch

# Each batch gets its own id range, so line ids stay unique and follow arrival order.
IDS_PER_BATCH = 1 << 42


def get_streaming_bronze_table(lake: Lake) -> BatchedTable:
    """Return the lake's bronze table as a streaming sink."""
    schema = f"{SCHEMAS['invoice_lines']}, file_name string, line_no bigint"
    return BatchedTable(lake.spark, lake.path(BRONZE_LINES), schema)


def get_streaming_quarantine_table(lake: Lake) -> BatchedTable:
    """Return the lake's table of rejected lines as a streaming sink."""
    schema = "file_name string, line_no bigint, reason string, text string"
    return BatchedTable(lake.spark, lake.path(REJECTED_LINES), schema)


def ingest_new_exports(
    lake: Lake,
    source: str,
    checkpoint: str,
    source_label: str = SOURCE_LABEL,
    line_end: str = "\n",
) -> StreamingQuery:
    """Append each export under ``source`` to bronze exactly once, and quarantine its malformed lines.

    Exports must appear atomically, so write them elsewhere and then move them into ``source``.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = read_records(batch_df, ids_after=batch_id * IDS_PER_BATCH)
        run_concurrently(
            lake.spark,
            lambda: get_streaming_bronze_table(lake).write(
                get_accepted_lines(records, source_label), batch_id
            ),
            lambda: get_streaming_quarantine_table(lake).write(
                get_rejected_lines(records), batch_id
            ),
        )

    return for_each_batch(
        scan_exports(lake.spark.readStream, source, line_end), ingest_batch, checkpoint
    )
