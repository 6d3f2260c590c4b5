"""Test that incremental loads are idempotent and produce the same tables regardless of how deliveries are batched."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql
from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.functions.times import timestamp_literal
from tillroll.plans import incremental
from tillroll.queries import get_reference_sql
from tillroll.sources import files
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.tables import read_lines, read_table

JANUARY = date(2023, 1, 5)
FEBRUARY = date(2023, 2, 1)
LATER = date(2023, 2, 9)


@pytest.fixture
def days(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "day date, shop string, n int",
        ["day", "shop"],
        "day",
        snapshot_every=3,
    )
    table.upsert(
        spark.createDataFrame(
            [(JANUARY, "a", 1), (FEBRUARY, "a", 2), (FEBRUARY, None, 3)], table.schema
        )
    )
    return table


def get_parquet_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


def count_appended_rows(mtimes_before, root):
    """Count the rows in new Parquet files under ``root``, asserting that existing files are unchanged."""
    mtimes_after = get_parquet_mtimes(root)
    assert mtimes_before and mtimes_before.items() <= mtimes_after.items()
    return sum(
        pq.read_metadata(path).num_rows
        for path in mtimes_after.keys() - mtimes_before.keys()
    )


@contextmanager
def unreadable(paths):
    """Fills the files with zeros for a while, damage made up for the test, so that whatever reads them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_upsert_writes_only_incoming_rows(spark, days):
    mtimes_before = get_parquet_mtimes(days.root)
    days.upsert(
        spark.createDataFrame([(FEBRUARY, None, 30), (LATER, "a", 4)], days.schema)
    )
    assert collect_sorted_rows(days.read()) == [
        (JANUARY, "a", 1),
        (FEBRUARY, None, 30),
        (FEBRUARY, "a", 2),
        (LATER, "a", 4),
    ]
    assert collect_sorted_rows(days.read([date(2023, 1, 1)])) == [(JANUARY, "a", 1)]
    assert count_appended_rows(mtimes_before, days.root) == 2


def test_upsert_keeps_latest_row_across_snapshots_and_reuses_directories(spark, days):
    for n in range(10, 18):
        days.upsert(spark.createDataFrame([(JANUARY, "a", n)], days.schema))
        assert collect_sorted_rows(days.read(), "n") == [(2,), (3,), (n,)]
    assert len(list(Path(days.root).glob("rows/*"))) == 6


def test_interrupted_upsert_causes_no_data_loss(spark, days, monkeypatch):
    def fail_write(*_):
        raise OSError("A crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_marker", fail_write)
        days.upsert(spark.createDataFrame([(LATER, "a", 4)], days.schema))
    assert collect_sorted_rows(days.read(), "n") == [(1,), (2,), (3,)]
    days.upsert(spark.createDataFrame([(JANUARY, "a", 10)], days.schema))
    assert collect_sorted_rows(days.read(), "n") == [(2,), (3,), (10,)]


def test_merge_products_is_idempotent(spark, awkward_shop, tmp_path):
    dimension = incremental.product_dimension_table(spark, str(tmp_path))
    lines_df = read_lines(spark, awkward_shop)
    incremental.import_legacy_products(
        dimension, read_table(spark, awkward_shop, "prior_product")
    )
    assert {"inserted", "updated"} == {
        row.action for row in incremental.merge_products(dimension, lines_df).collect()
    }
    merged_rows = collect_sorted_rows(dimension.read())
    assert incremental.merge_products(dimension, lines_df).isEmpty()
    assert incremental.merge_products(
        dimension, make_bronze_df(spark, [{"description": None}])
    ).isEmpty()
    assert collect_sorted_rows(dimension.read()) == merged_rows


def test_extend_dates_is_idempotent(spark, awkward_shop, warehouse):
    warehouse.replace(
        "dim_date", read_table(spark, awkward_shop, "prior_date").distinct()
    )
    lines_df = make_bronze_df(
        spark,
        [
            {"invoicedate": text}
            for text in ("5/6/2023 7:08", "1/2/2023 9:00", "1/1/2020 0:00", "?")
        ],
    )
    for _ in range(2):
        incremental.extend_dates(warehouse, lines_df)
    date_rows = collect_sorted_rows(
        warehouse.table("dim_date"), "dateid", "invoicedate"
    )
    assert date_rows[2:] == [
        (7, datetime(2023, 1, 2, 9)),
        (8, datetime(2023, 5, 6, 7, 8)),
        (9, datetime(2020, 1, 1)),
    ]


def test_merge_deliveries_is_order_independent_and_idempotent(
    spark, awkward_shop, tmp_path
):
    table = incremental.delivered_lines_table(spark, str(tmp_path))
    lines_df = read_lines(spark, awkward_shop)
    for weekdays in ([5, 6], [0, 1, 2], [2, 3, 4], [5, 6]):
        incremental.merge_deliveries(
            table, lines_df.filter(F.weekday("data_ingestao").isin(weekdays))
        )
    current_df = incremental.read_current_lines(table).drop("fonte_arquivos")
    assert_matches_sql(
        current_df, get_reference_sql("resent_lines_merge"), awkward_shop
    )


def test_merge_deliveries_reads_only_month_partitions_with_matching_invoices(
    spark, tmp_path
):
    deliveries = [
        ("1", datetime(2023, 1, 3)),
        ("2", datetime(2023, 2, 3)),
        ("2", datetime(2023, 3, 3)),
    ]
    lines_df = make_bronze_df(
        spark,
        [
            {"invoiceno": invoice, "data_ingestao": ingested_at}
            for invoice, ingested_at in deliveries
        ],
    )
    table = incremental.delivered_lines_table(spark, str(tmp_path))
    incremental.merge_deliveries(table, lines_df.filter("line_id < 30"))
    with unreadable(tmp_path.glob("rows/*/*2023-01*/*.parquet")):
        incremental.merge_deliveries(table, lines_df.filter("line_id = 30"))
    assert collect_sorted_rows(
        incremental.read_current_lines(table), "line_id", "replaced_lines"
    ) == [(10, 0), (30, 1)]


def test_restatement_adds_late_arriving_line_to_its_invoice_exactly_once(
    spark, tmp_path
):
    late_ingestion_time = datetime(2023, 4, 1)
    lines_df = make_bronze_df(
        spark,
        [
            {},
            {"invoicedate": "2/1/2023 9:00"},
            {"invoicedate": "2/2/2023 9:00"},
            {"invoicedate": "2/1/2023 9:00", "data_ingestao": late_ingestion_time},
            {"invoicedate": "3/31/2023 9:00", "data_ingestao": late_ingestion_time},
        ],
    )
    report = incremental.daily_report_table(spark, str(tmp_path))
    is_recent = col("data_ingestao") == timestamp_literal(late_ingestion_time)
    incremental.initialise_daily_sales(report, lines_df.filter(~is_recent))
    for _ in range(2):
        mtimes_before = get_parquet_mtimes(tmp_path / "rows")
        with unreadable(tmp_path.glob("subtotals/rows/*/*2023-01*/*.parquet")):
            incremental.restate_daily_sales(report, lines_df.filter(is_recent))
        assert count_appended_rows(mtimes_before, tmp_path / "rows") == 2
    assert collect_sorted_rows(report.read()) == [
        (date(2023, 1, 2), 1, 2.5, 2.5, "untouched"),
        (date(2023, 2, 1), 1, 5.0, 2.5, "restated"),
        (date(2023, 2, 2), 1, 2.5, 2.5, "untouched"),
        (date(2023, 3, 31), 1, 2.5, None, "new"),
    ]


def test_late_arriving_line_splits_existing_scd2_version(spark, tmp_path):
    country_events = [
        (1, "Avalon"),
        (2, "Brill"),
        (4, "Brill"),
        (5, "Brill"),
        (3, "Avalon"),
    ]
    lines_df = make_bronze_df(
        spark,
        [
            {"invoicedate": f"1/{day}/2023 0:00", "country": country}
            for day, country in country_events
        ],
    )
    history = incremental.customer_history_table(spark, str(tmp_path))
    is_recent = col("line_id") == 50
    incremental.initialise_country_history(history, lines_df.filter(~is_recent))
    assert collect_sorted_rows(
        history.read(), "version_no", "country", "line_count"
    ) == [(1, "Avalon", 1), (2, "Brill", 3)]
    for changed_versions in (3, 0):
        mtimes_before = get_parquet_mtimes(tmp_path / "rows")
        incremental.update_country_history(history, lines_df, is_recent)
        assert count_appended_rows(mtimes_before, tmp_path / "rows") == changed_versions
    versions_df = history.read().select(
        "version_no", "country", F.day("valid_from"), F.day("valid_to"), "line_count"
    )
    assert collect_sorted_rows(versions_df) == [
        (1, "Avalon", 1, 2, 1),
        (2, "Brill", 2, 3, 1),
        (3, "Avalon", 3, 4, 1),
        (4, "Brill", 4, None, 2),
    ]


def test_country_history_is_independent_of_batching(spark, awkward_shop, tmp_path):
    history = incremental.customer_history_table(spark, str(tmp_path))
    lines_df = read_lines(spark, awkward_shop)
    weekday = F.weekday("data_ingestao")
    for first_day, last_day in ((0, 1), (2, 3), (4, 6)):
        incremental.update_country_history(
            history, lines_df.filter(weekday <= last_day), weekday >= first_day
        )
    versions_df = history.read().drop("last_time", "last_line_id")
    assert_matches_sql(
        versions_df, get_reference_sql("customer_country_history"), awkward_shop
    )
