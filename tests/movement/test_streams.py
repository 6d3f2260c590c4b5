from tests import samples
from tests.comparison import assert_matches_sql
from tillroll.queries import all_queries, get_reference_sql
from tillroll.sources.tables import read_lines
from tillroll.streaming import aggregates, alerts, backfill


def run_backfill(job, table, data_dir):
    """Backfill ``table`` from all lines in ``data_dir`` and return the streaming query for each chunk."""
    queries = []

    def start_query(lines_df, checkpoint):
        queries.append(job(table, lines_df, checkpoint))
        return queries[-1]

    backfill.backfill(
        read_lines(table.spark, data_dir), "invoice_lines", "data_ingestao", start_query
    )
    return queries


def test_large_backfill_chunks_use_more_state_store_partitions(
    spark, configure, shop, tmp_path, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(backfill, "BYTES_PER_STORE", 2000)
    table = aggregates.daily_sales_table(spark, str(tmp_path))
    queries = run_backfill(aggregates.maintain_daily_sales, table, shop)
    assert all(
        query.lastProgress.stateOperators[0].numShufflePartitions > 1
        for query in queries
    )
    assert_matches_sql(
        table.read().drop("batch_id"), get_reference_sql("stream_daily_sales"), shop
    )


def test_product_stream_aggregates_without_sorting(
    spark, awkward_shop, tmp_path, capsys
):
    table = aggregates.product_table(spark, str(tmp_path))
    run_backfill(aggregates.maintain_products, table, awkward_shop)[-1].explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Sort" not in plan
    assert_matches_sql(
        table.read(), get_reference_sql("stream_dim_product"), awkward_shop
    )


def test_cancellation_alerts_join_only_candidate_sales(spark, tmp_path, monkeypatch):
    sales = [
        {"stockcode": f"P{i}", "customerid": 7, "invoicedate": "1/2/2023 23:00"}
        for i in range(1000)
    ]
    returns = [
        {**sale, "invoiceno": "C1", "quantity": -1, "invoicedate": "1/3/2023 9:00"}
        for sale in sales[:5]
    ]
    data_dir = samples.write_data_dir(
        tmp_path, {"invoice_lines": samples.make_line_rows([*sales, *returns])}
    )
    row_counts = []
    original_join = alerts.cancelled_within_a_day

    def join_spy(sales_df, returns_df):
        row_counts.append(sales_df.count())
        return original_join(sales_df, returns_df)

    monkeypatch.setattr(alerts, "cancelled_within_a_day", join_spy)
    result_df = all_queries()["stream_quick_cancellations"](spark, data_dir)
    assert result_df.count() == 5
    assert_matches_sql(
        result_df, get_reference_sql("stream_quick_cancellations"), data_dir
    )
    assert 5 <= max(row_counts) < 100
