from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import WORKED_EXAMPLE, collect_sorted_rows, write_export
from tillroll.plans import refresh, update
from tillroll.sources.lake import BRONZE_LINES, SILVER_LINES
from tillroll.sources.tables import read_lines


def test_update_does_not_join_or_sort_all_lines(
    shop, lake, warehouse, tmp_path, joined_lines, write_sorts
):
    refresh.refresh(read_lines(lake.spark, shop), lake, warehouse)
    update.update(
        write_export(tmp_path / "inbox" / "new.csv", WORKED_EXAMPLE), lake, warehouse
    )
    assert 20 <= sum(joined_lines) < 100
    assert write_sorts and not any(write_sorts)
    silver_df = lake.read(SILVER_LINES)
    assert silver_df.count() == 1015 + len(WORKED_EXAMPLE)
    assert set(
        collect_sorted_rows(
            silver_df.filter("stockcode IN ('P20', 'P99')"), "description"
        )
    ) == {("MUG 20",), ("MUG 99",)}


def test_resumed_refresh_does_not_join_or_sort_all_lines(
    shop, lake, warehouse, joined_lines, write_sorts
):
    lines_df = read_lines(lake.spark, shop)
    refresh.run_bronze_stage(lake, lines_df, run_id="nightly")
    refresh.run_silver_stage(lake, run_id="nightly")
    refresh.refresh(lines_df, lake, warehouse, run_id="nightly")
    assert len(joined_lines) == 1 and 20 <= joined_lines[0] < 100
    assert write_sorts == [False, False]
    assert warehouse.table("fact_all").count() == 1015


def test_refresh_writes_line_ids_with_delta_encoding(shop, lake):
    refresh.run_bronze_stage(lake, read_lines(lake.spark, shop))
    refresh.run_silver_stage(lake)
    for table in (BRONZE_LINES, SILVER_LINES):
        line_id_chunks = [
            pq.read_metadata(path).row_group(0).column(0)
            for path in Path(lake.path(table)).rglob("*.parquet")
        ]
        assert sum(chunk.num_values for chunk in line_id_chunks) == 1015
        assert all("DELTA_BINARY_PACKED" in chunk.encodings for chunk in line_id_chunks)
