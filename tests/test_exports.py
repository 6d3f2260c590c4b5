from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparison import get_query_plan
from tests.samples import collect_sorted_rows, write_export
from tillroll.functions.csv_fields import NULL_TOKENS
from tillroll.plans.layers import ingest_exports
from tillroll.sources.exports import (
    ENCODING,
    HEADER,
    read_records,
    restore_exports,
    scan_exports,
)
from tillroll.sources.lake import BRONZE_LINES, REJECTED_LINES
from tillroll.sources.tables import SCHEMAS


def sale(invoice, description="MUG"):
    return f"{invoice},P1,{description},2,1/2/2023 9:00,1.5,7.0,Avalon"


def test_ingest_casts_columns_and_adds_metadata(lake, tmp_path):
    source = write_export(
        tmp_path / "in" / "day.csv", [sale(1, '" CAFÉ, 9"" \\"')], line_end="\r\n"
    )
    assert (
        ingest_exports(
            lake, source, "till 4", datetime(2023, 3, 12, 2, 30), line_end="\r\n"
        )
        == 1
    )
    assert lake.read(BRONZE_LINES).first().asDict() == {
        "line_id": 2,
        "file_name": "day.csv",
        "line_no": 2,
        "invoiceno": "1",
        "stockcode": "P1",
        "description": ' CAFÉ, 9" \\',
        "quantity": 2,
        "invoicedate": "1/2/2023 9:00",
        "unitprice": Decimal("1.5"),
        "customerid": 7,
        "country": "Avalon",
        "data_ingestao": datetime(2023, 3, 12, 2, 30),
        "fonte_arquivos": "till 4",
    }


def test_only_exact_null_tokens_are_parsed_as_null(lake, tmp_path):
    non_null_tokens = ["none", "NA ", "Null", "-"]
    fields = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS), *non_null_tokens]
    ingest_exports(
        lake,
        write_export(tmp_path / "in" / "day.csv", [sale(1, field) for field in fields]),
    )
    descriptions = [
        description
        for _, description in collect_sorted_rows(
            lake.read(BRONZE_LINES), "line_no", "description"
        )
    ]
    assert descriptions == [None] * 2 * len(NULL_TOKENS) + non_null_tokens


def test_rejected_lines_preserve_source_line_numbers(lake, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [sale(1), "", '2,P1,"TRAY, OV', HEADER, "", sale(3)]
    ingest_exports(lake, write_export(tmp_path / "in" / "shop 1+2%.csv", lines))
    assert collect_sorted_rows(lake.read(BRONZE_LINES), "line_no", "invoiceno") == [
        (2, "1"),
        (7, "3"),
    ]
    assert collect_sorted_rows(lake.read(REJECTED_LINES)) == [
        ("shop 1+2%.csv", 4, "bad_shape", '2,P1,"TRAY, OV'),
        ("shop 1+2%.csv", 5, "bad_number", HEADER),
    ]


def test_line_numbers_follow_file_order_across_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    row_counts = {"b.csv": 300, "a.csv": 7, "c.csv": 90}
    for name, row_count in row_counts.items():
        write_export(
            tmp_path / name,
            [sale(f"{name}:{line_no}") for line_no in range(2, row_count + 2)],
        )
    raw_df = scan_exports(spark.read, str(tmp_path))
    assert raw_df.select("path", "split_start").distinct().count() > 10
    records = [
        row[1:]
        for row in collect_sorted_rows(
            read_records(raw_df), "line_id", "file_name", "line_no", "invoiceno"
        )
    ]
    assert records == [
        (name, n, f"{name}:{n}")
        for name in sorted(row_counts)
        for n in range(2, row_counts[name] + 2)
    ]


def test_line_numbering_does_not_shuffle_or_materialize_lines(
    spark, like_a_cluster, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    records_df = read_records(
        scan_exports(
            spark.read, write_export(tmp_path / "a.csv", list(map(sale, range(1000))))
        )
    )
    materialized_df = spark.read.parquet(
        *(path for path in records_df.inputFiles() if not path.endswith("a.csv"))
    )
    assert "hashpartitioning" not in get_query_plan(
        records_df
    ) and "BroadcastHashJoin LeftOuter BuildRight" in get_query_plan(records_df)
    assert records_df.count() == 1000 and 10 < materialized_df.count() < 50
    configure({"spark.sql.files.maxPartitionBytes": "2500"})
    with pytest.raises(SparkRuntimeException, match="splits changed"):
        records_df.select("line_no").collect()


def test_same_named_files_in_different_directories_are_numbered_separately(
    spark, tmp_path
):
    for day in ("monday", "tuesday"):
        write_export(tmp_path / day / "export.csv", [sale(day)])
    records_df = read_records(scan_exports(spark.read, str(tmp_path)))
    assert collect_sorted_rows(records_df, "line_id", "line_no", "invoiceno") == [
        (2, 2, "monday"),
        (4, 2, "tuesday"),
    ]


def test_large_archived_export_is_restored_as_part_files_and_read_as_one_file(
    spark, like_a_cluster, tmp_path
):
    lines = [HEADER, *(sale(line_no, "CRÈME") for line_no in range(2, 500))]
    archive_rows = [
        (3 * position, "big.csv", line.encode(ENCODING))
        for position, line in enumerate(lines)
    ]
    target = tmp_path / "restored"
    restore_exports(
        spark.createDataFrame(archive_rows[::-1], SCHEMAS["invoice_csv"]), str(target)
    )
    part_files = sorted(target.glob("*/part-*"))
    assert len(part_files) > 1
    assert b"".join(part.read_bytes() for part in part_files) == b"".join(
        line + b"\n" for _, _, line in archive_rows
    )
    records_df = read_records(scan_exports(spark.read, str(target)))
    assert collect_sorted_rows(records_df, "file_name", "line_no", "invoiceno") == [
        ("big.csv", n, str(n)) for n in range(2, 500)
    ]
