"""Fixtures that provide synthetic retail data, simulate tables too large to broadcast, and track data movement."""

import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests import samples
from tests.comparison import get_query_plan
from tillroll.operators import cleaning


@pytest.fixture(scope="session")
def shop(tmp_path_factory) -> str:
    """Write 1,000 lines over three months (20 with bad descriptions), plus 5 duplicates and 10 re-ingested lines."""
    lines = [
        {
            "invoiceno": str(i // 10),
            "stockcode": f"P{i % 100}",
            "description": f"MUG {i % 100}" if i < 980 else ("typo", None)[i % 2],
            "customerid": i // 10 % 7,
            "invoicedate": f"{i // 400 + 1}/2/2023 9:00",
            "data_ingestao": datetime(2023, i // 400 + 1, 3),
        }
        for i in range(1000)
    ]
    resent_lines = [
        {**line, "data_ingestao": datetime(2023, 2, 3)} for line in lines[10:20]
    ]
    rows = samples.make_line_rows([*lines, *lines[:5], *resent_lines])
    return samples.write_data_dir(
        tmp_path_factory.mktemp("shop"), {"invoice_lines": rows}
    )


@pytest.fixture
def large_tables(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture
def joined_lines(large_tables, monkeypatch) -> list[int]:
    """Record the number of input lines for each join with the product catalogue."""
    row_counts = []
    original_look_up = cleaning.look_up

    def look_up_spy(df, *args):
        row_counts.append(df.count())
        return original_look_up(df, *args)

    monkeypatch.setattr(cleaning, "look_up", look_up_spy)
    return row_counts


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Record the source directory name of each file scan in the plan of a Parquet write, collect or count."""
    scanned_dirs, df_class = [], type(spark.range(0))

    def patch_action(cls, method_name, get_df=lambda df: df):
        original_action = getattr(cls, method_name)

        def action_spy(self, *args, **kwargs):
            scanned_dirs.extend(
                re.findall(
                    r"Location: \w+ \[.*/([^/]+?)(?:-[0-9a-f]{12})?\]",
                    get_query_plan(get_df(self)),
                )
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, action_spy)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_action(df_class, "collect")
    patch_action(df_class, "count")
    return scanned_dirs


@pytest.fixture
def write_sorts(spark, monkeypatch) -> list[bool]:
    """Record, at each partitioned write, whether Spark plans a sort for a probe insert under the current config."""
    probe_table = f"probe_{uuid.uuid4().hex}"
    sort_flags = []
    original_parquet = DataFrameWriter.parquet
    spark.sql(
        f"CREATE TABLE {probe_table} (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )

    def parquet_spy(writer, *args, **kwargs):
        if kwargs.get("partitionBy"):
            sort_flags.append(
                "Sort"
                in spark.sql(
                    f"EXPLAIN INSERT INTO {probe_table} SELECT id, id % 2 FROM range(9)"
                ).first()[0]
            )
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return sort_flags
