"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# These columns depend on when or how a job ran, so a reference query cannot reproduce them.
NONDETERMINISTIC_COLUMNS = {
    "data_ingestao",
    "created_at",
    "fact_id",
    "data_execucao",
    "tempo_segundos",
}


def get_query_plan(df: DataFrame) -> str:
    """Return the plan that ``explain("formatted")`` would print. Thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order and float rounding error."""
    expected = run_sql(query, data_dir)
    actual = df.drop(*(NONDETERMINISTIC_COLUMNS - set(expected.column_names))).toArrow()
    assert actual.column_names == expected.column_names
    assert _kinds(actual) == _kinds(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _kinds(table: pa.Table) -> list:
    return [
        [field.type.value_type] if pa.types.is_list(field.type) else field.type
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
