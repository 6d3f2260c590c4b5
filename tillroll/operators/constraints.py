"""Warehouse constraint validation in Spark, since Parquet tables don't enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, VarcharType

from tillroll.functions.measures import total
from tillroll.operators.frames import filter_not_null, union_all
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse_schema import FOREIGN_KEYS, TABLES, TableSpec


def to_warehouse_columns(df: DataFrame) -> DataFrame:
    """Lowercase a gold table's column names and rename any metric columns to match the warehouse schema."""
    lowercased = df.toDF(*(name.lower() for name in df.columns))
    if "metrics" not in lowercased.columns:
        return lowercased
    return lowercased.withColumnsRenamed(
        {"metrics": "metric_name", "value": "metric_value"}
    )


def split_by_rules(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows cast to their declared types, and uncast rejected rows with their ``broken_rules``.

    Checks row-level constraints: not null, length, numeric range and, for each column in ``parents``, a foreign key
    to that table. Decimals are rounded half away from zero; strings are never truncated.
    """
    df = with_declared_columns(df, spec)
    columns = df.columns
    conditions = _build_violation_conditions(df, spec)
    for column, parent in (parents or {}).items():
        parent_key = col(f"_parent_{column}")
        keys = materialize(
            parent.select(col(column).alias(f"_parent_{column}")).distinct(),
            "parent-keys",
        )
        df = df.join(keys, col(column) == parent_key, "left")
        conditions[column, "reference"] = col(column).isNotNull() & parent_key.isNull()
    violations = concat_ws(
        ", ",
        *(
            when(is_violated, f"{column} {rule}")
            for (column, rule), is_violated in conditions.items()
        ),
    )
    valid = df.filter(violations == "").select(
        *(
            col(field.name).try_cast(field.read_type).alias(field.name)
            for field in spec.fields
        )
    )
    return valid, df.filter(violations != "").select(
        *columns, violations.alias("broken_rules")
    )


def split_by_unique_keys(
    df: DataFrame, spec: TableSpec, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that can be appended to ``existing``, and unique key violations with ``broken_rules``.

    Among rows with the same key, the one that sorts first is kept. Natural keys are checked before surrogate keys.
    """
    rejected = [df.limit(0)]
    for key in reversed([field.name for field in spec.fields if field.unique]):
        deduplicated = (
            df.groupBy(key).agg(F.min(struct(*df.columns)).alias("row")).select("row.*")
        )
        new_rows = materialize(
            deduplicated.join(existing, key, "left_anti").select(*df.columns),
            "new-members",
        )
        rejected.append(
            df.exceptAll(new_rows).withColumn("broken_rules", lit(f"{key} unique"))
        )
        df = new_rows
    return df, union_all(rejected)


def with_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add any declared columns missing from ``df`` as nulls."""
    missing_columns = {
        field.name: lit(None).cast(field.read_type)
        for field in spec.fields
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each unique, not-null, length and range constraint in the given gold tables."""
    return union_all(_count_table_violations(name, df) for name, df in tables.items())


def count_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows and distinct orphan keys per foreign key. Rows are aggregated by key before the join."""
    orphans = {
        name: filter_not_null(tables[key.child], key.column)
        .groupBy(key.column)
        .count()
        .join(tables[key.parent], key.column, "anti")
        for name, key in FOREIGN_KEYS.items()
    }
    counts = total("count").alias("orphan_rows"), F.count("*").alias("orphan_keys")
    return union_all(
        keys.agg(lit(name).alias("constraint_name"), *counts)
        for name, keys in orphans.items()
    )


def _count_table_violations(name: str, df: DataFrame) -> DataFrame:
    spec = TABLES[name]
    counts = {
        check: count_if(is_violated)
        for check, is_violated in _build_violation_conditions(df, spec).items()
    }
    for field in spec.fields:
        if field.unique:
            counts[field.name, "unique"] = F.count(field.name) - count_distinct(
                field.name
            )
    findings = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for (column, rule), count in counts.items()
    ]
    display_name = name.removeprefix("dim_").removesuffix("_all")
    return df.agg(array(*findings).alias("findings")).select(
        lit(display_name).alias("table_name"), inline("findings")
    )


def _build_violation_conditions(
    df: DataFrame, spec: TableSpec
) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) pair to a condition that is true when a row violates it."""
    conditions = {}
    for field in spec.fields:
        if field.name not in df.columns:
            continue
        value = col(field.name)
        declared_type = field.data_type
        if field.required:
            conditions[field.name, "not_null"] = value.isNull()
        if isinstance(declared_type, VarcharType):
            conditions[field.name, "length"] = length(value) > declared_type.length
        elif (
            isinstance(declared_type, NumericType)
            and declared_type != df.schema[field.name].dataType
        ):
            conditions[field.name, "range"] = (
                value.isNotNull() & value.try_cast(declared_type).isNull()
            )
    return conditions
