"""Warehouse backends for publishing gold tables: a Spark catalog database or an external JDBC database."""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.sources import files
from tillroll.sources.warehouse_schema import TableSpec
from tillroll.sources.writing import build_compressed_writer

# Maps each line-level table to the numeric partition column used for parallel JDBC reads.
LINE_TABLE_KEYS = {"dados_limpos": "line_id", "fact_all": "dateid"}


class Warehouse(Protocol):
    """The warehouse interface used by the load jobs."""

    spark: SparkSession

    def create(self, name: str, spec: TableSpec) -> None:
        """Create an empty table with the declared schema. Do nothing if it already exists."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``."""

    def refill(self, name: str, df: DataFrame) -> None:
        """Overwrite an existing table's data with ``df``, preserving its declared schema."""

    def table(self, name: str) -> DataFrame:
        """Read a table."""

    def columns(self, name: str) -> list[str]:
        """Return a table's column names, or an empty list if it does not exist."""

    def table_names(self) -> list[str]:
        """Return all table names, sorted."""

    def sql(self, query: str) -> DataFrame:
        """Run a query that references warehouse tables by unqualified name."""


class CatalogWarehouse:
    """Parquet tables under ``location``, registered as ``database`` in the session's catalog.

    Existing tables are registered on initialization, so later sessions see them even without a shared metastore.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = files.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(self.location)}"
        )
        registered_location = dict(
            spark.sql(f"DESCRIBE DATABASE {_quote_identifier(database)}").collect()
        )["Location"]
        if unquote(registered_location) != self.location:
            raise ValueError(
                f"The database {database} already exists at {registered_location}; choose another name"
            )
        for name in files.list_subfolders(spark, self.location):
            if not spark.catalog.tableExists(self._qualified(name)):
                spark.catalog.createTable(
                    self._qualified(name), self._path(name), "parquet"
                )

    def create(self, name: str, spec: TableSpec) -> None:
        table = self._qualified(name)
        if not self.spark.catalog.tableExists(table):
            self.spark.sql(
                f"CREATE TABLE {table} ({spec.ddl()}) USING parquet LOCATION {_quote_literal(self._path(name))}"
            )
            # Write an empty file so that later sessions can infer the schema.
            self.append(name, self.table(name).limit(0))

    def append(self, name: str, df: DataFrame) -> None:
        build_compressed_writer(df).saveAsTable(
            self._qualified(name), "parquet", "append", path=self._path(name)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        build_compressed_writer(df).saveAsTable(
            self._qualified(name), "parquet", "overwrite", path=self._path(name)
        )

    def refill(self, name: str, df: DataFrame) -> None:
        df.select(*self.table(name).columns).write.insertInto(
            self._qualified(name), overwrite=True
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def columns(self, name: str) -> list[str]:
        return (
            self.table(name).columns
            if self.spark.catalog.tableExists(self._qualified(name))
            else []
        )

    def table_names(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def sql(self, query: str) -> DataFrame:
        # Bind the tables as CTEs instead of switching the current database, which is shared by all threads.
        ctes = ", ".join(
            f"{_quote_identifier(name)} AS (TABLE {self._qualified(name)})"
            for name in self.table_names()
        )
        return self.spark.sql(
            f"WITH {ctes} (\n{query.strip().removesuffix(';')}\n)" if ctes else query
        )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"


class JdbcWarehouse:
    """An external database such as PostgreSQL. Its JDBC driver must be on Spark's classpath.

    ``options`` are Spark's JDBC options, including credentials. At most ``connections`` tasks write concurrently.
    Each commits independently, so a task retried after committing inserts duplicates; compare the ``verify_load``
    counts with gold. Tables with a numeric partition column in ``split_by`` are read with the same parallelism.
    """

    LISTING = "SELECT table_name FROM information_schema.tables WHERE table_schema = CURRENT_SCHEMA"

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
        split_by: Mapping[str, str] = LINE_TABLE_KEYS,
    ):
        self.spark, self.split_by = spark, split_by
        self.options = {
            "url": url,
            "numPartitions": str(connections),
            "batchsize": "10000",
            **(options or {}),
        }

    def create(self, name: str, spec: TableSpec) -> None:
        columns = spec.columns()
        empty_df = self.spark.range(0).select(
            *(lit(None).cast(field.read_type).alias(field.name) for field in columns)
        )
        varchar_ddl = ", ".join(
            field.ddl() for field in columns if field.data_type != field.read_type
        )
        empty_df.write.save(
            format="jdbc",
            mode="ignore",
            dbtable=name,
            createTableColumnTypes=varchar_ddl,
            **self.options,
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.save(format="jdbc", mode="append", dbtable=name, **self.options)

    def replace(self, name: str, df: DataFrame) -> None:
        # Truncate to preserve the table's existing indexes and grants.
        df.write.save(
            format="jdbc",
            mode="overwrite",
            dbtable=name,
            truncate="true",
            **self.options,
        )

    def refill(self, name: str, df: DataFrame) -> None:
        self.replace(name, df)

    def table(self, name: str) -> DataFrame:
        partition_options = {}
        if column := self.split_by.get(name):
            lower, upper = self.sql(
                f"SELECT min({column}) AS lowest, max({column}) AS highest FROM {name}"
            ).first()
            partition_options = {
                "partitionColumn": column,
                "lowerBound": lower or 0,
                "upperBound": upper or 0,
            }
        return self.spark.read.load(
            format="jdbc",
            dbtable=name,
            preferTimestampNTZ="true",
            **partition_options,
            **self.options,
        )

    def columns(self, name: str) -> list[str]:
        if name not in self.table_names():
            return []
        return [column.lower() for column in self.sql(f"SELECT * FROM {name}").columns]

    def table_names(self) -> list[str]:
        return sorted(name.lower() for (name,) in self.sql(self.LISTING).collect())

    def sql(self, query: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", query=query, preferTimestampNTZ="true", **self.options
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
