"""The data lake: bronze, silver and gold Parquet tables under one root, and the log of the runs that built them."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from tillroll.sources import files
from tillroll.sources.run_log import RunLog
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.writing import build_compressed_writer, write_partitioned

BRONZE_LINES = "bronze/dados_brutos"
REJECTED_LINES = "bronze/quarantine"
SILVER_LINES = "silver/dados_limpos"
# One row per product in the silver lines. Any job that modifies those lines must also rewrite this table.
CATALOGUE = "silver/catalogue"
CLEANING_REPORT = "silver/cleaning_report"
GOLD_TABLES = (
    "dim_country",
    "dim_date",
    "dim_customer",
    "dim_product",
    "fact_all",
    "rfm",
    "most_purchased_products",
    "metrics",
)
FACTS = "gold/fact_all"
SUBTOTALS = "gold/invoice_subtotals"
REJECTED_ROWS = "refused"

# Tables partitioned by invoice month, with the schemas exposed to readers.
MONTH_COLUMN = "invoice_month"
MONTH_PARTITIONED_SCHEMAS = {
    SILVER_LINES: SCHEMAS["invoice_lines"].replace(
        "invoicedate string", "invoicedate timestamp_ntz"
    ),
    FACTS: (
        "invoiceno string, stockcode string, customerid string, dateid bigint, quantity bigint, "
        "unitprice decimal(18,4), total_value double, countryid bigint, transactiontype string"
    ),
}


def invoice_month() -> Column:
    """Return the partition value for a parsed ``invoicedate``, such as 202412, or 0 if it is null."""
    return coalesce(year("invoicedate") * 100 + F.month("invoicedate"), lit(0))


def months_in_range(start_date: date, end_date: date) -> list[int]:
    """Return the months that overlap an inclusive date range, in ``invoice_month`` format."""
    start_month, end_month = (
        12 * day.year + day.month - 1 for day in (start_date, end_date)
    )
    return [
        100 * (month // 12) + month % 12 + 1
        for month in range(start_month, end_month + 1)
    ]


class IncompleteLayerError(RuntimeError):
    """The last build of a layer did not finish, so its tables may be inconsistent with each other."""


@dataclass(frozen=True)
class Lake:
    """A lake whose tables are addressed as ``layer/name``. A marker per layer records the run that last completed it."""

    spark: SparkSession
    root: str

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("run_log"))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def gold_paths(self) -> dict[str, str]:
        return {name: self.path(f"gold/{name}") for name in GOLD_TABLES}

    def read(self, table: str, months: Collection[int] | None = None) -> DataFrame:
        """Read a table. For a month-partitioned table, ``months`` limits which partitions are scanned."""
        if table not in MONTH_PARTITIONED_SCHEMAS:
            return self.spark.read.parquet(self.path(table))
        df = self.spark.read.schema(
            f"{MONTH_PARTITIONED_SCHEMAS[table]}, {MONTH_COLUMN} int"
        ).parquet(self.path(table))
        return (
            df if months is None else df.filter(col(MONTH_COLUMN).isin(list(months)))
        ).drop(MONTH_COLUMN)

    def months(self, table: str) -> list[int]:
        """List a table's month partitions in ascending order, excluding 0 (null dates). No data files are read."""
        partition_values = (
            int(name.removeprefix(f"{MONTH_COLUMN}="))
            for name in files.list_subfolders(self.spark, self.path(table))
        )
        return sorted(month for month in partition_values if month)

    def read_finished(self, table: str) -> DataFrame:
        """Read a table, raising ``IncompleteLayerError`` if its layer is partially written."""
        self.require_finished(table.partition("/")[0])
        return self.read(table)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` and read it back. For a month-partitioned table, ``df`` must include ``invoicedate``."""
        path = self.path(table)
        self._store(table, df, "overwrite")
        if table not in MONTH_PARTITIONED_SCHEMAS:
            return self.spark.read.schema(df.schema).parquet(path)
        written_df = self.read(table)
        if not written_df.inputFiles():
            # Write an empty Parquet file so that other readers can infer the schema.
            written_df.write.parquet(f"{path}/{MONTH_COLUMN}=0")
        return written_df

    def append(self, table: str, df: DataFrame) -> None:
        self._store(table, df, "append")

    def replace_months(self, table: str, df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``df``."""
        self._store(table, df, "overwrite", partitionOverwriteMode="dynamic")

    def mark_started(self, layer: str) -> None:
        files.write_marker(self.spark, self._marker(layer), "")

    def mark_finished(self, layer: str, run_id: str) -> None:
        files.write_marker(self.spark, self._marker(layer), run_id)

    def finished_by(self, layer: str) -> str | None:
        """Return the ID of the run that completed ``layer``: empty if the build is unfinished, None if never started."""
        return files.read_marker(self.spark, self._marker(layer))

    def require_finished(self, layer: str) -> None:
        if self.finished_by(layer) == "":
            raise IncompleteLayerError(
                f"The {layer} layer of {self.root} is half written; build it again first"
            )

    def _store(self, table: str, df: DataFrame, mode: str, **options: str) -> None:
        if table not in MONTH_PARTITIONED_SCHEMAS:
            build_compressed_writer(df).options(**options).parquet(
                self.path(table), mode=mode
            )
            return
        # Lines arrive roughly in time order, so each task writes to few month partitions and no shuffle is needed.
        columns = [
            field.split()[0] for field in MONTH_PARTITIONED_SCHEMAS[table].split(", ")
        ]
        write_partitioned(
            df.select(*columns, invoice_month().alias(MONTH_COLUMN)),
            self.path(table),
            MONTH_COLUMN,
            mode,
            **options,
        )

    def _marker(self, layer: str) -> str:
        return self.path(f"_finished/{layer}")
