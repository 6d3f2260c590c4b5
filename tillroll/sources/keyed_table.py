"""Parquet upserts whose cost scales with the number of changed rows rather than the table size."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from tillroll.functions.times import truncate_to_month
from tillroll.operators.frames import join_null_safe
from tillroll.sources import files
from tillroll.sources.scratch import materialize
from tillroll.sources.writing import write_partitioned

SLOT, MONTH = "slot", "part"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, unique on ``keys``. Upserts write only changed rows; reads return the latest row per key.

    A full snapshot is written every ``snapshot_every`` upserts, so reads never merge more than that many versions.
    If ``by_month`` is set, each version is partitioned by the month of that date or timestamp column, whose value must
    never change for a key. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    by_month: str | None = None
    snapshot_every: int = 32

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Return the current rows, empty before the first upsert. ``months`` (month start dates) prunes partitions."""
        num_versions = self._upserts()
        active_versions = range(
            max(num_versions - 1, 0) // self.snapshot_every * self.snapshot_every,
            num_versions,
        )
        snapshot = self._read(active_versions[:1], months).drop(SLOT)
        if len(active_versions) < 2:
            return snapshot
        changes = self._read(active_versions[1:], months)
        if len(active_versions) > 2:
            latest_row = max_by(struct(*snapshot.columns), SLOT).alias("row")
            changes = changes.groupBy(*self.keys).agg(latest_row).select("row.*")
        return self._merged(snapshot, changes.drop(SLOT))

    def upsert(self, changes: DataFrame) -> None:
        """Insert ``changes``, replacing existing rows with matching keys. The operation is idempotent.

        The version is committed only after all rows are written, so an interrupted upsert leaves the table unchanged.
        """
        version = self._upserts()
        df = changes.to(StructType.fromDDL(self.schema))
        if version and version % self.snapshot_every == 0:
            df = self._merged(self.read(), materialize(df, "changes"))
        if self.by_month:
            write_partitioned(
                df.withColumn(MONTH, truncate_to_month(self.by_month)),
                self._folder(version),
                MONTH,
                "overwrite",
            )
        else:
            df.write.parquet(self._folder(version), mode="overwrite")
        files.write_marker(self.spark, f"{self.root}/upserts/{version}/done", "")

    def _upserts(self) -> int:
        return len(files.list_subfolders(self.spark, f"{self.root}/upserts"))

    def _folder(self, version: int) -> str:
        # Each directory is reused two snapshots later to keep storage bounded.
        return f"{self.root}/rows/{SLOT}={version % (2 * self.snapshot_every)}"

    def _read(
        self, versions: Sequence[int], months: Collection[date] | None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {SLOT} int, {MONTH} date")
        if versions:
            reader = reader.option("basePath", f"{self.root}/rows")
        df = reader.parquet(*map(self._folder, versions))
        return (
            df if months is None else df.filter(col(MONTH).isin(list(months)))
        ).drop(MONTH)

    def _merged(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return join_null_safe(
            existing, changes.select(*self.keys), self.keys, "left_anti"
        ).unionByName(changes)


def get_distinct_months(df: DataFrame, column: str) -> list[date]:
    """Return the distinct months of ``column`` as month start dates, as expected by ``KeyedTable.read``."""
    return [
        month for (month,) in df.select(truncate_to_month(column)).distinct().collect()
    ]
