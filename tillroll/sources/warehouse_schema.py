"""Warehouse table definitions, used for table creation, row validation and star schema audits."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    VarcharType,
)


@dataclass(frozen=True)
class Field:
    name: str
    data_type: DataType
    required: bool = False
    unique: bool = False

    @property
    def read_type(self) -> DataType:
        """The DataFrame column type, with VARCHAR mapped to an unbounded string."""
        return (
            StringType() if isinstance(self.data_type, VarcharType) else self.data_type
        )

    def ddl(self) -> str:
        return f"{self.name} {self.data_type.simpleString()}"


@dataclass(frozen=True)
class TableSpec:
    """A table schema. ``fields`` come from gold; the load job populates ``serial_key`` (if set) and ``load_time``."""

    fields: tuple[Field, ...]
    serial_key: str | None = None
    load_time: str = "created_at"

    def columns(self) -> list[Field]:
        key_fields = (
            [Field(self.serial_key, LongType(), required=True, unique=True)]
            if self.serial_key
            else []
        )
        return [
            *key_fields,
            *self.fields,
            Field(self.load_time, TimestampNTZType(), required=True),
        ]

    def ddl(self) -> str:
        return ", ".join(field.ddl() for field in self.columns())


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str


# In load order: every table comes after the tables it references.
TABLES = {
    "dim_country": TableSpec(
        (
            Field("countryid", LongType(), required=True, unique=True),
            Field("country", VarcharType(100), required=True, unique=True),
        )
    ),
    "dim_date": TableSpec(
        (
            Field("dateid", LongType(), required=True, unique=True),
            Field("invoicedate", TimestampNTZType(), required=True, unique=True),
            Field("year", IntegerType(), required=True),
            Field("month", IntegerType(), required=True),
            Field("day", IntegerType(), required=True),
            Field("hour", IntegerType(), required=True),
            Field("weekday", VarcharType(20), required=True),
        )
    ),
    "dim_customer": TableSpec(
        (
            Field("customerid", VarcharType(50), required=True, unique=True),
            Field("countryid", LongType()),
        )
    ),
    "dim_product": TableSpec(
        (
            Field("stockcode", VarcharType(50), required=True, unique=True),
            Field("productdescription", VarcharType(500)),
            Field("unitprice", DecimalType(10, 2)),
        )
    ),
    "fact_all": TableSpec(
        (
            Field("invoiceno", VarcharType(50), required=True),
            Field("stockcode", VarcharType(50), required=True),
            Field("customerid", VarcharType(50)),
            Field("countryid", LongType()),
            Field("dateid", LongType(), required=True),
            Field("quantity", IntegerType(), required=True),
            Field("unitprice", DecimalType(10, 2), required=True),
            Field("total_value", DecimalType(12, 2), required=True),
            Field("transactiontype", VarcharType(20), required=True),
        ),
        serial_key="fact_id",
    ),
    "metrics": TableSpec(
        (
            Field("metric_name", VarcharType(100), required=True, unique=True),
            Field("metric_value", DecimalType(20, 2)),
        ),
        load_time="calculated_at",
    ),
}

FOREIGN_KEYS = {
    "fk_product": ForeignKey("fact_all", "stockcode", "dim_product"),
    "fk_customer": ForeignKey("fact_all", "customerid", "dim_customer"),
    "fk_country": ForeignKey("fact_all", "countryid", "dim_country"),
    "fk_date": ForeignKey("fact_all", "dateid", "dim_date"),
    "fk_country_customer": ForeignKey("dim_customer", "countryid", "dim_country"),
}
