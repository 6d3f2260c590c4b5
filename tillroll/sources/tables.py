"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

# The eight source columns of an export, and the two metadata columns added at ingestion.
EXPORT_COLUMNS = (
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
)
INGESTION_COLUMNS = ("data_ingestao", "fonte_arquivos")
LINE_COLUMNS = EXPORT_COLUMNS + INGESTION_COLUMNS

SCHEMAS = {
    # Bronze. line_id follows file order and is the sort key whenever a "first" record is selected.
    "invoice_lines": (
        "line_id bigint, invoiceno string, stockcode string, description string, quantity bigint, "
        "invoicedate string, unitprice decimal(18,4), customerid bigint, country string, "
        "data_ingestao timestamp_ntz, fonte_arquivos string"
    ),
    # Manual review findings for a subset of the lines.
    "line_reviews": "line_id bigint, finding string",
    "run_log": (
        "data_execucao timestamp_ntz, camada string, status string, tempo_segundos double, "
        "registros_processados bigint"
    ),
    # Archived text files, one row per physical line.
    "invoice_csv": "record_id bigint, file_name string, raw_line binary",
    "run_log_csv": "record_id bigint, raw_line string",
    # The legacy star schema.
    "prior_country": "countryid bigint, country string",
    "prior_date": "dateid bigint, invoicedate timestamp_ntz, year int, month int, day int, weekday string, hour int",
    "prior_customer": "customerid string, countryid bigint",
    "prior_product": "stockcode string, productdescription string",
    "prior_fact": (
        "invoiceno string, stockcode string, customerid string, dateid bigint, quantity bigint, "
        "unitprice decimal(18,4), total_value decimal(18,4), countryid bigint, transactiontype string"
    ),
}

# Maps gold table names to legacy table names. Some legacy tables may not exist.
LEGACY_STAR_TABLES = {
    "dim_country": "prior_country",
    "dim_date": "prior_date",
    "dim_customer": "prior_customer",
    "dim_product": "prior_product",
    "fact_all": "prior_fact",
    "metrics": "prior_metrics",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def legacy_star_paths(data_dir: str) -> dict[str, str]:
    """Return the legacy table paths, keyed by gold table name."""
    return {
        table: table_path(data_dir, name) for table, name in LEGACY_STAR_TABLES.items()
    }


def read_legacy_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the legacy dimension and fact tables, keyed by gold table name."""
    return {
        table: read_table(spark, data_dir, name)
        for table, name in LEGACY_STAR_TABLES.items()
        if name in SCHEMAS
    }
