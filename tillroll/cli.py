"""Command-line interface. Each command is a single Spark application, so any scheduler can run it as a task."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.monitoring import summarise_log
from tillroll.operators.reports import build_standard_reports
from tillroll.plans import dashboard, layers, load, refresh
from tillroll.plans.quality_report import write_quality_report
from tillroll.plans.update import update
from tillroll.queries import all_queries
from tillroll.session import build_session
from tillroll.sources.lake import REJECTED_ROWS, SILVER_LINES, Lake
from tillroll.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from tillroll.streaming import aggregates, alerts
from tillroll.streaming.ingest import ingest_new_exports
from tillroll.streaming.runner import read_parquet_stream

# Streaming job name -> (source dataset, target table factory, function that starts the query).
_STREAMS = {
    "daily-sales": (
        "invoice_lines",
        aggregates.daily_sales_table,
        aggregates.maintain_daily_sales,
    ),
    "customers": (
        "invoice_lines",
        aggregates.customer_table,
        aggregates.maintain_customers,
    ),
    "products": (
        "invoice_lines",
        aggregates.product_table,
        aggregates.maintain_products,
    ),
    "quick-cancellations": (
        "invoice_lines",
        alerts.alert_table,
        alerts.alert_quick_cancellations,
    ),
    "log-health": ("run_log", aggregates.health_table, aggregates.maintain_health),
}

# Option definitions shared by the subcommands.
_OPTIONS = {
    "source": {"required": True, "help": "file or folder of CSV exports"},
    "source-label": {
        "default": layers.SOURCE_LABEL,
        "help": "stored with every ingested line",
    },
    "crlf": {
        "dest": "line_end",
        "action": "store_const",
        "const": "\r\n",
        "default": "\n",
        "help": "the exports have Windows line ends",
    },
    "lake": {
        "required": True,
        "help": "root folder of the bronze, silver and gold layers",
    },
    "warehouse": {
        "required": True,
        "help": "folder of the warehouse's tables, or a jdbc: URL",
    },
    "database": {
        "default": "retail",
        "help": "the warehouse's name in Spark's catalog",
    },
    "run-id": {"help": "give a failed refresh's id again to resume it"},
    "mode": {"choices": ["replace", "append", "checked"], "default": "replace"},
    "first-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "as YYYY-MM-DD",
    },
    "last-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "as YYYY-MM-DD, included",
    },
    "arrivals": {"required": True, "help": "folder in which Parquet files arrive"},
    "target": {
        "required": True,
        "help": "folder for the job's table and its checkpoint",
    },
    "data-dir": {"required": True, "help": "folder of the input tables"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of bronze, silver, gold and the warehouse from the exports."""
    lake = Lake(spark, args.lake)
    warehouse = _build_warehouse(spark, args)
    refresh.refresh(
        args.source, lake, warehouse, args.run_id, args.source_label, args.line_end
    )


def run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new exports through all layers. Requires a prior full refresh."""
    update(
        args.source,
        Lake(spark, args.lake),
        _build_warehouse(spark, args),
        args.source_label,
        args.line_end,
    )


def run_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze from all exports."""
    refresh.run_bronze_stage(
        Lake(spark, args.lake), args.source, args.source_label, line_end=args.line_end
    )


def run_ingest_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest new exports into bronze."""
    lake = Lake(spark, args.lake)
    checkpoint = lake.path("_checkpoints/bronze")
    ingest_new_exports(
        lake, args.source, checkpoint, args.source_label, args.line_end
    ).awaitTermination()


def run_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver from bronze."""
    refresh.run_silver_stage(Lake(spark, args.lake))


def run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild gold from silver."""
    refresh.run_gold_stage(Lake(spark, args.lake))


def run_create_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the typed warehouse tables. Subsequent loads preserve their column types."""
    load.create_schema(_build_warehouse(spark, args))


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load gold into the warehouse by replacing its tables, appending, or appending with constraint checks."""
    lake = Lake(spark, args.lake)
    warehouse = _build_warehouse(spark, args)
    lake.require_finished("gold")
    if args.mode == "replace":
        refresh.run_load_stage(lake, warehouse)
    elif args.mode == "append":
        load.append_gold(lake.gold_paths(), warehouse, lake.run_log)
    else:
        load.load_typed_and_log(
            lake.gold_paths(), warehouse, lake.run_log, lake.path(REJECTED_ROWS)
        )


def run_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the fact rows for a date range, pruning the partitions of other months."""
    return layers.read_period_facts(
        Lake(spark, args.lake), args.first_day, args.last_day
    )


def run_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish silver to the warehouse and build the four standard reports."""
    silver_df = Lake(spark, args.lake).read_finished(SILVER_LINES)
    return build_standard_reports(
        load.publish_silver(_build_warehouse(spark, args), silver_df)
    )


def run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the warehouse tables."""
    return _build_warehouse(spark, args).sql(args.statement)


def run_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the silver data quality report to the lake and show the score."""
    lake = Lake(spark, args.lake)
    return write_quality_report(lake, lake.read_finished(SILVER_LINES))


def run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard summary tables to the lake."""
    lake = Lake(spark, args.lake)
    dashboard.write_extracts(lake, lake.read_finished(SILVER_LINES))


def run_monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise the lake's run log."""
    return summarise_log(Lake(spark, args.lake).run_log.entries())


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job to update its target table from the available input files."""
    source, table_factory, start_query = _STREAMS[args.job]
    table = table_factory(spark, f"{args.target}/table")
    start_query(
        table,
        read_parquet_stream(spark, args.arrivals, source),
        f"{args.target}/checkpoint",
    ).awaitTermination()


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query against a data directory."""
    return all_queries()[args.name](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail invoice analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command(
        "refresh",
        run_refresh,
        "source",
        "source-label",
        "crlf",
        "lake",
        "warehouse",
        "database",
        "run-id",
    )
    add_command(
        "update",
        run_update,
        "source",
        "source-label",
        "crlf",
        "lake",
        "warehouse",
        "database",
    )
    add_command("bronze", run_bronze, "source", "source-label", "crlf", "lake")
    add_command("ingest-new", run_ingest_new, "source", "source-label", "crlf", "lake")
    add_command("silver", run_silver, "lake")
    add_command("gold", run_gold, "lake")
    add_command("create-schema", run_create_schema, "warehouse", "database")
    add_command("load", run_load, "lake", "warehouse", "database", "mode")
    add_command("facts", run_facts, "lake", "first-day", "last-day", "output")
    add_command("reports", run_reports, "lake", "warehouse", "database", "output")
    add_command("sql", run_sql, "warehouse", "database", "output").add_argument(
        "statement"
    )
    add_command("quality", run_quality, "lake", "output")
    add_command("dashboard", run_dashboard, "lake")
    add_command("monitor", run_monitor, "lake", "output")
    add_command("stream", run_stream, "arrivals", "target").add_argument(
        "job", choices=_STREAMS
    )
    query_parser = add_command("query", run_query, "data-dir", "output")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query_parser.epilog = "\n".join(
        f"{name:29}{query.__doc__}" for name, query in all_queries().items()
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result_df = args.command(spark or build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=False)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        return JdbcWarehouse(spark, args.warehouse)
    return CatalogWarehouse(spark, args.database, args.warehouse)
