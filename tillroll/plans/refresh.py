"""Daily full refresh: process the exports through bronze, silver and gold, then load the warehouse."""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillroll.plans import layers, load
from tillroll.sources import files
from tillroll.sources.lake import (
    BRONZE_LINES,
    CATALOGUE,
    REJECTED_ROWS,
    SILVER_LINES,
    Lake,
)
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.warehouse_schema import TABLES

logger = logging.getLogger(__name__)


def refresh(
    source: str | DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_id: str | None = None,
    source_label: str = layers.SOURCE_LABEL,
    line_end: str = "\n",
) -> None:
    """Rebuild every layer from ``source`` (an export folder or a bronze DataFrame) and overwrite the warehouse.

    Each stage reads the previous stage's output and is logged. A failure aborts the refresh. Rerunning with the same
    ``run_id``, such as the business date, resumes from the first stage that run has not completed.
    """
    run_id = run_id or uuid.uuid4().hex
    stages = {
        "bronze": lambda: run_bronze_stage(
            lake, source, source_label, run_id, line_end
        ),
        "silver": lambda: run_silver_stage(lake, run_id=run_id),
        "gold": lambda: run_gold_stage(lake, run_id=run_id),
        "load": lambda: run_load_stage(lake, warehouse, run_id),
    }
    can_skip = True
    for layer, stage_fn in stages.items():
        can_skip = can_skip and lake.finished_by(layer) == run_id
        if can_skip:
            logger.info("Keeping %s, which run %s has finished", layer, run_id)
        else:
            stage_fn()


def run_bronze_stage(
    lake: Lake,
    source: str | DataFrame,
    source_label: str = layers.SOURCE_LABEL,
    run_id: str | None = None,
    line_end: str = "\n",
) -> int:
    """Build the bronze layer and log the run."""
    if isinstance(source, DataFrame):
        stage_fn = partial(layers.store_bronze, lake, source)
    else:
        stage_fn = partial(
            layers.ingest_exports, lake, source, source_label, line_end=line_end
        )
    return _run_stage_with_cleanup(lake, "bronze", run_id, stage_fn)


def run_silver_stage(
    lake: Lake, bronze_df: DataFrame | None = None, run_id: str | None = None
) -> int:
    """Build the silver layer and log the run. The input defaults to the lake's bronze table."""
    return _run_stage_with_cleanup(
        lake,
        "silver",
        run_id,
        lambda: layers.build_silver(
            lake, _resolve_input(lake, BRONZE_LINES, bronze_df)
        ),
    )


def run_gold_stage(
    lake: Lake, silver_df: DataFrame | None = None, run_id: str | None = None
) -> int:
    """Build the gold layer and log the run. The input defaults to the lake's silver table and its catalogue, if any."""

    def build_gold_layer() -> int:
        lines_df = _resolve_input(lake, SILVER_LINES, silver_df)
        has_catalogue = silver_df is None and files.exists(
            lake.spark, lake.path(CATALOGUE)
        )
        return layers.build_gold(
            lake, lines_df, lake.read(CATALOGUE) if has_catalogue else None
        )

    return _run_stage_with_cleanup(lake, "gold", run_id, build_gold_layer)


def run_load_stage(lake: Lake, warehouse: Warehouse, run_id: str | None = None) -> int:
    """Overwrite the six warehouse tables from gold and log the fact row count. Fail if gold is incomplete.

    Typed tables keep their types and constraints, and rejected rows are written to the lake's ``refused`` folder.
    """

    def overwrite_tables() -> int:
        lake.require_finished("gold")
        if load.is_typed(warehouse, load.FACT_TABLE):
            load.load_typed(
                lake.gold_paths(), warehouse, lake.path(REJECTED_ROWS), replace=True
            )
        else:
            load.replace_gold(
                {name: lake.gold_paths()[name] for name in TABLES}, warehouse
            )
        return load.get_row_counts(warehouse, [load.FACT_TABLE]).total()

    return _run_stage_with_cleanup(lake, "load", run_id, overwrite_tables)


def run_stage(
    lake: Lake, layer: str, run_id: str | None, stage_fn: Callable[[], int]
) -> int:
    """Run and log ``stage_fn``, which returns a row count. The layer is marked incomplete until it succeeds."""
    lake.mark_started(layer)
    row_count = lake.run_log.record(layer, stage_fn)
    lake.mark_finished(layer, run_id or uuid.uuid4().hex)
    return row_count


def _run_stage_with_cleanup(
    lake: Lake, layer: str, run_id: str | None, stage_fn: Callable[[], int]
) -> int:
    """Run a stage, then delete its intermediate tables. Downstream stages must depend only on its stored output."""
    with scratch_scope(lake.spark):
        return run_stage(lake, layer, run_id, stage_fn)


def _resolve_input(lake: Lake, table: str, override_df: DataFrame | None) -> DataFrame:
    return lake.read_finished(table) if override_df is None else override_df
