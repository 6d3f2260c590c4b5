"""Pipeline monitoring metrics computed from the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    when,
    zeroifnull,
)

from tillroll.functions.lines import null_as_false
from tillroll.functions.measures import is_finite, percentage, ratio
from tillroll.functions.times import day_interval, elapsed_minutes
from tillroll.operators.frames import filter_not_null, union_all
from tillroll.operators.ordering import (
    RunningAggregate,
    running_sum,
    with_running_aggregates,
)
from tillroll.sources.run_log import FAILURE, SUCCESS


def is_success() -> Column:
    return col("status") == SUCCESS


def compute_success_rate(log: DataFrame) -> DataFrame:
    """Return one row with the number of log entries and the percentage that succeeded."""
    return log.agg(
        count("*").alias("n"),
        percentage(count_if(is_success()), count("*")).alias("success_pct"),
    )


def compute_mean_layer_seconds(log: DataFrame) -> DataFrame:
    """Compute the entry count and mean duration per layer, regardless of status."""
    return (
        filter_not_null(log, "camada")
        .groupBy("camada")
        .agg(count("*").alias("n"), avg("tempo_segundos").alias("seconds"))
    )


def count_by_status(log: DataFrame) -> DataFrame:
    """Count log entries per status, most frequent first."""
    return (
        filter_not_null(log, "status")
        .groupBy("status")
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), "status")
    )


def summarise_log(log: DataFrame) -> DataFrame:
    """Union the success rate, mean durations and status counts as ``measure``, ``label``, ``n`` and ``value``."""
    summaries = [
        compute_success_rate(log).select(
            lit("success_rate"), lit("all"), "n", "success_pct"
        ),
        compute_mean_layer_seconds(log).select(
            lit("mean_seconds"), "camada", "n", "seconds"
        ),
        count_by_status(log).select(
            lit("status_count"), "status", "n", lit(None).cast("double")
        ),
    ]
    return union_all(
        summary.toDF("measure", "label", "n", "value") for summary in summaries
    )


def flag_slow_stages(
    log: DataFrame, baseline_days: int = 30, factor: float = 3
) -> DataFrame:
    """Return successful runs, setting ``is_slow`` where the duration exceeds ``factor`` times the layer's baseline.

    The baseline is the rolling mean duration over the preceding ``baseline_days``. There are only four layers, so a
    sliding window per layer would run in four tasks. Instead, time is split into periods of ``baseline_days``. A
    baseline then covers the earlier runs in the current period plus the unexpired runs from the previous one. This
    takes two running sums and avoids subtraction, which could lose precision after a spike.
    """
    runs = filter_not_null(log, "camada").filter(
        is_success() & is_finite(col("tempo_segundos"))
    )
    run_ts = col("data_execucao")
    seconds = col("tempo_segundos")
    period = expr(f"unix_date(CAST(data_execucao AS date)) / {baseline_days:d}")
    timeline = (
        union_all(
            [
                runs.select("camada", run_ts, seconds.alias("entering")),
                runs.select(
                    "camada",
                    (run_ts + day_interval(baseline_days)).alias("data_execucao"),
                    seconds.alias("expiring"),
                ),
            ]
        )
        .groupBy("camada", "data_execucao")
        .agg(
            count("entering").alias("entering_runs"),
            F.sum("entering").alias("entering"),
            count("expiring").alias("expiring_runs"),
            F.sum("expiring").alias("expiring"),
        )
        .withColumn("period", floor(period))
    )
    running_totals = with_running_aggregates(
        timeline,
        ["camada", "period"],
        ["data_execucao"],
        new_runs=running_sum(col("entering_runs"), inclusive=False),
        new_seconds=running_sum(col("entering"), inclusive=False),
        old_runs=running_sum(col("expiring_runs"), backwards=True),
        old_seconds=running_sum(col("expiring"), backwards=True),
    )
    baseline_runs = zeroifnull("new_runs") + col("old_runs")
    baseline_seconds = ratio(
        zeroifnull("new_seconds") + zeroifnull("old_seconds"), baseline_runs
    )
    return runs.join(running_totals, ["camada", "data_execucao"]).select(
        "data_execucao",
        "camada",
        "tempo_segundos",
        baseline_runs.alias("baseline_runs"),
        baseline_seconds.alias("baseline_seconds"),
        null_as_false(seconds > factor * baseline_seconds).alias("is_slow"),
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Return each layer's outages, from the first failure to the next strictly later success (null if ongoing)."""
    run_ts = col("data_execucao")
    failures = col("failures")
    timeline = (
        filter_not_null(log, "camada")
        .groupBy("camada", run_ts)
        .agg(
            count_if(col("status") == FAILURE).alias("failures"),
            bool_or(is_success()).alias("succeeded"),
        )
    )
    next_success = RunningAggregate(
        when(col("succeeded"), run_ts), F.min, least, inclusive=False, backwards=True
    )
    return (
        with_running_aggregates(
            timeline, ["camada"], [run_ts], recovered_at=next_success
        )
        .filter(failures > 0)
        .groupBy("camada", "recovered_at")
        .agg(F.min(run_ts).alias("failed_at"), F.sum(failures).alias("failures"))
        .select("camada", "failed_at", "recovered_at", "failures")
        .withColumn(
            "minutes_down", elapsed_minutes(col("failed_at"), col("recovered_at"))
        )
    )
