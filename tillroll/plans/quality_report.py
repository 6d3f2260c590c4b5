"""Write the data quality report as a folder of tables ready for charting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.operators import profiling, quality
from tillroll.parallel import run_concurrently
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import LINE_COLUMNS

MEASURE_COLUMNS = ("quantity", "unitprice")


def write_quality_report(lake: Lake, silver_df: DataFrame) -> DataFrame:
    """Write each report section under ``quality/`` in the lake and return the stored score table."""

    def write_section(name: str, df: DataFrame) -> DataFrame:
        return lake.write(f"quality/{name}", df)

    def write_completeness_and_consistency() -> list[DataFrame]:
        quality_counts_df = materialize(
            quality.compute_quality_counts(silver_df), "tallies"
        )
        completeness_df = write_section(
            "completeness", quality.completeness_from_counts(quality_counts_df)
        )
        return [
            completeness_df,
            write_section("consistency", quality_counts_df.drop("n", *LINE_COLUMNS)),
        ]

    def write_distributions() -> list[DataFrame]:
        value_counts_df = materialize(
            profiling.value_counts_by_column(silver_df, MEASURE_COLUMNS), "value-counts"
        )
        quantity_counts_df = value_counts_df.filter(col("column_name") == "quantity")
        return run_concurrently(
            lake.spark,
            lambda: write_section(
                "validity",
                profiling.validity_from_counts(value_counts_df, MEASURE_COLUMNS),
            ),
            lambda: write_section(
                "quantity_histogram",
                profiling.histogram_from_counts(quantity_counts_df),
            ),
        )

    (validity_df, _), (completeness_df, consistency_df), uniqueness_df = (
        run_concurrently(
            lake.spark,
            write_distributions,
            write_completeness_and_consistency,
            lambda: write_section("uniqueness", quality.compute_uniqueness(silver_df)),
        )
    )
    return write_section(
        "score",
        quality.compute_quality_score(
            completeness_df, uniqueness_df, consistency_df, validity_df
        ),
    )
