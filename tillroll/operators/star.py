"""The star schema: four dimensions and one fact table of sales, fees and cancellations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bool_or,
    broadcast,
    col,
    count,
    grouping_id,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.lines import (
    CANCELLATION,
    FEE,
    LINE_CATEGORIES,
    SALE,
    TRANSACTION_TYPES,
    UNKNOWN_SALE_CUSTOMER_KEY,
    customer_key,
    line_value,
    classify_line,
)
from tillroll.functions.measures import total
from tillroll.functions.times import date_dimension_columns
from tillroll.operators.cleaning import dated, count_descriptions, parse_times
from tillroll.operators.frames import (
    cast_to_double,
    join_null_safe,
    from_values,
    union_all,
)
from tillroll.operators.ordering import row_number, with_running_aggregates
from tillroll.operators.sieve import exceeds_broadcast_threshold

FACT_COLUMNS = (
    "invoiceno",
    "stockcode",
    "customerid",
    "dateid",
    "quantity",
    "unitprice",
    "total_value",
    "countryid",
    "transactiontype",
    "invoicedate",
)
# Maximum number of invoice timestamps to broadcast: one per minute for three years.
BROADCAST_TIMES = 1_600_000


def dim_country(lines: DataFrame) -> DataFrame:
    """Return distinct countries, including null, with surrogate keys from 1 in order of first occurrence."""
    return _assign_surrogate_keys(
        _get_first_occurrences(lines, "country"), "countryid"
    ).select("countryid", "country")


def dim_date(lines: DataFrame) -> DataFrame:
    """Return distinct invoice timestamps (not days), including null, keyed from 1 in order of first occurrence."""
    raw_timestamps = _get_first_occurrences(lines, "invoicedate")
    return _build_date_rows(
        _get_first_occurrences(parse_times(raw_timestamps), "invoicedate"), after=lit(0)
    )


def build_new_country_rows(countries: DataFrame, lines: DataFrame) -> DataFrame:
    """Build rows for countries in ``lines`` missing from the dimension, continuing from its maximum key."""
    new_countries = join_null_safe(
        _get_first_occurrences(lines, "country"), countries, ["country"], "left_anti"
    )
    key = col("position") + _max_key(countries, "countryid")
    return _assign_surrogate_keys(new_countries, "position").select(
        key.alias("countryid"), "country"
    )


def build_new_date_rows(
    dates: DataFrame, lines: DataFrame, with_null: bool = False
) -> DataFrame:
    """Build rows for timestamps in ``lines`` missing from the dimension, continuing from its maximum key."""
    parse = parse_times if with_null else dated
    timestamps = _get_first_occurrences(
        parse(_get_first_occurrences(lines, "invoicedate")), "invoicedate"
    )
    return _build_date_rows(
        join_null_safe(timestamps, dates, ["invoicedate"], "left_anti"),
        after=_max_key(dates, "dateid"),
    )


def dim_product(
    lines: DataFrame, description_counts: DataFrame | None = None
) -> DataFrame:
    """Return each stock code with its first non-null description.

    Lines with a null stock code share one row, which takes the description of the first such line.
    Pass materialized ``count_descriptions`` output as ``description_counts`` to avoid scanning the lines.
    """
    description_counts = (
        count_descriptions(lines) if description_counts is None else description_counts
    )
    is_candidate = col("description").isNotNull() | col("stockcode").isNull()
    first_description = min_by("description", when(is_candidate, col("first_line_id")))
    return description_counts.groupBy("stockcode").agg(
        first_description.alias("productdescription")
    )


def dim_customer(
    lines: DataFrame, countries: DataFrame, unknown_country: str | None = None
) -> DataFrame:
    """Map each customer key in the facts to the country of its first sale, else first fee, else first cancellation.

    The ``Unknown`` member always exists. Without anonymous sales, it gets the key of ``unknown_country``, if any.
    Like the country and date dimensions, this accepts ``compute_routed_subtotals`` output in place of the lines.
    """
    first_occurrences = (
        _with_transaction_type(lines)
        .groupBy("customerid", "country", "transactiontype")
        .agg(F.min("line_id").alias("line_id"))
        .withColumn("customerid", customer_key(col("transactiontype")))
    )
    unknown_member = from_values(
        lines.sparkSession, "customerid", [UNKNOWN_SALE_CUSTOMER_KEY]
    )
    precedence = struct(
        array_position(lit(list(TRANSACTION_TYPES)), col("transactiontype")), "line_id"
    )
    is_seen = col("line_id").isNotNull()
    members = (
        union_all([first_occurrences, unknown_member])
        .groupBy("customerid")
        .agg(
            min_by("country", when(is_seen, precedence)).alias("country"),
            bool_or(is_seen).alias("is_seen"),
        )
        .withColumn(
            "country", when(col("is_seen"), col("country")).otherwise(unknown_country)
        )
    )
    has_country = col("is_seen") | col("country").isNotNull()
    return join_null_safe(members, countries, ["country"]).select(
        "customerid", when(has_country, col("countryid")).alias("countryid")
    )


def prepare_fact_lines(lines: DataFrame) -> DataFrame:
    """Filter to fact lines and add ``transactiontype``, ``total_value`` and the customer key. Supports streaming."""
    return _with_transaction_type(lines).withColumns(
        {
            "customerid": customer_key(col("transactiontype")),
            "total_value": line_value().cast("double"),
        }
    )


def fact_table(lines: DataFrame, countries: DataFrame, dates: DataFrame) -> DataFrame:
    """Build sale, fee and cancellation facts in one pass, with timestamps and foreign keys to the stored dimensions."""
    facts = join_null_safe(
        prepare_fact_lines(parse_times(lines)), countries, ["country"]
    )
    return join_null_safe(facts, get_date_key_lookup(dates), ["invoicedate"]).select(
        *FACT_COLUMNS
    )


def get_date_key_lookup(dates: DataFrame) -> DataFrame:
    """Return the keys and timestamps of a stored date dimension, with a broadcast hint where appropriate.

    The table's size is bounded by the date range, not the line count, so it is worth broadcasting even above the
    session's threshold: a shuffle join would move every fact row and spread each month across all tasks.
    """
    lookup = dates.select("dateid", "invoicedate")
    return (
        broadcast(lookup)
        if exceeds_broadcast_threshold(dates) and dates.count() <= BROADCAST_TIMES
        else lookup
    )


def filter_facts_by_type(facts: DataFrame, transaction_type: str) -> DataFrame:
    """Filter facts to one transaction type and drop the ``transactiontype`` column."""
    return facts.filter(col("transactiontype") == transaction_type).drop(
        "transactiontype"
    )


def routing_reconciliation(lines: DataFrame) -> DataFrame:
    """Compute control totals per line category (``route``) to reconcile the source lines with the fact table."""
    classified = lines.select(
        classify_line().alias("route"),
        "line_id",
        "quantity",
        line_value().alias("value"),
    )
    return (
        union_all(
            [classified, from_values(lines.sparkSession, "route", LINE_CATEGORIES)]
        )
        .groupBy("route")
        .agg(
            col("route").isin(*TRANSACTION_TYPES).alias("in_fact"),
            count("line_id").alias("line_count"),
            total("quantity").alias("units"),
            total("value").cast("double").alias("total_value"),
        )
    )


def compute_sales_rollup(
    facts: DataFrame, countries: DataFrame, dates: DataFrame
) -> DataFrame:
    """Roll up gross and net sales by country, year and month, with the aggregation level in ``grain``.

    Facts are pre-aggregated by key before joining the dimensions, to avoid join skew from the dominant country.
    Dimension rows are deduplicated in case they were loaded twice.
    """
    measures = {"gross_sales": SALE, "fees": FEE, "cancellations": CANCELLATION}
    totals_by_key = facts.groupBy("countryid", "dateid").agg(
        count("*").alias("fact_rows"),
        *(
            total("total_value", col("transactiontype") == txn_type).alias(name)
            for name, txn_type in measures.items()
        ),
    )
    grain = lit(["month", "year", "country", "total"])[bit_count(grouping_id())]
    report = (
        totals_by_key.join(
            dates.select("dateid", "year", "month").distinct(), "dateid", "left"
        )
        .join(countries.select("countryid", "country").distinct(), "countryid", "left")
        .rollup("country", "year", "month")
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in ("fact_rows", *measures)),
        )
        .select("grain", "country", "year", "month", "fact_rows", *measures)
        .withColumn(
            "net_sales", col("gross_sales") + col("cancellations") - col("fees")
        )
    )
    return cast_to_double(report, *measures, "net_sales")


def _with_transaction_type(lines: DataFrame) -> DataFrame:
    category = col("route") if "route" in lines.columns else classify_line()
    return lines.withColumn("transactiontype", category).filter(
        col("transactiontype").isin(*TRANSACTION_TYPES)
    )


def _max_key(dimension: DataFrame, key: str) -> Column:
    return dimension.agg(zeroifnull(F.max(key))).scalar()


def _get_first_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.min("line_id").alias("line_id"))


def _assign_surrogate_keys(members: DataFrame, key: str) -> DataFrame:
    return with_running_aggregates(members, [], ["line_id"], **{key: row_number()})


def _build_date_rows(timestamps: DataFrame, after: Column) -> DataFrame:
    return _assign_surrogate_keys(timestamps, "position").select(
        (col("position") + after).alias("dateid"),
        "invoicedate",
        *date_dimension_columns("invoicedate"),
    )
