"""Invoice timestamp parsing and date arithmetic.

Invoice timestamps are timezone-naive. None of these expressions use the session time zone, so timestamps that
fall in a daylight-saving gap remain valid.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    get,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    trunc,
    weekday,
    when,
)

# The exports format timestamps as M/d/yyyy H:mm, with or without leading zeros.
INVOICE_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_invoice_time(text: Column) -> Column:
    """Parse an invoice timestamp, returning null for malformed text or invalid dates."""
    month = substring_index(text, "/", 1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(substring_index(text, " ", 1), "/", -1)
    iso_text = concat_ws(
        " ", concat_ws("-", year, month, day), substring_index(text, " ", -1)
    )
    return when(text.rlike(INVOICE_TIME_PATTERN), iso_text.try_cast("timestamp_ntz"))


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a literal, constant across rows and task retries. Defaults to the current UTC time."""
    return lit((timestamp or datetime.now(UTC)).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def truncate_to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def weekday_name(timestamp_col: str) -> Column:
    return get(lit(list(WEEKDAYS)), weekday(truncate_to_day(timestamp_col)))


def date_dimension_columns(timestamp_col: str) -> list[Column]:
    """Return the attribute columns of the date dimension."""
    return [
        F.year(timestamp_col).alias("year"),
        F.month(timestamp_col).alias("month"),
        dayofmonth(timestamp_col).alias("day"),
        weekday_name(timestamp_col).alias("weekday"),
        hour(timestamp_col).alias("hour"),
    ]


def day_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods, rather than calendar days, between two timestamps."""
    return (end - start).cast("interval day").cast("bigint")


def elapsed_minutes(start: Column, end: Column) -> Column:
    return (end - start).cast("interval minute").cast("bigint")
