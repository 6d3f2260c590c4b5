"""Strict parsing of individual CSV lines.

Spark's CSV parser and casts are permissive: they pad short lines, close unterminated quotes and trim numbers. These
expressions validate the text first, so that a malformed line is rejected instead of silently coerced.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, substring_index, when
from pyspark.sql.types import StringType, StructField, StructType

# Missing-value markers written by spreadsheets and DataFrame libraries. Matching is exact.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A quoted field with doubled inner quotes, or an unquoted field. Possessive to avoid backtracking on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_IDENTIFIER_PATTERN = r"\A[+-]?[0-9]+(\.0)?\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,3})?\z"


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line consists of exactly ``count`` well-formed fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z")


def split_fields(line: Column, names: Sequence[str]) -> Column:
    """Parse the line into a struct of untrimmed strings. Empty fields are null and backslashes are literal."""
    return from_csv(
        line,
        StructType([StructField(name, StringType()) for name in names]).toDDL(),
        {"escape": '"'},
    )


def null_if_token(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def as_integer(field: Column) -> Column:
    """Parse the field as a 64-bit integer, returning null if it is invalid."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def as_identifier(field: Column) -> Column:
    """Parse like ``as_integer``, but accept the ``.0`` suffix of IDs exported from a float column."""
    return when(
        field.rlike(_IDENTIFIER_PATTERN),
        substring_index(field, ".", 1).try_cast("bigint"),
    )


def as_number(field: Column, data_type: str) -> Column:
    """Parse a decimal number as ``data_type``, returning null if it is invalid or out of range."""
    return when(field.rlike(_NUMBER_PATTERN), field.try_cast(data_type))
