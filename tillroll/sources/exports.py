"""The shop's CSV exports: ISO-8859-1 files with a header and one invoice line per physical line.

The files are scanned as text and each line is parsed as CSV against the declared schema. Spark's CSV reader would
skip empty lines and coerce malformed ones, making it impossible to report a rejected line with its line number.

An export is either one file or, if it is too large for one writer, a directory ``file_name=(<name>)`` of ordered part
files. The parentheses prevent Spark from treating any name, even an empty one, as a hidden or temporary file.
"""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    decode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.csv_fields import (
    as_identifier,
    as_integer,
    as_number,
    has_field_count,
    null_if_token,
    split_fields,
)
from tillroll.functions.measures import total
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import EXPORT_COLUMNS

ENCODING = "ISO-8859-1"
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Parsers that cast each numeric field to its declared type. All other fields are strings.
NUMERIC_FIELD_PARSERS = {
    "quantity": as_integer,
    "unitprice": partial(as_number, data_type="decimal(18,4)"),
    "customerid": as_identifier,
}

# Possible parse statuses of a line after the header.
STATUS_EMPTY = "empty_lines"
STATUS_MALFORMED = "bad_shape"
STATUS_INVALID_NUMBER = "bad_number"
STATUS_ACCEPTED = "accepted"
PARSE_STATUSES = (
    STATUS_EMPTY,
    STATUS_MALFORMED,
    STATUS_INVALID_NUMBER,
    STATUS_ACCEPTED,
)

SPLIT_COLUMNS = ["path", "split_start", "split_bytes"]
# Broadcast the line offsets for up to this many splits: 128 TB at Spark's default split size.
MAX_BROADCAST_SPLITS = 1 << 20


def scan_exports(
    reader: DataFrameReader | DataStreamReader, source: str, line_end: str = "\n"
) -> DataFrame:
    """Read the physical lines under ``source``, along with their file split metadata.

    Pass ``spark.read`` for a batch read or ``spark.readStream`` for a streaming read. ``line_end`` is the only line
    separator, so it must be set explicitly for CRLF files; any other carriage return is part of a field.
    """
    return reader.text(source, lineSep=line_end, recursiveFileLookup=True).select(
        col("value").cast("binary").alias("raw_line"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_block_length").alias("split_bytes"),
    )


def list_exports(reader: DataFrameReader, source: str) -> DataFrame:
    """List the ``path`` and export ``file_name`` of each file under ``source``, without opening any files."""
    listing = reader.load(source, "binaryFile", recursiveFileLookup=True)
    return listing.select(col("_metadata.file_path").alias("path")).withColumn(
        "file_name", _file_name()
    )


def read_records(raw_lines: DataFrame, ids_after: int = 0) -> DataFrame:
    """Parse and number the output of ``scan_exports``, dropping headers and empty lines.

    ``line_no`` is the 1-based physical line number in a file. ``line_id`` increases with file name and line number.
    Large files are read in parallel: a line's number is its position in its split plus the line count of the preceding
    splits. A first pass only counts the lines per split, so the lines themselves are neither shuffled nor materialized.
    """
    position = monotonically_increasing_id()
    offsets = materialize(
        _compute_split_offsets(raw_lines.withColumn("position", position)),
        "split-offsets",
    )
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    # Spark sizes the splits of a small input by the number of cores, which may change between the two passes.
    splits_changed_error = raise_error(
        "The files or their splits changed while being read; set spark.sql.files.minPartitionNum"
    )
    split_line_no = col("position") - col("first_position") + 1

    def compute_line_number(offset_column: str) -> Column:
        return when(
            split_line_no.between(1, col("length")), split_line_no + col(offset_column)
        ).otherwise(splits_changed_error)

    # Numbering after parsing also prevents Spark from inlining the parse expressions into downstream filters.
    return (
        parse_lines(raw_lines)
        .withColumn("position", position)
        .join(offsets, SPLIT_COLUMNS, "left")
        .select(
            (compute_line_number("lines_before") + ids_after).alias("line_id"),
            "file_name",
            compute_line_number("lines_before_in_file").alias("line_no"),
            "verdict",
            "rejected_text",
            *EXPORT_COLUMNS,
        )
        .filter((col("line_no") > 1) & (col("verdict") != STATUS_EMPTY))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the typed fields, a parse status (``verdict``) and, for rejected lines, the text."""
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    text = col("text")
    parsed = (
        lines.select(*passthrough_columns, _decode_raw_line().alias("text"))
        .withColumn("fields", split_fields(text, EXPORT_COLUMNS))
        .select(
            *passthrough_columns,
            text,
            *(
                null_if_token(col("fields")[name]).alias(name)
                for name in EXPORT_COLUMNS
            ),
        )
        .withColumns(
            {
                f"typed_{name}": parser(col(name))
                for name, parser in NUMERIC_FIELD_PARSERS.items()
            }
        )
    )
    cast_failures = (
        col(name).isNotNull() & col(f"typed_{name}").isNull()
        for name in NUMERIC_FIELD_PARSERS
    )
    status = (
        when(text == "", STATUS_EMPTY)
        .when(~has_field_count(text, len(EXPORT_COLUMNS)), STATUS_MALFORMED)
        .when(reduce(operator.or_, cast_failures), STATUS_INVALID_NUMBER)
        .otherwise(STATUS_ACCEPTED)
    )
    return parsed.withColumn("verdict", status).select(
        *passthrough_columns,
        "verdict",
        when(col("verdict") != STATUS_ACCEPTED, text).alias("rejected_text"),
        *(
            col(f"typed_{name}" if name in NUMERIC_FIELD_PARSERS else name).alias(name)
            for name in EXPORT_COLUMNS
        ),
    )


def audit_exports(archive: DataFrame) -> DataFrame:
    """Validate the header of each file in an archive of physical lines, and count its other lines by parse status."""
    parsed = parse_lines(archive.withColumn("is_header", _decode_raw_line() == HEADER))
    status_counts = parsed.groupBy("file_name", "verdict", "is_header").agg(
        count("*").alias("lines"), F.min("record_id").alias("record_id")
    )
    first_line_status = min_by("verdict", "record_id")
    return status_counts.groupBy("file_name").agg(
        min_by("is_header", "record_id").alias("header_ok"),
        *(
            (
                total("lines", col("verdict") == status)
                - (first_line_status == status).cast("int")
            ).alias(status)
            for status in PARSE_STATUSES
        ),
    )


def restore_exports(archive: DataFrame, target: str) -> None:
    """Restore archived lines as byte-identical exports under ``target``, splitting large exports into part files."""
    (
        archive.withColumn("file_name", concat(lit("("), "file_name", lit(")")))
        .orderBy("file_name", "record_id")
        .select("file_name", col("raw_line").cast("string"))
        .write.partitionBy("file_name")
        .text(target, lineSep="\n")
    )


def _decode_raw_line() -> Column:
    return decode("raw_line", ENCODING)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's ``length``, first ``position`` and line offsets. The windows process one row per split."""
    splits = lines.groupBy(*SPLIT_COLUMNS).agg(
        count("*").alias("length"), F.min("position").alias("first_position")
    )
    split_window = Window.orderBy(
        "file_name", "export", length("path"), "path", "split_start"
    )
    global_offset = col("lines_before")
    return (
        splits.withColumns({"export": _export_path(), "file_name": _file_name()})
        .withColumn("lines_before", F.sum("length").over(split_window) - col("length"))
        .withColumn(
            "lines_before_in_file",
            global_offset - F.min(global_offset).over(Window.partitionBy("export")),
        )
        .drop("export")
    )


def _export_path() -> Column:
    """Return the parent directory if ``path`` is a part file of an export, otherwise ``path`` itself."""
    return regexp_replace("path", r"(/file_name=\([^/]*\))/[^/]*$", "$1")


def _file_name() -> Column:
    basename = _percent_decode(substring_index(_export_path(), "/", -1))
    partition_value = regexp_extract(basename, r"(?s)\Afile_name=\((.*)\)\z", 1)
    return when(_export_path() == col("path"), basename).otherwise(
        _percent_decode(partition_value)
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
