"""Read and write web pages as dictionary-compressed WARC archives (``.warc.zst``) on the executors.

Archives are streamed through ``pyarrow.fs``, so they can be stored on any filesystem that PyArrow and Spark can access.
"""

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)

from tillroll.llm import warc_format
from tillroll.llm.batches import map_batches
from tillroll.llm.warc_format import Capture, Record
from tillroll.sources import files
from tillroll.sources.scratch import materialize

INDEX_SCHEMA = "page_id long, path string, offset long, length long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveConfig:
    """Archives roll over at ``archive_bytes``. Each archive's dictionary is trained on its first ``sample_bytes``."""

    archive_bytes: int = 1 << 30
    dictionary_bytes: int = 110 << 10
    sample_bytes: int = 4 << 20
    level: int = 3


class ArchiveEntry(NamedTuple):
    page_id: int | None
    record: bytes


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    packing: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Archive each row of ``pages`` (``page_id``, ``url``, ``html``) in a new ``output_dir`` and return the index.

    The index, also written to ``output_dir/index``, has each page's archive ``path`` and the ``offset`` and ``length``
    of its frame. The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record and the others get revisit
    records. Duplicate rows each get a record, and a row with a null id always gets a response. A null or empty URL is
    recorded as ``urn:page:<id>``; whitespace and other characters invalid in a URI are percent-encoded. An archive
    with too few records to train on has no dictionary.

    A task commits its archives only after all are complete, under deterministic names that a retry would reuse.
    """
    spark = pages.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_partition(_entries(batches, date), output_dir, packing)

    map_batches(
        _with_originals(pages, min_revisit_bytes), write, INDEX_SCHEMA
    ).write.parquet(f"{output_dir}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{output_dir}/index")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read responses and revisits from each distinct ``path`` in ``archives``, an index or a ``binaryFile`` listing.

    The result follows ``RECORDS_SCHEMA``. Size and digest always describe the full payload. For a revisit, ``payload``
    is null and ``refers_to`` identifies the page that stores it. If ``payloads`` is false, all payloads are returned
    as null, but are still read and verified against their digests.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            fs, fs_path = _resolve_filesystem(path)
            with fs.open_input_file(fs_path) as archive:
                for records in _batch_records(warc_format.read_records(archive)):
                    yield _to_record_batch(
                        (
                            records
                            if payloads
                            else [(*record[:-1], None) for record in records]
                        ),
                        RECORDS_SCHEMA,
                    )

    paths = materialize(archives.select("path").dropna().distinct(), "archives")
    return map_batches(paths.repartition(max(paths.count(), 1)), read, RECORDS_SCHEMA)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's id and URL to pages with a duplicate payload. Finding originals shuffles only digests."""
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        hashed_pages.filter(
            (F.length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .select("content", struct("page_id", "url").alias("page"))
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    original = when(col("original.page_id") < col("page_id"), col("original"))
    return hashed_pages.join(
        materialize(originals, "originals"), "content", "left"
    ).select(
        "page_id",
        "url",
        original["page_id"].alias("original_id"),
        original["url"].alias("original_url"),
        "payload",
    )


def _entries(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[ArchiveEntry]:
    for batch in batches:
        metadata_columns = (column.to_pylist() for column in batch.columns[:-1])
        for page_id, url, original_id, original_url, payload in zip(
            *metadata_columns, batch["payload"]
        ):
            original = (
                None if original_id is None else Capture(original_id, original_url)
            )
            yield ArchiveEntry(
                page_id,
                warc_format.build_page_record(
                    Capture(page_id, url), payload.as_py(), original, date
                ),
            )


def _write_partition(
    entries: Iterator[ArchiveEntry], output_dir: str, packing: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_filesystem(output_dir)
    temp_paths = {}
    while sample := _take_entries(
        entries, min(packing.sample_bytes, packing.archive_bytes)
    ):
        filename = (
            f"part-{TaskContext.get().partitionId():06}-{len(temp_paths):04}.warc.zst"
        )
        temp_paths[filename] = f"{fs_path}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(fs_path)
        with fs.open_output_stream(
            temp_paths[filename], compression=None, buffer_size=1 << 20
        ) as archive:
            frames = _write_frames(archive, sample, entries, packing)
            while frame_batch := list(itertools.islice(frames, 10_000)):
                yield _to_record_batch(
                    [
                        (page_id, f"{output_dir}/{filename}", *byte_range)
                        for page_id, *byte_range in frame_batch
                    ],
                    INDEX_SCHEMA,
                )
    for filename, temp_path in temp_paths.items():
        fs.move(temp_path, f"{fs_path}/{filename}")


def _write_frames(
    archive: pa.NativeFile,
    sample: list[ArchiveEntry],
    entries: Iterator[ArchiveEntry],
    packing: ArchiveConfig,
) -> Iterator[tuple[int | None, int, int]]:
    """Write ``sample``, then ``entries`` until the archive is full. Yield each frame's page id, offset and length."""
    dictionary = warc_format.train_dictionary(
        [entry.record for entry in sample], packing.dictionary_bytes, packing.level
    )
    compressor = zstandard.ZstdCompressor(
        packing.level, dictionary, write_checksum=True
    )
    offset = (
        0
        if dictionary is None
        else archive.write(warc_format.build_dictionary_frame(dictionary))
    )
    for count, entry in enumerate(itertools.chain(sample, entries), start=1):
        length = archive.write(compressor.compress(entry.record))
        yield entry.page_id, offset, length
        offset += length
        if offset >= packing.archive_bytes and count >= len(sample):
            return


def _take_entries(
    entries: Iterator[ArchiveEntry], remaining_bytes: int
) -> list[ArchiveEntry]:
    """Consume entries until their records total at least ``remaining_bytes`` or the iterator is exhausted."""
    batch = []
    for entry in entries:
        batch.append(entry)
        remaining_bytes -= len(entry.record)
        if remaining_bytes <= 0:
            break
    return batch


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.payload or b"") + len(record.url or "") + 100
        if batch_bytes >= READ_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    columns = zip(map(str.split, schema.split(",")), zip(*rows))
    return pa.record_batch(
        {
            name: pa.array(values, ARROW_TYPES[type_name])
            for (name, type_name), values in columns
        }
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
