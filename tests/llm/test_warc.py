import base64
import hashlib
import io
import random
from pathlib import Path

import pytest
import zstandard
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, table
from tests.samples import collect_sorted_rows
from tillroll.llm.warc import ArchiveConfig, read_archives, write_archives
from tillroll.llm.warc_format import Capture, build_page_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string"


def compute_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def site():
    rng = random.Random(1)
    menu = generate_text(rng, 150)
    return [
        (
            n,
            f"https://shop.invalid/{n}",
            f"<nav>{menu}</nav><p>{generate_text(rng, 40)}</p>",
        )
        for n in range(600)
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, like_a_cluster, tmp_path, min_revisit_bytes
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        "HTTP/1.1",
        "long " * 1_000_000,
    ] * 2
    pages_df = table(
        spark,
        [(n, f"h://é/{n}\r\nWARC-Type: x", html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    pages_df = pages_df.withColumns({"payload": lit(1), "original": lit(2)})
    index_df = write_archives(
        pages_df, str(tmp_path / "the shop's 100% archive"), min_revisit_bytes
    )
    expected = []
    payloads = [(html or "").encode() for html in htmls]
    for page_id, payload in enumerate(payloads):
        first_id = (
            payloads.index(payload) if len(payload) >= min_revisit_bytes else page_id
        )
        record_type, refers_to, stored_payload = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        url = f"h://%C3%A9/{page_id}%0D%0AWARC-Type:%20x"
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                len(payload),
                compute_digest(htmls[page_id]),
                stored_payload,
            )
        )
    assert collect_sorted_rows(read_archives(index_df)) == expected


def test_archive_has_dictionary_followed_by_one_frame_per_record(spark, site, tmp_path):
    index = write_archives(
        table(spark, site, PAGES_SCHEMA).coalesce(1), str(tmp_path / "crawl")
    ).collect()
    (archive,) = (path.read_bytes() for path in tmp_path.glob("crawl/*.warc.zst"))
    assert archive[:4] == bytes.fromhex("5d2a4d18")
    first_record_offset = 8 + int.from_bytes(archive[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8:first_record_offset])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    records = [
        decompressor.decompress(archive[row.offset : row.offset + row.length])
        for row in index
    ]
    assert first_record_offset + sum(row.length for row in index) == len(archive)
    assert all(
        record.endswith(f"{site[row.page_id][2]}\r\n\r\n".encode())
        for row, record in zip(index, records)
    )
    assert len(archive) < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_archives_roll_over_at_size_limit_and_are_readable_from_file_listing(
    spark, site, tmp_path
):
    output_dir = tmp_path / "crawl"
    write_archives(
        table(spark, site, PAGES_SCHEMA).coalesce(1),
        str(output_dir),
        packing=ArchiveConfig(archive_bytes=30_000),
    )
    files_df = spark.read.load(str(output_dir / "*.warc.zst"), "binaryFile")
    assert files_df.count() > 3 and not list(Path(output_dir).glob(".*draft"))
    assert collect_sorted_rows(read_archives(files_df), "page_id", "payload") == [
        (n, html.encode()) for n, _, html in site
    ]
    with pytest.raises(FileExistsError):
        write_archives(table(spark, site, PAGES_SCHEMA), str(output_dir))


def test_handles_duplicates_nulls_and_empty_input(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, None, "x"), (1, None, "x"), (2, "", "x"), (None, "u", "x")],
        PAGES_SCHEMA,
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path / "some")), payloads=False
    )
    assert collect_sorted_rows(records_df, "page_id", "url", "refers_to") == [
        (None, "u", None),
        (1, "urn:page:1", None),
        (1, "urn:page:1", None),
        (2, "urn:page:2", 1),
    ]
    assert (
        read_archives(
            write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
        ).collect()
        == []
    )


def test_rejects_corrupt_records():
    # The corruption is synthetic.
    record = build_page_record(
        Capture(1, "h://a"), b"<p>mug</p>", None, "2024-01-01T00:00:00Z"
    )
    for corrupt_record, expected_error in (
        (record[:-6], "cut short"),
        (record.replace(b"mug", b"jug"), "digest"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            list(read_records(io.BytesIO(zstandard.compress(corrupt_record))))
