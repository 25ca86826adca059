import base64
import gzip
import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyarrow import parquet

from footfall.llm import plans
from footfall.llm.page_records import build_page_records, build_record_index
from footfall.llm.warc import CHUNK_BYTES, read_archives, to_chunks, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import NOON, assert_same_rows, collect_rows, rows_of

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_page_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )


def odd_pages() -> list[tuple]:
    # Synthetic body that mimics the start of another WARC record.
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        fake_header,
        "long " * CHUNK_BYTES,
    ] * 2 + [prose(1, 300)] * 40
    urls = [None, "http://example.com/é", "http://example.com/\r\nWARC-Type: revisit"]
    duplicate_and_null_id_rows = [(900, None, prose(2, 300))] * 2 + [
        (None, None, prose(1, 300)),
        (None, None, prose(3, 300)),
    ]
    return [
        (page_id, urls[page_id % 3], html) for page_id, html in enumerate(bodies, -3)
    ] + duplicate_and_null_id_rows


@pytest.mark.parametrize("pages", [None, odd_pages, list])
def test_archived_pages_matches_reference_sql(spark, sample_data, tmp_path, pages):
    data_dir = str(tmp_path) if pages else sample_data
    if pages:
        parquet.write_table(make_page_table(pages()), tmp_path / "pages.parquet")

    assert_same_rows(
        plans.archived_pages(spark, data_dir),
        run_sql(data_dir, "pages", plans.ARCHIVED_PAGES_SQL),
    )


def test_shuffle_loss_does_not_drop_or_duplicate_records(
    spark, tmp_path, losing_shuffles
):
    parquet.write_table(make_page_table(odd_pages()), tmp_path / "pages.parquet")
    data_dir = str(tmp_path)

    with losing_shuffles(every_jobs=1):
        assert_same_rows(
            plans.archived_pages(spark, data_dir),
            run_sql(data_dir, "pages", plans.ARCHIVED_PAGES_SQL),
        )


def test_chunked_copy_preserves_payloads_and_running_digests(spark, tmp_path):
    bodies = ["", "x" * 64, prose(1), prose(2)]
    pages = with_conflicting_columns(
        spark.createDataFrame(
            make_page_table(
                [(page_id, "/", html) for page_id, html in enumerate(bodies)]
            )
        )
    )
    source_dir = str(tmp_path / "first crawl")
    copy_dir = str(tmp_path / "copy")

    write_archives(
        to_chunks(build_page_records(pages, NOON), chunk_bytes=50), source_dir
    )
    written = collect_rows(
        write_archives(read_archives(spark, source_dir, chunk_bytes=7), copy_dir)
    )

    payloads = defaultdict(bytes)
    for chunk in collect_rows(read_archives(spark, copy_dir, chunk_bytes=32)):
        assert len(payloads[chunk["record_id"]]) == 32 * chunk["chunk_no"]
        payloads[chunk["record_id"]] += chunk["data"]
        assert (
            chunk["sha1_so_far"]
            == hashlib.sha1(payloads[chunk["record_id"]]).hexdigest()
        )
        assert chunk["digest_ok"] is (True if chunk["is_last"] else None)
    assert sorted(payloads.values()) == sorted(body.encode() for body in bodies)
    assert sum(row["records"] for row in written) == len(bodies)
    assert {file.name for file in (tmp_path / "copy").iterdir()} == {
        row["archive"] for row in written
    }


def test_writes_record_in_standard_warc_format(spark, tmp_path):
    pages = spark.createDataFrame(
        make_page_table([(7, "http://example.com/", "<p>é</p>")])
    )

    write_archives(to_chunks(build_page_records(pages, NOON)), str(tmp_path))

    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n<p>é</p>"
    assert [
        gzip.decompress(file.read_bytes()).decode() for file in tmp_path.iterdir()
    ] == [
        "WARC/1.1\r\nWARC-Record-ID: <urn:footfall:page:7>\r\nWARC-Type: response\r\n"
        "WARC-Date: 2024-05-01T12:00:00Z\r\nWARC-Target-URI: http://example.com/\r\n"
        f"WARC-Payload-Digest: sha1:{hashlib.sha1('<p>é</p>'.encode()).hexdigest()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block) + 1}\r\n\r\n{block}\r\n\r\n"
    ]


def make_third_party_record(
    record_id: str, payload: bytes, digest_input: bytes
) -> bytes:
    """Build a synthetic third-party record: WARC 1.0, a base32 digest, mixed-case header names and a folded header."""
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: {record_id}\r\nNote: two\r\n lines\r\nNote: again\r\n"
    header += (
        f"WARC-Payload-Digest: sha1:{digest}\r\ncontent-length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_reads_third_party_archives_and_verifies_digests(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        make_third_party_record("<a>", b"good", b"good")
        + make_third_party_record("<b>", b"bad", b"?")
    )

    chunks = read_archives(spark, str(tmp_path))

    assert rows_of(chunks.select("record_id", "data", "digest_ok")) == [
        ("<a>", b"good", True),
        ("<b>", b"bad", False),
    ]
    assert (
        dict(collect_by_id(chunks, "record_id")["<a>"]["headers"])["Note"]
        == "two lines, again"
    )
    assert rows_of(
        build_record_index(chunks).select("record_type", "payload_bytes")
    ) == [("resource", 3), ("resource", 4)]


def test_truncated_archive_fails_the_job(spark, tmp_path):
    (tmp_path / "torn.warc").write_bytes(
        make_third_party_record("<a>", b"x" * 100, b"")[:-20]
    )

    with pytest.raises(Exception, match="ends within record <a>"):
        read_archives(spark, str(tmp_path)).collect()


def test_missing_chunk_fails_without_leaving_a_partial_archive(spark, tmp_path):
    chunks = to_chunks(
        build_page_records(
            spark.createDataFrame(make_page_table([(1, "/", prose(1))])), NOON
        ),
        chunk_bytes=50,
    )

    with pytest.raises(Exception, match="Chunk 2 of record"):
        write_archives(chunks.filter("chunk_no != 2"), str(tmp_path))

    assert not list(tmp_path.iterdir())
