"""Check that archives are valid WARC and support full and selective reads through the index."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from seatpost.llm.warc import coalesce_ranges, read_index, read_records, write_archives
from seatpost.llm.warc_records import (
    PageMetadata,
    decode_record,
    encode_record,
    payload_digest,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

# Synthetic WARC header, used as both a page body and a URL to test header injection.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"

ROWS = [(n, f"<p>{prose(n % 20, 50)}</p>") for n in range(50)] + [
    (50, FAKE_WARC_HEADER),
    *make_edge_case_rows(),
]


def make_pages_df(spark, rows):
    urls = [
        [None, f"https://example.test/é {n}", FAKE_WARC_HEADER][(n or 0) % 3]
        for n, _ in rows
    ]
    column_mapping = {"doc_id": "page_id", "text": "html"}
    return make_documents_df(spark, rows, url=urls).withColumnsRenamed(column_mapping)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("web archives") / "pages")
    write_archives(make_pages_df(spark, ROWS), path, file_bytes=4000)
    return path


def test_pages_round_trip_as_response_or_revisit_records(spark, folder):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0]):
        payload = (html or "").encode()
        is_response = first_id_by_payload.setdefault(payload, page_id) == page_id
        expected.append(
            {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "response" if is_response else "revisit",
                "refers_to": None if is_response else first_id_by_payload[payload],
                "payload": payload if is_response else None,
            }
        )
    assert_same_rows(
        read_records(read_index(spark, folder), folder).drop("url"), expected
    )


def test_filtered_index_reads_only_matching_records(spark, folder):
    filtered_index_df = read_index(spark, folder).where("page_id IN (1, 2, 16)")
    records = collect_sorted_tuples(
        read_records(filtered_index_df, folder, max_gap=0), "page_id", "url", "payload"
    )
    assert records == [
        (1, "https://example.test/%C3%A9%201", ROWS[1][1].encode()),
        (
            2,
            "%0D%0A%0D%0AWARC/1.1%0D%0AContent-Length:%200%0D%0A%0D%0A",
            ROWS[2][1].encode(),
        ),
        (16, "https://example.test/%C3%A9%2016", ROWS[16][1].encode()),
    ]


def test_archives_parse_standalone_and_index_covers_every_byte(spark, folder):
    index_rows = collect_rows(read_index(spark, folder))
    headers = []
    for file in Path(folder, "archives").iterdir():
        content = file.read_bytes()
        assert sum(
            row["length"] for row in index_rows if row["file"] == file.name
        ) == len(content)
        remaining = gzip.decompress(content)
        while remaining:
            raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert raw_header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(ROWS) and len({row["file"] for row in index_rows}) > 3
    assert {
        header["WARC-Refers-To"] for header in headers if "WARC-Profile" in header
    } <= response_ids


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 200), (200, 210)]
    assert list(coalesce_ranges(ranges, 5, 100)) == [
        ranges[:3],
        ranges[3:4],
        ranges[4:5],
        ranges[5:],
    ]


def test_rejects_corrupt_records():
    def make_record(digest: str) -> bytes:
        return encode_record(
            PageMetadata(1, None), b"html", digest, None, "2025-01-01T00:00:00Z", 1
        )

    with pytest.raises(ValueError, match="whole"):
        decode_record(make_record(payload_digest(b"html"))[:-3])
    with pytest.raises(ValueError, match="digest"):
        decode_record(make_record(payload_digest(b"other")))


def test_empty_input_produces_no_records(spark, out_dir):
    write_archives(make_pages_df(spark, []), out_dir)
    assert read_records(read_index(spark, out_dir), out_dir).count() == 0
