"""Tests for WARC archive round trips, format compliance and byte-range reads."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest

from tests.builders import collect_row_counts
from tests.llm.corpus import counted, make_pages_df
from varve.llm.warc import (
    coalesce_spans,
    read_index,
    read_records,
    resolve_response_records,
    write_archives,
)
from varve.llm.warc_records import Capture, decode_record, encode_record
from varve.sources import scratch

URL = "https://example.com/"
# Synthetic payload that mimics a WARC record boundary.
HTML_WITH_WARC_HEADER = "<p>é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
def test_round_trip_keeps_all_rows_and_stores_duplicates_as_revisits(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    large_html = random.Random(0).randbytes(5_000_000).hex()
    responses = [
        (-1, HTML_WITH_WARC_HEADER),
        (-1, HTML_WITH_WARC_HEADER),
        (2, None),
        (3, large_html),
        (3, "same id"),
        (None, "no id"),
    ]
    revisits = [
        (4, HTML_WITH_WARC_HEADER, -1),
        (None, HTML_WITH_WARC_HEADER, -1),
        (5, "", 2),
        (6, large_html, 3),
    ]
    pages_df = make_pages_df(
        spark, [(row[0], URL, row[1]) for row in revisits + responses]
    )

    records_df = read_records(folder, write_archives(pages_df, folder))

    def make_expected_row(page_id, html, refers_to=None):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        stored_payload = None if refers_to else payload
        return (
            page_id,
            URL,
            record_type,
            refers_to,
            len(payload),
            compute_payload_digest(html),
            stored_payload,
        )

    assert collect_row_counts(records_df) == counted(
        make_expected_row(*row) for row in responses + revisits
    )


def test_archives_are_well_formed_when_read_sequentially(spark, folder):
    pages_df = make_pages_df(
        spark,
        [
            (1, "http://example.com/é b\r\nX: y", HTML_WITH_WARC_HEADER),
            (2, None, HTML_WITH_WARC_HEADER),
        ],
    )
    write_archives(pages_df, folder, datetime(2024, 3, 7, 8, tzinfo=UTC))

    records = {}
    for archive in Path(folder.path).glob("*.warc.gz"):
        with gzip.open(archive) as stream:
            while version := stream.readline():
                fields = BytesHeaderParser().parsebytes(
                    b"".join(iter(stream.readline, b"\r\n"))
                )
                records[fields["WARC-Type"]] = fields, stream.read(
                    int(fields["Content-Length"])
                )
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    (response, body), (revisit, headers) = records["response"], records["revisit"]
    assert body == headers + HTML_WITH_WARC_HEADER.encode()
    assert response["WARC-Target-URI"] == "http://example.com/%C3%A9%20b%0D%0AX:%20y"
    assert revisit["WARC-Target-URI"] == "about:blank"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Date"] == "2024-03-07T08:00:00Z"


def test_parses_only_selected_records(spark, folder):
    pages_df = make_pages_df(
        spark, [(n, f"{URL}{n}", f"<p>{n % 40}") for n in range(50)]
    )
    index_df = write_archives(pages_df, folder)
    for entry in index_df.filter("page_id NOT IN (3, 7, 47)").collect():
        with open(f"{folder}/{entry.archive}", "r+b") as archive:
            archive.seek(entry.offset)
            archive.write(bytes(entry.length))

    selected_df = read_index(folder).filter(f"url IN ('{URL}3', '{URL}47')")
    assert collect_row_counts(read_records(folder, selected_df), "page_id") == {
        (3,): 1,
        (47,): 1,
    }
    payloads_df = read_records(folder, resolve_response_records(index_df, selected_df))
    assert collect_row_counts(payloads_df, "payload") == {(b"<p>3",): 1, (b"<p>7",): 1}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, folder):
    pages_df = make_pages_df(
        spark, [(1, URL, "abc"), (2, URL, "abc"), (3, URL, "éé"), (4, URL, "éé")]
    )
    index_df = write_archives(pages_df, folder, min_revisit_bytes=4)
    assert collect_row_counts(
        index_df.filter("record_type = 'revisit'"), "page_id"
    ) == {(4,): 1}


def test_coalesces_nearby_spans_up_to_size_limit():
    spans = [(0, 10), (10, 5), (20, 5), (31, 5_000_000), (5_000_031, 1)]
    assert list(coalesce_spans(spans, max_gap=5)) == [spans[:3], spans[3:4], spans[4:]]


def test_decode_rejects_payload_digest_mismatch():
    member = encode_record(
        Capture(1, URL), b"altered", compute_payload_digest("sent"), "2024-03-07", None
    )
    with pytest.raises(ValueError, match="does not match its digest"):
        decode_record(member)


def test_empty_input_produces_empty_index_and_no_archives(spark, folder):
    assert (
        read_records(folder, write_archives(make_pages_df(spark, []), folder)).collect()
        == []
    )
    assert not list(folder.glob("*.warc.gz"))
