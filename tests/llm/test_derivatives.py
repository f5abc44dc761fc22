"""Tests for WAT and WET derivatives. All records, pages and corruption are synthetic."""

import gzip
import hashlib
import json
import tracemalloc
import zlib

import pyarrow as pa
import pytest
import zstandard

from halfstar.llm import warc
from halfstar.llm.derivatives import (
    build_derivatives,
    derive_records,
    parse_derived_records,
)
from halfstar.llm.markup import Page, parse_html
from halfstar.llm.payloads import read_page
from halfstar.llm.warc import Message
from halfstar.session import create_literal_df
from tests.llm.brute_force import parse_page
from tests.llm.support import make_random_text, read_sample_table, with_clashing_columns

PAGE_HTML = (
    "<!doctype html><html><head><title>Caf&eacute; news</title><style>p {}</style></head>"
    "<body><!-- <p>hidden</p> --><h1>Big\n  news</h1><p>1 < 2 &amp; <b>bo</b>ld<br>next "
    "<a title='a > b' href=\"/x?a=1&amp;b=2\">link</a><script>if (a<b) {}</SCRIPT>"
    "<table><tr><td>é<td>b</table><img src=pic.png>"
)
EXPECTED_TEXT = "Big news\n1 < 2 & bold\nnext link\né b"
UTF8_HTML = "Content-Type: text/html; charset=utf-8"


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_response_record(number, block, **changes):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"http://site.example/{number}",
        "WARC-Block-Digest": warc.digest(block),
        "WARC-Payload-Digest": warc.digest(block.partition(b"\r\n\r\n")[2]),
    }
    return warc.build_record(headers | changes, block)


def create_records_df(spark, records):
    return create_literal_df(spark, [(record,) for record in records], "record BINARY")


def test_parse_html_extracts_text_title_and_links():
    assert parse_html(PAGE_HTML) == Page(
        EXPECTED_TEXT, "Café news", (("a", "/x?a=1&b=2"), ("img", "pic.png"))
    )


CAFE_UTF8 = "café".encode()
CAFE_UTF8_CHUNKS = CAFE_UTF8[:4], CAFE_UTF8[4:]
BODIES = {
    "header": (b"caf\xe9", "content-type: text/html;", "  charset=ISO-8859-1"),
    "meta": (b"<meta charset='latin-1'>caf\xe9",),
    "late meta": (
        b"<!-- <meta charset=koi8-r>%b--><meta charset=latin-1>caf\xe9" % (b" " * 5000),
    ),
    "last meta": (
        b'caf\xe9<meta content="text/html; charset=cp1252" http-equiv=content-type>',
    ),
    "xml": (b"<?xml version='1.0' encoding='latin-1'?>caf\xe9",),
    "no declaration": (
        b"<script charset=koi8-r></script><meta content='charset=big5'>" + CAFE_UTF8,
    ),
    "impossible meta": (b"<meta charset=utf-16>" + CAFE_UTF8,),
    "byte order mark": (
        "café".encode("utf-16"),
        "Content-Type: text/plain; charset=utf-8",
    ),
    "unknown": (CAFE_UTF8, "Content-Type: text/plain; charset=no-such"),
    "no charset": (CAFE_UTF8, "Content-Type: text/plain; charset=zlib"),
    "gzip": (gzip.compress(CAFE_UTF8), "Content-Encoding: gzip"),
    "members": (
        b"".join(map(gzip.compress, CAFE_UTF8_CHUNKS)) + b"\r\n",
        "Content-Encoding: gzip",
    ),
    "deflate": (zlib.compress(CAFE_UTF8), "Content-Encoding: deflate"),
    "bare deflate": (zlib.compress(CAFE_UTF8)[2:-4], "Content-Encoding: deflate"),
    "zstd": (
        b"".join(map(zstandard.compress, CAFE_UTF8_CHUNKS)),
        "Content-Encoding: zstd",
    ),
    "stacked": (
        pa.compress(gzip.compress(CAFE_UTF8), "brotli", True),
        "Content-Encoding: GZIP, br",
    ),
    "chunked": (
        b"4;x\r\ncaf\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n",
        "Transfer-Encoding: chunked",
    ),
}


@pytest.mark.parametrize("name", BODIES)
def test_read_page_decodes_bodies_in_full_and_incrementally(name):
    message = Message.parse(make_http_response(*BODIES[name]))
    assert list(read_page(message)) == [Page("café")]
    assert "".join(part.text for part in read_page(message, 4)) == "café"


def test_decompression_bomb_is_fully_decoded_with_bounded_memory():
    gzip_member = gzip.compress(b"<p>" + b"x" * (1 << 20))
    message = Message.parse(
        make_http_response(gzip_member * 300, "Content-Encoding: gzip", UTF8_HTML)
    )
    tracemalloc.start()
    n_characters = sum(len(part.text) for part in read_page(message, 1 << 20))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_characters == (300 << 20) + 299 and peak_bytes < 30 << 20


def test_large_page_text_is_split_into_record_segments(spark):
    markup = "".join(
        f"<p>é{i} <a href=/{i}>{make_random_text(i, 9)}</a>" for i in range(50)
    )
    data = make_response_record(
        1, make_http_response(gzip.compress(markup.encode()), "Content-Encoding: gzip")
    )
    derived_df = derive_records(create_records_df(spark, [data]), part_bytes=500)
    records = [warc.parse_record(row.record) for row in derived_df.collect()]
    metadata, (first, *continuations) = records[::2], records[1::2]

    text, _, links = parse_page(markup)
    assert b"".join(part.body for part in (first, *continuations)).decode() == text
    assert [
        tuple(link) for record in metadata for link in json.loads(record.body)["Links"]
    ] == [*links]
    assert {part.get("WARC-Segment-Origin-ID") for part in continuations} == {
        first.get("WARC-Record-ID")
    }
    assert continuations[-1].get("WARC-Segment-Total-Length") == str(len(text.encode()))
    assert len({record.get("WARC-Record-ID") for record in records}) == len(records)
    segments = (
        parse_derived_records(derived_df)
        .select("segment", "record_type")
        .dropna()
        .collect()
    )
    assert segments == list(
        enumerate(["conversion", *["continuation"] * len(continuations)], start=1)
    )


def test_sample_page_derivatives_match_stdlib_parser(spark, tmp_path):
    pages = read_sample_table("pages")["html"].to_pylist()
    records = [
        make_response_record(i, make_http_response(page.encode(), UTF8_HTML))
        for i, page in enumerate(pages)
    ]
    rows = build_derivatives(create_records_df(spark, records), str(tmp_path)).collect()
    actual = {(row.refers_to, row.record_type): row.content for row in rows}
    for i, page in enumerate(pages):
        metadata = json.loads(actual[f"<urn:test:{i}>", "metadata"])
        text = actual[f"<urn:test:{i}>", "conversion"]
        links = tuple(map(tuple, metadata["Links"]))
        assert text and (text, metadata["Title"], links) == parse_page(page)


def test_truncated_response_text_is_preserved_and_flagged(spark):
    records = [
        make_response_record(0, make_http_response(b"some text")),
        make_response_record(
            1, make_http_response(b"some text"), **{"WARC-Truncated": "length"}
        ),
        make_response_record(
            2,
            make_http_response(
                gzip.compress(b"some text")[:-6], "Content-Encoding: gzip"
            ),
        ),
        make_response_record(
            3,
            make_http_response(
                b"5\r\nsome \r\nff\r\ntext", "Transfer-Encoding: chunked"
            ),
        ),
    ]
    conversions_df = parse_derived_records(
        derive_records(create_records_df(spark, records))
    ).where("record_type = 'conversion'")
    assert [
        (row.content, row.truncated)
        for row in conversions_df.orderBy("refers_to").collect()
    ] == [
        ("some text", reason)
        for reason in (None, "length", "unspecified", "unspecified")
    ]


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    headers = ["Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"]
    data = make_response_record(1, make_http_response(PAGE_HTML.encode(), *headers))
    derived = dict(derive_records(create_records_df(spark, [data])).collect())
    source, metadata, conversion = map(
        warc.parse_record, (data, derived["wat"], derived["wet"])
    )

    assert (metadata.get("WARC-Type"), conversion.get("WARC-Type")) == (
        "metadata",
        "conversion",
    )
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert conversion.body.decode() == EXPECTED_TEXT
    for record in (metadata, conversion):
        assert (
            record.get("WARC-Refers-To")
            == "<urn:test:1>"
            != record.get("WARC-Record-ID")
        )
        assert record.get("WARC-Refers-To-Payload-Digest") == warc.digest(
            PAGE_HTML.encode()
        )
        assert warc.digest_matches(record.get("WARC-Block-Digest"), record.body)
        assert record.get("WARC-Date") == source.get("WARC-Date")
        assert record.get("WARC-Target-URI") == source.get("WARC-Target-URI")
    envelope = json.loads(metadata.body)
    assert envelope["WARC-Headers"] == [*map(list, source.headers)]
    assert envelope["HTTP-Headers"] == [header.split(": ") for header in headers]
    assert envelope["Block-Digest-Valid"] and envelope["Payload-Digest-Valid"]
    assert envelope["Title"] == "Café news" and len(envelope["Links"]) == 2


def test_digest_algorithms_and_encodings():
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert warc.digest_matches(f"SHA-256:{hashlib.sha256(b'x').hexdigest()}", b"x")
    assert warc.digest_matches(warc.digest(b"x"), b"y") is False
    assert warc.digest_matches("crc:00", b"x") is None


def test_malformed_and_edge_case_records_are_reported_in_metadata(spark):
    records = [
        make_response_record(1, make_http_response(b"")),
        make_response_record(
            2, make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        make_response_record(
            3, make_http_response(b"not gzip", "Content-Encoding: gzip")
        ),
        make_response_record(4, make_http_response(b"cut off"))[:-8],
        make_response_record(5, make_http_response(b"x"), **{"WARC-Type": "request"}),
        make_response_record(
            6, b"no HTTP", **{"WARC-Block-Digest": warc.digest(b"other")}
        ),
        None,
    ]
    rows = parse_derived_records(
        derive_records(with_clashing_columns(create_records_df(spark, records * 2)))
    ).collect()
    assert len(rows) == 2 * len(set(rows)) == 14
    assert {row.content for row in rows if row.record_type == "conversion"} == {""}
    metadata = {
        row.refers_to: json.loads(row.content)
        for row in rows
        if row.record_type == "metadata"
    }
    assert {key for key in metadata if "Problem" in metadata[key]} == {
        "<urn:test:3>",
        "<urn:test:4>",
        None,
    }
    assert metadata["<urn:test:6>"]["Block-Digest-Valid"] is False


def test_builds_derivative_files_from_crawl_end_to_end(spark, tmp_path):
    texts = [make_random_text(0, 400_000), "a\r\n\r\nWARC/1.1\r\n", "é", "last"]
    blocks = (
        make_http_response(text.encode(), "Content-Type: text/plain") for text in texts
    )
    records = [
        make_response_record(*indexed_block) for indexed_block in enumerate(blocks)
    ]
    (crawl_dir := tmp_path / "the crawl").mkdir()
    (crawl_dir / "plain one.warc").write_bytes(records[0] + records[1])
    (crawl_dir / "cut.warc.gz").write_bytes(
        gzip.compress(records[2]) + gzip.compress(records[3])[:40]
    )

    records_df = warc.read_warc(spark, str(crawl_dir))
    assert {row.record for row in records_df.collect()} == {*records[:3], None}
    rows = build_derivatives(records_df, str(tmp_path / "out")).collect()
    actual = {
        row.refers_to: row.content for row in rows if row.record_type == "conversion"
    }
    assert actual == {f"<urn:test:{i}>": texts[i] for i in range(3)} and len(rows) == 7
    (error_metadata,) = (
        json.loads(row.content) for row in rows if row.refers_to is None
    )
    expected_location = {
        "Filename": "cut.warc.gz",
        "Offset": len(gzip.compress(records[2])),
    }
    assert (
        error_metadata["Container"] == expected_location
        and "cut off" in error_metadata["Problem"]
    )
    wet_contents = [
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("out/*.warc.wet.gz")
    ]
    assert b"".join(wet_contents).count(b"WARC-Type: conversion\r\n") == 3


def test_warc_write_read_round_trip(spark, tmp_path):
    records = [
        make_response_record(number, make_http_response(b"text")) for number in range(3)
    ]
    rows = [*zip("aab", records), (None, records[0]), ("a", None)]
    warc.write_warc(
        create_literal_df(spark, rows, "kind STRING, record BINARY"), str(tmp_path)
    )
    actual = warc.read_written_warc(spark, str(tmp_path)).collect()
    assert sorted((row.file.split(".")[-2], row.record) for row in actual) == rows[:3]


def test_empty_input_produces_no_derivatives(spark, tmp_path):
    assert (
        build_derivatives(create_records_df(spark, []), str(tmp_path)).collect() == []
    )


def test_content_length_beyond_eof_is_reported_as_corruption(spark, tmp_path):
    valid_record = warc.build_record({"WARC-Type": "resource"}, b"whole")
    for length in (10**9, 10**15, 10**30):
        content = valid_record + b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % length
        (tmp_path / f"{length}.warc").write_bytes(content)
        (tmp_path / f"{length}.warc.gz").write_bytes(gzip.compress(content))
    actual = [row.record for row in warc.read_warc(spark, str(tmp_path)).collect()]
    assert actual == [valid_record, None] * 6
