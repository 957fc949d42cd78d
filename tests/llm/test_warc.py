"""Tests for WARC processing, using synthetic responses, some of them deliberately corrupt."""

import gzip
import json
import zlib
from functools import partial

import pyarrow as pa
import pytest

from tests.llm.corpus import LONG_TEXT
from tests.support import frame, get_executed_plan
from tillhouse.llm.html_text import parse_page
from tillhouse.llm.warc import build_derivatives, read_records, write_derivatives
from tillhouse.llm.warc_format import (
    Message,
    compute_digest,
    format_record,
    parse_record,
    decode_payload,
    split_records,
)

PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; menu</title><meta name=author content="Kim">
<style>p{margin:0}</style><script>var t="</p><a href='/no'>";</script></head><body><!-- <p>ad -->
<h1>Today</h1><p>Soup &amp; <b>bre</b>ad,
  1 < 2<br>crème <a title="a > b" href='/more?a=1&amp;b=2'>more</a><img src=/x.png alt="x">"""
PAGE_TEXT = "Café menu\nToday\nSoup & bread, 1 < 2\ncrème more"


def response(number, payload, http_headers="Content-Type: text/html", **fields):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"http://example.com/{number}",
        "WARC-Block-Digest": compute_digest(block),
        "WARC-Payload-Digest": compute_digest(payload),
    }
    return format_record(default_fields | fields, block)


def run_build_derivatives(spark, records):
    records_df = frame(
        spark,
        [(record, "clash") for record in records],
        "record binary, problem string",
    )
    return build_derivatives(records_df)


def get_converted_texts(rows):
    converted = (row for row in rows if row.warc_type == "conversion")
    return {row.refers_to: parse_record(row.record).body.decode() for row in converted}


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    http_headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nset-cookie: b\r\nX-Long: one\r\n two"
    data = response(1, PAGE.encode(), http_headers)
    source = parse_record(data)
    derivatives_df = run_build_derivatives(spark, [data, data])
    assert "Exchange" not in get_executed_plan(derivatives_df)
    rows = derivatives_df.collect()
    assert rows[:2] == rows[2:]
    assert [row.warc_type for row in rows[:2]] == ["metadata", "conversion"]

    metadata, conversion = (parse_record(row.record) for row in rows[:2])
    for row, record in zip(rows, (metadata, conversion)):
        assert record["WARC-Refers-To"] == row.refers_to == "<urn:test:1>"
        assert (
            record["WARC-Block-Digest"]
            == row.block_digest
            == compute_digest(record.body)
        )
        assert record["WARC-Source-Payload-Digest"] == source["WARC-Payload-Digest"]
        assert (record["WARC-Date"], row.source_intact) == (source["WARC-Date"], True)
    assert (
        conversion["WARC-Metadata-Record-ID"]
        == metadata["WARC-Record-ID"]
        != rows[1].record_id
    )
    assert conversion.body.decode() == PAGE_TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    response_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == source.fields
    assert list(response_metadata["Headers"].values()) == [
        "text/html",
        "a, b",
        "one two",
    ]
    assert response_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café menu", "Metas": [{"name": "author", "content": "Kim"}]},
        "Links": [
            {"path": "A@/href", "url": "/more?a=1&b=2", "text": "more"},
            {"path": "IMG@/src", "url": "/x.png", "text": "x"},
        ],
    }


def test_payloads_are_decoded_according_to_headers(spark):
    gzipped = gzip.compress("<p>né</p>".encode())
    chunked = b"3\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    encodings = "Transfer-Encoding: chunked\nContent-Encoding: gzip"
    records = [
        response(1, chunked, f"{encodings}\nContent-Type: text/html"),
        response(
            2, "né".encode("latin-1"), "Content-Type: text/plain; charset=ISO-8859-1"
        ),
        response(3, "<meta charset=koi8-r>да".encode("koi8-r"), "Server: no type"),
        response(4, b"n\xff", "Content-Type: text/plain; charset=unheard-of"),
        response(5, b""),
        response(6, LONG_TEXT.replace("\n", "<br>").encode()),
    ]
    texts = get_converted_texts(run_build_derivatives(spark, records).collect())
    assert list(texts.values()) == ["né", "né", "да", "n\ufffd", "", LONG_TEXT]


@pytest.mark.parametrize(
    ("encoding", "compress"),
    [
        ("br", partial(pa.compress, codec="brotli", asbytes=True)),
        ("zstd", partial(pa.compress, codec="zstd", asbytes=True)),
        ("deflate", zlib.compress),
        ("deflate", partial(zlib.compress, wbits=-zlib.MAX_WBITS)),
        ("deflate, gzip", lambda data: gzip.compress(zlib.compress(data))),
    ],
)
def test_compressed_payload_decodes_fully_or_raises(monkeypatch, encoding, compress):
    headers = f"HTTP/1.1 200 OK\r\nContent-Encoding: {encoding}\r\n\r\n".encode()
    full_response = headers + compress(LONG_TEXT.encode())
    assert decode_payload(Message(full_response)) == LONG_TEXT
    assert decode_payload(Message(headers)) == ""
    with pytest.raises(ValueError, match="damaged"):
        decode_payload(Message(full_response[:-100]))
    monkeypatch.setattr("tillhouse.llm.warc_format.MAX_PAYLOAD_BYTES", 100)
    with pytest.raises(ValueError, match="damaged"):
        decode_payload(Message(full_response))


@pytest.mark.parametrize("written_in", ["cp1252", "utf-8-sig", "utf-16"])
def test_mislabelled_charset_is_decoded_using_browser_rules(written_in):
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin1\r\n\r\n"
    assert decode_payload(Message(headers + "“né” €".encode(written_in))) == "“né” €"


def test_conversion_errors_are_reported(spark):
    records = [
        None,
        b"no record",
        response(1, b"cut short")[:-8],
        response(2, b"ignored", **{"WARC-Type": "request"}),
        response(3, b"\x89PNG", "Content-Type: image/png"),
        response(4, b"not gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"),
        response(5, b"before").replace(b"before", b"behind"),
        format_record(
            {"WARC-Type": "response", "Content-Type": "text/dns"}, b"an answer"
        ),
    ]
    rows = run_build_derivatives(spark, records).collect()
    assert [(row.warc_type, row.problem, row.source_intact) for row in rows] == [
        *[(None, "not a WARC record", None)] * 2,
        (None, "wrong Content-Length", None),
        ("metadata", None, True),
        ("metadata", "damaged compressed payload", True),
        *[
            (warc_type, None, intact)
            for intact in (False, None)
            for warc_type in ("metadata", "conversion")
        ],
    ]
    assert rows[-1].refers_to.startswith("<urn:uuid:")
    assert run_build_derivatives(spark, []).collect() == []


def test_archive_files_round_trip(spark, tmp_path):
    records = [response(n, f"<p>{n}\r\n\r\nWARC/1.1\r\n".encode()) for n in range(6)]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "crawl" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    records_df = read_records(spark, str(tmp_path / "crawl"))
    assert sorted(row.record for row in records_df.collect()) == records

    derivatives_df = build_derivatives(records_df)
    write_derivatives(derivatives_df, str(tmp_path / "derived"))
    written = read_records(spark, str(tmp_path / "derived")).collect()
    assert sorted(row.record for row in written) == sorted(
        r.record for r in derivatives_df.collect()
    )


def test_truncated_archive_ends_with_corrupt_record():
    intact, truncated = split_records(
        gzip.compress(response(1, b"a") + response(2, b"b" * 99))[:-14]
    )
    assert intact == response(1, b"a")
    with pytest.raises(ValueError):
        parse_record(truncated)


@pytest.mark.parametrize("stored", [bytes, gzip.compress])
def test_records_nested_in_oversized_record_are_skipped(monkeypatch, stored):
    monkeypatch.setattr("tillhouse.llm.warc_format.MAX_PAYLOAD_BYTES", 100)
    outer_record = response(1, response(2, b"inner") * 5)
    next_record = response(3, b"after")
    oversized, *remaining = split_records(stored(outer_record + next_record))
    assert remaining == [next_record]
    with pytest.raises(ValueError):
        parse_record(oversized)


@pytest.mark.parametrize(
    "opening", ["<script", "<!--", '<a href="', "<a ", "<", "<p a= ", "&#"]
)
def test_malformed_html_parses_in_linear_time(opening):
    assert parse_page("text " + opening * 200_000)[0].startswith("text")
