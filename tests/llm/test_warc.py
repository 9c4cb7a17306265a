"""Tests for WARC I/O and derived records. All pages, including the malformed ones, are synthetic."""

import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from tallyhouse.llm import responses, warc
from tallyhouse.llm.derivatives import build_derivatives
from tallyhouse.llm.responses import parse_response, extract_page
from tallyhouse.sources.tables import literal_table
from tests.llm.support import generate_random_text
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SAMPLE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute; &amp; more</title><style>p{}</style><script>t="</p>"</script><!-- <p>no -->'
    "<P class=\">\">One <b>bo</b>ld\n word, 1 < 2<br>Two</P><a data-href=x HREF = '/a?b&amp;c'>link</a><a>bare"
)
EXPECTED_TEXT = "Café & more\nOne bold word, 1 < 2\nTwo\nlinkbare"


def build_http_response(body: bytes, *headers: str) -> bytes:
    return (
        "".join(f"{line}\r\n" for line in ("HTTP/1.1 200 OK", *headers, "")).encode()
        + body
    )


def build_response_record(
    record_id: int, block: bytes | None, *fields: str
) -> tuple[str, bytes | None]:
    return (
        "\r\n".join(
            ("WARC-Type: response", f"WARC-Record-ID: <urn:test:{record_id}>", *fields)
        ),
        block,
    )


def collect_derivatives(spark, records) -> list[tuple[dict[str, str], bytes]]:
    records_df = literal_table(spark, records, warc.RECORD_SCHEMA).selectExpr(
        "1 AS partition", "*", "2 AS path"
    )
    return [
        (warc.fields_to_dict(warc.parse_fields(header)), block)
        for header, block in collect_rows(build_derivatives(records_df))
    ]


def test_derivatives_are_linked_and_preserve_provenance(spark):
    block = build_http_response(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
    )
    block_digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    digest_fields = (
        f"WARC-Block-Digest: {block_digest}",
        "WARC-Payload-Digest: sha1:WRONG",
    )
    source = build_response_record(
        1,
        block,
        "WARC-Target-URI: http://example.org/",
        "WARC-Date: 2025-01-01T00:00:00Z",
        *digest_fields,
    )
    derivatives = collect_derivatives(spark, [source])
    (conversion_fields, text), (metadata_fields, metadata_json) = derivatives
    for fields, contents in derivatives:
        assert (
            fields["warc-refers-to"] == "<urn:test:1>"
            and fields["warc-target-uri"] == "http://example.org/"
        )
        assert fields["warc-source-block-digest"] == block_digest
        assert fields["warc-source-payload-digest"] == "sha1:WRONG"
        assert warc.verify_digest(fields["warc-block-digest"], contents)
        assert fields["content-length"] == str(len(contents))
    assert (
        conversion_fields["warc-type"],
        metadata_fields["warc-type"],
        text.decode(),
    ) == ("conversion", "metadata", EXPECTED_TEXT)
    assert json.loads(metadata_json) == {
        "warc_fields": [line.split(": ") for line in source[0].split("\r\n")],
        "block_digest_holds": True,
        "payload_digest_holds": False,
        "http_status": 200,
        "http_fields": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b"],
        ],
        "payload_bytes": len(SAMPLE_HTML),
        "title": "Café & more",
        "links": ["/a?b&c"],
        "conversion": conversion_fields["warc-record-id"],
    }
    assert conversion_fields["warc-record-id"] != metadata_fields["warc-record-id"]
    assert collect_derivatives(spark, [source, source]) == derivatives * 2


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (
            build_http_response(
                b"2\r\n<p\r\n3;x\r\n>hi\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "hi",
        ),
        (
            build_http_response(b"beef, already joined", "Transfer-Encoding: chunked"),
            "beef, already joined",
        ),
        (
            build_http_response(gzip.compress(b"<p>packed"), "Content-Encoding: GZIP"),
            "packed",
        ),
        (
            build_http_response(
                b"caf\xe9", "Content-Type: text/html;", " charset=ISO-8859-1"
            ),
            "café",
        ),
        (build_http_response(b'<meta charset="koi8-r">\xc4\xc1'), "да"),
        (
            build_http_response(
                b"\xef\xbb\xbfcaf\xe9", "Content-Type: text/html; charset=zlib"
            ),
            "caf\ufffd",
        ),
        (
            build_http_response(b"<p> stays\n", "Content-Type: text/plain"),
            "<p> stays\n",
        ),
        (b"HTTP/1.0 204 No Content", ""),
        (b"no status<script>never closed", "no status"),
        (build_http_response(b"seen" + b"<a x='" * 100_000), "seen"),
        (
            build_http_response(
                gzip.compress(b"two ") + gzip.compress(b"members") + b"\0",
                "Content-Encoding: gzip",
            ),
            "two members",
        ),
        (
            build_http_response(zlib.compress(b"wrapped"), "Content-Encoding: deflate"),
            "wrapped",
        ),
        (
            build_http_response(
                zlib.compress(b"bare", wbits=-15), "Content-Encoding: deflate"
            ),
            "bare",
        ),
        (
            build_http_response(
                "<p>да".encode("utf-16"), "Content-Type: text/html; charset=utf-8"
            ),
            "да",
        ),
        (
            build_http_response(
                b"\x93\x80\x94", "Content-Type: text/html; charset=latin1"
            ),
            "“€”",
        ),
    ],
    ids=range(15),
)
def test_response_bodies_are_decompressed_and_decoded(block, text):
    assert extract_page(parse_response(block)).text == text


def test_decompressed_size_limit_applies_across_gzip_members(monkeypatch):
    monkeypatch.setattr(responses, "MAX_INFLATED_BYTES", 10)
    member = gzip.compress(b"12345")
    assert (
        extract_page(
            parse_response(build_http_response(member * 2, "Content-Encoding: gzip"))
        ).text
        == "1234512345"
    )
    with pytest.raises(ValueError, match="too large"):
        extract_page(
            parse_response(build_http_response(member * 3, "Content-Encoding: gzip"))
        )


def test_build_derivatives_handles_edge_case_records(spark):
    long_text = generate_random_text(1, 300_000)
    records = [
        *[
            (None, None),
            ("WARC-Type: request", b"GET /"),
            build_response_record(1, None),
            build_response_record(2, build_http_response(long_text.encode())),
        ],
        *[
            build_response_record(
                3, build_http_response(b"\x89PNG", "Content-Type: image/png")
            ),
            build_response_record(
                4, build_http_response(b"x", "Content-Encoding: gzip")
            ),
        ],
        ("warc-type: Response", b"nameless"),
    ]
    derivatives = collect_derivatives(spark, records)
    texts = [
        block.decode()
        for fields, block in derivatives
        if fields["warc-type"] == "conversion"
    ]
    assert texts == ["", long_text, "nameless"]
    metadata = [
        json.loads(block)
        for fields, block in derivatives
        if fields["warc-type"] == "metadata"
    ]
    assert ["not_converted" in entry for entry in metadata] == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert derivatives[-1][0]["warc-refers-to"].startswith("<urn:uuid:")
    assert collect_derivatives(spark, []) == []


def test_written_files_are_standard_warc_and_round_trip(spark, tmp_path):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        bytes(range(256)) * 50_000,
        *(generate_random_text(n, 99).encode() for n in range(30)),
    ]
    records = [
        build_response_record(n, block, "Note: é: b", f"Content-Length: {len(block)}")
        for n, block in enumerate(blocks)
    ]
    output_dir = str(tmp_path / "a crawl")
    written_files = collect_rows(
        warc.write_warc(
            literal_table(spark, records, warc.RECORD_SCHEMA).coalesce(2),
            output_dir,
            file_bytes=2000,
        )
    )
    assert len(written_files) > 4 and sum(
        count for _, count, _ in written_files
    ) == len(records)
    uncompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(Path(output_dir).iterdir())
    )
    assert uncompressed == b"".join(
        f"WARC/1.1\r\n{header}\r\n\r\n".encode() + block + b"\r\n\r\n"
        for header, block in records
    )

    (tmp_path / "plain.warc").write_bytes(uncompressed)
    for path in (output_dir, str(tmp_path / "plain.warc")):
        assert_same_rows(warc.read_warc(spark, path), records)
    records_df = warc.read_warc(spark, output_dir)
    assert set(
        collect_rows(
            records_df.select(
                warc.get_header_field("NOTE"), warc.get_header_field("Type")
            )
        )
    ) == {("é: b", None)}
    assert "Exchange" not in get_physical_plan(build_derivatives(records_df))


@pytest.mark.parametrize("packing", ["plain", "by record", "by bytes", "as a whole"])
def test_large_file_with_nested_archives_splits_on_record_boundaries(
    spark, tmp_path, packing
):
    inner_warc = b"WARC/1.0\r\nContent-Length: 5\r\n\r\ninner\r\n\r\n"
    nested_archives = [
        inner_warc * 90,
        gzip.compress(inner_warc) * 90,
        b"\r\n\r\nWARC/1.0\r\nContent-Length: 999999999999999" * 90,
    ]
    blocks = [
        (
            nested_archives[i // 7 % 3]
            if i % 7 == 3
            else generate_random_text(i, i).encode()
        )
        for i in range(60)
    ]
    records = [
        build_response_record(i, block, f"Content-Length: {len(block)}")
        for i, block in enumerate(blocks)
    ]
    serialized_records = [
        f"WARC/1.1\r\n{header}\r\n\r\n".encode() + block + b"\r\n\r\n"
        for header, block in records
    ]
    uncompressed = b"".join(serialized_records)
    members = {
        "by record": serialized_records,
        "by bytes": [
            record[start : start + 31]
            for record in serialized_records
            for start in range(0, len(record), 31)
        ],
        "as a whole": [uncompressed],
    }
    # Compression level 0 stores bytes verbatim, so the nested gzip members stay visible in the file.
    archive_bytes = (
        uncompressed
        if packing == "plain"
        else b"".join(gzip.compress(member, 0) for member in members[packing])
    )
    (tmp_path / "large.warc").write_bytes(archive_bytes)
    (tmp_path / "empty.warc").touch()

    actual_rows = collect_rows(
        warc.read_warc(spark, str(tmp_path), split_bytes=2000).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert sorted(row[:2] for row in actual_rows) == sorted(records)
    min_partitions = (
        1 if packing == "as a whole" else min(spark.sparkContext.defaultParallelism, 5)
    )
    assert len({row[2] for row in actual_rows}) >= min_partitions


def test_truncated_gzip_member_in_split_file_fails_the_job(spark, tmp_path):
    members = [gzip.compress(b"WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n")] * 40
    members[20] = members[20][:-12]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(Exception, match="MalformedArchiveError"):
        collect_rows(warc.read_warc(spark, str(tmp_path), split_bytes=300))


def test_write_warc_handles_null_records_and_empty_input(spark, tmp_path):
    for name, records in {"null": [(None, None)], "none": []}.items():
        warc.write_warc(
            literal_table(spark, records, warc.RECORD_SCHEMA), str(tmp_path / name)
        )
        assert collect_rows(warc.read_warc(spark, str(tmp_path / name))) == [
            ("Content-Length: 0", b"")
        ] * len(records)


@pytest.mark.parametrize(
    "contents",
    [
        b"<html>",
        b"WARC/1.0\r\nA: b\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort",
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
            + gzip.compress(b"WARC/1.0")[:10]
        ),
    ],
    ids=["no archive", "no length", "short block", "cut-off gzip"],
)
def test_malformed_file_fails_the_job(spark, tmp_path, contents):
    (tmp_path / "damaged.warc").write_bytes(contents)
    with pytest.raises(Exception, match="MalformedArchiveError.*damaged.warc"):
        collect_rows(warc.read_warc(spark, str(tmp_path)))
