"""Derive linked WAT-style metadata and WET-style plain-text records from a crawl's responses.

Each derived record references its response in ``WARC-Refers-To`` and copies that response's digests, so a text in a
training set can be traced to the exact bytes that were fetched. IDs and dates come from the response rather than
the system clock, so reruns and task retries produce identical records. No shuffle is required.
"""

import json
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import warc
from tallyhouse.llm.responses import parse_response, extract_page
from tallyhouse.llm.workers import ship_package

# Fields that describe a single record or its position in a file. All others are copied to the derived records.
_RECORD_SPECIFIC_FIELDS = frozenset(
    "content-length content-type warc-block-digest warc-concurrent-to warc-identified-payload-type "
    "warc-ip-address warc-payload-digest warc-record-id warc-refers-to warc-segment-number warc-type "
    "warc-warcinfo-id".split()
)


def _record_id(*parts: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(parts)).urn}>"


def _derive_records(header: str, block: bytes) -> Iterator[warc.Record]:
    fields = warc.parse_fields(header)
    field_map = warc.fields_to_dict(fields)
    if field_map.get("warc-type", "").lower() != "response":
        return
    response = parse_response(block)
    declared_block_digest = field_map.get("warc-block-digest")
    declared_payload_digest = field_map.get("warc-payload-digest")
    block_digest = declared_block_digest or warc.compute_digest(block)
    source_id = field_map.get("warc-record-id") or _record_id(header, block_digest)
    provenance = [
        ("WARC-Refers-To", source_id),
        ("WARC-Source-Block-Digest", block_digest),
        (
            "WARC-Source-Payload-Digest",
            declared_payload_digest or warc.compute_digest(response.payload),
        ),
        *(
            (name, value)
            for name, value in fields
            if name.lower() not in _RECORD_SPECIFIC_FIELDS
        ),
    ]

    def build_record(record_type: str, content_type: str, text: str) -> warc.Record:
        contents = text.encode(errors="replace")
        id_fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", _record_id(source_id, record_type)),
        ]
        content_fields = [
            ("WARC-Block-Digest", warc.compute_digest(contents)),
            ("Content-Type", content_type),
        ]
        lines = (
            f"{name}: {value}"
            for name, value in (*id_fields, *provenance, *content_fields)
        )
        return "\r\n".join([*lines, f"Content-Length: {len(contents)}"]), contents

    metadata = {
        "warc_fields": fields,
        "block_digest_holds": warc.verify_digest(declared_block_digest, block),
        "payload_digest_holds": warc.verify_digest(
            declared_payload_digest, response.payload
        ),
        "http_status": response.status,
        "http_fields": response.fields,
        "payload_bytes": len(response.payload),
    }
    try:
        page = extract_page(response)
    except ValueError as error:
        metadata["not_converted"] = str(error)
    else:
        metadata |= {
            "title": page.title,
            "links": page.links,
            "conversion": _record_id(source_id, "conversion"),
        }
        yield build_record("conversion", "text/plain; charset=utf-8", page.text)
    yield build_record(
        "metadata", "application/json", json.dumps(metadata, ensure_ascii=False)
    )


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return warc.to_arrow_batches(
        derived
        for record in warc.iter_records(batches)
        for derived in _derive_records(*record)
    )


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a full-text ``conversion`` record and a JSON ``metadata`` record for each response.

    The metadata contains all WARC and HTTP fields in order, the digest verification results, the title, the links
    and the conversion record's ID. A body that is not text, or cannot be decoded, produces only metadata, with the
    reason in ``not_converted``. A null or empty block converts to an empty text. A missing ID or digest is computed
    from the contents. Records of other types, or without a header, are skipped. Duplicate responses are not
    deduplicated.
    """
    ship_package(records.sparkSession)
    return warc.fill_record_nulls(records).mapInArrow(
        _derive_batches, warc.RECORD_SCHEMA
    )
