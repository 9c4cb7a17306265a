"""Parse an archived HTTP response: split headers from body, decode the body, and extract page text and links."""

import codecs
import html
import re
import zlib
from typing import NamedTuple

from tallyhouse.llm.warc import GZIP_MAGIC, Fields, fields_to_dict, parse_fields

# A body that decompresses to more than this is treated as a decompression bomb and reported as an error.
MAX_INFLATED_BYTES = 1 << 27

_END_OF_FIELDS = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n?")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

# As in browsers, a byte order mark overrides the declared charset, and ASCII and Latin-1 are decoded as cp1252.
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_CHARSET_SUPERSETS = {"ascii": "cp1252", "iso8859-1": "cp1252"}

# Unclosed constructs may extend to the end of the page, so matching never backtracks and runs in linear time.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Elements whose opening and closing tags cause a line break in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main nav ol option p pre section table td th title tr ul".split()
)


class Response(NamedTuple):
    """An HTTP response with its raw, undecoded ``payload``."""

    status: int | None
    fields: Fields
    payload: bytes


class Page(NamedTuple):
    """A page's title, visible text (one line per block element) and unresolved link targets."""

    title: str | None
    text: str
    links: list[str]


def parse_response(block: bytes) -> Response:
    """Parse a record block into status, headers and payload. Without a status line, the whole block is the payload."""
    if not block.startswith(b"HTTP/"):
        return Response(None, [], block)
    separator = _END_OF_FIELDS.search(block)
    status_line, _, headers = (
        block[: separator.start()].decode("latin-1").partition("\n")
    )
    status_match = re.search(r" ([0-9]{3})\b", status_line)
    return Response(
        status_match and int(status_match[1]),
        parse_fields(headers),
        block[separator.end() :],
    )


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the payload unchanged if it is not validly chunked.

    Crawlers often store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, position = [], 0
    while position < len(payload) and (
        size_match := _CHUNK_SIZE.match(payload, position)
    ):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = size_match.end() + size
        chunks.append(payload[size_match.end() : position])
    return payload


def _decompress_body(body: bytes) -> bytes:
    """Decompress all members of a gzip body, or a deflate stream, which servers send with or without a zlib wrapper."""
    is_wrapped = body.startswith(GZIP_MAGIC) or (
        int.from_bytes(body[:2]) % 31 == 0 and body and body[0] & 15 == 8
    )
    parts, remaining_bytes = [], MAX_INFLATED_BYTES
    while not parts or body.startswith(GZIP_MAGIC):
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if is_wrapped else -zlib.MAX_WBITS
        )
        try:
            parts.append(decompressor.decompress(body, remaining_bytes + 1))
        except zlib.error as error:
            raise ValueError("the compressed body is damaged") from error
        body = decompressor.unused_data
        remaining_bytes = remaining_bytes - len(parts[-1])
        if remaining_bytes < 0 or not decompressor.eof:
            raise ValueError("the compressed body is cut off or too large")
    return b"".join(parts)


def _decode(body: bytes, content_type: str) -> str:
    bom_charset = _BYTE_ORDER_MARKS.get(body[:3]) or _BYTE_ORDER_MARKS.get(body[:2])
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body[:1024]
    )
    try:
        charset = (
            bom_charset
            or codecs.lookup(
                charset_match[1].decode() if charset_match else "utf-8"
            ).name
        )
        text = body.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _normalize_text(text: str) -> str:
    """Unescape HTML entities and collapse whitespace, with a fast path because most text needs neither."""
    text = html.unescape(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_html(markup: str) -> Page:
    leading_text, *tokens = _MARKUP.split(markup)
    title, lines, links = None, [[leading_text]], []
    for tag, attributes, text in zip(
        tokens[1::4], tokens[2::4], tokens[3::4], strict=True
    ):
        tag = (tag or "").lower()
        if lines[-1] and tag.removeprefix("/") in _BLOCK_TAGS:
            lines.append([])
        if tag == "a":
            hrefs = [
                "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
                if name.lower() == "href"
            ]
            links += map(html.unescape, hrefs[:1])
        elif tag == "title" and title is None:
            title = _normalize_text(text)
        if text:
            lines[-1].append(text)
    return Page(
        title, "\n".join(filter(None, map(_normalize_text, map("".join, lines)))), links
    )


def extract_page(response: Response) -> Page:
    """Extract the page from an HTML or plain-text response.

    A missing content type defaults to HTML. Other content types raise ``ValueError``.
    """
    headers = fields_to_dict(response.fields)
    content_type = headers.get("content-type", "text/html")
    compression = headers.get("content-encoding", "").lower()
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        raise ValueError(f"{media_type} is not text")
    if compression not in ("", "identity", "gzip", "x-gzip", "deflate"):
        raise ValueError(f"the encoding {compression} is not supported")

    is_chunked = "chunked" in headers.get("transfer-encoding", "").lower()
    body = _decode_chunked(response.payload) if is_chunked else response.payload
    text = _decode(
        body if compression in ("", "identity") else _decompress_body(body),
        content_type,
    )
    return Page(None, text, []) if media_type == "text/plain" else _parse_html(text)
