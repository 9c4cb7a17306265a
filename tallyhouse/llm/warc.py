"""Read and write web archives (WARC, ISO 28500) as DataFrames of records.

Each record is a row with a ``header`` (its fields as ``Name: value`` lines in their original order) and a
binary ``block``.

WARC files have no index, and a record may contain a nested archive. Large files are therefore split at candidate
record boundaries, and a boundary is accepted only if the preceding split ends with a complete record.
"""

import base64
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.workers import (
    creating_file,
    create_output_folder,
    open_file,
    ship_package,
)
from tallyhouse.sources.scratch import materialize, materialize_with_metric, release

Fields = list[tuple[str, str]]
Record = tuple[str, bytes]

RECORD_SCHEMA = "header string, block binary"
GZIP_MAGIC = b"\x1f\x8b\x08"

_ARROW_RECORD_SCHEMA = pa.schema({"header": pa.string(), "block": pa.binary()})
_BATCH_BYTES = 1 << 23
_COMPRESSION_LEVEL = 1
_LINE_CONTINUATION = re.compile(r"\n[ \t]+")
_CONTENT_LENGTH = re.compile(r"\n(?i:content-length)\s*:\s*([0-9]+)\s*\n")
_MEMBER_START = re.compile(GZIP_MAGIC)
_PLAIN_START = re.compile(rb"(?<=\r\n\r\n)WARC/")

# Chunk size when scanning for a record boundary, and the lookahead used to check the start of a gzip member.
_SEARCH_BYTES = 1 << 20
_PEEK_BYTES = 1 << 12

_FILE_SPLIT_SCHEMA = "path string, start bigint, end bigint"


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated, unreadable, or not a sequence of WARC records."""


def get_header_field(name: str) -> Column:
    """Return the value of the first header field matching ``name`` (case-insensitive), or null if missing or empty."""
    line = F.regexp_substr(
        F.concat(F.lit("\n"), "header"), F.lit(rf"\n(?i)\Q{name}\E:[ \t]*+[^\r\n]+")
    )
    return F.btrim(F.substr(line, F.lit(len(name) + 3)), F.lit(" \t"))


def parse_fields(header: str) -> Fields:
    """Parse a WARC or HTTP header into (name, value) pairs, joining folded lines and skipping those with no colon."""
    parts = (
        line.partition(":")
        for line in _LINE_CONTINUATION.sub(" ", header.replace("\r\n", "\n")).split(
            "\n"
        )
    )
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def compute_digest(contents: bytes) -> str:
    """Return the digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(contents).digest()).decode()}"


def verify_digest(expected: str | None, contents: bytes) -> bool | None:
    """Check a hex or base32 ``algorithm:value`` digest. Return ``None`` for a missing digest or unknown algorithm."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, contents).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def fill_record_nulls(records: DataFrame) -> DataFrame:
    """Select ``header`` and ``block``, replacing nulls with empty values."""
    return records.select(
        sanitize_text("header").alias("header"),
        F.coalesce("block", F.lit(b"")).alias("block"),
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over the rows of Arrow batches as Python tuples."""
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )


def to_arrow_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size."""
    headers, blocks, size = [], [], 0
    for header, block in records:
        headers.append(header)
        blocks.append(block)
        if (size := size + len(header) + len(block)) >= _BATCH_BYTES:
            yield pa.record_batch([headers, blocks], _ARROW_RECORD_SCHEMA)
            headers, blocks, size = [], [], 0
    yield pa.record_batch([headers, blocks], _ARROW_RECORD_SCHEMA)


def _to_gzip_member(header: str, block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to any record."""
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in parse_fields(header)
        if name.lower() != "content-length"
    )
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, wbits=31)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = iter_records(batches)
    row, file_index = next(rows, None), 0
    while row:
        path = f"{folder}/part-{row[2]:07}-{file_index:05}.warc.gz"
        count = 0
        size = 0
        with creating_file(path) as file:
            while row and size < file_bytes:
                size += file.write(_to_gzip_member(*row[:2]))
                row, count = next(rows, None), count + 1
        yield pa.record_batch({"path": [path], "records": [count], "bytes": [size]})
        file_index += 1


def write_warc(records: DataFrame, path: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write records to a new or empty folder and return each file's ``path``, ``records`` and ``bytes``.

    Each partition writes its own files in row order, rolling over once a file reaches ``file_bytes``. A retried task
    overwrites its files. ``Content-Length`` is always computed from the block. An empty DataFrame produces no files.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    ship_package(records.sparkSession)
    write = partial(
        _write_files,
        folder=create_output_folder(records.sparkSession, path).path,
        file_bytes=file_bytes,
    )
    with_partition_id = fill_record_nulls(records).withColumn(
        "partition", F.spark_partition_id()
    )
    return materialize(
        with_partition_id.mapInArrow(write, "path string, records bigint, bytes bigint")
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks so that a corrupt length cannot allocate more memory than the data needs."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is cut off")
    return b"".join(chunks)


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        header = b"\r\n".join(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        ).decode(errors="replace")
        if not (length_match := _CONTENT_LENGTH.search(f"\n{header}\n")):
            raise ValueError("a record lacks its length")
        yield header, _read_block(stream, int(length_match[1]))


def _is_compressed(file: pa.NativeFile) -> bool:
    return file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC


def _read_split(path: str, start: int, end: int) -> Iterator[Record]:
    with open_file(path) as file:
        split = file.get_stream(start, end - start)
        stream = io.BufferedReader(
            pa.CompressedInputStream(split, "gzip") if _is_compressed(file) else split,
            1 << 20,
        )
        try:
            yield from _parse_records(stream)
        except (ValueError, OSError) as error:
            raise MalformedArchiveError(f"{path}: {error}") from error


def _has_complete_records(path: str, start: int, end: int) -> bool:
    try:
        deque(_read_split(path, start, end), maxlen=0)
    except MalformedArchiveError:
        return False
    return True


def _is_gzipped_record(member: bytes) -> bool:
    try:
        return zlib.decompressobj(wbits=31).decompress(member, 5) == b"WARC/"
    except zlib.error:
        return False


def _find_candidate_record_start(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first candidate record boundary in ``[start, end)``, or ``end`` if there is none."""
    is_compressed = _is_compressed(file)
    for offset in range(start, end, _SEARCH_BYTES):
        lookbehind = min(offset, 4)
        data = file.read_at(
            lookbehind + _SEARCH_BYTES + _PEEK_BYTES, offset - lookbehind
        )
        for match in (_MEMBER_START if is_compressed else _PLAIN_START).finditer(
            data, lookbehind
        ):
            if (pos := match.start()) - lookbehind >= min(_SEARCH_BYTES, end - offset):
                break
            if not is_compressed or _is_gzipped_record(data[pos : pos + _PEEK_BYTES]):
                return offset + pos - lookbehind
    return end


def _align_split_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align each split to candidate record boundaries, and validate it unless it is the last in its file."""
    for path, raw_start, raw_end in iter_records(batches):
        with open_file(path) as file:
            if (
                start := raw_start
                and _find_candidate_record_start(file, raw_start, raw_end)
            ) == raw_end:
                continue
            end = _find_candidate_record_start(file, raw_end, file.size())
            is_complete = end == file.size() or _has_complete_records(path, start, end)
        yield pa.record_batch(
            {"path": [path], "start": [start], "end": [end], "is_whole": [is_complete]}
        )


def _merge_misaligned_splits(tried: pa.Table) -> pa.Table:
    """Merge a file's adjacent splits where a boundary falls inside a record. Only merged splits are re-read."""
    *leading_splits, (path, _, size, _) = iter_records(
        tried.sort_by("start").to_batches()
    )
    boundaries = [0]
    for _, start, end, is_complete in leading_splits:
        if (
            is_complete
            if start == boundaries[-1]
            else _has_complete_records(path, boundaries[-1], end)
        ):
            boundaries.append(end)
    return pa.table(
        {
            "path": [path] * len(boundaries),
            "start": boundaries,
            "end": [*boundaries[1:], size],
        }
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_arrow_batches(
        record for split in iter_records(batches) for record in _read_split(*split)
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 1 << 27) -> DataFrame:
    """Read records from plain or gzipped archives in a file, folder or glob. A corrupt file fails the job.

    Files are distributed across tasks in splits of about ``split_bytes``, and each task holds one record batch at a
    time. Files gzipped as a whole, rather than per record, are not splittable. Empty files are skipped.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    starts = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    bounds = starts.select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    raw_splits, total_bytes = materialize_with_metric(
        bounds, F.sum(F.col("end") - F.col("start"))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // split_bytes + 1
    )

    aligned = raw_splits.repartitionByRange(num_partitions, "path", "start").mapInArrow(
        _align_split_boundaries, f"{_FILE_SPLIT_SCHEMA}, is_whole boolean"
    )
    merged = aligned.groupBy("path").applyInArrow(
        _merge_misaligned_splits, _FILE_SPLIT_SCHEMA
    )
    splits = materialize(merged.repartitionByRange(num_partitions, "path", "start"))
    release(raw_splits)
    return splits.mapInArrow(_read_splits, RECORD_SCHEMA)
