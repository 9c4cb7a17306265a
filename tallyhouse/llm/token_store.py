"""Store a corpus as shards of raw token ids, with an index for constant-time document lookup.

``ids-*.bin``      Headerless shards of little-endian token ids, suitable for memory mapping.
``index-*.mph``    Minimal perfect hash tables (see ``perfect_hash``) mapping a key to its shard, offset and length.
                   Keys are hash-partitioned across tables, so one task builds each table at any corpus size.
``keys/``          The keys in Parquet, for listing the store. The index itself holds only their fingerprints.
``manifest.json``  The id type, ordered shard list and table metadata. Written last to mark the store as complete.

A key is a ``doc_id`` and a zero-based ``copy`` number that distinguishes rows with the same id.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path
from struct import calcsize, pack
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import encoding, perfect_hash
from tallyhouse.llm.arrays import slice_by_size
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.workers import (
    creating_file,
    create_output_folder,
    open_file,
    ship_package,
)
from tallyhouse.sources.scratch import materialize, release
from tallyhouse.sources.tables import literal_table

_MANIFEST = "manifest.json"
_TEXT_BYTES_PER_BATCH = 1 << 23
_IDS_PER_BATCH = 1 << 21
_SHARD_CONTENTS_SCHEMA = "split string, file string, doc_id bigint, places array<struct<offset: bigint, length: bigint>>"
_LOCATIONS_TYPE = pa.list_(pa.struct({"offset": pa.int64(), "length": pa.int64()}))


def _key_hash_column(namespace: str) -> Column:
    return F.xxhash64(F.concat_ws(":", F.lit(namespace), "doc_id", "copy"))


def _key_hash(namespace: str, doc_id: int | None, copy: int) -> np.int64:
    """Compute the same hash as :func:`_key_hash_column` for a single key, without Spark."""
    text = ":".join(str(part) for part in (namespace, doc_id, copy) if part is not None)
    return np.uint64(xxh64_intdigest(text.encode(), 42)).view(np.int64)


def _group_by_index_table(keys: DataFrame, num_tables: int) -> GroupedData:
    table_id = F.pmod(_key_hash_column("table"), F.lit(num_tables))
    fingerprint = _key_hash_column("fingerprint")
    return keys.withColumns({"table": table_id, "fingerprint": fingerprint}).groupBy(
        "table"
    )


def _table_path(folder: str, table_id: int) -> str:
    return f"{folder}/index-{table_id:06}.mph"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store.

    ``shard_starts`` holds each shard's global token offset. ``empty_tables`` lists the index tables that have
    no keys and therefore no file.
    """

    folder: str
    id_format: str
    shard_files: list[str]
    shard_starts: list[int]
    tables: int
    empty_tables: list[int]

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open a store by absolute path or URI. This and the ``ids_`` methods do not require Spark."""
        with open_file(f"{folder}/{_MANIFEST}") as file:
            return cls(folder, **json.loads(file.read()))

    def _read_ids(self, shard: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        bytes_per_id = calcsize(self.id_format)
        return np.frombuffer(
            shard.read_at(length * bytes_per_id, offset * bytes_per_id),
            f"<{self.id_format}",
            length,
        )

    def _look_up(
        self, table_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if table_id in self.empty_tables:
            return np.zeros(len(fingerprints), bool), np.zeros(
                len(fingerprints), perfect_hash.SLOT_DTYPE
            )
        with open_file(_table_path(self.folder, table_id)) as file:
            return perfect_hash.look_up(file, fingerprints.view(np.uint64))

    def ids_of(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Return a document's token ids, or raise ``KeyError`` for an unknown key.

        A lookup takes four small reads regardless of store size.
        """
        table_id = int(_key_hash("table", doc_id, copy)) % self.tables
        (found,), (slot,) = self._look_up(
            table_id, np.array([_key_hash("fingerprint", doc_id, copy)])
        )
        if not found:
            raise KeyError((doc_id, copy))
        with open_file(f"{self.folder}/{self.shard_files[slot['shard']]}") as shard:
            return self._read_ids(shard, int(slot["offset"]), int(slot["length"]))

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)`` across documents and shards, clipped to the store's size."""
        parts = [np.empty(0, f"<{self.id_format}")]
        for shard_idx in range(
            max(bisect_right(self.shard_starts, start) - 1, 0),
            bisect_left(self.shard_starts, end),
        ):
            with open_file(f"{self.folder}/{self.shard_files[shard_idx]}") as shard:
                offset = max(start - self.shard_starts[shard_idx], 0)
                stop = min(
                    end - self.shard_starts[shard_idx],
                    shard.size() // calcsize(self.id_format),
                )
                if offset < stop:
                    parts.append(self._read_ids(shard, offset, stop - offset))
        return np.concatenate(parts)

    def _locate(self, keys: pa.Table) -> pa.Table:
        found, slots = self._look_up(
            keys["table"][0].as_py(), keys["fingerprint"].to_numpy()
        )
        locations = {
            name: slots[name].astype(np.int64) for name in ("shard", "offset", "length")
        }
        return pa.table(
            {"doc_id": keys["doc_id"], "copy": keys["copy"], **locations}
        ).filter(found)

    def _read_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        locations = pa.concat_batches(list(batches)).sort_by("offset")
        shard_idx = locations["shard"][0].as_py()
        with open_file(f"{self.folder}/{self.shard_files[shard_idx]}") as shard:
            for row_slice in slice_by_size(
                locations["length"].to_numpy(), _IDS_PER_BATCH
            ):
                doc_id, copy, _, offsets, lengths = locations[row_slice].columns
                extents = zip(offsets.to_pylist(), lengths.to_pylist(), strict=True)
                ids = [
                    self._read_ids(shard, *extent).astype("<u4").tobytes()
                    for extent in extents
                ]
                start = offsets.to_numpy() + self.shard_starts[shard_idx]
                yield pa.record_batch(
                    {
                        "doc_id": doc_id,
                        "copy": copy,
                        "start": start,
                        "n_tokens": lengths,
                        "ids": ids,
                    }
                )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up ``keys`` (``doc_id``, ``copy``) in the index and read their documents, skipping unknown keys.

        Each result has ``start`` (its global token offset), ``n_tokens``, and ``ids`` packed as little-endian
        unsigned 32-bit integers.
        """

        def read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self._read_shard(batches)

        ship_package(keys.sparkSession)
        typed_keys = keys.select(
            F.col("doc_id").cast("bigint"), F.col("copy").cast("bigint")
        ).filter(F.isnotnull("copy"))
        locations = _group_by_index_table(typed_keys, self.tables).applyInArrow(
            lambda table: self._locate(table),
            "doc_id bigint, copy bigint, shard bigint, offset bigint, length bigint",
        )
        return locations.groupBy("shard").applyInArrow(
            read_shard,
            "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every document in the store using :meth:`fetch`."""
        return self.fetch(spark.read.parquet(f"{self.folder}/keys"))


def _encode_rows(
    batches: Iterator[pa.RecordBatch], encode: encoding.Encoder
) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            *metadata_cols, texts = batch[row_slice].columns
            yield from zip(
                *(column.to_pylist() for column in (*metadata_cols, encode(texts))),
                strict=True,
            )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    code: str,
    end_id: int,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to shards and yield each ``doc_id``'s locations per shard. No shard spans two input splits."""
    rows = _encode_rows(batches, encoding.encoder(definition, code))
    end_token = pack(f"<{code}", end_id)
    bytes_per_id = calcsize(code)
    row, shard_idx = next(rows, None), 0
    while row:
        partition, split = row[:2]
        file_name = f"ids-{partition:07}-{shard_idx:05}.bin"
        locations = {}
        tokens_written = 0
        with creating_file(f"{folder}/{file_name}") as shard:
            while row and row[1] == split and tokens_written < shard_ids:
                doc_id, ids = row[2:]
                length = shard.write(ids + end_token) // bytes_per_id
                locations.setdefault(doc_id, []).append((tokens_written, length))
                row, tokens_written = next(rows, None), tokens_written + length
        yield pa.record_batch(
            {
                "split": pa.repeat(split, len(locations)),
                "file": pa.repeat(file_name, len(locations)),
                "doc_id": pa.array(list(locations), pa.int64()),
                "places": pa.array(list(locations.values()), _LOCATIONS_TYPE),
            }
        )
        shard_idx += 1


def _write_index_table(entries: pa.Table, folder: str) -> pa.Table:
    slots = np.empty(len(entries), perfect_hash.SLOT_DTYPE)
    for name in perfect_hash.SLOT_DTYPE.names:
        slots[name] = entries[name].to_numpy()
    with creating_file(_table_path(folder, entries["table"][0].as_py())) as file:
        file.write(perfect_hash.build_table(slots))
    return entries.select(["table"])[:1]


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    # Salt with the text hash and source partition so that a skewed doc_id can span several range partitions.
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    salted = texts.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = F.asc_nulls_last("doc_id"), "digest", "origin"
    sorted_docs = salted.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_docs.select(
        F.spark_partition_id(), F.lit("").alias("split"), "doc_id", "text"
    )


def _with_input_split(docs: DataFrame) -> DataFrame:
    """Tag each row with its input file split, since Spark assigns splits to tasks by size rather than file order."""

    def with_split(split: Column) -> DataFrame:
        return docs.select(
            F.spark_partition_id(),
            split.alias("split"),
            F.col("doc_id").cast("bigint"),
            sanitize_text().alias("text"),
        )

    try:
        return with_split(
            F.concat_ws(" ", F.input_file_name(), F.input_file_block_start())
        )
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return with_split(F.lit(""))


def _list_sorted_shards(contents: DataFrame) -> list[Row]:
    """Return each shard's ``file`` and its ``ids`` and ``documents`` counts, in natural sort order of split and file."""

    def natural_sort_key(shard: Row) -> list[str | int]:
        parts = re.split("([0-9]+)", f"{shard.split} {shard.file}")
        return [int(part) if i % 2 else part for i, part in enumerate(parts)]

    last = F.element_at("places", -1)
    totals = F.max(last["offset"] + last["length"]).alias("ids"), F.sum(
        F.size("places")
    ).alias("documents")
    return sorted(
        contents.groupBy("split", "file").agg(*totals).collect(), key=natural_sort_key
    )


def _build_index_entries(contents: DataFrame, files: list[str]) -> DataFrame:
    """Return each key with its location.

    The window that numbers copies runs over one row per ``doc_id`` and shard, which limits skew from hot keys.
    """
    shards = literal_table(
        contents.sparkSession, enumerate(files), "shard bigint, file string"
    )
    num_copies = F.size("places")
    copy_offset = (
        F.sum(num_copies).over(Window.partitionBy("doc_id").orderBy("shard"))
        - num_copies
    )
    with_offsets = contents.join(shards, "file").withColumn("earlier", copy_offset)
    exploded = with_offsets.select(
        "doc_id", "shard", "earlier", F.posexplode("places").alias("nth", "place")
    )
    return exploded.select(
        "doc_id", (F.col("earlier") + F.col("nth")).alias("copy"), "shard", "place.*"
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_ids: int = 1 << 27,
    keys_per_table: int = 500_000,
    keep_order: bool = False,
) -> TokenStore:
    """Tokenize each row's full text, append ``end_id``, and write a token store to a new or empty folder.

    Documents are sorted by ``doc_id`` with nulls last, so rows that share an id are contiguous. With
    ``keep_order``, no text is shuffled and the input order is preserved: file order if ``docs`` is a stored
    table, and partition order otherwise.

    Every row is stored; a null or empty text produces only ``end_id``. A shard rolls over at the first document
    boundary once it holds ``shard_ids`` tokens. Empty input produces a store with no shards. ``tokenizer_file``
    is read only on the driver.
    """
    if not 0 < shard_ids < 1 << 32:
        raise ValueError("shard_ids must be positive and fit 32 bits")
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    ship_package(spark)
    output = create_output_folder(spark, path)
    id_format = encoding.id_format(definition, end_id)
    folder = output.path

    write_partition = partial(
        _write_shards,
        folder=folder,
        definition=definition,
        code=id_format,
        end_id=end_id,
        shard_ids=shard_ids,
    )
    contents = materialize(
        (_with_input_split(docs) if keep_order else _sort_by_doc_id(docs)).mapInArrow(
            write_partition, _SHARD_CONTENTS_SCHEMA
        )
    )
    shards = _list_sorted_shards(contents)
    files = [shard.file for shard in shards]
    starts = [0, *accumulate(shard.ids for shard in shards)][:-1]

    entries = materialize(_build_index_entries(contents, files))
    num_tables = max(
        sum(shard.documents for shard in shards) // keys_per_table + 1, len(files)
    )
    written_tables = _group_by_index_table(entries, num_tables).applyInArrow(
        lambda table: _write_index_table(table, folder), "table bigint"
    )
    empty_tables = sorted(
        set(range(num_tables)) - {table_id for (table_id,) in written_tables.collect()}
    )
    entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    release(contents, entries)

    store = TokenStore(folder, id_format, files, starts, num_tables, empty_tables)
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    output.create_text(_MANIFEST, json.dumps(manifest))
    return store
