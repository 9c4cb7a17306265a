"""Round-trip tests for the perfect hash table and the token store."""

import os
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import encoding, perfect_hash, queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tallyhouse.session import session_settings
from tallyhouse.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_text, table
from tests.support import assert_same_rows, collect_rows

WORD_LEVEL = queries.TOKENIZER
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u0301\u3000'sAΣİ9.😀",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def definition(name: str) -> str:
    return Path(get_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


def ids_of(text: str | None, name: str = WORD_LEVEL) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    fingerprints = np.random.default_rng(size).integers(
        2**64, size=2 * size, dtype=np.uint64
    )
    entries = np.zeros(size, perfect_hash.SLOT_DTYPE)
    entries["fingerprint"], entries["offset"] = fingerprints[:size], np.arange(size)
    hash_table = perfect_hash.build_table(entries)
    found, slots = perfect_hash.look_up(pa.BufferReader(hash_table), fingerprints)
    assert found.tolist() == [True] * size + [False] * size
    assert slots["offset"][:size].tolist() == list(range(size))
    assert len(hash_table) <= entries.nbytes + 2 * size + 12
    assert hash_table == perfect_hash.build_table(entries[::-1])


def test_duplicate_fingerprints_are_rejected():
    with pytest.raises(ValueError, match="same fingerprint"):
        perfect_hash.build_table(np.zeros(2, perfect_hash.SLOT_DTYPE))


@pytest.mark.parametrize("remembered_bytes", [300, 1_000_000])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None, database=None, max_examples=250)
def test_per_word_encoding_matches_tokenizer(remembered_bytes, texts):
    encoded = encoding.encoder(definition(WORD_LEVEL), "H", remembered_bytes)(
        pa.array(["skipped", *texts])[1:]
    )
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded.to_pylist()] == list(
        map(ids_of, texts)
    )


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    assert encoding.supports_per_word_encoding(definition(WORD_LEVEL))
    assert not encoding.supports_per_word_encoding(definition(BYTE_LEVEL))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_stored_tokens_query_matches_tokenizer(spark, sample_dir, folder_of):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    rows += [*enumerate(EDGE_CASE_TEXTS, -50), (2**62, generate_random_text(1, 60_000))]
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array([*ids_of(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), 0))
        start += len(ids)
    assert_same_rows(
        queries.stored_tokens(spark, folder_of(documents=table(spark, rows))), expected
    )


@pytest.mark.parametrize(
    ("name", "end_id", "id_type"), [(WORD_LEVEL, 1, "<u2"), (BYTE_LEVEL, 70_000, "<u4")]
)
def test_shards_store_raw_token_ids_and_support_index_lookup(
    spark, tmp_path, name, end_id, id_type
):
    rows = [(i * 7, generate_random_text(i, i) + "\n") for i in range(40)]
    store_dir = tmp_path / "a store 100%"
    write_token_store(
        table(spark, rows[::-1]),
        str(store_dir),
        get_tokenizer_path(name),
        end_id,
        300,
        keys_per_table=1,
    )
    shards = [
        np.fromfile(file, id_type) for file in sorted(store_dir.glob("ids-*.bin"))
    ]
    assert len(shards) > 3
    assert np.concatenate(shards).tolist() == [
        token_id for _, text in rows for token_id in (*ids_of(text, name), end_id)
    ]

    store = TokenStore.open(str(store_dir))
    for doc_id, text in rows:
        assert store.ids_of(doc_id).tolist() == [*ids_of(text, name), end_id]
        for missing_key in ((doc_id + 1, 0), (doc_id, 1), (None, doc_id)):
            with pytest.raises(KeyError):
                store.ids_of(*missing_key)
    keys_df = spark.range(20).selectExpr("id AS doc_id", "0 AS copy")
    assert_same_rows(store.fetch(keys_df).select("doc_id"), [(0,), (7,), (14,)])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_doc_ids_get_sequential_copy_numbers_across_shards(spark, tmp_path):
    rows = (
        [(5, "again")] * 200
        + [(None, f"text {i}") for i in range(100)]
        + [(1, "first"), (9, None)]
    )
    store = write_token_store(
        table(spark, rows).repartition(8),
        str(tmp_path),
        get_tokenizer_path(WORD_LEVEL),
        1,
    )
    stored_rows = collect_rows(
        store.read(spark).orderBy("start").select("doc_id", "copy", "ids")
    )
    expected_keys = [
        (1, 0),
        *((5, copy) for copy in range(200)),
        (9, 0),
        *((None, copy) for copy in range(100)),
    ]
    assert [row[:2] for row in stored_rows] == expected_keys and len(
        store.shard_files
    ) > 4
    actual_counts = Counter(
        (doc_id, *np.frombuffer(ids, "<u4").tolist()) for doc_id, _, ids in stored_rows
    )
    assert actual_counts == Counter((doc_id, *ids_of(text), 1) for doc_id, text in rows)
    assert store.ids_of(None, 99).astype("<u4").tobytes() == stored_rows[-1][2]


def test_keep_order_preserves_row_order_across_files_and_splits(spark, tmp_path):
    rows = [
        (None if i % 9 == 0 else i % 7, generate_random_text(i, 20)) for i in range(120)
    ]
    rows += enumerate(EDGE_CASE_TEXTS)
    (source_dir := tmp_path / "source").mkdir()
    for part, part_rows in (
        (7, rows[:2]),
        (99_999, rows[2:30]),
        (100_000, rows[30:126]),
        (100_001, rows[126:]),
    ):
        arrow_table = pa.table(
            list(zip(*part_rows, strict=True)),
            pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
        )
        pq.write_table(
            arrow_table, source_dir / f"part-{part:05}.parquet", row_group_size=10
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        docs_df = spark.read.parquet(str(source_dir))
        store = write_token_store(
            docs_df,
            str(tmp_path / "store"),
            get_tokenizer_path(WORD_LEVEL),
            1,
            500,
            keep_order=True,
        )

    token_stream = []
    expected = []
    copy_counts = Counter()
    for doc_id, text in rows:
        ids = [*ids_of(text), 1]
        assert store.ids_of(doc_id, copy_counts[doc_id]).tolist() == ids
        expected.append((doc_id, copy_counts[doc_id], len(token_stream)))
        token_stream += ids
        copy_counts[doc_id] += 1
    assert_same_rows(store.read(spark).select("doc_id", "copy", "start"), expected)
    for start, end in (
        (0, 10**9),
        (450, 2000),
        (7, 7),
        (9, 3),
        store.shard_starts[1:3],
        (10**9, 10**10),
    ):
        assert store.ids_between(start, end).tolist() == token_stream[start:end]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keep_order_preserves_row_order_of_sorted_join(spark, tmp_path):
    texts_df = materialize(
        table(
            spark, [(doc_id, generate_random_text(doc_id, 3)) for doc_id in range(40)]
        )
    )
    docs_df = texts_df.join(
        materialize(spark.range(40).toDF("doc_id")), "doc_id"
    ).orderBy("doc_id", ascending=False)
    store = write_token_store(
        docs_df, str(tmp_path), get_tokenizer_path(WORD_LEVEL), 1, keep_order=True
    )
    expected = [
        token_id
        for doc_id in reversed(range(40))
        for token_id in (*ids_of(generate_random_text(doc_id, 3)), 1)
    ]
    assert store.ids_between(0, 10**9).tolist() == expected


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = table(spark, []), str(tmp_path), get_tokenizer_path(WORD_LEVEL), 1
    store = write_token_store(*args)
    assert collect_rows(store.read(spark)) == [] and store.ids_between(0, 9).size == 0
    with pytest.raises(KeyError):
        store.ids_of(1)
    with pytest.raises(FileExistsError):
        write_token_store(*args)
