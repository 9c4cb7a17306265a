"""Exact set membership in a few bits per key, using a Bloom filter cascade (Larisch et al., S&P 2017).

The first filter holds the member keys. The second holds the first filter's false positives within the universe,
the third holds the members that match the second, and so on until a filter has no false positives. A key is a member
if and only if it matches an odd number of consecutive filters. This is guaranteed only for keys in the universe
that the cascade was built for.

Keys stay in DataFrames throughout. Only the filters' bits are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import splitmix64
from tallyhouse.llm.workers import ship_package
from tallyhouse.sources.scratch import materialize_with_metric, release

# Each additional probe halves the false positive rate. Fewer probes would save bits but require many more levels.
_MIN_PROBES = 4


@dataclass(frozen=True)
class _FilterParams:
    """Bloom filter parameters: size in 64-bit words, number of bits set per key, and hash seed."""

    words: int
    probes: int
    seed: int

    def bits_of(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        digests = b"".join(
            map(xxh3_128_digest, keys.cast(pa.binary()).to_pylist(), repeat(self.seed))
        )
        base_hashes, steps = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        for probe in range(self.probes):
            bit_indices = splitmix64(
                base_hashes + np.uint64(probe) * steps
            ) % np.uint64(64 * self.words)
            yield bit_indices >> 6, np.uint64(1) << (bit_indices & 63)

    def set_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitset = np.zeros(self.words, np.uint64)
        for batch in batches:
            for word_indices, masks in self.bits_of(batch["key"]):
                np.bitwise_or.at(bitset, word_indices, masks)
        yield pa.record_batch(
            {"word": np.flatnonzero(bitset), "bits": bitset[bitset != 0].view(np.int64)}
        )


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, each stored as its parameters and bitset."""

    levels: Sequence[tuple[_FilterParams, np.ndarray]]

    @property
    def size_in_bytes(self) -> int:
        """Total size of the bitsets to broadcast."""
        return sum(bitset.nbytes for _, bitset in self.levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that are members."""
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for params, bitset in self.levels:
            is_match = np.ones(len(active_indices), bool)
            for word_indices, masks in params.bits_of(keys.take(active_indices)):
                is_match &= bitset[word_indices] & masks != 0
            active_indices = active_indices[is_match]
            is_member[active_indices] ^= True
        return is_member

    def listed_among(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Broadcast the cascade and return a UDF that filters arrays to member keys. The input must have no nulls."""
        ship_package(spark)
        broadcast_cascade = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<string>")
        def filter_member_keys(key_lists: pa.Array) -> pa.Array:
            keys = key_lists.flatten()
            list_ends = np.cumsum(key_lists.value_lengths().to_numpy())
            is_member = broadcast_cascade.value.contains(keys)
            offsets = np.append(0, np.cumsum(is_member))[np.append(0, list_ends)]
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), keys.filter(is_member)
            )

        return filter_member_keys


def _build_bloom_filter(
    members: DataFrame, member_count: int, non_member_count: int, seed: int
) -> tuple[_FilterParams, np.ndarray]:
    """Build a Bloom filter of ``members``, sized for at most about ``member_count`` false positives."""
    num_probes = max(
        _MIN_PROBES, math.ceil(math.log2(max(non_member_count, 1) / member_count))
    )
    params = _FilterParams(
        math.ceil(member_count * num_probes / math.log(2) / 64), num_probes, seed
    )
    partial_words = members.select("key").mapInArrow(
        params.set_words, "word bigint, bits bigint"
    )
    merged_words = (
        partial_words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bitset = np.zeros(params.words, np.uint64)
    bitset[merged_words["word"].to_numpy()] = (
        merged_words["bits"].to_numpy().view(np.uint64)
    )
    return params, bitset


def build_cascade(member_keys: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade for ``member_keys`` in ``universe``. Both need a non-null string ``key``; duplicates are allowed.

    It uses about 1.44 * log2(universe / members) + 6 bits per member key: under 8 bytes even if the universe
    is a billion times as large as the member set. The universe is scanned twice, and only keys that match
    the first filter are shuffled.
    """
    spark = member_keys.sparkSession
    ship_package(spark)
    members, member_count = materialize_with_metric(
        member_keys.select("key").distinct(), F.count("*")
    )
    query_keys, (query_key_count,) = (
        universe.select("key"),
        universe.agg(F.approx_count_distinct("key")).first(),
    )
    levels, materialized_tables = [], [members]
    while member_count:
        levels.append(
            _build_bloom_filter(
                members, member_count, query_key_count, seed=len(levels)
            )
        )
        matched_key = F.explode(
            BloomCascade(levels[-1:]).listed_among(spark)(F.array("key"))
        ).alias("key")
        candidates = query_keys.select(
            matched_key, F.lit(False).alias("is_member")
        ).union(members.select("key", F.lit(True)))
        false_positives = (
            candidates.groupBy("key")
            .agg(F.bool_or("is_member").alias("is_member"))
            .filter(~F.col("is_member"))
        )
        query_keys = members
        query_key_count = member_count
        members, member_count = materialize_with_metric(
            false_positives.select("key"), F.count("*")
        )
        materialized_tables.append(members)
    release(*materialized_tables)
    return BloomCascade(levels)
