"""Filter a large table to include or exclude a set of keys without shuffling the whole table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize, materialize_with_metric

# Caps the bitmap size. Exceeding its capacity only sends more false positives to the exact join.
_MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 2


class KeySet:
    """The distinct values of a single column, including null, which may be too many to broadcast.

    A single-hash Bloom filter, stored as 64-bit words, is broadcast instead. Only rows that pass the filter are
    joined to the actual values. The column being tested must have the same data type as the values.
    """

    def __init__(self, values: DataFrame):
        self._values, count = materialize_with_metric(
            values.toDF("_value").distinct(), F.count("*")
        )
        self._size = min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, mask = self._place("_value")
        self._words = materialize(
            self._values.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )

    def _place(self, key: str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(self._size)), mask

    def _sifted(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the Bloom filter."""
        word_index, mask = self._place(key)
        probed = rows.join(
            F.broadcast(self._words), word_index == F.col("_word"), "left"
        )
        is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
        return probed.filter(is_set).select(*rows.columns), probed.filter(
            ~is_set
        ).select(*rows.columns)

    def candidates(self, rows: DataFrame, key: str) -> DataFrame:
        """Return rows that pass the Bloom filter, including false positives, without a shuffle."""
        return self._sifted(rows, key)[0]

    def present(self, rows: DataFrame, key: str) -> DataFrame:
        """Return rows whose ``key`` is in the set."""
        candidates = self.candidates(rows, key)
        # Use an inner join because Spark would push a semi-join or anti-join below the Bloom filter.
        return candidates.join(
            self._values, F.col(key).eqNullSafe(F.col("_value"))
        ).select(*rows.columns)

    def absent(self, rows: DataFrame, key: str) -> DataFrame:
        """Return rows whose ``key`` is not in the set."""
        candidates, unmatched = self._sifted(rows, key)
        members = self._values.withColumn("_is_member", F.lit(True))
        joined = candidates.join(
            members, F.col(key).eqNullSafe(F.col("_value")), "left"
        )
        return unmatched.union(
            joined.filter(F.isnull("_is_member")).select(*rows.columns)
        )
