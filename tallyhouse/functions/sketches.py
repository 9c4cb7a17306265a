"""Fixed-size sketches for approximate distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most about 8 KB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of a column's distinct non-null values.

    Values are hashed first, because the sketch supports only a few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG_REGISTERS
    )
