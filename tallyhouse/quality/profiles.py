"""Column profiling and heavy-hitter detection, for assessing tables before a load and validating them afterwards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.joins import union_labelled
from tallyhouse.sources.tables import literal_table


def _exact_table_profile(df: DataFrame) -> DataFrame:
    # Compare dates and timestamps as epoch values: casting numbers to strings is much faster than date formatting.
    epoch_converters = {"date": F.unix_date, "timestamp": F.unix_micros}
    string_df = df.select(
        *(
            epoch_converters.get(dtype, F.col)(name).cast("string")
            for name, dtype in df.dtypes
        )
    )
    unpivoted_df = string_df.toDF(*df.columns).unpivot(
        [], df.columns, "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    # Add one placeholder row per column so that an empty table's columns still appear in the result.
    placeholders = literal_table(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        counts_df.schema.toDDL(),
    )
    frequency = F.col("count")
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        counts_df.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(F.isnull("value"), frequency)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.when(is_string, sum_or_zero(F.length("value") * frequency)).alias(
                "total_length"
            ),
        )
    )


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and total string length per column, scanning each table once."""
    return union_labelled(
        {name: _exact_table_profile(df) for name, df in tables.items()}, "table_name"
    )


def _approx_column_profile(name: str, dtype: str, max_text_length: int) -> Column:
    text = F.col(name) if dtype == "string" else F.lit(None).cast("string")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(name)).alias("null_count"),
        F.count_if(F.trim(text) == "").alias("blank_count"),
        F.count_if(F.length(text) > max_text_length).alias("overlong_count"),
        F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
    )


def approx_profile(tables: Mapping[str, DataFrame], max_text_length: int) -> DataFrame:
    """Count rows, nulls, blank and overlong strings, and approximate distinct values per table and column.

    Each table is scanned once, and each task emits only one fixed-size sketch per column.
    """

    def profile_table(df: DataFrame) -> DataFrame:
        column_profiles = F.array(
            *(
                _approx_column_profile(name, dtype, max_text_length)
                for name, dtype in df.dtypes
            )
        )
        return df.agg(column_profiles.alias("columns")).select(F.inline("columns"))

    return union_labelled(
        {name: profile_table(df) for name, df in tables.items()}, "table_name"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_share`` of the rows, cast to strings.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false negatives.
    A second pass counts only those candidates, so the long tail of keys is never shuffled.
    """
    candidates = df.freqItems(list(columns), support=min_share / 2).first()
    candidate_exprs = [
        F.when(F.col(name).isin(values), F.col(name).cast("string")).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    unpivoted_df = (
        df.select(*candidate_exprs)
        .unpivot([], list(columns), "column_name", "key_value")
        .dropna()
    )
    counts_df = unpivoted_df.groupBy("column_name", "key_value").agg(
        F.count("*").alias("approx_lines")
    )
    return counts_df.filter(
        F.try_divide("approx_lines", F.lit(df.count())) >= min_share
    )
