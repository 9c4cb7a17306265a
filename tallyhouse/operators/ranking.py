"""Top-N selection and ranking. Null measures sort as the largest value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import integer_divide
from tallyhouse.operators.ordering import (
    ascending,
    descending,
    number_rows,
    with_running_total,
)
from tallyhouse.sources.scratch import materialize


def top_n(df: DataFrame, measure: str, n: int, tiebreak: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by descending ``measure``, breaking ties by ascending ``tiebreak``."""
    return df.orderBy(*descending([measure]), *ascending(tiebreak)).limit(n)


def bottom_n(df: DataFrame, measure: str, n: int, tiebreak: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ascending ``measure``, breaking ties by ascending ``tiebreak``."""
    return df.orderBy(*ascending([measure, *tiebreak])).limit(n)


def top_n_with_ties(df: DataFrame, measure: str, n: int, rank_col: str) -> DataFrame:
    """Return rows ranked in the top ``n``, with their rank in ``rank_col``. Ties share a rank and leave gaps.

    Only the ``n`` largest values are collected to the driver; matching rows are filtered without a shuffle.
    """
    materialized = materialize(df)
    top_values = top_n(materialized.select(measure), measure, n, []).collect()
    rank_exprs = [
        F.when(F.col(measure).eqNullSafe(value), rank)
        for rank, (value,) in enumerate(top_values, start=1)
    ]
    return materialized.withColumn(
        rank_col, F.coalesce(*rank_exprs, F.lit(None)).cast("bigint")
    ).filter(F.isnotnull(rank_col))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, n: int, rank_col: str
) -> DataFrame:
    """Like :func:`top_n_with_ties`, within each group.

    Filtering directly on the rank lets Spark push down the limit, so each task keeps only its top-ranked
    rows per group before the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(*descending([measure]))
    top_rows = df.withColumn(rank_col, F.rank().over(window)).filter(
        F.col(rank_col) <= n
    )
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def rank_by(df: DataFrame, measure: str, tiebreak: Sequence[str]) -> DataFrame:
    """Add global ``rank``, ``dense_rank`` and ``position`` (row number) columns by descending ``measure``."""
    numbered = number_rows(
        df, [*descending([measure]), *ascending(tiebreak)], "position"
    )
    value_ranks = numbered.groupBy(F.col(measure).alias("_level")).agg(
        F.min("position").alias("rank")
    )
    ranks = number_rows(value_ranks, ascending(["rank"]), "dense_rank")
    ranked = numbered.join(ranks, F.col(measure).eqNullSafe(F.col("_level")))
    return ranked.select(*df.columns, "rank", "dense_rank", "position")


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a named score from 1 to ``num_quantiles`` for each non-null integer measure; larger values score higher.

    The score is ``1 + floor(num_quantiles * p)``, where ``p`` is the fraction of rows with a strictly smaller value.
    Unlike ``ntile``, equal values always get the same score. Exact cut points are computed from each measure's
    cumulative histogram, and only those are collected to the driver. ``df`` is read twice.
    """
    measure_values = df.select(
        *(measure.cast("bigint").alias(name) for name, measure in measures.items())
    )
    histogram = (
        measure_values.unpivot([], list(measures), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    cumulative = with_running_total(histogram, ascending(["score", "value"]), "count")

    # Each measure counts every row once, so the running total modulo the row count resets between measures.
    row_count = integer_divide(F.col("grand_total"), F.lit(len(measures)))
    smaller_count = (F.col("running_total") - F.col("count")) % row_count
    quantile = (integer_divide(smaller_count * num_quantiles, row_count) + 1).alias(
        "level"
    )
    scores = dict.fromkeys(measures, F.lit(1))
    for name, score, lower_bound in sorted(
        cumulative.groupBy("score", quantile).min("value").collect()
    ):
        scores[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
