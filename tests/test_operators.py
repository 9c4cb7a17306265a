"""Test the ordering, history, ranking and join operators against single-window or Python reference implementations."""

from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import history, joins, ranking
from tallyhouse.operators.ordering import ascending, number_rows, with_running_total
from tallyhouse.operators.periods import lag_by_period
from tallyhouse.sources.tables import literal_table
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def scores(spark):
    """Return rows with unique IDs, where about a third share one score and some scores are null."""
    rng = Random(1)
    rows = [
        (row_id, rng.choice([7, 7, None, *rng.sample(range(-50, 50), 3)]))
        for row_id in range(600)
    ]
    return literal_table(spark, rows, "id bigint, score bigint")


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_do_not_depend_on_partitioning(scores, partitions):
    sort_cols = ascending(["score", "id"])
    expected = scores.select(
        (F.row_number().over(Window.orderBy(*sort_cols)) + 99).cast("bigint"), "*"
    )
    assert_same_rows(
        number_rows(scores.repartition(partitions), sort_cols, "number", start=100),
        expected,
    )


def test_duplicate_rows_get_consecutive_numbers_across_tasks(spark):
    numbered_df = number_rows(
        spark.range(800, numPartitions=8).select(F.lit("same").alias("a")),
        ascending(["a"]),
        "n",
    )
    assert_same_rows(
        numbered_df, [(row_number, "same") for row_number in range(1, 801)]
    )
    assert len(numbered_df.inputFiles()) > 1


def test_running_total_accumulates_across_range_partitions(scores):
    non_null_df = scores.dropna()
    rows = sorted(collect_rows(non_null_df))
    totals = list(accumulate(score for _, score in rows))
    expected = [
        (*row, total, totals[-1]) for row, total in zip(rows, totals, strict=True)
    ]
    assert_same_rows(
        with_running_total(non_null_df, ascending(["id"]), "score"), expected
    )


def test_rank_by_matches_rank_dense_rank_and_row_number(scores):
    score_window = Window.orderBy(F.desc_nulls_first("score"))
    ranks = F.rank().over(score_window), F.dense_rank().over(score_window)
    row_number = F.row_number().over(Window.orderBy(F.desc_nulls_first("score"), "id"))
    assert_same_rows(
        ranking.rank_by(scores, "score", ["id"]), scores.select("*", *ranks, row_number)
    )


def test_quantile_scores_count_strictly_smaller_values(scores):
    rows = collect_rows(scores.dropna())

    def get_quantile(value, values):
        return 1 + 5 * sum(other < value for other in values) // len(rows)

    expected = [
        (
            i,
            s,
            get_quantile(s, [s for _, s in rows]),
            get_quantile(-i, [-i for i, _ in rows]),
        )
        for i, s in rows
    ]
    measures = {"high_score": F.col("score"), "low_id": -F.col("id")}
    assert_same_rows(
        ranking.with_quantile_scores(scores.dropna(), measures, 5), expected
    )


def test_top_n_sorts_nulls_first_and_optionally_keeps_ties(spark):
    df = literal_table(
        spark,
        zip("abcdef", [5, None, 9, 5, 4, 4], strict=True),
        "name string, revenue int",
    )
    assert collect_rows(ranking.top_n(df, "revenue", 3, ["name"])) == [
        ("b", None),
        ("c", 9),
        ("a", 5),
    ]
    assert collect_rows(ranking.bottom_n(df, "revenue", 3, ["name"])) == [
        ("e", 4),
        ("f", 4),
        ("a", 5),
    ]
    expected_with_ties = [("b", None, 1), ("c", 9, 2), ("a", 5, 3), ("d", 5, 3)]
    assert_same_rows(
        ranking.top_n_with_ties(df, "revenue", 3, "rank"), expected_with_ties
    )


def test_latest_per_key_prefers_null_dates_then_smallest_values(spark):
    old, new = date(2020, 1, 1), date(2021, 1, 1)
    rows = [
        (1, old, "a"),
        (1, new, "b"),
        (1, None, "c"),
        (2, new, None),
        (2, new, "z"),
        (2, new, "y"),
        (2, old, "a"),
    ]
    df = literal_table(spark, rows, "id int, day date, name string")
    assert_same_rows(
        history.latest_per_key(df, ["id"], "day"), [(1, None, "c"), (2, new, "y")]
    )


def test_validity_intervals_for_hot_key_match_single_window(spark):
    rng = Random(2)
    start_dates = [
        None,
        *(date(2024, 2, 27) + timedelta(days=days) for days in range(5)),
    ]
    rows = [
        (
            rng.choice([None, None, "a", "b"]),
            rng.choice(start_dates),
            rng.randrange(400),
        )
        for _ in range(9000)
    ]
    versions_df = literal_table(
        spark, rows, "key string, start date, id int"
    ).repartition(3)
    next_start = F.lead("start").over(
        Window.partitionBy("key").orderBy(*ascending(["start", "id"]))
    )
    intervals_df = history.close_validity_intervals(
        versions_df, ["key"], "start", "end", ["id"]
    )
    assert_same_rows(
        intervals_df, versions_df.withColumn("end", F.date_sub(next_start, 1))
    )


def test_as_of_join_returns_effective_value_even_if_null(spark):
    def jan(day):
        return date(2024, 1, day)

    changes = [
        ("a", jan(2), 1, 10),
        ("a", jan(2), None, 20),
        ("a", jan(4), 3, None),
        ("a", None, 4, 40),
    ]
    versions_df = literal_table(
        spark,
        [*changes, ("b", jan(1), 5, 50)],
        "key string, day date, id int, cost int",
    )
    days_df = literal_table(
        spark, [("a", jan(day)) for day in (1, 2, 3, 4)], "key string, day date"
    )
    joined_df = history.join_as_of(
        days_df, versions_df, "key", "day", "cost", precedence=["id"]
    )
    assert_same_rows(
        joined_df,
        [
            ("a", jan(1), None),
            ("a", jan(2), 20),
            ("a", jan(3), 20),
            ("a", jan(4), None),
        ],
    )


def test_lag_by_period_returns_null_when_previous_period_is_missing(spark):
    df = literal_table(
        spark,
        [(None, 2020, 1), (None, 2021, 2), (None, 2023, 3)],
        "key string, year int, sales int",
    )
    lagged_df = df.select("year", lag_by_period("sales", ["key"], F.col("year")))
    assert_same_rows(lagged_df, [(2020, None), (2021, 1), (2023, None)])


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_lookups(spark):
    left_df = literal_table(spark, [(1,), (2,), (None,)], "id int")
    right_df = literal_table(
        spark, [(1, "a"), (1, "b"), (None, "c")], "id int, name string"
    )
    assert_same_rows(
        joins.lookup(left_df, right_df, "id", ["name"]),
        [(1, "a"), (1, "b"), (2, None), (None, None)],
    )
    assert_same_rows(joins.semi_join(left_df, right_df, ["id"]), [(1,), (None,)])
    assert_same_rows(joins.anti_join(left_df, right_df, ["id"]), [(2,)])
