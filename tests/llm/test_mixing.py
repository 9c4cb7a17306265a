"""Test per-source targets against exact rational arithmetic, and training order against the weight schedules."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    sample_in_training_order,
    plan_mix,
    build_tiered_schedules,
    summarize_sampled_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, assert_filtered_rows, table, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def compute_exact_targets(source_sizes: Counter) -> dict[str | None, Fraction]:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            source_sizes.total() - sum(targets.values()), sum(uncapped_weights.values())
        )
        if not (
            sources_over_cap := [
                source
                for source, weight in uncapped_weights.items()
                if weight * words_per_weight > 3 * source_sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]


def test_targets_and_sampled_word_counts_on_edge_case_rows(spark, folder_of):
    rng = Random(1)
    sources = ["hot"] * 60 + ["Z", "a", "", None, "\uff5e", "😀"] * 6 + ["rare"]
    rows = [
        (doc_id, "word " * rng.randrange(40), rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += [
        rows[0],
        (None, "no id", "a"),
        (1, "the same id", "Z"),
        (901, "long " * 5000, "hot"),
        (902, None, "mute"),
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    source_sizes, max_doc_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_exact_targets(source_sizes)
    assert (
        targets["rare"] == 3 * source_sizes["rare"]
        and targets["hot"] < source_sizes["hot"]
    )

    summary_df = queries.source_mix(
        spark, folder_of(documents=table(spark, rows, DOCS_SCHEMA))
    )
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        summary_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert summary_df.where("taken > 3 * size").isEmpty()
    for source, sampled_words in collect_rows(
        summary_df.groupBy("source").sum("taken")
    ):
        assert abs(sampled_words - targets[source]) <= max_doc_sizes[source] / 2
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(summary_df)
    )

    docs_df = table(spark, rows[::-1], DOCS_SCHEMA).repartition(5)
    assert_same_rows(
        summarize_sampled_words(plan_mix(docs_df, build_tiered_schedules(docs_df))),
        summary_df,
    )


def test_training_order_follows_schedule_integrals(spark):
    # Source -> (schedule weights, CDF giving the fraction of its samples due by training progress t).
    curricula = {
        "rising": ([0.0, 2.0], lambda t: t * t),
        "falling": ([2.0, 1.0, 0.0], lambda t: 2 * t - t * t),
        "level": ([1.0], lambda t: t),
        "late": ([0.0, 0.0, 4.0], lambda t: max(0, 2 * t - 1) ** 2),
    }
    docs_df = table(
        spark,
        [(doc_id, "two words", list(curricula)[doc_id % 4]) for doc_id in range(2000)],
        DOCS_SCHEMA,
    )
    mix_plan = plan_mix(
        docs_df,
        table(
            spark,
            [(source, weights) for source, (weights, _) in curricula.items()],
            SCHEDULES_SCHEMA,
        ),
    )
    draws = collect_rows(
        mix_plan.draws.orderBy("position").select("source", "progress", "position")
    )
    assert [position for _, _, position in draws] == list(range(0, 4000, 2))
    assert [progress for _, progress, _ in draws] == sorted(
        progress for _, progress, _ in draws
    )
    for source, (_, cdf) in curricula.items():
        cumulative_fractions = [
            cdf(progress) for draw_source, progress, _ in draws if draw_source == source
        ]
        assert cumulative_fractions == pytest.approx(
            [(i + 0.5) / 500 for i in range(500)]
        )


def test_samples_whole_documents_in_training_order(spark):
    small_source_rows = [(1, "a b", "small"), (1, "a b", "small"), (None, "c", None)]
    large_source_rows = [(doc_id, "x y z", "large") for doc_id in range(10, 20)]
    docs_df = table(
        spark,
        [
            *small_source_rows,
            *large_source_rows,
            (2, "", "small"),
            (3, "never used", "unscheduled"),
        ],
        DOCS_SCHEMA,
    )
    schedules = [
        ("small", [9.0]),
        ("small", [9.0]),
        (None, [9.0]),
        ("large", [1.0]),
        ("x", None),
    ]
    mix_plan = plan_mix(
        docs_df, table(spark, schedules, SCHEDULES_SCHEMA), total_words=45
    )
    ordered_df = sample_in_training_order(docs_df, mix_plan)
    assert_filtered_rows(ordered_df, docs_df, small_source_rows * 3 + large_source_rows)
    draws = collect_rows(
        mix_plan.draws.orderBy("position").select("key.doc_id", "size", "position")
    )
    assert [row[0] for row in collect_rows(ordered_df)] == [
        doc_id for doc_id, _, _ in draws
    ]
    assert [position for _, _, position in draws] == [
        0,
        *accumulate(size for _, size, _ in draws),
    ][:-1]


def test_oversized_word_budget_is_capped_at_max_epochs(spark):
    docs_df = table(spark, [(1, "a b", "one"), (2, "c", "two")], DOCS_SCHEMA)
    summary_df = summarize_sampled_words(
        plan_mix(
            docs_df, build_tiered_schedules(docs_df), total_words=1000, max_epochs=2
        )
    )
    assert_same_rows(
        summary_df.select("doc_id", "target", "taken"), [(1, 4.0, 4), (2, 2.0, 2)]
    )


@pytest.mark.parametrize(
    "weights", [[[1.0, -1.0]], [[float("nan")]], [[None]], [[1.0], [2.0]]], ids=str
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(Exception, match="needs one schedule"):
        plan_mix(
            table(spark, [(1, "a", "s")], DOCS_SCHEMA),
            table(spark, [("s", schedule) for schedule in weights], SCHEDULES_SCHEMA),
        )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["empty", "only nulls"]
)
def test_handles_empty_or_all_null_input(spark, folder_of, rows):
    summary_df = queries.source_mix(
        spark, folder_of(documents=table(spark, rows, DOCS_SCHEMA))
    )
    assert collect_rows(summary_df) == [(None, 0, 0, 0.0, 0, None, 0, None)] * len(rows)
