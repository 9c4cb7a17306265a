"""Test text statistics against a reference implementation, and learned rules on held-out examples."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    learn_rules,
    measure,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    generate_random_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    duplicate_line_count = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        duplicate_line_count,
        len(repeated_positions),
    )


@given(st.text("ab# \n\r\x0b\x1c\u00a0😀", max_size=60))
@settings(deadline=None, database=None, max_examples=500)
def test_statistics_match_reference(text):
    assert measure(text.encode())[:5] == compute_expected_statistics(text)


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    true_labels = ~(
        (features["a"] > 0.6) & (features["b"] < 0.5) | (features["c"] > 0.9)
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.04)
    rules = learn_decision_list(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    holdout_df = spark.createDataFrame(pa.table(features)[4000:])
    assert (
        np.ravel(collect_rows(holdout_df.select(rules.verdict(holdout_df))))
        == true_labels[4000:]
    ).mean() > 0.98
    assert {condition.feature for condition in rules.rules[0].conditions} == {"a", "b"}
    assert len(rules.rules) <= 4


@pytest.mark.parametrize(
    "labels", [[], [True] * 9, [False] * 9, [True, False] * 9], ids=str
)
def test_learns_no_rules_from_constant_features(labels):
    assert (
        learn_decision_list({"a": np.ones(len(labels))}, np.array(labels, bool))
        == DecisionList()
    )


def test_reports_first_matching_rule_as_reason(spark):
    rules = DecisionList(
        (Rule((Condition("id", True, 1.5),), 1), Rule((Condition("id", True, 0.5),), 1))
    )
    input_df = spark.range(3)
    verdicts_df = input_df.select(rules.verdict(input_df), rules.reason(input_df))
    assert collect_rows(verdicts_df) == [
        (True, None),
        (False, "id > 0.5"),
        (False, "id > 1.5"),
    ]


def test_rules_generalize_to_held_out_sample_documents(spark, sample_dirs):
    docs_df, labels_df = (
        read_table(spark, sample_dirs["medium"], name)
        for name in ("documents", "labels")
    )
    verdicts_df = evaluate_quality(
        docs_df, learn_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    ).filter("NOT base_failed")
    confusion_matrix = Counter(
        collect_rows(
            verdicts_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
                "quality", "kept"
            )
        )
    )
    assert confusion_matrix[0, False] >= 10 * max(1, confusion_matrix[0, True])
    assert confusion_matrix[1, True] >= 100 * max(1, confusion_matrix[1, False])


def test_capped_training_sample_is_independent_of_partitioning(spark, sample_dirs):
    docs_df, labels_df = (
        read_table(spark, sample_dirs["medium"], name)
        for name in ("documents", "labels")
    )
    rules = learn_rules(docs_df, labels_df, max_examples=150)
    assert rules.rules and rules == learn_rules(
        docs_df.repartition(7), labels_df.repartition(3), max_examples=150
    )


def test_handles_edge_case_documents_and_labels(spark, folder_of):
    repeated_passage = generate_random_text("half", 25)
    clean_rows = [
        (doc_id, generate_random_text(doc_id, 50 + doc_id)) for doc_id in range(12)
    ]
    clean_rows += [
        clean_rows[0],
        (None, generate_random_text("none", 60)),
        (12, generate_random_text("long", 100_000)),
        (13, f"{repeated_passage} {generate_random_text('x', 50)} {repeated_passage}"),
    ]
    low_quality_rows = [
        (doc_id, generate_random_text(doc_id, 55).replace(" ", "## "))
        for doc_id in (*range(20, 27), 11)
    ]
    base_failed_rows = [
        *enumerate(EDGE_CASE_TEXTS, 30),
        (40, generate_random_text("short", 49)),
        (41, f"{repeated_passage} {generate_random_text('x', 49)} {repeated_passage}"),
    ]
    label_rows = [(doc_id, int(doc_id < 20)) for doc_id in (*range(10), *range(20, 26))]
    docs_df = table(spark, [*clean_rows, *low_quality_rows, *base_failed_rows])
    labels_df = table(
        spark,
        [*label_rows, label_rows[0], (1, 0), (2, None), (None, 0), (999, 0)],
        LABELS_SCHEMA,
    )

    expected = [
        (
            row[0],
            *compute_expected_statistics(row[1]),
            row in base_failed_rows,
            row in clean_rows,
        )
        for row in (*clean_rows, *low_quality_rows, *base_failed_rows)
    ]
    assert_same_rows(
        queries.document_quality(
            spark, folder_of(documents=docs_df, labels=labels_df)
        ).drop("rule"),
        expected,
    )
    filtered_df = drop_low_quality(docs_df, learn_rules(docs_df, labels_df))
    assert re.findall("EvalPython|Join|Exchange", get_physical_plan(filtered_df)) == [
        "EvalPython"
    ]
    assert get_physical_plan(filtered_df).count("of_texts(") == 1
    assert_filtered_rows(filtered_df, docs_df, clean_rows)
    assert_filtered_rows(
        drop_low_quality(
            docs_df, learn_rules(docs_df, table(spark, [], LABELS_SCHEMA))
        ),
        docs_df,
        clean_rows + low_quality_rows,
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [])
    assert (
        collect_rows(
            evaluate_quality(
                docs_df, learn_rules(docs_df, table(spark, [(1, 0)], LABELS_SCHEMA))
            )
        )
        == []
    )
