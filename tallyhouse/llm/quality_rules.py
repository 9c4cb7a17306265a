"""Evaluate document quality from text statistics: two fixed base rules, then a decision list learned from labels.

Once the rules are learned, evaluation is a row-level expression, so it runs during the scan and never shuffles
the documents.
"""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.llm.decision_list import DecisionList, learn_decision_list
from tallyhouse.llm.workers import map_texts, apply_text_udf
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maximum number of labelled rows used for training. Statistics and evaluation always cover every row.
MAX_EXAMPLES = 100_000

_SYMBOL_CHARS = "#*$%&|<>"


class TextStatistics(NamedTuple):
    """Counts over a whole text, in code points or words.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a repeated word trigram, including its first occurrence.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_digits: int
    n_sentence_marks: int


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(trigrams)) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(Counter(trigrams).__getitem__, trigrams), np.int64) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [True] * 3)))


def measure(text: bytes) -> TextStatistics:
    """Compute statistics for a UTF-8 encoded text. All counts are zero for empty text."""

    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text.decode()) - count_chars(string.whitespace),
        n_symbols=count_chars(_SYMBOL_CHARS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_capitals=count_chars(string.ascii_uppercase),
        n_digits=count_chars(string.digits),
        n_sentence_marks=count_chars(".!?"),
    )


_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in TextStatistics._fields)


def _build_features(statistics: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "sentence_marks_per_word": ratio("n_sentence_marks", "n_words"),
        "length_in_words": statistics["n_words"].cast("double"),
    }


def _fails_base_rules(statistics: Column) -> Column:
    word_count = statistics["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )


def _passes_quality_rules(statistics: Column, rules: DecisionList) -> Column:
    return ~_fails_base_rules(statistics) & rules.verdict(_build_features(statistics))


def _sample_by_hash(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by lowest key hash. Filter by hash range so tasks don't each send ``limit`` rows."""
    materialized, row_count = materialize_with_metric(df, F.count("*"))
    max_hash = min(2**64 - 1, 2**64 * (2 * limit + 100) // max(row_count, 1)) - 2**63
    return (
        materialized.filter(F.xxhash64(key_col) <= max_hash)
        .orderBy(F.xxhash64(key_col), key_col)
        .limit(limit)
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn a decision list that identifies low-quality documents among those that pass the base rules.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 for bad and 1 for good. Null labels, unknown ids and ids with
    conflicting labels are ignored. ``max_examples`` caps both the broadcast labels and the feature rows passed to
    the learner. Both are sampled by hash, so the rules are independent of partitioning.
    """
    is_good = F.col("quality").cast("int") != 0
    labels_by_doc = labels.groupBy("doc_id").agg(
        F.bool_and(is_good).alias("good"), F.bool_or(is_good).alias("ever_good")
    )
    valid_labels = labels_by_doc.filter(F.col("good") == F.col("ever_good")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    with scratch_scope():
        sampled_labels = F.broadcast(
            materialize(_sample_by_hash(valid_labels, "doc_id", max_examples))
        )
        doc_stats = map_texts(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id", "left_semi"),
            measure,
            _STATISTICS_SCHEMA,
        )
        labelled = doc_stats.filter(~_fails_base_rules(F.col("result"))).join(
            sampled_labels, F.col("key.doc_id") == F.col("doc_id")
        )
        features = _build_features(F.col("result"))
        feature_cols = (feature.alias(name) for name, feature in features.items())
        examples = (
            _sample_by_hash(labelled, "key", max_examples)
            .select("good", *feature_cols)
            .toArrow()
        )
    return learn_decision_list(
        {name: examples[name].to_numpy() for name in features},
        examples["good"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, :class:`TextStatistics`, ``base_failed``, ``kept`` and the rejecting ``rule``.

    A text fails the base rules if it has under 50 words (including null and empty texts) or if over half its words
    repeat. The learned ``rules``, which may be empty, apply only to the rest. Each row is evaluated on its own text.
    """
    doc_stats = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, measure, _STATISTICS_SCHEMA).alias(
            "statistics"
        ),
    )
    statistics = F.col("statistics")
    base_failed = _fails_base_rules(statistics)
    return doc_stats.select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        _passes_quality_rules(statistics, rules).alias("kept"),
        F.when(~base_failed, rules.reason(_build_features(statistics))).alias("rule"),
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    stats_col = unique_column_name(docs, "statistics")
    docs_with_stats = docs.withColumn(
        stats_col, apply_text_udf(docs.sparkSession, measure, _STATISTICS_SCHEMA)
    )
    return docs_with_stats.filter(_passes_quality_rules(F.col(stats_col), rules)).drop(
        stats_col
    )
