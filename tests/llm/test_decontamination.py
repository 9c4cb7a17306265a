"""Test fuzzy matching against a dynamic programming edit distance reference. Benchmark items are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import (
    MatchTolerance,
    summarize_contamination,
    drop_contaminated,
    find_leaks,
)
from tallyhouse.llm.edit_distance import closest_substring
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    generate_random_text,
    table,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which planet of the solar system has the largest number of known moons?"


def min_edit_distance(pattern: str, text: str, anywhere: bool = True) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", *"abc"])
            + text[position + rng.randrange(2) :]
        )
    return text


@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
@settings(deadline=None, database=None, max_examples=300)
def test_bit_parallel_distance_and_span_match_reference(pattern, text):
    distance, start, end = closest_substring(pattern, text)
    assert (
        distance
        == min_edit_distance(pattern, text)
        == min_edit_distance(pattern, text[start:end], anywhere=False)
    )


@pytest.mark.parametrize(
    ("chars_per_edit", "block_chars"), [(10, 10_000), (4, 200), (1000, 10_000)]
)
def test_finds_exactly_the_items_within_edit_tolerance(
    spark, chars_per_edit, block_chars
):
    rng = Random(chars_per_edit)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    items = [generate_noise(rng.randint(20, 80)) for _ in range(9)] + ["ab" * 20]
    edited_items = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(16))
        for _ in range(200)
    ]
    texts = [
        generate_noise(i % 3 * 9) + item + generate_noise(i % 2 * 9)
        for i, item in enumerate(edited_items)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min_edit_distance(item, text)) <= len(item) // chars_per_edit
    ]
    docs_df = table(spark, enumerate(texts))
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    leaks_df = find_leaks(
        docs_df, benchmark_df, MatchTolerance(chars_per_edit), block_chars
    )
    assert 10 < len(expected) < 2 * len(texts)
    assert_same_rows(leaks_df.select("key.doc_id", "item_id", "distance"), expected)


def test_handles_edge_case_documents_and_items(spark):
    reformatted_question = QUESTION.upper().replace(" ", "!! \n").rstrip("?")
    long_text = generate_random_text(1, 100_000)
    contaminated_rows = [
        (10, f"😀 « {reformatted_question} »"),
        (11, f"{long_text} {QUESTION}"),
        (None, QUESTION.replace("known", "knon")),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "the same id, but clean"),
        (12, QUESTION[:45]),
        (13, "Yes."),
    ]
    docs_df = table(spark, [*contaminated_rows, contaminated_rows[0], *clean_rows])
    benchmark_df = table(
        spark,
        [
            (2, QUESTION),
            (2, QUESTION),
            (1, QUESTION),
            (3, None),
            (4, ""),
            (None, "Yes."),
        ],
        ITEMS_SCHEMA,
    )
    expected = [
        *[(10, True, 2, 1, 0, 4, 4 + len(reformatted_question))] * 2,
        (11, True, 2, 1, 0, len(long_text) + 1, len(long_text) + len(QUESTION)),
        (None, True, 2, 1, 1, 0, len(QUESTION) - 2),
        *((doc_id, False, 0, None, None, None, None) for doc_id, _ in clean_rows),
    ]
    assert_same_rows(summarize_contamination(docs_df, benchmark_df), expected)
    for block_chars, expected_joins in ((1000, 0), (5, 1)):
        filtered_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
        assert get_physical_plan(filtered_df).count("Join") == expected_joins
        assert_filtered_rows(filtered_df, docs_df, clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_rows(
            summarize_contamination(
                table(spark, []), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
            )
        )
        == []
    )
    docs_df = table(spark, [(1, QUESTION)])
    assert_filtered_rows(
        drop_contaminated(docs_df, table(spark, [], ITEMS_SCHEMA)),
        docs_df,
        [(1, QUESTION)],
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dirs):
    input_dir = sample_dirs["medium"]
    items = [
        text for _, text in collect_rows(read_table(spark, input_dir, "benchmark"))
    ]
    rows = collect_rows(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert_same_rows(
        queries.benchmark_contamination(spark, input_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
