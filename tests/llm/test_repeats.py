"""Test the run-length index, anchor selection and repeated passage removal against brute-force references."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import anchors, queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.run_index import (
    INDEXED_TERMINATOR,
    STREAMED_TERMINATOR,
    RunLengthIndex,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_definition,
    generate_random_text,
    table,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

BYTE_STRINGS_STRATEGY = st.lists(
    st.text("ab\x00é", min_size=1, max_size=80).map(str.encode), min_size=1, max_size=5
)


def joined(strings: list[bytes], terminator: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(string + bytes([terminator]) for string in strings), np.uint8
    )


def find_repeats_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_doc_id_by_window.setdefault(text[start : start + window_size], doc_id)
    results = []
    for doc_id, text in encoded_docs:
        removal_mask = [False] * len(text)
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = [True] * window_size
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [{"start": run[0], "end": run[-1] + 1} for run in removed_runs],
                retained_bytes,
            )
        )
    return results


@given(BYTE_STRINGS_STRATEGY)
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(strings):
    text = joined(strings, INDEXED_TERMINATOR)
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:].tobytes()
    )


@given(BYTE_STRINGS_STRATEGY, BYTE_STRINGS_STRATEGY, st.integers(2, 30))
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_are_exact_up_to_the_limit(
    indexed_strings, streamed_strings, limit
):
    stream = joined(
        [*streamed_strings, indexed_strings[0][3:] + b"z" + indexed_strings[-1]],
        STREAMED_TERMINATOR,
    )
    text = joined(indexed_strings, INDEXED_TERMINATOR)
    expected = [
        max(
            length
            for length in range(limit + 1)
            if stream[start : start + length].tobytes() in text.tobytes()
        )
        for start in range(len(stream))
    ]
    assert RunLengthIndex(text, limit).matching_statistics(stream).tolist() == expected


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_random_text(1, 200).encode()
    single_copy_runs, multi_copy_runs = (
        len(RunLengthIndex(joined([text] * num_copies, INDEXED_TERMINATOR), 50))
        for num_copies in (1, 100)
    )
    assert multi_copy_runs <= single_copy_runs + 2


def test_anchors_are_sparse_and_cover_all_windows():
    text = generate_random_text(2, 20_000).encode()
    anchor_runs = anchors.find_anchor_runs([text], 50)
    assert (anchor_runs.stop - anchor_runs.start).sum() == len(text) - 49
    assert len(anchor_runs.anchor) < len(text) / 13


@pytest.mark.parametrize(
    ("length", "slice_size"), [(2, 256), (7, 3), (12, 256), (13, 1), (50, 2)]
)
def test_shared_passage_removal_matches_brute_force(spark, length, slice_size):
    rng = Random(length)
    passages = [
        "".join(rng.choices("abé ", k=rng.randint(1, 120))) for _ in range(25)
    ] + ["a" * 130, "ab" * 70]
    texts = [
        "".join(
            passage[rng.randrange(9) :]
            for passage in rng.choices(passages, k=rng.randrange(6))
        )
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    assert_same_rows(
        remove_repeats(table(spark, rows), length, 2000, slice_size),
        find_repeats_brute_force(rows, length),
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = generate_random_text("long", 30_000)
    short_text = generate_random_text("short", 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (20, long_text),
            (21, f"{long_text[:70_000]}!{long_text[70_000:]}"),
            (22, long_text[16_350:16_400]),
            (23, long_text[900:949]),
        ],
        *[
            (30, short_text),
            (30, short_text),
            (30, f"{short_text} more"),
            (None, short_text),
            (31, short_text),
            (31, short_text),
            (31, "other"),
        ],
        *[
            (40, generate_random_text("own", 20) * 3),
            (50, "x" * 40_000),
            (51, "x" * 50),
        ],
        *[(60, "y" * 30), (61, "y" * 30), (62, "y" * 60)],
    ]
    assert_same_rows(
        remove_repeats(table(spark, rows)), find_repeats_brute_force(rows, 50)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, "z" * 99)]], ids=["empty", "no text", "no id"]
)
def test_handles_input_without_eligible_windows(spark, rows):
    assert_same_rows(
        remove_repeats(table(spark, rows)), find_repeats_brute_force(rows, 50)
    )


def test_query_matches_sql_definition_and_shuffles_texts_once(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql_definition(
        result_df,
        "repeated_passages",
        documents=read_table(spark, sample_dir, "documents"),
    )
    assert any(removed for _, _, removed, _, _ in collect_rows(result_df))
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
