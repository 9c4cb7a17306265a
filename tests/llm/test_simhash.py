"""Test SimHash fingerprints, the trie self-join and near-duplicate groups against brute-force references."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tallyhouse.llm.trie_join import find_connecting_edges
from tallyhouse.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    generate_random_text,
    table,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    count_rows_per_task,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in split_words(text)
    ]
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes: list[int], edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def collect_connecting_links(
    spark, fingerprints: list[int], *options: int
) -> list[tuple[int, int]]:
    signed_fingerprints_df = literal_table(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "fingerprint bigint",
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            find_connecting_edges(signed_fingerprints_df, *options)
        )
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d", "a a a a a b", generate_random_text(1, 70_000)],
    ids=lambda t: t[:9],
)
def test_fingerprints_match_reference(text):
    assert fingerprint(text.encode()) % 2**64 == compute_expected_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "subtrie_size"), [(3, 4096), (3, 6), (0, 50), (1, 50), (6, 40)]
)
def test_trie_join_components_match_brute_force(spark, distance, subtrie_size):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = sorted(set(fingerprints))
    edges = collect_connecting_links(spark, fingerprints, distance, subtrie_size)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_near_duplicate_group_produces_few_edges(spark):
    fingerprints = sorted(
        {0x0123456789ABCDEF ^ 1 << a ^ 1 << b for a in range(64) for b in range(64)}
    )
    edges = collect_connecting_links(spark, fingerprints, 3)
    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    # In each of the two tries, a subtrie is joined with itself and four neighbours, and each join emits a spanning forest.
    assert (
        len(edges)
        < 10 * len(fingerprints)
        < len(find_pairs_within_distance(fingerprints, 3)) / 5
    )


def test_query_matches_brute_force_on_sample_and_edge_case_documents(
    spark, sample_dir, folder_of
):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        rows[5],
        (5, "the same id"),
        (None, rows[9][1]),
        (None, "no id at all"),
    ]
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    min_doc_id_by_component = {}
    for doc_id, simhash in sorted(
        (row[0], simhash)
        for row, simhash in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ):
        min_doc_id_by_component.setdefault(components[simhash], doc_id)
    expected = [
        (row[0], f"{simhash:016x}", min_doc_id_by_component.get(components[simhash]))
        for row, simhash in zip(rows, fingerprints, strict=True)
    ]
    assert_same_rows(
        queries.simhash_groups(spark, folder_of(documents=table(spark, rows))), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first_text = generate_random_text(1, 3000)
    second_text = generate_random_text(2, 99)
    third_text = generate_random_text(3, 99)
    expected = [
        (1, first_text),
        (2, second_text),
        (2, third_text),
        (7, None),
        (None, "alone"),
    ]
    docs_df = table(
        spark,
        [
            *expected,
            (1, first_text),
            (3, f"{first_text} more"),
            (4, first_text.upper()),
            (None, second_text),
            (8, ""),
            expected[-1],
        ],
    )
    assert_filtered_rows(drop_near_duplicates(docs_df), docs_df, expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_duplicate_group_is_split_across_tasks(spark):
    docs_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS doc_id", "string(if(id % 5 < 3, 0, id)) AS text"
    )
    groups_df = near_duplicate_groups(docs_df)
    assert sum(component == 0 for _, _, component in collect_rows(groups_df)) == 18_000
    assert max(count_rows_per_task(groups_df)) < 30_000 / 4


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplication_shuffles_texts_once(spark, sample_dir):
    plan = get_physical_plan(
        drop_near_duplicates(read_table(spark, sample_dir, "documents"))
    )
    # Expect two shuffles by key: one for the documents and one for the group representatives.
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?key#", plan)) == 2


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_rows(operator(table(spark, []))) == []
