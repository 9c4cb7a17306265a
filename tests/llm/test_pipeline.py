"""Test that each pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import mixing
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    generate_random_text,
    table,
)
from tests.support import collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int"
ITEMS_SCHEMA = "item_id bigint, text string"


def test_injected_bad_documents_are_dropped_at_expected_stage(spark, folder_of):
    benchmark_item = generate_random_text("item", 30)
    clean_rows = [
        (doc_id, generate_random_text(doc_id, 60), "large" if doc_id < 27 else None)
        for doc_id in range(30)
    ]
    low_quality_rows = [
        (doc_id, generate_random_text(doc_id, 60).replace(" ", "$$ "), "large")
        for doc_id in range(100, 108)
    ]
    low_quality_rows += [
        (doc_id, text, "large") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 110)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1].replace(" ", "\n", 1), None),
        (None, clean_rows[2][1], "large"),
    ]
    contaminated_rows = [
        (300, f"{generate_random_text('leak', 30)} {benchmark_item}", "large")
    ]
    input_dir = folder_of(
        documents=table(
            spark,
            clean_rows + low_quality_rows + duplicate_rows + contaminated_rows,
            DOCS_SCHEMA,
        ),
        labels=table(
            spark,
            [
                (row[0], int(row in clean_rows))
                for row in clean_rows[:20] + low_quality_rows[:6]
            ],
            LABELS_SCHEMA,
        ),
        benchmark=table(spark, [(1, benchmark_item)], ITEMS_SCHEMA),
    )

    docs_df = original_df = read_table(spark, input_dir, "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        (
            clean_rows + duplicate_rows + contaminated_rows,
            clean_rows + contaminated_rows,
            clean_rows,
        ),
        strict=False,
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert_filtered_rows(docs_df, original_df, expected)

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, input_dir)
    draw_counts = Counter(row[0] for row in collect_rows(mixed_df))
    assert mixed_df.columns == original_df.columns
    assert draw_counts.total() == 30 and [
        doc_id for doc_id in sorted(draw_counts) if draw_counts[doc_id] == 3
    ] == [27, 28, 29]
    assert (
        Counter(row[0] for row in collect_rows(corpus_pipeline.run(spark, input_dir)))
        == draw_counts
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_interrupted_build_resumes_and_writes_tokens_in_training_order(
    spark, folder_of, tmp_path, monkeypatch
):
    rows = [
        (doc_id, generate_random_text(doc_id, 5 + doc_id % 4), "aaaaaabc"[doc_id % 8])
        for doc_id in range(48)
    ]
    input_dir = folder_of(documents=table(spark, rows, DOCS_SCHEMA))
    output_dir = str(tmp_path / "output")
    mix_stage, token_stage = corpus_pipeline.STAGES[-2:]

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [mix_stage, (token_stage[0], raise_interrupted)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(mix_stage[0], raise_interrupted), token_stage]
    )
    token_output_dir = corpus_pipeline.build(spark, input_dir, output_dir)[
        "token_output"
    ]

    docs_df = read_table(spark, input_dir, "documents")
    expected_order = collect_rows(
        mixing.plan_mix(docs_df, mixing.build_tiered_schedules(docs_df))
        .draws.orderBy("position")
        .select("key.doc_id")
    )
    assert (
        collect_rows(
            spark.read.parquet(f"{token_output_dir}/rows")
            .orderBy("start")
            .select("doc_id")
        )
        == expected_order
        != sorted(expected_order)
    )
    store = TokenStore.open(f"{token_output_dir}/tokens")
    assert store.ids_between(0, 10**9).tolist() == [
        token_id for (doc_id,) in expected_order for token_id in store.ids_of(doc_id)
    ]
    for source_dir, target_dir in (
        (f"{input_dir}/other", output_dir),
        (input_dir, input_dir),
    ):
        with pytest.raises(FileExistsError):
            corpus_pipeline.build(spark, source_dir, target_dir)


@pytest.mark.parametrize("rows", [0, 2], ids=["empty", "only nulls"])
def test_empty_or_all_null_input_returns_no_rows(spark, folder_of, rows):
    schemas = {
        "documents": DOCS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": ITEMS_SCHEMA,
    }
    tables = {
        name: table(spark, [[None] * (schema.count(",") + 1)] * rows, schema)
        for name, schema in schemas.items()
    }
    assert collect_rows(corpus_pipeline.run(spark, folder_of(**tables))) == []
