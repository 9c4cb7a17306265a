"""Test every query against its SQL definition in DuckDB, using sample, edge-case and empty tables."""

import re
from functools import cache

import pytest

from tallyhouse.catalogue import get_all_queries
from tallyhouse.definitions import SqlDefinitions
from tallyhouse.plans.snapshot import Snapshot
from tests.support import get_physical_plan, collect_rows

QUERIES = get_all_queries()
DEFINITIONS = SqlDefinitions()

# Matches a Cartesian or nested loop join, a row-wise Python UDF, or a window without a partition key.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Window \[.*\n(.*\n){1,4}.*SinglePartition"
)


@pytest.fixture(scope="module", autouse=True)
def one_star_per_folder():
    """Cache ``Snapshot.star`` and ``Snapshot.arm`` so the star schema is built once per directory, not per query."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Snapshot, "star", cache(Snapshot.star))
        patch.setattr(Snapshot, "arm", cache(Snapshot.arm))
        yield


def test_unscalable_plan_pattern_detects_unpartitioned_windows(spark):
    df = spark.range(9)
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(df.selectExpr("row_number() OVER (ORDER BY -id)"))
    )
    assert not UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(
            df.selectExpr("row_number() OVER (PARTITION BY -id ORDER BY id)")
        )
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_queries_without_sql_definition_handle_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {
        "approx_column_profile": 32,
        "gold_data_dictionary": 61,
        "gold_freshness": 25,
    }
    assert len(collect_rows(QUERIES[name](spark, empty_dir))) == fixed_row_counts.get(
        name, 0
    )


@pytest.mark.parametrize("name", ["product_cost_segments", "customer_spend_segments"])
def test_segments_are_sorted_by_size_descending(spark, sample_dir, name):
    sizes = [size for _, size in collect_rows(QUERIES[name](spark, sample_dir))]
    assert sizes == sorted(sizes, reverse=True)
