"""Scalability tests: task sizes, shuffle volume and write volume stay bounded on large tables."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tallyhouse.models.anomalies import unusual_order_scores
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.operators import checks, joins, key_sets, spread
from tallyhouse.plans import gold, merges, silver
from tallyhouse.plans import queries as plans
from tallyhouse.plans.loads import load_silver, publish_gold
from tallyhouse.plans.snapshot import SNAPSHOT_DATE
from tallyhouse.quality.freshness import measure_freshness
from tallyhouse.schemas import CUSTOMERS, SALES
from tallyhouse.session import session_settings
from tallyhouse.sources.extracts import CsvSource, write_extract
from tallyhouse.sources.layer import Release
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import literal_table
from tallyhouse.streaming import jobs
from tallyhouse.streaming.arrivals import read_source_stream
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    create_source_df,
    count_rows_per_task,
    write_source_table,
)


def test_freshness_diffs_each_source_version_once(spark, warehouse, odd, monkeypatch):
    def get_rows_added() -> int:
        return (
            measure_freshness(warehouse)
            .filter("table_name = 'fact_sales'")
            .first()
            .rows_added
        )

    def changes_since_spy(release, earlier, table, ignored):
        compared_tables.append(table)
        return original_changes_since(release, earlier, table, ignored)

    load_silver(warehouse, SNAPSHOT_DATE, bronze=odd.raw)
    publish_gold(warehouse, SNAPSHOT_DATE)
    compared_tables = []
    original_changes_since = Release.changes_since
    monkeypatch.setattr(Release, "changes_since", changes_since_spy)
    for order_count in (1, 2):
        merges.merge_orders(
            warehouse,
            create_source_df(spark, SALES, [{"sls_ord_num": f"NEW{order_count}"}]),
        )
        assert [get_rows_added(), get_rows_added()] == [order_count, order_count]
        assert compared_tables == [SALES] * order_count


def test_published_tables_use_zstd_compression(spark, layer, tmp_path):
    with layer.publishing() as draft:
        draft.replace("plain", spark.range(1, numPartitions=1))
        draft.replace(
            "partitioned", spark.range(1, numPartitions=1), F.col("id").alias("part")
        )
    files = tmp_path.rglob("*.parquet")
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == ["ZSTD", "ZSTD"]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("max_words", [1, 1000], ids=["crowded", "roomy"])
def test_key_set_filters_exactly_and_shuffles_only_candidates(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(key_sets, "_MAX_WORDS", max_words)
    df = materialize(
        spark.range(5000).selectExpr("id", "string(nullif(id % 2500, 0)) AS key")
    )
    key_set = key_sets.KeySet(df.filter("id % 25 = 0").select("key"))
    assert_same_rows(key_set.present(df, "key"), df.filter("id % 25 = 0"))
    assert_same_rows(key_set.absent(df, "key"), df.filter("id % 25 != 0"))
    plan = get_physical_plan(key_set.present(df, "key"))
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert (key_set.candidates(df, "key").count() < 500) == (max_words > 1)


@pytest.fixture
def shrink_tasks(monkeypatch):
    """Return a helper that sets the target rows per task and lowers the hot key threshold to three rows."""

    def set_task_size(rows_per_task: int) -> None:
        monkeypatch.setattr(spread, "ROWS_PER_TASK", rows_per_task)
        monkeypatch.setattr(spread, "ROWS_PER_SLICE", 3)
        monkeypatch.setattr(spread, "_SAMPLED_PER_SLICE", 3)

    return set_task_size


@pytest.mark.parametrize("size", [4000, 16_000])
def test_task_size_stays_bounded_as_table_with_null_key_skew_grows(
    spark, shrink_tasks, size
):
    shrink_tasks(500)
    df = spark.range(size).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
    row_counts = count_rows_per_task(
        spread.estimate_key_distribution(df, "key").dealt(df, "id")
    )
    assert sum(row_counts) == size and max(row_counts) < 750


def test_finds_exact_orphan_integer_keys_without_join(spark):
    values = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    fact_df = literal_table(
        spark,
        [(value, value) for value in [*values, *values, None]],
        "a bigint, b bigint",
    )
    dim_ids = {"a": values[::2], "b": values[1::2]}
    dimensions = {
        key: literal_table(spark, zip([*ids, 5, None]), f"{key} bigint")
        for key, ids in dim_ids.items()
    }
    orphans_df = checks._find_orphan_keys(fact_df, dimensions)
    assert_same_rows(
        orphans_df,
        [
            (key, value)
            for key, ids in dim_ids.items()
            for value in values
            if value not in ids
        ],
    )
    assert "Join" not in get_physical_plan(orphans_df)


@pytest.mark.parametrize("table", [CUSTOMERS, SALES])
def test_gzip_extract_round_trip(spark, odd, tmp_path, table):
    source = CsvSource(spark, str(tmp_path))
    write_extract(odd.raw(table), source.path(table), "gzip")
    assert {file.suffix for file in Path(source.path(table)).glob("part-*")} == {".gz"}
    assert_same_rows(source.read(table), odd.raw(table))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "rows_per_task", [1000, 100], ids=["enough partitions", "too few"]
)
def test_fact_sales_salts_hot_customer_key_below_aqe_skew_threshold(
    spark, shrink_tasks, monkeypatch, rows_per_task
):
    shrink_tasks(rows_per_task)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    customer_ids = [n if n % 2 else (None, 0, 0, -1)[n // 2 % 4] for n in range(1600)]
    lines = [
        {"sls_prd_key": str(n), "sls_cust_id": customer_id}
        for n, customer_id in enumerate(customer_ids)
    ]
    products_df = materialize(
        spark.range(1600).selectExpr(
            "id AS product_key", "string(id) AS product_number"
        )
    )
    customers_df = materialize(
        spark.range(1600).selectExpr("id AS customer_key", "id AS customer_id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m"}
    ):
        fact_df = gold.fact_sales(
            silver.clean_sales(create_source_df(spark, SALES, lines)),
            products_df,
            customers_df,
        )
        assert max(count_rows_per_task(fact_df)) < 1.6 * min(rows_per_task, 200)
    expected = [
        (n, None if customer_id == -1 else customer_id)
        for n, customer_id in enumerate(customer_ids)
    ]
    assert_same_rows(fact_df.select("product_key", "customer_key"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommendations_match_reference_with_skewed_customer(spark, shrink_tasks):
    orders = [
        (n if n % 2 else 0, {f"P{n * n % 23}", f"P{n % 7}", f"P{n % 31}"})
        for n in range(40)
    ]
    lines = [
        {
            "sls_ord_num": str(n),
            "sls_cust_id": customer,
            "sls_prd_key": product,
            "sls_order_dt": 20240101,
        }
        for n, (customer, basket) in enumerate(orders)
        for product in basket
    ]
    history = {
        customer: set().union(
            *(basket for other, basket in orders if other == customer)
        )
        for customer, _ in orders
    }
    popularity = Counter(
        product for purchased in history.values() for product in purchased
    )
    pair_counts = Counter(
        (a, b) for _, basket in orders for a in basket for b in basket
    )

    def get_top_products(purchased: set[str]) -> list[str]:
        def score(candidate: str) -> int:
            return sum(
                round(1e6 * pair_counts[p, candidate] / pair_counts[p, p])
                for p in purchased
                if pair_counts[p, candidate] > 1
            )

        return sorted(
            popularity.keys() - purchased,
            key=lambda item: (-score(item), -popularity[item], item),
        )[:5]

    shrink_tasks(1000)
    actual_df = recommend_products(
        silver.clean_sales(create_source_df(spark, SALES, lines)), date(2025, 1, 1)
    )
    assert "LeftAnti" not in get_physical_plan(actual_df)
    assert_same_rows(
        actual_df,
        [
            (customer, *ranked)
            for customer, purchased in history.items()
            for ranked in enumerate(get_top_products(purchased), 1)
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_order_totals_use_no_state_store_and_write_only_changed_orders(
    spark, layer, tmp_path, shrink_tasks
):
    def make_line(order_number: str, price: int) -> tuple:
        return order_number, "P", None, 20250101, 20250102, None, price, 1, price

    shrink_tasks(1000)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    first_batch = [make_line("A", 1)] * 9 + [make_line("B", 2), make_line("C", 3)]
    for batch_id, lines in enumerate(
        [first_batch, [], [make_line("A", 1), make_line("A", 4), make_line("C", 3)]]
    ):
        write_source_table(landing_dir / f"{batch_id}.parquet", SALES, lines)
        query = jobs.track_order_totals(
            read_source_stream(spark, str(landing_dir), SALES), layer
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    totals_df = jobs.ORDER_TOTALS.read(layer).select(
        "order_number", "line_count", "order_value"
    )
    assert_same_rows(totals_df, [("A", 2, 5), ("B", 1, 2), ("C", 1, 3)])
    assert_same_rows(
        layer.read("order_totals_changes").select("order_number"), [("A",)]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_order_scores_use_two_shuffles_and_are_unchanged_by_skew_handling(
    odd, shrink_tasks
):
    fact_df = odd.star().fact_sales
    scores_df = unusual_order_scores(fact_df)
    assert get_physical_plan(scores_df).count("Exchange hashpartitioning") == 2
    assert set(
        collect_rows(
            scores_df.filter("customer_key IS NULL").select("order_value_score")
        )
    ) == {(0,)}
    shrink_tasks(1000)
    assert_same_rows(
        unusual_order_scores(fact_df).drop("reason"), scores_df.drop("reason")
    )


@pytest.mark.parametrize("size", [0, 100_000])
def test_published_distinct_key_counts_are_exact_without_expand(spark, size):
    df = spark.range(size).selectExpr(
        "nullif(id % 70000, 0) AS customer_key", "id % 7 - 3 AS product_key"
    )
    metrics_df = plans._measure_published("fact_sales", materialize(df))
    assert "Expand" not in get_physical_plan(metrics_df)
    assert collect_rows(metrics_df) == [
        ("fact_sales", size, min(size, 69_999), min(size, 7), None)
    ]
