"""Tests for gold between a merge and the next publish: staleness warnings, freshness and incremental updates."""

from collections import Counter, defaultdict
from itertools import count

import pytest

from tallyhouse import cli
from tallyhouse.analytics import queries as analytics
from tallyhouse.definitions import SqlDefinitions
from tallyhouse.plans import increments, merges
from tallyhouse.plans.gold import DIMENSIONS, FACT, GOLD_SOURCES
from tallyhouse.plans.loads import load_bronze, load_silver, publish_gold
from tallyhouse.plans.snapshot import SNAPSHOT_DATE, Snapshot
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import queries as quality
from tallyhouse.quality.freshness import measure_freshness
from tallyhouse.schemas import (
    CUSTOMER_DELTA,
    CUSTOMERS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    create_source_df,
    fetch_sql_rows,
)

sql = SqlDefinitions().statement


def publish_snapshot(warehouse: Warehouse, snapshot: Snapshot) -> None:
    load_bronze(warehouse, snapshot.raw)
    load_silver(warehouse, SNAPSHOT_DATE)
    publish_gold(warehouse, SNAPSHOT_DATE)


def merge_all_deltas(warehouse: Warehouse, snapshot: Snapshot) -> None:
    merges.merge_orders(warehouse, snapshot.raw(SALES_DELTA))
    merges.merge_products(warehouse, snapshot.raw(PRODUCT_DELTA))
    merges.upsert_customers(warehouse, snapshot.raw(CUSTOMER_DELTA))


def collect_gold_rows(warehouse: Warehouse) -> dict[str, list[dict]]:
    return {
        table: warehouse.gold.read(table).toArrow().to_pylist()
        for table in GOLD_SOURCES
    }


def build_stable_key_mapping(
    data_dir: str, entity: str, rebuilt_rows: list[dict]
) -> dict[int | None, int | None]:
    """Map each surrogate key in a rebuilt dimension to its stable surrogate key."""
    dimension = DIMENSIONS[f"dim_{entity}s"]
    keys_by_natural_key = defaultdict(list)
    stored_rows = sorted(fetch_sql_rows(data_dir, sql(f"{entity}_keys_stable")))
    for key, natural_key, *_ in stored_rows:
        keys_by_natural_key[natural_key].append(key)
    new_keys = count(len(stored_rows) + 1)
    key_mapping = {None: None}
    for row in sorted(rebuilt_rows, key=lambda row: row[dimension.key]):
        available_keys = keys_by_natural_key[row[dimension.natural_key]]
        key_mapping[row[dimension.key]] = (
            available_keys.pop(0) if available_keys else next(new_keys)
        )
    return key_mapping


def build_entity_rows(entity: str, tables: dict[str, list[dict]]) -> list[tuple]:
    dimension = DIMENSIONS[f"dim_{entity}s"]
    natural_keys = {
        row[dimension.key]: row[dimension.natural_key] for row in tables[dimension.name]
    }
    line_counts = Counter(row[dimension.key] for row in tables[FACT])
    report_cols = f"{entity}_name", f"{entity}_segment", "total_orders", "total_sales"
    report = {
        row[dimension.key]: [row[name] for name in report_cols]
        for row in tables[f"report_{entity}s"]
    }
    return [
        (
            entity,
            key,
            None if natural_keys.get(key) is None else str(natural_keys[key]),
            line_counts[key],
            *report.get(key, [None] * 4),
        )
        for key in natural_keys | line_counts
    ]


def test_gold_update_is_atomic_and_appends_new_orders_without_rewrites(
    spark, warehouse, odd, monkeypatch
):
    with pytest.raises(LookupError, match="in full"):
        increments.update_gold(warehouse)
    publish_snapshot(warehouse, odd)
    before = warehouse.gold.current()
    merges.merge_orders(
        warehouse,
        create_source_df(
            spark, SALES, [{"sls_ord_num": "NEW", "sls_order_dt": 20250601}]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(increments, "_update_report", lambda *_: 1 / 0)
        increments.update_gold(warehouse)
    assert warehouse.gold.current().number == before.number

    assert cli.main(["update", warehouse.root, "--catalog-prefix", "updated_"]) == 0
    after = warehouse.gold.current()
    assert after.read(FACT).count() == before.read(FACT).count() + 1
    assert set(before.read(FACT).inputFiles()) < set(after.read(FACT).inputFiles())
    assert all(after.tables[name] == before.tables[name] for name in DIMENSIONS)


def test_queries_on_stale_gold_stay_consistent_and_warn(spark, warehouse, odd, caplog):
    def collect_revenue_bridge() -> dict[str, tuple]:
        return {
            step: tuple(metrics)
            for _, step, *metrics in collect_rows(
                quality.revenue_bridge(spark, warehouse.root)
            )
        }

    def logs_stale_warning(*command: str) -> bool:
        caplog.clear()
        assert (
            cli.main(
                [command[0], warehouse.root, *command[1:], "--catalog-prefix", "stale_"]
            )
            == 0
        )
        return "Silver has changed" in caplog.text

    publish_snapshot(warehouse, odd)
    dim_queries = analytics.product_cost_segments, analytics.customer_identity_clusters
    baselines = [collect_rows(query(spark, warehouse.root)) for query in dim_queries]
    before = collect_revenue_bridge()
    assert not logs_stale_warning("query", "top_products")

    merge_all_deltas(warehouse, odd)
    assert logs_stale_warning("query", "top_products") and logs_stale_warning(
        "sql", "SELECT count(*) FROM stale_gold.REPORT_products"
    )
    assert not logs_stale_warning("sql", f"SELECT count(*) FROM stale_silver.{SALES}")
    for query, expected in zip(dim_queries, baselines, strict=True):
        assert_same_rows(query(spark, warehouse.root), expected)
    after = collect_revenue_bridge()
    assert {step for step in after if after[step] != before[step]} == {
        "cleaning",
        "unpublished",
    }
    assert (
        tuple(map(sum, zip(after["cleaning"], after["unpublished"], strict=True)))
        == before["cleaning"]
    )
    assert warehouse.silver.unused_folders()
    assert not warehouse.silver.unused_folders(
        warehouse.silver_behind(warehouse.gold.current())
    )

    publish_gold(warehouse, SNAPSHOT_DATE)
    assert not logs_stale_warning("query", "top_products")
    merge_all_deltas(warehouse, odd)
    assert set(
        collect_rows(measure_freshness(warehouse).select("rows_added", "rows_removed"))
    ) == {(0, 0)}
