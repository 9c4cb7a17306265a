"""Tests that merges are idempotent and atomic, apply in sequence, and leave unaffected data unchanged."""

from datetime import date

import pytest
from tallyhouse.plans import keys, merges
from tallyhouse.plans.gold import DIM_PRODUCTS
from tallyhouse.plans.loads import load_silver
from tallyhouse.plans.silver import clean_products
from tallyhouse.plans.snapshot import SNAPSHOT_DATE
from tallyhouse.schemas import (
    CUSTOMER_DELTA,
    CUSTOMERS,
    EXTRACTS,
    LOAD_TIME,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import literal_table
from tests.support import assert_same_rows, collect_rows, create_source_df


def merge_delta(warehouse, snapshot, table: str) -> None:
    if table == CUSTOMERS:
        merges.upsert_customers(warehouse, snapshot.raw(CUSTOMER_DELTA))
    elif table == PRODUCTS:
        merges.merge_products(
            warehouse, snapshot.raw(PRODUCT_DELTA), loaded_from=snapshot.raw(PRODUCTS)
        )
    else:
        merges.merge_orders(warehouse, snapshot.raw(SALES_DELTA))


def load(warehouse, table: str, raw_df) -> None:
    load_silver(warehouse, SNAPSHOT_DATE, bronze={table: raw_df}.get, tables=[table])


def read_silver_table(warehouse, table: str):
    return warehouse.silver.read(table).drop(LOAD_TIME)


def create_order_lines_df(spark, *lines: tuple):
    columns = ("sls_ord_num", "sls_order_dt", "sls_sales", "sls_cust_id")
    return create_source_df(
        spark, SALES, [dict(zip(columns, line, strict=True)) for line in lines]
    )


def create_product_versions_df(spark, *rows: tuple):
    records = [
        {"prd_id": prd_id, "prd_key": key, "prd_start_dt": date(year, 1, 1)}
        for prd_id, key, year in rows
    ]
    return create_source_df(spark, PRODUCTS, records)


@pytest.mark.parametrize("table", [CUSTOMERS, PRODUCTS, SALES])
def test_merge_is_atomic_and_idempotent(warehouse, odd, monkeypatch, table):
    load(warehouse, table, odd.raw(table))
    original_create_text = Folder.create_text

    def fail_on_publish(folder: Folder, name: str, text: str) -> None:
        if name.startswith("_releases/"):
            raise OSError("storage went away")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Folder, "create_text", fail_on_publish)
        merge_delta(warehouse, odd, table)
    assert_same_rows(read_silver_table(warehouse, table), odd.silver(table))

    merge_delta(warehouse, odd, table)
    after_first_merge = warehouse.silver.current()
    merge_delta(warehouse, odd, table)
    for name in set(after_first_merge.tables) - {merges.CUSTOMER_CHANGES}:
        assert_same_rows(
            read_silver_table(warehouse, name),
            after_first_merge.read(name).drop(LOAD_TIME),
        )


@pytest.mark.parametrize(
    ("table", "delta", "key"),
    [(PRODUCTS, PRODUCT_DELTA, "prd_id"), (SALES, SALES_DELTA, "sls_ord_num")],
)
def test_null_key_rows_are_quarantined_until_next_full_load(
    warehouse, odd, table, delta, key
):
    load(warehouse, table, odd.raw(table))
    merge_delta(warehouse, odd, table)
    assert_same_rows(
        warehouse.silver.read(f"{table}_quarantine"),
        odd.raw(delta).filter(f"{key} IS NULL"),
    )
    load(warehouse, table, odd.raw(table))
    assert set(warehouse.silver.current().tables) == set(EXTRACTS)


def test_sequential_product_merges_match_full_rebuild(spark, warehouse):
    raw_df = create_product_versions_df(
        spark,
        (1, "AA-BB-P1", 2020),
        (2, "AA-BB-P1", 2022),
        (3, "AA-BB-P2", 2020),
        (None, "AA-BB-P3", 2020),
    )
    load(warehouse, PRODUCTS, raw_df)
    merges.merge_products(
        warehouse,
        create_product_versions_df(spark, (2, "AA-BB-P2", 2022), (4, "AA-BB-P1", 2019)),
        raw_df,
    )
    merges.merge_products(
        warehouse,
        create_product_versions_df(spark, (2, "AA-BB-P3", 2023), (5, "AA-BB-P1", 2025)),
        raw_df,
    )
    final = [
        (1, "P1", 2020),
        (4, "P1", 2019),
        (5, "P1", 2025),
        (3, "P2", 2020),
        (None, "P3", 2020),
        (2, "P3", 2023),
    ]
    expected_df = clean_products(
        create_product_versions_df(
            spark, *((prd_id, f"AA-BB-{key}", year) for prd_id, key, year in final)
        )
    )
    assert_same_rows(read_silver_table(warehouse, PRODUCTS), expected_df)


def test_order_date_change_restates_both_months_and_keeps_unaffected_files(
    spark, warehouse
):
    initial_lines = [
        ("A", 20250110, 10, 1),
        ("B", 20250210, 20, 1),
        ("B", 20250210, 20, 1),
        ("C", 20250310, 30, 2),
    ]
    load(
        warehouse,
        SALES,
        create_order_lines_df(spark, *initial_lines, ("B", 0, 1, 1), (None, 0, 2, 2)),
    )
    unaffected_files = (
        warehouse.silver.current().read(SALES, [202501, 202503]).inputFiles()
    )

    restated_df = merges.restate_months(
        warehouse,
        create_order_lines_df(
            spark, ("B", 20250311, 25, 1), ("D", 20250401, None, None)
        ),
    )
    february, march, april = (date(2025, month, 1) for month in (2, 3, 4))
    assert_same_rows(
        restated_df,
        [
            (february, 2, 0, 40, 0, 1, 0),
            (march, 1, 2, 30, 55, 1, 2),
            (april, 0, 1, 0, 0, 0, 0),
        ],
    )
    assert set(unaffected_files) < set(warehouse.silver.read(SALES).inputFiles())
    assert_same_rows(
        warehouse.silver.read(merges.MONTHLY_TOTALS),
        merges.monthly_totals(read_silver_table(warehouse, SALES)),
    )
    assert collect_rows(
        read_silver_table(warehouse, SALES)
        .filter("sls_order_dt IS NULL")
        .select("sls_sales")
    ) == [(2,)]


def test_customer_surrogate_keys_are_stable(spark, layer):
    def create_dimension_df(*rows):
        return literal_table(spark, rows, "customer_key bigint, customer_id bigint")

    def create_delta_df(*customer_ids):
        return create_source_df(
            spark, CUSTOMERS, [{"cst_id": customer_id} for customer_id in customer_ids]
        )

    keys.seed_customer_keys(layer, create_dimension_df((1, 10), (2, 30), (3, 30)))
    for delta_df in (
        create_delta_df(40, 20, 20, 10, None),
        create_delta_df(40, 20),
        create_delta_df(5),
    ):
        keys.add_customer_keys(layer, delta_df)
    keys.seed_customer_keys(layer, create_dimension_df((1, 5)))
    expected = [
        (1, 10, False),
        (2, 30, False),
        (3, 30, False),
        (4, 20, True),
        (5, 40, True),
        (6, 5, True),
    ]
    assert_same_rows(layer.read(keys.CUSTOMER_KEYS), expected)
