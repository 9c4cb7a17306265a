"""Test that query plans scale to large tables by handling skewed keys and avoiding unnecessary reads and shuffles."""

import re
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import queries as analytics
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import gold, silver
from tallyhouse.plans.loads import load_silver, publish_gold
from tallyhouse.plans.snapshot import SNAPSHOT_DATE
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import queries as quality
from tallyhouse.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    count_rows_per_task,
)

ROW_COUNT = 30_000


def create_skewed_df(spark, table: str, **column_exprs: str):
    """Build a multi-partition extract from SQL expressions over ``id`` and a skewed ``key`` that is 0 in most rows."""
    base_df = spark.range(ROW_COUNT, numPartitions=8).withColumn(
        "key", F.expr("if(id % 5 < 3, 0, id)")
    )
    columns = [
        F.expr(column_exprs.get(field.name, "NULL")).cast(field.dataType)
        for field in EXTRACTS[table]
    ]
    return base_df.select(*columns).toDF(*EXTRACTS[table].names)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_both_fact_lookups_use_skew_joins(spark):
    raw_df = create_skewed_df(
        spark,
        SALES,
        sls_ord_num="md5(string(id))",
        sls_prd_key="key",
        sls_cust_id="key",
    )
    keys_df = spark.range(ROW_COUNT)
    products_df = materialize(
        keys_df.selectExpr("id AS product_key", "string(id) AS product_number")
    )
    customers_df = materialize(
        keys_df.selectExpr("id AS customer_key", "id AS customer_id")
    )
    fact_df = gold.fact_sales(silver.clean_sales(raw_df), products_df, customers_df)
    assert len(collect_rows(fact_df)) == ROW_COUNT
    assert get_physical_plan(fact_df).count("skew=true") == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_both_customer_dimension_lookups_use_skew_joins(spark):
    customers_df = create_skewed_df(
        spark, CUSTOMERS, cst_id="id", cst_key="key", cst_lastname="md5(string(id))"
    )
    erp_dfs = [
        materialize(create_skewed_df(spark, table, cid="id"))
        for table in (DEMOGRAPHICS, LOCATIONS)
    ]
    profiles_df = gold.customer_profiles(silver.clean_customers(customers_df), *erp_dfs)
    assert len(collect_rows(profiles_df)) == ROW_COUNT
    assert get_physical_plan(profiles_df).count("skew=true") == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_in_erp_table_is_distributed_across_tasks(spark):
    customers_df = silver.clean_customers(
        create_skewed_df(spark, CUSTOMERS, cst_id="id", cst_key="id")
    )
    demographics_df = materialize(create_skewed_df(spark, DEMOGRAPHICS, cid="id"))
    locations_df = materialize(
        create_skewed_df(spark, LOCATIONS, cid="key", cntry="id % 2")
    )
    profiles_df = gold.customer_profiles(customers_df, demographics_df, locations_df)
    rows_per_task = count_rows_per_task(profiles_df)
    assert max(rows_per_task) < 2 * median(rows_per_task)
    expected = lookup(
        customers_df, locations_df, "cst_key", ["cntry"], right_on="cid"
    ).select("cst_id", "cntry")
    assert_same_rows(profiles_df.select("customer_id", "country"), expected)
    tables = {
        CUSTOMERS: customers_df,
        DEMOGRAPHICS: demographics_df,
        LOCATIONS: locations_df,
    }
    assert_same_rows(
        gold.DIM_CUSTOMERS.repeats(tables.get),
        [(0, i + 1) for i in range(ROW_COUNT * 3 // 5)],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "customer_id", ["id", "if(id % 2 = 0, 0, id)"], ids=["ordinary", "hot"]
)
def test_fact_is_shuffled_once_per_lookup_and_stays_balanced(spark, customer_id):
    sales_df = silver.clean_sales(
        create_skewed_df(spark, SALES, sls_prd_key="id", sls_cust_id="id")
    )
    products_df = materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id AS product_key", "string(id) AS product_number"
        )
    )
    customers_df = materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id AS customer_key", f"{customer_id} AS customer_id"
        )
    )
    fact_df = gold.fact_sales(sales_df, products_df, customers_df)
    assert get_physical_plan(fact_df).count("Exchange hashpartitioning") == 4
    assert fact_df.filter("customer_key IS NOT NULL").count() == ROW_COUNT
    rows_per_task = count_rows_per_task(fact_df)
    assert max(rows_per_task) < 2 * median(rows_per_task)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "version_id", ["id", "key"], ids=["distinct versions", "exact copies"]
)
def test_versions_of_hot_product_key_are_distributed_across_tasks(spark, version_id):
    raw_df = create_skewed_df(
        spark,
        PRODUCTS,
        prd_id=version_id,
        prd_key="key",
        prd_start_dt="DATE '2024-01-01'",
    )
    partition_counts_df = (
        silver.clean_products(raw_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("prd_end_dt"))
    )
    closed_version_counts = [count for _, count in collect_rows(partition_counts_df)]
    assert sum(closed_version_counts) == ROW_COUNT * 3 // 5 - 1
    assert max(closed_version_counts) < sum(closed_version_counts) / 2


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", ["daily_sales_running", "shipping_performance", "daily_order_backlog"]
)
def test_dimension_attribute_needs_no_join_beyond_fact_lookups(spark, odd_dir, name):
    assert (
        get_physical_plan(getattr(analytics, name)(spark, odd_dir)).count("Join") == 2
    )


def test_cleaning_order_lines_needs_no_shuffle(odd):
    assert "Exchange" not in get_physical_plan(odd.silver(SALES))


def test_check_uses_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_physical_plan(quality.raw_due_date(spark, odd_dir))
    assert "ReadSchema: struct<sls_ord_num:string,sls_due_dt:int>" in plan
    assert re.search(r"PushedFilters: \[.*LessThan\(sls_due_dt", plan)


@pytest.fixture(scope="module")
def published(spark, odd) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    load_silver(warehouse, SNAPSHOT_DATE, bronze=odd.raw)
    publish_gold(warehouse, SNAPSHOT_DATE)
    return warehouse


def test_analytics_on_published_warehouse_read_materialized_fact(
    spark, published, odd_dir
):
    monthly_sales_df = analytics.sales_by_month(spark, published.root)
    plan = get_physical_plan(monthly_sales_df)
    assert "Join" not in plan and "order_number" not in plan
    assert collect_rows(monthly_sales_df) == collect_rows(
        analytics.sales_by_month(spark, odd_dir)
    )


def test_orphan_filter_is_pushed_down_when_all_non_null_keys_match(spark, published):
    plan = get_physical_plan(quality.fact_orphans(spark, published.root))
    assert "PushedFilters: [Or(IsNull(customer_key),IsNull(product_key))]" in plan


def test_reading_fact_for_one_year_prunes_other_partitions(published):
    sales_2024_df = published.star(years=[2024]).fact_sales
    assert all("/year=2024/" in file for file in sales_2024_df.inputFiles())
    assert_same_rows(
        sales_2024_df, published.star().fact_sales.filter("year(order_date) = 2024")
    )
