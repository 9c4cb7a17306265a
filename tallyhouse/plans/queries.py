"""Entry points that run the warehouse's queries and jobs on a directory of raw Parquet tables.

Each job runs against a temporary warehouse and reads its result back from storage, so a load or merge can
be previewed without modifying a real warehouse. The dimension, fact and report queries are read-only and
also accept a warehouse root.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.joins import union_all, union_labelled
from tallyhouse.plans import (
    deliveries,
    dictionary,
    increments,
    keys,
    loads,
    merges,
    reports,
)
from tallyhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, DIMENSIONS, FACT
from tallyhouse.plans.snapshot import SNAPSHOT_DATE, Snapshot, open_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.freshness import measure_freshness
from tallyhouse.quality.profiles import exact_profile
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMER_DELTA,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    EXTRACTS,
    LOAD_TIME,
    LOCATIONS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)

# Previews use separate catalog databases so they never overwrite a real warehouse's views.
PREVIEW_PREFIX = "preview_"


def _warehouse_with(snapshot: Snapshot, *tables: str) -> Warehouse:
    warehouse = Warehouse.temporary(snapshot.spark)
    loads.load_silver(warehouse, snapshot.as_of, bronze=snapshot.raw, tables=tables)
    return warehouse


def _published_warehouse(
    snapshot: Snapshot, catalog_prefix: str | None = None
) -> Warehouse:
    warehouse = Warehouse(
        snapshot.spark, _warehouse_with(snapshot, *EXTRACTS).root, catalog_prefix
    )
    loads.publish_gold(warehouse, snapshot.as_of)
    return warehouse


def _delta_merges(
    warehouse: Warehouse, snapshot: Snapshot
) -> list[Callable[[], object]]:
    return [
        partial(merges.merge_orders, warehouse, snapshot.raw(SALES_DELTA)),
        partial(
            merges.merge_products,
            warehouse,
            snapshot.raw(PRODUCT_DELTA),
            loaded_from=snapshot.raw(PRODUCTS),
        ),
        partial(merges.upsert_customers, warehouse, snapshot.raw(CUSTOMER_DELTA)),
    ]


def _load_and_read_silver(snapshot: Snapshot, table: str) -> DataFrame:
    return _warehouse_with(snapshot, table).silver.read(table).drop(LOAD_TIME)


def bronze_delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV delivery atomically, in order, and report the state of bronze after each one."""
    return deliveries.load_deliveries(
        Warehouse.temporary(spark), Snapshot(spark, data_dir).raw(EXTRACT_LINES)
    )


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that would fail a load and return them with their rejection reasons."""
    intake = Warehouse.temporary(spark).area("intake")
    deliveries.quarantine_bad_lines(
        intake, Snapshot(spark, data_dir).raw(EXTRACT_LINES)
    )
    return intake.read(deliveries.QUARANTINE).drop("delivery_date")


def extract_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid order lines from all deliveries as typed rows and return them with their lineage."""
    intake = Warehouse.temporary(spark).area("intake")
    deliveries.store_extract_rows(
        intake, Snapshot(spark, data_dir).raw(EXTRACT_LINES), SALES
    )
    return intake.read(SALES)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver customers, keeping the latest record per ID, trimming names and decoding gender codes."""
    return _load_and_read_silver(Snapshot(spark, data_dir), CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver product versions with split keys, integer costs and recomputed end dates."""
    return _load_and_read_silver(Snapshot(spark, data_dir), PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver order lines with parsed dates and repaired amounts and prices."""
    return _load_and_read_silver(Snapshot(spark, data_dir), SALES)


def silver_demographics(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load silver demographics with IDs in CRM format and future birthdates set to null."""
    return _load_and_read_silver(Snapshot(spark, data_dir, as_of), DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver locations with IDs in CRM format and standardized country names."""
    return _load_and_read_silver(Snapshot(spark, data_dir), LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver category lookup table, which needs no cleaning."""
    return _load_and_read_silver(Snapshot(spark, data_dir), CATEGORIES)


def silver_load(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load all six silver tables and return row, null and distinct counts for every stored column."""
    release = _warehouse_with(
        Snapshot(spark, data_dir, as_of), *EXTRACTS
    ).silver.current()
    return exact_profile({table: release.read(table) for table in EXTRACTS}).drop(
        "total_length"
    )


def dim_customers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the customer dimension: CRM customers enriched with ERP birthdate and country."""
    return open_tables(spark, data_dir, as_of).dimension(DIM_CUSTOMERS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: current product versions with their categories."""
    return open_tables(spark, data_dir).dimension(DIM_PRODUCTS)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: every cleaned order line with its product and customer keys."""
    return open_tables(spark, data_dir).star().fact_sales


def report_customers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return totals, age group, segment, recency and averages for each customer with sales."""
    star = open_tables(spark, data_dir, as_of).stored_star(reports.FACT_INPUT_COLUMNS)
    return reports.report_customers(star.fact_sales, star.dim_customers, as_of)


def report_products(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return totals, revenue tier, recency and averages for each product with sales."""
    star = open_tables(spark, data_dir, as_of).stored_star(reports.FACT_INPUT_COLUMNS)
    return reports.report_products(star.fact_sales, star.dim_products, as_of)


def _count_distinct_keys(rows: DataFrame, key: str) -> Column:
    """Count distinct surrogate keys exactly. The keys are dense, so bitmaps are shuffled instead of key values."""
    buckets = rows.filter(F.isnotnull(key)).groupBy(F.bitmap_bucket_number(key))
    counts = buckets.agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("keys")
    )
    return counts.agg(sum_or_zero("keys")).scalar()


def _measure_published(table: str, rows: DataFrame) -> DataFrame:
    key_counts = [
        (
            _count_distinct_keys(rows, key)
            if key in rows.columns
            else F.lit(None).cast("bigint")
        ).alias(f"{key}s")
        for key in ("customer_key", "product_key")
    ]
    totals = rows.agg(*loads.control_totals(rows))
    return totals.select(
        F.lit(table).alias("table_name"), "row_count", *key_counts, "total_sales"
    )


def gold_publish(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Publish the star schema and reports to ``preview_gold`` and query each table's totals through the catalog."""
    warehouse = _published_warehouse(Snapshot(spark, data_dir, as_of), PREVIEW_PREFIX)
    tables = warehouse.gold.current().tables
    return union_all(
        _measure_published(name, spark.table(f"{warehouse.gold.database}.{name}"))
        for name in tables
    )


def silver_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer delta and return all stored customers with their merge action."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _warehouse_with(snapshot, CUSTOMERS)
    merges.upsert_customers(warehouse, snapshot.raw(CUSTOMER_DELTA))
    return merges.customers_with_merge_action(warehouse).drop(LOAD_TIME)


def silver_products_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, backdated and corrected product versions and return the stored history."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _warehouse_with(snapshot, PRODUCTS)
    merges.merge_products(
        warehouse, snapshot.raw(PRODUCT_DELTA), loaded_from=snapshot.raw(PRODUCTS)
    )
    return warehouse.silver.read(PRODUCTS).drop(LOAD_TIME)


def silver_sales_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, late-arriving and resent orders and return the stored order lines."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _warehouse_with(snapshot, SALES)
    merges.merge_orders(warehouse, snapshot.raw(SALES_DELTA))
    return warehouse.silver.read(SALES).drop(LOAD_TIME)


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, late-arriving and resent orders and return each affected month's totals before and after."""
    snapshot = Snapshot(spark, data_dir)
    return merges.restate_months(
        _warehouse_with(snapshot, SALES), snapshot.raw(SALES_DELTA)
    )


def customer_keys_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next surrogate keys to new customers and count the order lines they resolve."""
    snapshot = Snapshot(spark, data_dir)
    registry = Warehouse.temporary(spark).area("keys")
    keys.seed_customer_keys(registry, snapshot.dimension(DIM_CUSTOMERS))
    keys.add_customer_keys(registry, snapshot.raw(CUSTOMER_DELTA))
    return keys.with_resolved_lines(
        registry.read(keys.CUSTOMER_KEYS), snapshot.raw(SALES)
    )


def product_keys_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product delta and assign the next surrogate keys to new products."""
    registry = Warehouse.temporary(spark).area("keys")
    keys.seed_product_keys(registry, Snapshot(spark, data_dir).dimension(DIM_PRODUCTS))
    keys.add_product_keys(registry, silver_products_merge(spark, data_dir))
    return registry.read(keys.PRODUCT_KEYS)


def gold_data_dictionary(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Publish gold and its data dictionary (types, descriptions, references, completeness) to ``preview_gold``."""
    return dictionary.publish_dictionary(
        _published_warehouse(Snapshot(spark, data_dir, as_of), PREVIEW_PREFIX)
    )


def gold_freshness(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Measure gold freshness after the initial publish, after each of the three merges and after republishing."""
    snapshot = Snapshot(spark, data_dir, as_of)
    warehouse = _warehouse_with(snapshot, *EXTRACTS)
    publish = partial(loads.publish_gold, warehouse, as_of)
    stage_metrics = []
    for stage, step in enumerate(
        [publish, *_delta_merges(warehouse, snapshot), publish], start=1
    ):
        step()
        warehouse.warn_if_stale()
        stage_metrics.append(
            measure_freshness(warehouse).select(F.lit(stage).alias("stage"), "*")
        )
    return union_all(stage_metrics)


def _summarize_dimension_keys(warehouse: Warehouse, kind: str) -> DataFrame:
    read = warehouse.gold.current().read
    dimension = DIMENSIONS[f"dim_{kind}s"]
    key = F.col(dimension.key).alias("entity_key")
    report_df = read(f"report_{kind}s").select(
        key, f"{kind}_name", f"{kind}_segment", "total_orders", "total_sales"
    )
    dfs = [
        read(dimension.name).select(
            key, F.col(dimension.natural_key).cast("string").alias("natural_key")
        ),
        read(FACT).groupBy(key).agg(F.count("*").alias("fact_rows")),
        report_df.withColumnsRenamed(
            {f"{kind}_name": "entity_name", f"{kind}_segment": "segment"}
        ),
    ]
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    summary_df = union_df.groupBy("entity_key").agg(
        *(F.max(column).alias(column) for column in union_df.columns[1:])
    )
    return summary_df.fillna({"fact_rows": 0})


def gold_incremental_publish(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Publish gold, merge the three deltas, update gold incrementally and summarize each customer and product key."""
    snapshot = Snapshot(spark, data_dir, as_of)
    warehouse = _published_warehouse(snapshot)
    for merge in _delta_merges(warehouse, snapshot):
        merge()
    increments.update_gold(warehouse)
    return union_labelled(
        {
            kind: _summarize_dimension_keys(warehouse, kind)
            for kind in ("customer", "product")
        },
        "entity_type",
    )
