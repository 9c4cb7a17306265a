"""Merge incremental CRM changes into the silver layer between full loads.

Each merge is atomic because it publishes a single release, and replaying the same delta leaves the same
rows. Merge state is stored in auxiliary tables alongside the target table until that table's next full load.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.joins import anti_join, lookup, semi_join
from tallyhouse.plans import silver
from tallyhouse.plans.audit import Run
from tallyhouse.plans.loads import (
    repartition_by_month,
    is_silver_up_to_date,
    with_load_time,
)
from tallyhouse.plans.warehouse import Warehouse, sales_partition
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, SALES
from tallyhouse.sources.layer import Draft
from tallyhouse.sources.scratch import materialize, materialize_with_metric

CUSTOMER_CHANGES = f"{CUSTOMERS}_last_merge"
PRODUCT_CORRECTIONS = f"{PRODUCTS}_corrections"
PRODUCT_QUARANTINE = f"{PRODUCTS}_quarantine"
SALES_QUARANTINE = f"{SALES}_quarantine"
MONTHLY_TOTALS = f"{SALES}_monthly"

_MONTHLY_MEASURES = ("lines", "sales", "customers")


@contextmanager
def _merge_transaction(warehouse: Warehouse, table: str) -> Iterator[Draft]:
    layer = warehouse.silver
    with warehouse.audit.step(
        Run(request="merge"), layer.name, table
    ), layer.publishing() as draft:
        yield draft


def _quarantine_null_keys(
    draft: Draft, quarantine_table: str, delta: DataFrame, key: str
) -> DataFrame:
    """Quarantine delta rows with a null key, skipping any already quarantined, and return the rows with a key."""
    null_key_rows = delta.filter(F.isnull(key))
    if quarantine_table in draft.tables:
        null_key_rows = anti_join(
            null_key_rows, draft.read(quarantine_table), delta.columns
        )
    draft.append(quarantine_table, null_key_rows)
    return delta.filter(F.isnotnull(key))


def upsert_customers(warehouse: Warehouse, delta: DataFrame) -> None:
    """Upsert raw customer records: insert new ids, and update existing ids unless the stored row is newer.

    As in a full load, a record with a null date counts as the latest. The cleaned delta is saved to
    ``CUSTOMER_CHANGES``, with a ``merge_action`` of 'inserted', 'updated' or 'stale' for each id.
    """
    with _merge_transaction(warehouse, CUSTOMERS) as draft:
        stored = draft.read(CUSTOMERS)
        existing = stored.select(
            "cst_id",
            F.lit(True).alias("is_known"),
            F.col("cst_create_date").alias("stored_date"),
        )
        incoming_date = F.col("cst_create_date")
        action = (
            F.when(F.isnull("is_known"), "inserted")
            .when(
                incoming_date.isNull() | (incoming_date >= F.col("stored_date")),
                "updated",
            )
            .otherwise("stale")
        )
        joined = lookup(
            silver.clean_customers(delta),
            existing,
            "cst_id",
            ["is_known", "stored_date"],
        )
        draft.replace(
            CUSTOMER_CHANGES,
            joined.withColumn("merge_action", action).drop("is_known", "stored_date"),
        )

        upserts = (
            draft.read(CUSTOMER_CHANGES)
            .filter(F.col("merge_action") != "stale")
            .drop("merge_action")
        )
        draft.replace(
            CUSTOMERS,
            stored.join(upserts, "cst_id", "left_anti").unionByName(
                with_load_time(upserts)
            ),
        )


def customers_with_merge_action(warehouse: Warehouse) -> DataFrame:
    """Return stored customers with their ``merge_action`` from the last upsert; 'untouched' if not in the delta."""
    release = warehouse.silver.current()
    customers = lookup(
        release.read(CUSTOMERS),
        release.read(CUSTOMER_CHANGES),
        "cst_id",
        ["merge_action"],
    )
    return customers.fillna({"merge_action": "untouched"})


def _version_ids(versions: DataFrame) -> DataFrame:
    return materialize(versions.select("prd_id").distinct())


def merge_products(
    warehouse: Warehouse, delta: DataFrame, loaded_from: DataFrame | None = None
) -> None:
    """Upsert raw product versions by ``prd_id`` and recompute the validity periods of the affected products.

    Cleaning drops details that determine version order, so affected products are rebuilt from raw rows:
    those that silver was ``loaded_from`` (by default the bronze table), overridden by all deltas merged
    since, which are stored in ``PRODUCT_CORRECTIONS``. Rows with a null id go to ``PRODUCT_QUARANTINE``.
    """
    if loaded_from is None and not is_silver_up_to_date(warehouse, PRODUCTS):
        raise ValueError(
            "The silver products do not come from the current bronze layer; load silver again first"
        )
    raw = warehouse.bronze.read(PRODUCTS) if loaded_from is None else loaded_from
    product_number = silver.product_number(F.col("prd_key"))
    with _merge_transaction(warehouse, PRODUCTS) as draft:
        incoming = _quarantine_null_keys(draft, PRODUCT_QUARANTINE, delta, "prd_id")
        incoming_ids = _version_ids(incoming)

        def apply_delta(versions: DataFrame) -> DataFrame:
            return versions.join(incoming_ids, "prd_id", "left_anti").unionByName(
                incoming
            )

        if PRODUCT_CORRECTIONS in draft.tables:
            prior_corrections = draft.read(PRODUCT_CORRECTIONS)
            raw = raw.join(
                _version_ids(prior_corrections), "prd_id", "left_anti"
            ).unionByName(prior_corrections)
            draft.replace(PRODUCT_CORRECTIONS, apply_delta(prior_corrections))
        else:
            draft.replace(PRODUCT_CORRECTIONS, incoming)

        # A correction can move a version to another product, so its previous product is affected too.
        changed_versions = raw.join(incoming_ids, "prd_id", "left_semi").unionByName(
            incoming
        )
        affected = materialize(
            changed_versions.select(product_number.alias("number")).distinct()
        )
        history = semi_join(
            apply_delta(raw).withColumn("number", product_number), affected, ["number"]
        )
        unaffected = anti_join(
            draft.read(PRODUCTS), affected.toDF("prd_key"), ["prd_key"]
        )
        draft.replace(
            PRODUCTS,
            unaffected.unionByName(with_load_time(silver.clean_products(history))),
        )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned order lines into line count, total sales and distinct customer count per month."""
    by_month = sales.filter(F.isnotnull("sls_order_dt")).groupBy(
        month_start("sls_order_dt").alias("order_month")
    )
    return by_month.agg(
        F.count("*").alias("lines"),
        sum_or_zero("sls_sales").alias("sales"),
        F.count_distinct("sls_cust_id").alias("customers"),
    )


def store_monthly_totals(warehouse: Warehouse) -> None:
    """Write ``MONTHLY_TOTALS`` for all stored order lines. Subsequent merges maintain it incrementally."""
    with _merge_transaction(warehouse, MONTHLY_TOTALS) as draft:
        draft.replace(MONTHLY_TOTALS, monthly_totals(draft.read(SALES)))


def _collect_months(sales: DataFrame) -> set[int]:
    return {month for (month,) in sales.select(sales_partition()).distinct().collect()}


def _is_in_months(months: Collection[int]) -> Column:
    return sales_partition("order_month").isin(list(months))


def merge_orders(warehouse: Warehouse, delta: DataFrame) -> set[int]:
    """Merge raw order lines, replacing all stored lines of every order number in the delta.

    Only month partitions with deletes are rewritten; others are appended to. Lines with a null order number go to
    ``SALES_QUARANTINE``. Returns the partitions (YYYYMM) with deleted or inserted lines.
    """
    with _merge_transaction(warehouse, SALES) as draft:
        incoming = silver.clean_sales(
            _quarantine_null_keys(draft, SALES_QUARANTINE, delta, "sls_ord_num")
        )
        key = F.col("sls_ord_num")
        orders, bounds = materialize_with_metric(
            incoming.select(key).distinct(), F.array(F.min(key), F.max(key))
        )
        # Order numbers tend to increase over time, so the range filter lets Parquet skip most older months.
        stale_months = _collect_months(
            draft.read(SALES)
            .filter(key.between(*bounds))
            .join(orders, "sls_ord_num", "left_semi")
        )
        affected_months = stale_months | _collect_months(incoming)

        unchanged = draft.read(SALES, stale_months).join(
            orders, "sls_ord_num", "left_anti"
        )
        draft.drop_partitions(SALES, stale_months)
        draft.append(
            SALES,
            repartition_by_month(unchanged.unionByName(with_load_time(incoming))),
            sales_partition(),
        )

        if MONTHLY_TOTALS in draft.tables:
            unaffected = draft.read(MONTHLY_TOTALS).filter(
                ~_is_in_months(affected_months)
            )
            draft.replace(
                MONTHLY_TOTALS,
                unaffected.unionByName(
                    monthly_totals(draft.read(SALES, affected_months))
                ),
            )
    return affected_months


def restate_months(warehouse: Warehouse, delta: DataFrame) -> DataFrame:
    """Merge order lines with :func:`merge_orders` and return each affected month's totals before and after."""
    if MONTHLY_TOTALS not in warehouse.silver.current().tables:
        store_monthly_totals(warehouse)
    before = warehouse.silver.read(MONTHLY_TOTALS)
    affected = _is_in_months(merge_orders(warehouse, delta))
    after = warehouse.silver.read(MONTHLY_TOTALS)
    joined = (
        before.filter(affected)
        .alias("before")
        .join(after.filter(affected).alias("after"), "order_month", "full")
    )
    measure_cols = [
        F.coalesce(f"{side}.{measure}", F.lit(0)).alias(f"{measure}_{side}")
        for measure in _MONTHLY_MEASURES
        for side in ("before", "after")
    ]
    return joined.select("order_month", *measure_cols)
