"""Incrementally update gold after merges, changing only affected rows and preserving every surrogate key.

The result matches a full rebuild except for the keys. It is published as one release, together with the tables of
all keys ever assigned, so updates are atomic and idempotent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.plans import gold, keys
from tallyhouse.plans.audit import Run
from tallyhouse.plans.dictionary import DATA_DICTIONARY
from tallyhouse.plans.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIMENSIONS,
    FACT,
    Dimension,
)
from tallyhouse.plans.reports import REPORTS
from tallyhouse.plans.warehouse import AS_OF, SILVER_RELEASE, Warehouse, fact_partition
from tallyhouse.schemas import LOAD_TIME, SALES
from tallyhouse.sources.layer import Draft, Release
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

# Each dimension's key table, and the function that assigns keys to new members found in its first source table.
_KEY_TABLES = {
    DIM_CUSTOMERS: (keys.CUSTOMER_KEYS, keys.new_customer_keys),
    DIM_PRODUCTS: (keys.PRODUCT_KEYS, keys.new_product_keys),
}


def _with_group_position(
    rows: DataFrame, group: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``turn``, a struct of the row's nullable group key and position in it. Skewed groups stay distributed."""
    numbered = number_rows(
        rows, ascending(list(dict.fromkeys([group, *order_by]))), "number"
    )
    offsets = numbered.groupBy(F.col(group).alias("group")).agg(
        F.min("number").alias("first")
    )
    position = F.struct("group", (F.col("number") - F.col("first")).alias("place"))
    return numbered.join(offsets, F.col(group).eqNullSafe(F.col("group"))).select(
        *rows.columns, position.alias("turn")
    )


def _update_dimension(draft: Draft, dimension: Dimension, silver: Release) -> None:
    """Rebuild a dimension, reusing each natural key's surrogate keys in order and assigning new ones to extra rows."""
    (key_table, generate_keys), key_cols = _KEY_TABLES[dimension], [
        dimension.key,
        dimension.natural_key,
    ]
    if key_table not in draft.tables:
        draft.append(key_table, draft.read(dimension.name).select(key_cols))
    with scratch_scope():
        draft.append(
            key_table,
            generate_keys(draft.read(key_table), silver.read(dimension.sources[0])),
        )
        key_map = draft.read(key_table)
        profiles = dimension.profiles(silver.read)
        lookup = _with_group_position(
            key_map, dimension.natural_key, [dimension.key]
        ).select("turn", dimension.key)
        joined = _with_group_position(
            profiles, dimension.natural_key, dimension.key_order
        ).join(lookup, "turn", "left")
        rows = materialize(joined.select(dimension.key, *profiles.columns))

        unmatched = rows.filter(F.isnull(dimension.key)).drop(dimension.key)
        newly_keyed = keys.assign_surrogate_keys(
            key_map, unmatched, dimension.key, dimension.key_order
        )
        draft.append(key_table, newly_keyed.select(key_cols))
        draft.replace(
            dimension.name, rows.filter(F.isnotnull(dimension.key)).union(newly_keyed)
        )


def _affected_orders(
    draft: Draft, previous_gold: Release, silver: Release, previous_silver: Release
) -> KeySet:
    """Return the orders with an inserted, deleted or rekeyed line. Null order numbers count as one order."""
    changed_lines = [silver.changes_since(previous_silver, SALES, [LOAD_TIME])]
    for dimension, join_key in (
        (DIM_CUSTOMERS, "sls_cust_id"),
        (DIM_PRODUCTS, "sls_prd_key"),
    ):
        attributes = previous_gold.tables[dimension.name].columns.keys() - {
            dimension.key,
            dimension.natural_key,
        }
        rekeyed = draft.changes_since(previous_gold, dimension.name, attributes).select(
            dimension.natural_key
        )
        changed_lines.append(
            KeySet(rekeyed.dropna()).present(silver.read(SALES), join_key)
        )
    return KeySet(union_all(df.select("sls_ord_num") for df in changed_lines))


def _update_fact(draft: Draft, silver: Release, orders: KeySet) -> DataFrame:
    """Rebuild the orders' fact rows and return those deleted and inserted. Only years with deletes are rewritten."""
    outdated = orders.present(draft.read(FACT), "order_number")
    deleted, years = materialize_with_metric(outdated, F.collect_set(fact_partition()))
    lines = materialize(orders.present(silver.read(SALES), "sls_ord_num"))
    inserted = materialize(
        gold.fact_sales(
            lines, draft.read(DIM_PRODUCTS.name), draft.read(DIM_CUSTOMERS.name)
        )
    )

    def delete_from_partition(year: int) -> None:
        draft.replace_partition(
            FACT, year, orders.absent(draft.read(FACT, [year]), "order_number")
        )

    map_concurrently(draft.layer.spark, delete_from_partition, years)
    draft.append(FACT, inserted, fact_partition())
    return deleted.union(inserted)


def _update_report(
    draft: Draft, previous_gold: Release, name: str, changed_facts: DataFrame
) -> None:
    """Recompute the report rows for keys whose sales or dimension attributes changed, leaving the rest unchanged."""
    build, dimension = REPORTS[name]
    key = DIMENSIONS[dimension].key
    with scratch_scope():
        changed_keys = changed_facts.select(key).union(
            draft.changes_since(previous_gold, dimension).select(key)
        )
        affected = KeySet(changed_keys)
        facts = affected.candidates(draft.read(FACT), key)
        as_of = date.fromisoformat(draft.labels[AS_OF])
        rebuilt = affected.present(build(facts, draft.read(dimension), as_of), key)
        draft.replace(name, affected.absent(draft.read(name), key).union(rebuilt))


def update_gold(warehouse: Warehouse) -> None:
    """Incrementally update the five gold tables to the current silver release. Reports keep their as-of date."""
    spark = warehouse.spark
    previous_gold = warehouse.gold.current()
    silver = warehouse.silver.current()
    if SILVER_RELEASE not in previous_gold.labels:
        raise LookupError("Gold has to be published in full before it can be updated")
    previous_silver = warehouse.silver_behind(previous_gold)
    if previous_silver.number == silver.number:
        warehouse.gold.register_views()
        return
    stale_dimensions = [
        dimension
        for dimension in DIMENSIONS.values()
        if any(
            silver.tables[source] != previous_silver.tables[source]
            for source in dimension.sources
        )
    ]
    with (
        warehouse.audit.step(Run(request="update"), warehouse.gold.name),
        warehouse.gold.publishing(**{SILVER_RELEASE: silver.number}) as draft,
        scratch_scope(),
    ):
        draft.drop(DATA_DICTIONARY)
        map_concurrently(
            spark,
            lambda dimension: _update_dimension(draft, dimension, silver),
            stale_dimensions,
        )
        changed_facts = _update_fact(
            draft,
            silver,
            _affected_orders(draft, previous_gold, silver, previous_silver),
        )
        map_concurrently(
            spark,
            lambda name: _update_report(draft, previous_gold, name, changed_facts),
            REPORTS,
        )
