"""The gold layer's star schema: a customer dimension, a product dimension and the sales fact table.

Surrogate keys run 1..N in each dimension, so they are stable only within one build. Duplicate natural keys
in a lookup table cause join fan-out; the quality checks report where that happens.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.text import prefer_source
from tallyhouse.operators.checks import duplicate_keys
from tallyhouse.operators.history import current_rows
from tallyhouse.operators.joins import forget_partitioning, lookup_all
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableReader

# Silver column names mapped to business names, in gold column order.
CUSTOMER_COLUMNS = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "cst_gender": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMNS = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
FACT_COLUMNS = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# The leading columns define the key order; the rest are tie-breakers that make rebuilds deterministic.
_CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
_PRODUCT_KEY_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)

# Duplicate keys are exploded in batches, so no single row or task holds every copy of a key.
_COPIES_PER_ROW = 10_000


class StarSchema(NamedTuple):
    """Two dimensions and the fact table that references them. Field names match the gold table names."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


class FactDimensionPair(NamedTuple):
    """The fact table and a single dimension, which is all that most analyses need."""

    fact: DataFrame
    dimension: DataFrame


def _with_business_names(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    return df.select(*column_mapping).toDF(*column_mapping.values())


def customer_profiles(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with ERP birthdate and country. ERP gender is only a fallback for missing CRM values."""
    joined = lookup_all(
        customers, demographics, "cst_key", ["bdate", "gen"], right_on="cid"
    )
    joined = lookup_all(
        forget_partitioning(joined, "cst_key"),
        locations,
        "cst_key",
        ["cntry"],
        right_on="cid",
    )
    enriched = joined.withColumn(
        "cst_gender", prefer_source(F.col("cst_gender"), F.col("gen"))
    )
    return _with_business_names(enriched, CUSTOMER_COLUMNS)


def product_profiles(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the current version of each product, joined to its category."""
    current = current_rows(products, "prd_end_dt")
    joined = lookup_all(
        current, categories, "cat_id", ["cat", "subcat", "maintenance"], right_on="id"
    )
    return _with_business_names(joined, PRODUCT_COLUMNS)


@dataclass(frozen=True)
class Dimension:
    """Dimension definition: ``describe`` builds rows from the silver ``sources``; ``key`` names the surrogate key."""

    name: str
    key: str
    natural_key: str
    key_order: Sequence[str]
    sources: Sequence[str]
    describe: Callable[..., DataFrame]

    def profiles(self, silver: TableReader) -> DataFrame:
        """Return the dimension rows without surrogate keys."""
        return self.describe(*map(silver, self.sources))

    def build(self, silver: TableReader) -> DataFrame:
        """Build the dimension eagerly, because surrogate keys must be fixed before anything uses them."""
        return number_rows(self.profiles(silver), ascending(self.key_order), self.key)

    def repeats(self, silver: TableReader) -> DataFrame:
        """Build a lookup of only the duplicate natural keys, with the same join fan-out as the full dimension."""
        duplicates = duplicate_keys(
            self.profiles(silver).filter(F.isnotnull(self.natural_key)),
            [self.natural_key],
        )
        batch_start = F.explode(
            F.sequence(F.lit(1), "duplicate_count", F.lit(_COPIES_PER_ROW))
        )
        num_partitions = shuffle_tasks(duplicates.sparkSession)
        batches = duplicates.withColumn("first", batch_start).repartition(
            num_partitions, self.natural_key, "first"
        )
        batch_end = F.least("duplicate_count", F.col("first") + (_COPIES_PER_ROW - 1))
        return materialize(
            batches.select(
                self.natural_key,
                F.explode(F.sequence("first", batch_end)).alias(self.key),
            )
        )


DIM_CUSTOMERS = Dimension(
    name="dim_customers",
    key="customer_key",
    natural_key="customer_id",
    key_order=_CUSTOMER_KEY_ORDER,
    sources=(CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
    describe=customer_profiles,
)
DIM_PRODUCTS = Dimension(
    name="dim_products",
    key="product_key",
    natural_key="product_number",
    key_order=_PRODUCT_KEY_ORDER,
    sources=(PRODUCTS, CATEGORIES),
    describe=product_profiles,
)
DIMENSIONS = {dimension.name: dimension for dimension in (DIM_CUSTOMERS, DIM_PRODUCTS)}
FACT = "fact_sales"

# The five gold tables, mapped to their silver source tables.
GOLD_SOURCES = {
    name: dimension.sources for name, dimension in DIMENSIONS.items()
} | dict.fromkeys((FACT, "report_customers", "report_products"), tuple(EXTRACTS))


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Replace the natural keys of cleaned order lines with surrogate keys. Unmatched lines get null keys."""
    join_dim = partial(lookup_all, origin=sales)
    date_col = "sls_order_dt"
    keyed = join_dim(
        sales,
        products,
        "sls_prd_key",
        ["product_key"],
        "product_number",
        salt=[date_col, "sls_cust_id"],
    )
    keyed = join_dim(
        keyed,
        customers,
        "sls_cust_id",
        ["customer_key"],
        "customer_id",
        salt=[date_col, "product_key"],
    )
    return _with_business_names(keyed, FACT_COLUMNS)


def filter_dated_sales(fact: DataFrame) -> DataFrame:
    """Return fact rows with a non-null order date. Trends and reports use only these; rankings use all rows."""
    return fact.filter(F.isnotnull("order_date"))


def _assemble_star(
    spark: SparkSession, silver: TableReader, overrides: Mapping[Dimension, Callable]
) -> StarSchema:
    builders = [
        overrides.get(dimension, dimension.repeats) for dimension in DIMENSIONS.values()
    ]
    tasks = [*(partial(build, silver) for build in builders), partial(silver, SALES)]
    customers, products, sales = map_concurrently(spark, operator.call, tasks)
    return StarSchema(customers, products, fact_sales(sales, products, customers))


def build_star(spark: SparkSession, silver: TableReader) -> StarSchema:
    """Build the star schema from the six silver tables. Dimensions are computed eagerly; the fact table is lazy."""
    return _assemble_star(
        spark, silver, {dimension: dimension.build for dimension in DIMENSIONS.values()}
    )


def build_fact_dimension_pair(
    spark: SparkSession, silver: TableReader, dimension: Dimension
) -> FactDimensionPair:
    """Build one dimension and the fact table, with all its rows but without the other dimension's key.

    Only the other dimension's few duplicate keys are joined. These can be broadcast even when the full
    dimension cannot, which avoids shuffling all order lines.
    """
    star = _assemble_star(spark, silver, {dimension: dimension.build})
    other_keys = [other.key for other in DIMENSIONS.values() if other != dimension]
    return FactDimensionPair(
        star.fact_sales.drop(*other_keys), getattr(star, dimension.name)
    )


def build_fact_with_attribute(
    spark: SparkSession, silver: TableReader, dimension: Dimension, attribute: str
) -> DataFrame:
    """Build the fact table with one dimension attribute instead of its two surrogate keys.

    The attribute replaces the key in the lookup, which avoids generating surrogate keys and a second join.
    """

    def build_attribute_lookup(read_table: TableReader) -> DataFrame:
        profiles = dimension.profiles(read_table)
        return materialize(
            profiles.select(
                dimension.natural_key, F.col(attribute).alias(dimension.key)
            )
        )

    fact = _assemble_star(spark, silver, {dimension: build_attribute_lookup}).fact_sales
    return fact.withColumn(attribute, F.col(dimension.key)).drop(
        DIM_CUSTOMERS.key, DIM_PRODUCTS.key
    )
