"""Stable customer and product surrogate keys for systems that store them. A full gold load regenerates its own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.history import current_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.sources.layer import Layer

CUSTOMER_KEYS = "customer_keys"
PRODUCT_KEYS = "product_keys"


def assign_surrogate_keys(
    stored: DataFrame, df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Prepend a ``key`` column to ``df``, numbered consecutively after the maximum key in ``stored``."""
    (max_key,) = stored.agg(F.max(key)).first()
    return number_rows(df, ascending(order_by), key, start=(max_key or 0) + 1)


def new_customer_keys(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Generate keys for new customer ids in raw or cleaned CRM records, ordered by id."""
    incoming = records.select(F.col("cst_id").alias("customer_id")).dropna().distinct()
    return assign_surrogate_keys(
        stored,
        incoming.join(stored, "customer_id", "left_anti"),
        "customer_key",
        ["customer_id"],
    )


def new_product_keys(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Generate keys for new products in the current silver versions, ordered by earliest start date, then number."""
    current = current_rows(versions, "prd_end_dt").filter(F.isnotnull("prd_key"))
    incoming = current.groupBy(F.col("prd_key").alias("product_number")).agg(
        F.min("prd_start_dt").alias("start")
    )
    new_products = incoming.join(
        stored.select("product_number").distinct(), "product_number", "left_anti"
    )
    return assign_surrogate_keys(
        stored, new_products, "product_key", ["start", "product_number"]
    ).drop("start")


def _seed_key_table(layer: Layer, table: str, keys: DataFrame) -> None:
    if table not in layer.current().tables:
        with layer.publishing() as draft:
            draft.append(table, keys.withColumn("is_new", F.lit(False)))


def seed_customer_keys(layer: Layer, customers: DataFrame) -> None:
    """Seed the key table from a customer dimension. Does nothing if the table already exists."""
    _seed_key_table(
        layer, CUSTOMER_KEYS, customers.select("customer_key", "customer_id")
    )


def seed_product_keys(layer: Layer, products: DataFrame) -> None:
    """Seed the key table from a product dimension. Does nothing if the table already exists."""
    _seed_key_table(
        layer, PRODUCT_KEYS, products.select("product_key", "product_number")
    )


def add_customer_keys(layer: Layer, records: DataFrame) -> None:
    """Append the result of :func:`new_customer_keys` to the customer key table."""
    with layer.publishing() as draft:
        keys = new_customer_keys(draft.read(CUSTOMER_KEYS), records)
        draft.append(CUSTOMER_KEYS, keys.withColumn("is_new", F.lit(True)))


def add_product_keys(layer: Layer, versions: DataFrame) -> None:
    """Append the result of :func:`new_product_keys` to the product key table."""
    with layer.publishing() as draft:
        keys = new_product_keys(draft.read(PRODUCT_KEYS), versions)
        draft.append(PRODUCT_KEYS, keys.withColumn("is_new", F.lit(True)))


def with_resolved_lines(keys: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the number of previously orphaned order lines that each new customer key resolves; 0 for seeded keys."""
    line_counts = sales.groupBy("sls_cust_id").agg(F.count("*").alias("lines"))
    joined = lookup(keys, line_counts, "customer_id", ["lines"], right_on="sls_cust_id")
    resolved_count = F.coalesce(F.when(F.col("is_new"), F.col("lines")), F.lit(0))
    return joined.select(*keys.columns, resolved_count.alias("resolved_lines"))
