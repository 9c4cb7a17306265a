"""Cross-table diagnostics for tracing bad data to its source and assessing its impact on metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import checks
from tallyhouse.operators.history import current_rows
from tallyhouse.operators.joins import union_labelled
from tallyhouse.operators.ordering import ascending
from tallyhouse.plans import gold
from tallyhouse.quality.suites import CODED_COLUMNS, ID_COLUMNS, TRIMMED_COLUMNS
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources.tables import TableReader


def id_violations(layers: Mapping[str, TableReader]) -> DataFrame:
    """Find null and duplicate customer and product IDs in each layer, to show which ones cleaning resolved."""

    def find_layer_violations(read: TableReader) -> DataFrame:
        violations = {
            table: checks.key_violations(read(table), [key]).toDF(
                "key_value", "row_count"
            )
            for table, key in ID_COLUMNS.values()
        }
        return union_labelled(violations, "table_name")

    return union_labelled(
        {name: find_layer_violations(read) for name, read in layers.items()}, "layer"
    )


def untrimmed_values(read_silver: TableReader) -> DataFrame:
    """Count each value with leading or trailing spaces in silver columns used for joining or grouping."""
    violations = {}
    for table, columns in TRIMMED_COLUMNS.values():
        df = read_silver(table)
        violations |= {
            column: checks.untrimmed(df.select(column), [column]).toDF("padded_value")
            for column in columns
        }
    return checks.value_counts(
        union_labelled(violations, "column_name"), ["column_name", "padded_value"]
    )


def coded_values(read_silver: TableReader) -> DataFrame:
    """Return value counts for the coded silver columns, sorted by column and value."""
    values = {
        column: read_silver(table).select(column).toDF("found_value")
        for table, column in CODED_COLUMNS.values()
    }
    grain = ["column_name", "found_value"]
    return checks.value_counts(union_labelled(values, "column_name"), grain).orderBy(
        *ascending(grain)
    )


def duplicate_dimension_keys(star: gold.StarSchema) -> DataFrame:
    """Return the duplicate surrogate and natural keys in each dimension, cast to strings."""
    duplicates = {
        key: checks.duplicate_keys(getattr(star, name), [key]).select(
            F.col(key).cast("string").alias("key_value"), "duplicate_count"
        )
        for name, dimension in gold.DIMENSIONS.items()
        for key in (dimension.key, dimension.natural_key)
    }
    return union_labelled(duplicates, "column_name")


def lookup_coverage(read_silver: TableReader) -> DataFrame:
    """Measure join key coverage for each of the five lookups used to build the star schema."""
    customers, demographics, locations = map(
        read_silver, (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
    )
    products, categories, sales = map(read_silver, (PRODUCTS, CATEGORIES, SALES))
    customer_profiles = gold.customer_profiles(customers, demographics, locations)
    lookups = {
        "customer_demographics": (customers, "cst_key", demographics, "cid"),
        "customer_location": (customers, "cst_key", locations, "cid"),
        "product_category": (
            current_rows(products, "prd_end_dt"),
            "cat_id",
            categories,
            "id",
        ),
        "sales_product": (
            sales,
            "sls_prd_key",
            gold.product_profiles(products, categories),
            "product_number",
        ),
        "sales_customer": (sales, "sls_cust_id", customer_profiles, "customer_id"),
    }
    return union_labelled(
        {name: checks.lookup_coverage(*args) for name, args in lookups.items()},
        "lookup_name",
    )
