"""Entry points that run data quality checks and diagnostics on a warehouse root or a directory of raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loads import load_silver
from tallyhouse.plans.snapshot import SNAPSHOT_DATE, open_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import diagnostics, profiles, reconciliation, rules, suites
from tallyhouse.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    EXTRACTS,
    LOCATIONS,
    MAX_TEXT_LENGTH,
    PRODUCTS,
    SALES,
)


def silver_quality_suite(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load the silver layer into a temporary warehouse, run its sixteen checks and return the results."""
    tables = open_tables(spark, data_dir, as_of)
    warehouse = Warehouse.temporary(spark)
    load_silver(warehouse, as_of, bronze=tables.raw)
    checks = suites.silver_checks(tables.raw, warehouse.silver.current().read, as_of)
    return suites.run_checks(checks, warehouse.checks)


def gold_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five star schema checks and return the results."""
    return suites.run_checks(
        suites.gold_checks(open_tables(spark, data_dir).star()),
        Warehouse.temporary(spark).checks,
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate customer and product IDs, before and after cleaning."""
    tables = open_tables(spark, data_dir)
    return diagnostics.id_violations({"bronze": tables.raw, "silver": tables.silver})


def untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customer numbers, product names and category values with leading or trailing spaces."""
    return diagnostics.untrimmed_values(open_tables(spark, data_dir).silver)


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical silver columns."""
    return diagnostics.coded_values(open_tables(spark, data_dir).silver)


def product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose cleaned cost is negative or null."""
    return rules.bad_product_costs(open_tables(spark, data_dir).silver(PRODUCTS))


def product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose derived end date precedes their start date."""
    return rules.reversed_product_dates(open_tables(spark, data_dir).silver(PRODUCTS))


def raw_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines with a malformed or out-of-range due date."""
    return rules.out_of_range_due_dates(open_tables(spark, data_dir).raw(SALES))


def sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose order date is after their ship date or due date."""
    return rules.reversed_sales_dates(open_tables(spark, data_dir).silver(SALES))


def sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combinations of amount, quantity and price that are still inconsistent after cleaning."""
    return rules.inconsistent_sales(open_tables(spark, data_dir).silver(SALES))


def birthdate_range(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return birthdates that are still out of range after cleaning."""
    return rules.implausible_birthdates(
        open_tables(spark, data_dir, as_of).silver(DEMOGRAPHICS), as_of
    )


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate surrogate and natural keys in the dimension tables."""
    return diagnostics.duplicate_dimension_keys(open_tables(spark, data_dir).star())


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that have no matching customer or no matching product."""
    return rules.fact_orphans(open_tables(spark, data_dir).star())


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows, join fan-out and unused rows for each lookup between CRM and ERP data."""
    return diagnostics.lookup_coverage(open_tables(spark, data_dir).silver)


def sales_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes that cleaning made to order lines, by month."""
    return reconciliation.repair_summary(open_tables(spark, data_dir).raw(SALES))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source line counts and sales with the reported totals, step by step."""
    tables = open_tables(spark, data_dir)
    return reconciliation.revenue_bridge(
        tables.raw(SALES), tables.silver(SALES), *tables.sales_and_fact()
    )


def unmatched_product_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product numbers on order lines that match no product, with their sales and a suggested match."""
    read_silver = open_tables(spark, data_dir).silver
    return reconciliation.unmatched_product_numbers(
        read_silver(SALES), read_silver(PRODUCTS)
    )


def customer_source_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return customers with conflicting gender, birthdate or country values in the sources."""
    read_silver = open_tables(spark, data_dir, as_of).silver
    return reconciliation.customer_source_conflicts(
        read_silver(CUSTOMERS), read_silver(DEMOGRAPHICS), read_silver(LOCATIONS)
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records added and removed by each CSV delivery. Requires the raw ``extract_lines`` table."""
    return reconciliation.delivery_changes(
        open_tables(spark, data_dir).raw(EXTRACT_LINES)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six extracts for nulls, blanks, overlong text and approximate distinct counts."""
    tables = open_tables(spark, data_dir)
    return profiles.approx_profile(
        {table: tables.raw(table) for table in EXTRACTS}, MAX_TEXT_LENGTH
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product keys that each account for at least 1% of the raw order lines."""
    return profiles.find_heavy_hitters(
        open_tables(spark, data_dir).raw(SALES), ["sls_cust_id", "sls_prd_key"]
    )
