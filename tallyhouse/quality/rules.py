"""Business rules for the warehouse tables. Each function returns the rows that violate one rule."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import checks
from tallyhouse.plans.gold import StarSchema

# The plausible range of a raw YYYYMMDD due date, and the earliest plausible birthdate.
DUE_DATE_RANGE = (19000101, 20500101)
EARLIEST_BIRTHDATE = date(1924, 1, 1)


def bad_product_costs(products: DataFrame) -> DataFrame:
    """Return cleaned product versions whose cost is negative, or null because it did not parse as an integer."""
    return checks.negative_or_null(products, "prd_cost").select(
        "prd_id", "prd_key", "prd_cost"
    )


def reversed_product_dates(products: DataFrame) -> DataFrame:
    """Return cleaned product versions that end before they start because the next version has the same start date."""
    return checks.out_of_order(products, "prd_start_dt", ["prd_end_dt"])


def out_of_range_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Return raw order lines whose integer due date is out of range. The sentinel value 0 is returned as null."""
    violations = checks.out_of_range(raw_sales, "sls_due_dt", *DUE_DATE_RANGE)
    return violations.select(
        "sls_ord_num", F.nullifzero("sls_due_dt").alias("sls_due_dt")
    )


def reversed_sales_dates(sales: DataFrame) -> DataFrame:
    """Return cleaned order lines whose order date is after their ship date or due date."""
    return checks.out_of_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def inconsistent_sales(sales: DataFrame) -> DataFrame:
    """Return combinations of amount, quantity and price that are still inconsistent after cleaning."""
    return checks.inconsistent_measures(sales, "sls_sales", "sls_quantity", "sls_price")


def implausible_birthdates(demographics: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct birthdates before ``EARLIEST_BIRTHDATE`` or after ``as_of``."""
    return (
        checks.out_of_range(demographics, "bdate", EARLIEST_BIRTHDATE, as_of)
        .select("bdate")
        .distinct()
    )


def fact_orphans(star: StarSchema) -> DataFrame:
    """Return fact rows with an unmatched customer or product, along with any dimension data that did match."""
    return checks.find_orphan_rows(
        star.fact_sales,
        {"customer_key": star.dim_customers, "product_key": star.dim_products},
    )
