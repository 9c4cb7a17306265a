"""Silver layer transformations: one cleaned table per raw extract.

Values that cannot be converted become null in lenient mode and fail the job in strict mode.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyhouse.functions import conversions, measures, text
from tallyhouse.functions.logic import any_of
from tallyhouse.operators.history import close_validity_intervals, latest_per_key
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

# Mappings from source system codes to report labels. Existing reports depend on the
# misspelling "Outher Sales".
GENDERS = {"F": "Female", "M": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Outher Sales", "T": "Touring"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
ERP_ID_PREFIX = "NAS"

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def category_id(raw_key: Column) -> Column:
    """Extract the category ID from a raw product key, in ERP format: ``KT-FC-FC-01`` becomes ``KT_FC``."""
    return F.translate(F.substring(raw_key, 1, 5), "-", "_")


def product_number(raw_key: Column) -> Column:
    """Extract the order-line join key from a raw product key: ``KT-FC-FC-01`` becomes ``FC-01``."""
    return F.substr(raw_key, F.lit(7))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per non-null customer ID, trim names and decode gender codes."""
    latest_df = latest_per_key(
        raw.filter(F.isnotnull("cst_id")), ["cst_id"], dated_by="cst_create_date"
    )
    return latest_df.withColumns(
        {
            "cst_firstname": F.trim("cst_firstname"),
            "cst_lastname": F.trim("cst_lastname"),
            "cst_gender": text.decode(
                F.col("cst_gender"), GENDERS, default=text.MISSING
            ),
        }
    )


def clean_products(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Split the product key, cast the cost, decode the product line and recompute the unreliable end dates."""
    versions = close_validity_intervals(
        raw,
        ["prd_key"],
        start="prd_start_dt",
        end="prd_end_dt",
        tiebreak=["prd_id", "prd_nm", "prd_cost", "prd_line"],
    )
    if strict:
        cost = conversions.cast_string_or_fail("prd_cost", IntegerType())
    else:
        cost = conversions.try_cast_string(F.col("prd_cost"), IntegerType())
    return versions.select(
        "prd_id",
        category_id(F.col("prd_key")).alias("cat_id"),
        product_number(F.col("prd_key")).alias("prd_key"),
        "prd_nm",
        F.when(F.isnull("prd_cost"), 0).otherwise(cost).alias("prd_cost"),
        text.decode(F.col("prd_line"), PRODUCT_LINES).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )


def _sales_date(column: str, strict: bool) -> Column:
    value = F.col(column)
    parsed = conversions.date_from_integer(value)
    if not strict:
        return parsed
    return F.coalesce(
        parsed,
        F.when(
            conversions.is_impossible_date(value),
            conversions.conversion_error(column, value),
        ),
    )


def sales_repairs(strict: bool = False) -> dict[str, Column]:
    """Return order-line cleaning expressions by column name. Each expression depends only on raw values."""
    raw_measures = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return {
        **{name: _sales_date(name, strict) for name in SALES_DATES},
        "sls_sales": measures.repair_amount(*raw_measures),
        "sls_price": measures.repair_price(*raw_measures),
    }


def clean_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse integer dates and repair amounts and prices, without dropping rows or triggering a shuffle."""
    return raw.withColumns(sales_repairs(strict))


def clean_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Normalize ERP IDs to CRM customer numbers and set birthdates after ``as_of`` to null."""
    birthdate = F.col("bdate")
    return raw.withColumns(
        {
            "cid": text.strip_prefix(F.col("cid"), ERP_ID_PREFIX),
            "bdate": F.when(birthdate <= as_of, birthdate),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Normalize ERP IDs to CRM customer numbers and standardize country names."""
    return raw.withColumns(
        {
            "cid": text.remove_separator(F.col("cid")),
            "cntry": text.standardize(F.col("cntry"), COUNTRY_ALIASES),
        }
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Pass the category lookup columns through unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


def clean(table: str, raw: DataFrame, as_of: date, strict: bool = False) -> DataFrame:
    """Apply the cleaning function for ``table``, which can be any of the six extracts."""
    cleaners = {
        CUSTOMERS: clean_customers,
        PRODUCTS: partial(clean_products, strict=strict),
        SALES: partial(clean_sales, strict=strict),
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: clean_categories,
    }
    return cleaners[table](raw)


def fails_strict_cleaning(table: str) -> Column:
    """Return a predicate matching the raw rows of ``table`` that would fail strict cleaning. It is never null."""
    if table == PRODUCTS:
        return (
            F.isnotnull("prd_cost")
            & conversions.try_cast_string(F.col("prd_cost"), IntegerType()).isNull()
        )
    if table == SALES:
        return any_of(
            F.isnotnull(name) & conversions.is_impossible_date(F.col(name))
            for name in SALES_DATES
        )
    return F.lit(False)
