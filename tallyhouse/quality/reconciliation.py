"""Reconciliation between sources and reports, CRM and ERP data, and consecutive deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.logic import any_of
from tallyhouse.functions.text import MISSING, decode
from tallyhouse.operators.joins import lookup, union_labelled
from tallyhouse.operators.periods import lag_by_period
from tallyhouse.plans.silver import GENDERS, SALES_DATES, sales_repairs
from tallyhouse.schemas import EXTRACTS
from tallyhouse.sources.lines import delivery_dates, is_header, normalize_record
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import literal_table


def repair_summary(raw_sales: DataFrame) -> DataFrame:
    """Summarize, by order month, how many raw order lines cleaning changed and the impact on revenue."""
    lines = raw_sales.withColumns(
        {f"clean_{name}": expr for name, expr in sales_repairs().items()}
    )
    has_nulled_date = any_of(
        F.isnotnull(name) & F.isnull(f"clean_{name}") for name in SALES_DATES
    )
    return lines.groupBy(month_start("clean_sls_order_dt").alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.count_if(has_nulled_date).alias("dates_lost"),
        F.count_if(~F.equal_null("sls_sales", "clean_sls_sales")).alias(
            "amounts_changed"
        ),
        F.count_if(~F.equal_null("sls_price", "clean_sls_price")).alias(
            "prices_changed"
        ),
        sum_or_zero("sls_sales").alias("raw_sales"),
        sum_or_zero("clean_sls_sales").alias("cleaned_sales"),
    )


def revenue_bridge(
    raw_sales: DataFrame, sales: DataFrame, published_sales: DataFrame, fact: DataFrame
) -> DataFrame:
    """Reconcile the line counts and sales delivered by the CRM with the reported totals, step by step.

    ``sales`` holds the current silver lines and ``published_sales`` those used to build the fact table. The steps
    'delivered', 'cleaning' (repairs and any later merges), 'unpublished' (backs out changes not yet in gold),
    'repeated_keys' (fan-out from dimension joins) and 'undated' (excluded from the reports) sum to the final
    step, 'reported'.
    """
    amounts_by_layer = {
        "bronze": raw_sales.select(
            F.col("sls_sales").alias("amount"), F.lit(False).alias("undated")
        ),
        "silver": sales.select(
            F.col("sls_sales").alias("amount"), F.lit(False).alias("undated")
        ),
        "published": published_sales.select(
            F.col("sls_sales").alias("amount"), F.lit(False).alias("undated")
        ),
        "gold": fact.select(
            F.col("sales_amount").alias("amount"),
            F.isnull("order_date").alias("undated"),
        ),
    }
    grouped = union_labelled(amounts_by_layer, "layer").groupBy("layer", "undated")
    totals = grouped.agg(F.count("*").alias("lines"), F.sum("amount").alias("sales"))

    # Each step is a weighted sum of the layer totals, with weights of 1, 0 or -1.
    bronze, silver, published, gold = (
        (F.col("layer") == layer).cast("int") for layer in amounts_by_layer
    )
    undated = F.col("undated").cast("int")
    weights = {
        "delivered": bronze,
        "cleaning": silver - bronze,
        "unpublished": published - silver,
        "repeated_keys": gold - published,
        "undated": -undated,
        "reported": gold - undated,
    }
    steps = [
        F.struct(
            F.lit(step_number).alias("step_number"),
            F.lit(step).alias("step"),
            sum_or_zero(weight * F.col("lines")).alias("line_count"),
            sum_or_zero(weight * F.col("sales")).alias("total_sales"),
        )
        for step_number, (step, weight) in enumerate(weights.items(), start=1)
    ]
    return totals.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def unmatched_product_numbers(
    sales: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Return product numbers on silver order lines that match no product, with their line counts and sales.

    ``suggested_number`` is the likely match, set when exactly one product number differs only in case or padding.
    """
    product_numbers = materialize(
        product_versions.select(F.col("prd_key").alias("product_number")).distinct()
    )
    sales_by_product = sales.filter(F.isnotnull("sls_prd_key")).groupBy(
        F.col("sls_prd_key").alias("product_number")
    )
    totals = sales_by_product.agg(
        F.count("*").alias("line_count"), sum_or_zero("sls_sales").alias("total_sales")
    )
    unmatched = totals.join(product_numbers, "product_number", "left_anti")

    normalized_key = F.upper(F.trim("product_number")).alias("spelling")
    unique_match = F.when(F.count("*") == 1, F.min("product_number")).alias(
        "suggested_number"
    )
    suggestions = product_numbers.groupBy(normalized_key).agg(unique_match)
    return lookup(
        unmatched.select("*", normalized_key),
        suggestions,
        "spelling",
        ["suggested_number"],
    ).drop("spelling")


def customer_source_conflicts(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return customer numbers with more than one gender, birthdate or country in the silver tables.

    The customer dimension either masks these conflicts by giving the CRM precedence or has one row per value.
    """

    def select_values(df: DataFrame, key_column: str, value: Column) -> DataFrame:
        return df.select(
            F.col(key_column).alias("customer_number"),
            value.cast("string").alias("value"),
        )

    erp_gender = decode(
        F.col("gen"), GENDERS | {label.upper(): label for label in GENDERS.values()}
    )
    attributes = {
        "gender": select_values(customers, "cst_key", F.col("cst_gender")).union(
            select_values(demographics, "cid", erp_gender)
        ),
        "birthdate": select_values(demographics, "cid", F.col("bdate")),
        "country": select_values(locations, "cid", F.col("cntry")),
    }
    known = union_labelled(attributes, "attribute").filter(
        F.isnotnull("customer_number") & (F.col("value") != MISSING)
    )
    value_ranges = known.groupBy("customer_number", "attribute").agg(
        F.min("value").alias("lowest_value"),
        F.max("value").alias("highest_value"),
        F.count("*").alias("statements"),
    )
    return value_ranges.filter(F.col("lowest_value") != F.col("highest_value"))


def delivery_changes(lines: DataFrame) -> DataFrame:
    """Count the records added and removed since the previous delivery, for each delivery and extract.

    A full delivery overwrites the previous one, so a truncated file silently loses rows; these counts expose that.
    Records are compared as multisets, ignoring quoting. A changed record counts as both removed and added.
    """
    expected_rows = [
        (day, table, index)
        for index, day in enumerate(delivery_dates(lines))
        for table in EXTRACTS
    ]
    date_spine = literal_table(
        lines.sparkSession,
        expected_rows,
        "delivery_date date, table_name string, number int",
    )

    records = lines.filter(~is_header()).withColumnRenamed("target_table", "table_name")
    counts = records.groupBy(
        "delivery_date",
        "table_name",
        normalize_record(F.col("raw_line")).alias("record"),
    ).count()
    numbered = counts.join(date_spine, ["delivery_date", "table_name"])
    prev_count = F.coalesce(
        lag_by_period("count", ["table_name", "record"], F.col("number")), F.lit(0)
    )
    overlap = numbered.withColumn("kept", F.least("count", prev_count)).unionByName(
        date_spine, allowMissingColumns=True
    )

    totals = overlap.groupBy(*date_spine.columns).agg(
        sum_or_zero("count").alias("records"), sum_or_zero("kept").alias("kept")
    )
    prev_total = F.coalesce(
        lag_by_period("records", ["table_name"], F.col("number")), F.lit(0)
    )
    return totals.select(
        "delivery_date",
        "table_name",
        "records",
        (F.col("records") - F.col("kept")).alias("added_records"),
        (prev_total - F.col("kept")).alias("removed_records"),
    )
