"""Customer behaviour over time and identity resolution.

Analyses that take cleaned order lines (``sales``) cover all buyers, including those missing from the CRM.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import with_quantile_scores
from tallyhouse.plans.gold import filter_dated_sales
from tallyhouse.sources.scratch import materialize


def get_valid_purchases(sales: DataFrame) -> DataFrame:
    """Return cleaned order lines with an order date and a customer, renaming ``sls_cust_id`` to ``customer_id``."""
    valid_sales = sales.filter(F.isnotnull("sls_cust_id") & F.isnotnull("sls_order_dt"))
    return valid_sales.withColumnRenamed("sls_cust_id", "customer_id")


def calendar_spans(fact: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's first and last order dates, with lifespan, recency and age in completed calendar units."""
    by_customer = filter_dated_sales(fact).groupBy("customer_key")
    last_order_date = F.max("order_date")
    customer_metrics = by_customer.agg(
        F.min("order_date").alias("first_order_date"),
        last_order_date.alias("last_order_date"),
        dates.lifespan_months(F.col("order_date")).alias("lifespan"),
        dates.recency(last_order_date, as_of, "months").alias("recency_months"),
        dates.recency(last_order_date, as_of, "day_part").alias("recency_day_part"),
    )
    customer_ages = customers.withColumn(
        "age", dates.age_years(F.col("birthdate"), as_of)
    )
    return lookup(customer_metrics, customer_ages, "customer_key", ["age"])


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first purchase month."""
    grouped = get_valid_purchases(sales).groupBy(
        "customer_id", dates.month_start("sls_order_dt").alias("month")
    )
    monthly_sales = grouped.agg(sum_or_zero("sls_sales").alias("sales"))
    with_cohort = monthly_sales.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = dates.month_index("month") - dates.month_index("cohort_month")
    cohort_metrics = with_cohort.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's days since the last order, order count and total spend, up to ``as_of``."""
    by_customer = (
        get_valid_purchases(sales)
        .filter(F.col("sls_order_dt") <= as_of)
        .groupBy("customer_id")
    )
    return by_customer.agg(
        F.datediff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        sum_or_zero("sls_sales").alias("monetary"),
    )


def rfm_scores(sales: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value by quantile, from 1 (worst) to ``levels``."""
    score_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return with_quantile_scores(
        materialize(rfm_measures(sales, as_of)), score_exprs, levels
    )


def reorder_gaps(sales: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum days between consecutive distinct order dates for each repeat buyer."""
    order_dates = (
        get_valid_purchases(sales).select("customer_id", "sls_order_dt").distinct()
    )
    previous_date = F.lag("sls_order_dt").over(
        Window.partitionBy("customer_id").orderBy("sls_order_dt")
    )
    gaps = order_dates.withColumn(
        "gap", F.datediff("sls_order_dt", previous_date)
    ).filter(F.isnotnull("gap"))
    return gaps.groupBy("customer_id").agg(
        (F.count("*") + 1).alias("order_days"),
        F.avg("gap").alias("mean_gap"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
    )


def _get_identity_keys(customers: DataFrame) -> DataFrame:
    """Return one row per customer and match key: either the customer number, or the name and birthdate."""
    number = F.trim("customer_number")
    first_name = F.lower("first_name")
    last_name = F.lower("last_name")
    dob = F.unix_date("birthdate").cast("string")
    number_key = F.when(number != "", F.array(number))
    name_dob_key = F.when(
        (first_name != "") & (last_name != "") & dob.isNotNull(),
        F.array(first_name, last_name, dob),
    )
    return customers.select(
        "customer_id", F.explode(F.array(number_key, name_dob_key)).alias("mark")
    ).dropna()


def cluster_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared customer number, or a shared name and birthdate.

    ``cluster_id`` is the smallest id in a cluster. Ids that share a match key are linked to the smallest of them
    rather than pairwise, so even a heavily skewed key produces only one edge per customer.
    """
    customers = materialize(
        customers.select(
            "customer_id", "customer_number", "first_name", "last_name", "birthdate"
        )
    )
    keys = _get_identity_keys(customers)
    id_ranges = keys.groupBy("mark").agg(
        F.min("customer_id").alias("anchor"), F.max("customer_id").alias("largest")
    )
    shared_keys = materialize(id_ranges.filter(F.col("anchor") < F.col("largest")))
    non_root_nodes = connected_components(
        keys.join(shared_keys, "mark").select("customer_id", "anchor")
    )
    cluster_sizes = materialize(
        non_root_nodes.groupBy("component").agg(
            (F.count("*") + 1).alias("cluster_size")
        )
    )

    customer_ids = customers.select("customer_id").distinct()
    with_component = lookup(
        customer_ids, non_root_nodes, "customer_id", ["component"], right_on="node"
    )
    with_cluster_id = with_component.withColumn(
        "cluster_id", F.coalesce("component", "customer_id")
    )
    with_cluster_size = lookup(
        with_cluster_id,
        cluster_sizes,
        "cluster_id",
        ["cluster_size"],
        right_on="component",
    )
    return with_cluster_size.select("customer_id", "cluster_id", "cluster_size").fillna(
        {"cluster_size": 1}
    )
