"""Estimate the price elasticity of demand from order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup


def price_elasticity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category ID as the within-product least-squares slope of log units on log price.

    Product fixed effects prevent cheap, high-volume products from being mistaken for a price
    effect. The slope is null if no product was sold at more than one price. Only per-product moments
    are needed, so the fact table is scanned once and never joined back to its own means.
    """
    valid_sales = fact.filter(
        F.isnotnull("product_key") & (F.col("quantity") > 0) & (F.col("price") > 0)
    )
    log_price = F.log("price")
    log_units = F.log("quantity")
    line_count = F.count("*")
    # Compare the raw prices so that floating-point noise is not treated as price variance.
    weight = F.when(F.min("price") < F.max("price"), line_count)
    moments = valid_sales.groupBy("product_key").agg(
        line_count.alias("lines"),
        (weight * F.covar_pop(log_price, log_units)).alias("covariation"),
        (weight * F.var_pop(log_price)).alias("variation"),
    )
    by_category = lookup(moments, products, "product_key", ["category_id"]).groupBy(
        "category_id"
    )
    return by_category.agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("product_count"),
        F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )
