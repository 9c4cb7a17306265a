"""Impute missing product lines with a naive Bayes classifier over name, category and cost.

The model is a DataFrame of log-likelihood ratios per feature, so it scales with the catalogue's vocabulary
and never has to fit in a single process.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# Pseudo-count added to each feature, distributed across product lines in proportion to their priors.
_SMOOTHING = 1.0


def _extract_features(description: Column) -> Column:
    """Explode a product description into one row per feature: category, normalised name and log2 cost bucket."""
    cost_bucket = F.floor(F.log2(description["prd_cost"])).cast("string")
    features = {
        "category": description["cat_id"],
        "name": F.lower(F.trim(description["prd_nm"])),
        "cost": cost_bucket,
    }
    return F.explode(
        F.array(
            *(F.concat(F.lit(f"{name}:"), value) for name, value in features.items())
        )
    )


def _compute_log_likelihood_ratios(
    training: DataFrame, priors: Mapping[str, float]
) -> DataFrame:
    """Compute the smoothed ``log(P(line | feature) / P(line))`` for each feature and product line."""
    by_feature = training.select(
        "prd_line", _extract_features(F.col("description")).alias("clue")
    ).groupBy("clue")
    smoothed_count = F.count("*") + _SMOOTHING
    return by_feature.agg(
        *(
            F.log(
                (F.count_if(F.col("prd_line") == line) / prior + _SMOOTHING)
                / smoothed_count
            ).alias(line)
            for line, prior in priors.items()
        )
    )


def predict_lines(training: DataFrame, products: DataFrame) -> DataFrame:
    """Fit the classifier on labelled ``training`` rows and add ``predicted_line`` to silver ``products``."""
    # Safe to collect: there is one row per product line, and at most four lines remain after cleaning.
    counts = dict(training.groupBy("prd_line").count().collect())
    if not counts:
        return products.withColumn("predicted_line", F.lit(None).cast("string"))
    priors = {line: count / sum(counts.values()) for line, count in counts.items()}
    description = F.struct("prd_nm", "cat_id", "prd_cost")
    log_ratios = materialize(
        _compute_log_likelihood_ratios(
            training.withColumn("description", description), priors
        )
    )

    with_description = products.withColumn("description", description)
    features = (
        with_description.select("description")
        .distinct()
        .withColumn("clue", _extract_features(F.col("description")))
    )
    class_scores = [
        F.struct(
            (sum_or_zero(line) + math.log(prior)).alias("belief"),
            F.lit(line).alias("line"),
        )
        for line, prior in priors.items()
    ]
    by_description = lookup(features, log_ratios, "clue", list(priors)).groupBy(
        "description"
    )
    predictions = materialize(
        by_description.agg(
            F.array_max(F.array(*class_scores))["line"].alias("predicted_line")
        )
    )
    return lookup(
        with_description, predictions, "description", ["predicted_line"]
    ).drop("description")


def impute_product_lines(products: DataFrame, holdout_start: date) -> DataFrame:
    """Predict lines for unlabelled product versions and, for evaluation, those from ``holdout_start`` onwards."""
    products = materialize(products)
    to_predict = F.isnull("prd_line") | (
        F.col("prd_start_dt") >= holdout_start
    ).eqNullSafe(True)
    predicted = predict_lines(products.filter(~to_predict), products.filter(to_predict))
    return predicted.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_line", "predicted_line"
    )
