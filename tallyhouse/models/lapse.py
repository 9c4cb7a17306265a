"""Predict customer lapse (churn): the probability of placing no order in the next year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import get_valid_purchases
from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.dates import year_before
from tallyhouse.sources.scratch import materialize

_FEATURES = (
    "recency_days",
    "tenure_days",
    "order_days",
    "recent_order_days",
    "spending",
)

# Task completion order affects the last digits of the fitted coefficients. Rounding keeps scores reproducible.
_COEFFICIENT_DIGITS = 5


def _build_buyer_features(daily_sales: DataFrame, cutoff: date) -> DataFrame:
    """Build each buyer's features from before ``cutoff`` and the ``lapsed`` label from the following year."""
    day, start = F.col("day"), F.lit(cutoff)
    past_day = F.when(day < start, day)
    buyers = daily_sales.groupBy("customer_id").agg(
        F.datediff(start, F.max(past_day)).alias("recency_days"),
        F.datediff(start, F.min(past_day)).alias("tenure_days"),
        F.count(past_day).alias("order_days"),
        F.count_if(past_day >= year_before(cutoff)).alias("recent_order_days"),
        sum_or_zero(F.when(day < start, F.col("sales"))).alias("spending"),
        (F.count_if((day >= start) & (day < F.add_months(start, 12))) == 0).alias(
            "lapsed"
        ),
    )
    return buyers.filter(F.col("order_days") > 0)


def _fit_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression on log features and return the predicted probability as a column expression."""
    count, lapsed_count = examples.agg(F.count("*"), F.count_if("lapsed")).first()
    if lapsed_count in (0, count):
        # With fewer than two classes there is nothing to fit, so fall back to the Laplace-smoothed base rate.
        return F.lit((lapsed_count + 1) / (count + 2))
    features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURES]
    training = examples.select(
        array_to_vector(F.array(*features)), F.col("lapsed").cast("double")
    )
    model = LogisticRegression(regParam=0.001).fit(training.toDF("features", "label"))
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))


def lapse_scores(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each customer who bought before ``cutoff`` lapses in the following year.

    The model is trained with a cutoff one year earlier, so its labels are fully observed by ``cutoff``.
    Later order lines are used only for ``lapsed``, the ground-truth label for evaluating the scores.
    """
    by_customer_day = get_valid_purchases(sales).groupBy(
        "customer_id", F.col("sls_order_dt").alias("day")
    )
    daily_sales = materialize(
        by_customer_day.agg(sum_or_zero("sls_sales").alias("sales"))
    )
    probability = _fit_probability(
        materialize(_build_buyer_features(daily_sales, year_before(cutoff)))
    )
    return _build_buyer_features(daily_sales, cutoff).select(
        "customer_id", "recency_days", "lapsed", probability.alias("lapse_probability")
    )
