"""Recommend products that are frequently bought together with a customer's past purchases.

The model is a set of association rules, so cost scales with the matching rules rather than the cross product
of customers and products. Best-sellers backfill any remaining recommendation slots.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.affinity import product_pair_affinity
from tallyhouse.analytics.customers import get_valid_purchases
from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.joins import join_skew_aware
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.spread import (
    SLICE,
    KeyDistribution,
    distinct_by_key,
    estimate_key_distribution,
)
from tallyhouse.sources.scratch import materialize

# Products are keyed by best-seller rank (``place``), which is compact and doubles as a tiebreaker.
_PURCHASE_KEYS = ["customer_id", "place"]


def _top_n_recommendations(df: DataFrame, n: int, *partition_cols: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc_nulls_last("score"), "place")
    )
    return df.withColumn("recommendation_rank", rank).filter(
        F.col("recommendation_rank") <= n
    )


def _top_unpurchased_candidates(
    candidates: DataFrame, purchased: DataFrame, customers: KeyDistribution, n: int
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased candidates, by total ``confidence`` and then best-seller rank.

    Aggregation, filtering and ranking share one shuffle. Hot customer keys are ranked per salt bucket first.
    """
    combined = candidates.unionByName(
        purchased.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
    )
    grouped = customers.dealt(combined, "place").groupBy(*_PURCHASE_KEYS, SLICE)
    scored = grouped.agg(
        F.sum("confidence").alias("score"), F.max("is_owned").alias("is_owned")
    )
    top_per_bucket = _top_n_recommendations(
        scored.filter(F.isnull("is_owned")), n, "customer_id", SLICE
    )
    return _top_n_recommendations(
        top_per_bucket.select(*_PURCHASE_KEYS, "score"), n, "customer_id"
    )


def _mine_association_rules(
    sales: DataFrame, product_ranks: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return ``place`` -> ``suggested`` rules. Confidence is the share of the antecedent's orders that contain both."""
    pairs = product_pair_affinity(sales, min_orders)
    for side in "ab":
        pairs = pairs.join(
            product_ranks.toDF(f"place_{side}", f"product_{side}"), f"product_{side}"
        )
    rules = [
        F.struct(
            F.col(f"place_{antecedent}").alias("place"),
            F.col(f"place_{consequent}").alias("suggested"),
            (F.col("pair_orders") / F.col(f"orders_{antecedent}"))
            .cast("decimal(7,6)")
            .alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array(*rules))).filter(
        F.col("confidence") >= min_confidence
    )


def _best_seller_candidates(
    purchased: DataFrame, customers: KeyDistribution, n: int
) -> DataFrame:
    """Return a small candidate set per customer that includes their top ``n`` unpurchased best-sellers.

    These fall at the start of the first ``n`` gaps in the customer's purchased ranks. Searching only those gaps
    keeps the candidate set small even for a customer who has bought nearly every product.
    """
    first_ranks = (
        purchased.select("customer_id").distinct().withColumn("place", F.lit(1))
    )
    candidate_starts = purchased.withColumn("place", F.col("place") + 1).union(
        first_ranks
    )
    unscored = candidate_starts.withColumn("confidence", F.lit(None).cast("int"))
    gap_starts = _top_unpurchased_candidates(
        unscored, purchased, replace(customers, rows=2 * customers.rows), n
    )
    return gap_starts.select(
        "customer_id",
        F.explode(F.sequence("place", F.col("place") + (n - 1))).alias("place"),
    )


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    n: int = 5,
    min_orders: int = 2,
    min_confidence: float = 0.03,
) -> DataFrame:
    """Recommend ``n`` products per customer that only others have bought, using order lines before ``cutoff``.

    A product's score is the total confidence of the rules linking the customer's purchases to it. Each rule
    must meet ``min_orders`` (support count) and ``min_confidence``. Ties go to the product with more buyers.
    The defaults were tuned by predicting the sample dataset's 2024 purchases from earlier ones.
    """
    training_sales = sales.filter(F.col("sls_order_dt") < cutoff)
    purchase_lines = get_valid_purchases(training_sales).select(
        "customer_id", F.col("sls_prd_key").alias("product_number")
    )
    history = materialize(distinct_by_key(purchase_lines.dropna(), "customer_id"))
    customer_dist = estimate_key_distribution(history, "customer_id")
    buyer_counts = history.groupBy("product_number").count()
    ranked = number_rows(
        buyer_counts, [F.desc("count"), F.asc("product_number")], "place"
    )
    product_ranks = ranked.drop("count")
    purchased = materialize(
        join_skew_aware(
            history, product_ranks, "product_number", salt="customer_id"
        ).select(*_PURCHASE_KEYS)
    )

    rules = materialize(
        _mine_association_rules(
            training_sales, product_ranks, min_orders, min_confidence
        )
    )
    (match_count,) = rules.join(ranked, "place").agg(sum_or_zero("count")).first()
    rule_matches = replace(
        estimate_key_distribution(purchased, "place"),
        rows=match_count + customer_dist.rows,
    ).joined(purchased, rules, *_PURCHASE_KEYS)
    rule_candidates = rule_matches.select(
        "customer_id", F.col("suggested").alias("place"), "confidence"
    )
    candidates = rule_candidates.unionByName(
        _best_seller_candidates(purchased, customer_dist, n), allowMissingColumns=True
    )
    recommendations = _top_unpurchased_candidates(
        candidates,
        purchased,
        replace(customer_dist, rows=match_count + 2 * customer_dist.rows),
        n,
    )
    return recommendations.join(product_ranks, "place").select(
        "customer_id", "recommendation_rank", "product_number"
    )
