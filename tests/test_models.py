"""Tests that models outperform simple baselines on holdout data, avoid data leakage, and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import SqlDefinitions
from tallyhouse.models import queries
from tallyhouse.models.anomalies import unusual_order_scores
from tallyhouse.models.clusters import behaviour_clusters
from tallyhouse.models.forecast import category_forecast
from tallyhouse.models.lapse import lapse_scores
from tallyhouse.models.product_lines import predict_lines
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.schemas import SALES
from tallyhouse.sources.tables import literal_table
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

CUTOFF = date(2025, 1, 1)
sql = SqlDefinitions().statement


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_products_by_customer(data_dir: str, condition: str) -> dict[int, set[str]]:
    query = f"SELECT sls_cust_id, sls_prd_key FROM ({sql('silver_sales')}) WHERE {condition}"
    products_by_customer = defaultdict(set)
    for customer, product in fetch_sql_rows(
        data_dir, f"SELECT DISTINCT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"
    ):
        products_by_customer[customer].add(product)
    return products_by_customer


def get_validated_recommendations(
    spark, data_dir: str, history: dict[int, set[str]]
) -> dict[int, set[str]]:
    """Return recommendations by customer, asserting five unpurchased products (or all, if fewer) ranked from 1."""
    catalogue = set().union(*history.values())
    ranked = {customer: [] for customer in history}
    for customer, rank, product in sorted(
        collect_rows(queries.product_recommendations(spark, data_dir))
    ):
        assert (
            rank == len(ranked[customer]) + 1
            and product in catalogue
            and product not in history[customer]
        )
        ranked[customer].append(product)
    for customer, products in ranked.items():
        assert (
            len(products)
            == len(set(products))
            == min(5, len(catalogue) - len(history[customer]))
        )
    return {customer: set(products) for customer, products in ranked.items()}


def test_equivalent_customers_share_cluster_with_few_distinct_feature_vectors(spark):
    rows = [(1, 10, 1, -5), (2, 10, 1, 0), (3, 10, 1, 900), (4, 10, 1, 900)]
    rfm_df = literal_table(
        spark,
        rows,
        "customer_id bigint, recency_days int, frequency bigint, monetary bigint",
    )
    cluster1, cluster2, cluster3, cluster4 = (
        row[-1] for row in sorted(collect_rows(behaviour_clusters(rfm_df)))
    )
    assert cluster1 == cluster2 != cluster3 == cluster4


def test_lapse_scores_are_calibrated_and_outperform_recency_baseline(
    spark, sample_dirs
):
    scores = queries.customer_lapse_scores(spark, sample_dirs["large"]).toPandas()
    assert compute_roc_auc(scores.lapse_probability, scores.lapsed) > compute_roc_auc(
        scores.recency_days, scores.lapsed
    )
    assert abs(scores.lapse_probability.mean() - scores.lapsed.mean()) < 0.05


def test_lapse_scores_use_default_probability_with_insufficient_history(odd):
    scores_df = lapse_scores(
        odd.silver(SALES).where("year(sls_order_dt) >= 2024"), CUTOFF
    )
    assert set(collect_rows(scores_df.select("lapse_probability"))) == {(0.5,)}


def test_forecast_outperforms_prior_year_baseline(spark, sample_dirs):
    forecast = queries.category_sales_forecast(spark, sample_dirs["large"]).toPandas()
    errors = (
        forecast[["forecast_quantity", "last_year_quantity"]]
        .sub(forecast.actual_quantity, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_quantity < 0.7 * errors.last_year_quantity


def test_forecast_captures_trend_and_seasonality_and_ignores_future_sales(spark):
    history = [
        (1, date(2021 + offset, month, 9), month * 2**offset)
        for offset in range(4)
        for month in (1, 7)
    ]
    edge_cases = [
        (2, date(2024, 3, 1), -4),
        (None, date(2015, 1, 1), None),
        (1, None, 50),
    ]
    holdout = [
        (1, date(2025, 1, 1), 1000),
        (1, date(2026, 7, 1), 1000),
        (3, date(2025, 5, 1), 1),
    ]
    fact_df = literal_table(
        spark,
        history + edge_cases + holdout,
        "product_key bigint, order_date date, quantity int",
    )
    products_df = literal_table(
        spark,
        [(1, "tents"), (2, "returns"), (3, "new")],
        "product_key bigint, category string",
    )
    quantities = {
        ("tents", 1): (1000, 8, 16.0),
        ("tents", 7): (0, 56, 112.0),
        ("returns", 3): (0, -4, 0.0),
    }
    expected = [
        (
            category,
            date(2025, month, 1),
            *quantities.get((category, month), (0, 0, 0.0)),
        )
        for category in ("tents", "returns", None)
        for month in range(1, 13)
    ]
    assert_same_rows(category_forecast(fact_df, products_df, 2025), expected)


@pytest.mark.parametrize("last_year", [5, 10], ids=["shrinking", "steady"])
def test_forecast_uses_full_sales_history(spark, last_year):
    recent_sales = [(1, date(2023, 1, 9), 10), (1, date(2024, 1, 9), last_year)]
    old_sales = [(1, date(2012, 7, 9), 10), (1, date(1000, 3, 9), 10)]
    fact_df = literal_table(
        spark,
        recent_sales + old_sales,
        "product_key bigint, order_date date, quantity int",
    )
    products_df = literal_table(
        spark, [(1, "tents")], "product_key bigint, category string"
    )
    forecast_df = category_forecast(fact_df, products_df, 2025)
    forecast_by_month = dict(
        collect_rows(forecast_df.select(F.month("order_month"), "forecast_quantity"))
    )
    assert forecast_by_month[7] > 0 == forecast_by_month[8]
    assert sum(forecast_by_month.values()) == pytest.approx(last_year**2 / 10)


def test_recommendations_rank_association_rules_above_best_sellers_and_ignore_future_orders(
    spark,
):
    baskets = [
        (1, "ab"),
        (2, "ab"),
        (3, "a"),
        (4, "z"),
        (5, "z"),
        (6, "z"),
        (7, "z"),
        (8, "y"),
    ]
    lines = [
        (f"O{customer}", item, customer, date(2024, 5, 5))
        for customer, items in baskets
        for item in items
    ]
    lines += [
        (f"L{customer}", item, customer, CUTOFF)
        for customer in range(9)
        for item in "axy"
    ]
    sales_df = literal_table(
        spark,
        lines,
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date",
    )
    actual_df = recommend_products(sales_df, CUTOFF, n=2, min_orders=2).where(
        "customer_id IN (1, 3, 4)"
    )
    assert_same_rows(
        actual_df,
        [(1, 1, "z"), (1, 2, "y"), (3, 1, "b"), (3, 2, "z"), (4, 1, "a"), (4, 2, "b")],
    )


@pytest.mark.parametrize("size", ["medium", "large"])
def test_product_line_predictions_outperform_majority_class_baseline(
    spark, sample_dirs, size
):
    products_sql = f"SELECT prd_id, prd_key, prd_start_dt, prd_line FROM ({sql('silver_products')})"
    products = fetch_sql_rows(sample_dirs[size], products_sql)
    expected = [
        row for row in products if row[3] is None or (row[2] or date.min) >= CUTOFF
    ]
    class_counts = Counter(
        line for _, _, start, line in products if line and (start or date.min) < CUTOFF
    )
    predictions_df = queries.product_line_imputation(spark, sample_dirs[size])
    assert_same_rows(
        predictions_df.where(F.col("predicted_line").isin(*class_counts)).drop(
            "predicted_line"
        ),
        expected,
    )
    holdout = predictions_df.dropna(subset=["prd_line"]).toPandas()
    majority_class = max(class_counts, key=class_counts.get)
    assert (holdout.predicted_line == holdout.prd_line).mean() >= (
        holdout.prd_line == majority_class
    ).mean() + 0.2


def test_product_without_features_falls_back_to_majority_class(spark):
    schema = "prd_nm string, cat_id string, prd_cost int, prd_line string"
    training_df = literal_table(
        spark,
        [("Tent", "A", 5, "Road")] * 3 + [("Stove", "B", None, "Touring")],
        schema,
    )
    unlabelled = [
        (None, None, None, None),
        (" STOVE", "new", -1, None),
        (None, "B", 0, None),
        (None, "B", 0, None),
    ]
    products_df = literal_table(spark, unlabelled, schema)
    expected_lines = ["Road", "Touring", "Touring", "Touring"]
    expected = [
        (*row, line) for row, line in zip(unlabelled, expected_lines, strict=True)
    ]
    assert_same_rows(predict_lines(training_df, products_df), expected)
    assert_same_rows(
        predict_lines(training_df.limit(0), products_df),
        [(*row, None) for row in unlabelled],
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng, order_date = Random(4), date(2025, 1, 1)

    def make_line(
        order_number: str | None,
        product_key: int,
        customer_key: int,
        quantity: int,
        price: int,
    ) -> tuple:
        return (
            order_number,
            product_key,
            customer_key,
            order_date,
            quantity * price,
            quantity,
            price,
        )

    normal_lines = [
        make_line(f"O{n}", n % 5, n % 7, rng.randint(1, 3), rng.randint(95, 105))
        for n in range(700)
    ]
    anomalies = [
        make_line("price", 0, 90, 1, 1000),
        make_line("quantity", 1, 91, 90, 100),
    ]
    anomalies += [make_line("order_value", 2, 3, 2, 100)] * 99
    edge_cases = [
        ("blank", *[None] * 6),
        make_line("only sale", 50, 92, -1, 0),
        make_line(None, 0, 0, 1, 100),
    ]
    schema = (
        "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount bigint, "
        "quantity int, price bigint"
    )
    scores_df = unusual_order_scores(
        literal_table(spark, normal_lines + anomalies + edge_cases, schema)
    )
    scores = scores_df.toPandas().set_index("order_number")
    assert len(scores) == 705 and np.isfinite(scores.score).all()
    assert scores.reason[scores.score > 5].to_dict() == {
        name: name for name in ("price", "quantity", "order_value")
    }
    assert list(scores.score[["blank", "only sale"]]) == [0, 0]
