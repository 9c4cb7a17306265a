"""Segment customers by clustering their behaviour, as an alternative to fixed thresholds."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_with_metric

_MEASURES = ("recency_days", "frequency", "monetary")


def behaviour_clusters(
    rfm: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a k-means ``cluster_id`` based on recency, frequency and monetary value (RFM).

    Features are log-transformed and standardised so that neither their units nor a few very large
    accounts dominate the clustering. Cluster IDs are arbitrary.
    """
    customers, count = materialize_with_metric(rfm, F.count("*"))
    if not count:
        return customers.withColumn("cluster_id", F.lit(0))
    log_features = F.array(*(F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES))
    features_df = customers.withColumn("logs", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=0.005,
            predictionCol="cluster_id",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*rfm.columns, "cluster_id")
    )
