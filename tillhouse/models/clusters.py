"""Cluster customers by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.operators.customers import recency_frequency_monetary

RFM_COLUMNS = ["recency_days", "frequency", "monetary"]


def cluster_customers(
    dated_sales: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign every customer a `cluster` by k-means on recency, frequency and monetary value (RFM).

    The features are skewed, so they are log-transformed and standardised first; otherwise the
    largest customer would form a singleton cluster. Clusters are numbered by ascending spend.
    """
    customers = recency_frequency_monetary(dated_sales)
    log_features = [log1p(name) for name in RFM_COLUMNS]
    stats = customers.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("cluster", lit(0))

    standardised = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.02).fit(features_df)

    centroids = model.clusterCenters()
    ids_by_spend = sorted(
        range(len(centroids)), key=lambda cluster_id: centroids[cluster_id][-1]
    )
    cluster = array_position(lit(ids_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, cluster.cast("int").alias("cluster")
    )
