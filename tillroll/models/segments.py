"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, lit, log1p

from tillroll.operators.customers import compute_known_customer_rfm
from tillroll.operators.frames import cast_to_double
from tillroll.sources.scratch import materialize

RFM_COLUMNS = ("recency", "frequency", "monetary")


def cluster_customers_by_rfm(
    lines: DataFrame, clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each known customer a k-means ``cluster``, numbered from 1 by descending mean spend.

    The features are heavily skewed, so they are log-transformed and scaled to unit variance before clustering.
    """
    customers = materialize(
        cast_to_double(compute_known_customer_rfm(lines), "monetary"), "rfm"
    )
    if len(customers.select(*RFM_COLUMNS).distinct().take(2)) < 2:
        return customers.withColumn("cluster", lit(1))
    log_features = {f"log_{name}": log1p(name) for name in RFM_COLUMNS}
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features"),
        KMeans(k=clusters, seed=seed, maxIter=100, tol=0.01),
    ]
    features = customers.withColumns(log_features)
    predictions = Pipeline(stages=stages).fit(features).transform(features)
    cluster_means = (
        predictions.groupBy("prediction").agg(avg("monetary").alias("spend")).collect()
    )
    clusters_by_spend = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (-row.spend, row.prediction))
    ]
    cluster_rank = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return predictions.select(*customers.columns, cluster_rank.alias("cluster"))
