"""Cluster routes by how their delays are distributed across stages."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.stages import stage_total
from parcelclock.layout import STAGE_QUANTITIES
from parcelclock.runtime import checkpoint, run_concurrently


def cluster_delay_profiles(
    current_delay: DataFrame, num_profiles: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return each delayed route's ``shares`` by stage, its k-means ``profile`` and the centroid.

    K-means can converge to a local optimum that merges two clusters, so the lowest-cost model from
    ``num_runs`` initializations is used.
    """
    stage_totals = current_delay.groupBy("route").agg(
        *(F.sum(F.greatest(name, F.lit(0))).alias(name) for name in STAGE_QUANTITIES)
    )
    shares = F.array(*(F.col(name) / stage_total() for name in STAGE_QUANTITIES))
    routes = checkpoint(
        stage_totals.filter(stage_total() > 0).select("route", shares.alias("shares"))
    )
    if routes.isEmpty():
        return routes.withColumns({"profile": F.lit(0), "centre": F.col("shares")})
    features_df = routes.withColumn("features", array_to_vector(F.col("shares")))
    estimators = [
        KMeans(predictionCol="profile", k=num_profiles, seed=seed)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = F.lit([centroid.tolist() for centroid in best_model.clusterCenters()])
    return (
        best_model.transform(features_df)
        .drop("features")
        .withColumn("centre", F.get(centroids, "profile"))
    )
