"""Deterministic k-means clustering with MLlib."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.operators.sampling import DEFAULT_SEED
from stationlake.sources.scratch import materialise

POINTS_PER_TASK = 200_000
MAX_ITERATIONS = 300

# A single run often converges to a poor local minimum, so keep the best of this many runs.
NUM_INITIALIZATIONS = 8

# Round coordinates so that floating-point summation order does not affect equality.
_DECIMALS = 9


def cluster_points(
    df: DataFrame,
    key: str,
    feature_cols: list[str],
    num_clusters: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Group rows into ``num_clusters`` non-empty clusters, or one per distinct point if fewer.

    Returns the key, ``cluster_id`` (the smallest key in the cluster) and ``distance`` from the
    cluster's centroid.
    """
    point = F.array(*(F.round(name, _DECIMALS) for name in feature_cols))
    points_df = materialise(df.select(key, *feature_cols, point.alias("point")))
    assigned_df = _assign_clusters(points_df, num_clusters, seed)

    centroids_df = assigned_df.groupBy("cluster").agg(
        F.min(key).alias("cluster_id"),
        *(F.avg(name).alias(f"centre_{name}") for name in feature_cols),
    )
    squared_distance = sum(
        F.pow(F.col(name) - F.col(f"centre_{name}"), 2) for name in feature_cols
    )
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    return assigned_df.join(F.broadcast(centroids_df), "cluster").select(
        key, "cluster_id", F.sqrt(squared_distance).alias("distance")
    )


def _assign_clusters(df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column that identifies each row's cluster."""
    weighted_df = df.groupBy("point").agg(F.count("*").alias("weight"))
    num_distinct = weighted_df.count()
    if num_distinct <= num_clusters:
        return df.withColumn("cluster", F.col("point"))

    # MLlib's initialisation depends on partitioning and row order, so derive both from the points.
    features = array_to_vector(F.col("point"))
    training_df = (
        weighted_df.repartition(
            num_distinct // POINTS_PER_TASK + 1, F.xxhash64("point")
        )
        .sortWithinPartitions("point")
        .select(features.alias("features"), "weight")
        .persist()
    )

    def fit(seed_offset: int) -> KMeansModel:
        # One extreme outlier can use up a whole initialisation step, so run one step per cluster.
        estimator = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            weightCol="weight",
            seed=seed + seed_offset,
        )
        return (
            estimator.setMaxIter(MAX_ITERATIONS)
            .setPredictionCol("cluster")
            .fit(training_df)
        )

    try:
        models = run_concurrently(df.sparkSession, fit, range(NUM_INITIALIZATIONS))
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                return model.transform(df.withColumn("features", features))
    finally:
        training_df.unpersist()
    raise RuntimeError(f"No run of k-means gave {num_clusters} non-empty clusters")
