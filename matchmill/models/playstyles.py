"""Cluster players by their average performance metrics."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.concurrency import map_concurrently
from matchmill.functions.columns import all_not_null
from matchmill.models.features import standardize_features
from matchmill.sources.schemas import METRICS
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import read_table


def playstyle_clusters(
    participants: DataFrame,
    num_clusters: int = 6,
    min_games: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return each eligible player's k-means cluster and distance to its centroid, using standardized mean metrics.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is kept.
    """
    validate_positive_ints(clusters=num_clusters, min_games=min_games, starts=num_runs)
    players = checkpoint_dataframe(
        participants.filter(all_not_null("puuid", *METRICS))
        .distinct()
        .groupBy("puuid")
        .agg(
            F.count("*").alias("games"), *[F.avg(name).alias(name) for name in METRICS]
        )
        .filter(F.col("games") >= min_games)
    )
    points = players.select(
        "puuid", "games", standardize_features(players, METRICS).alias("point")
    )
    assignments = _assign_clusters(points, num_clusters, num_runs)
    dims = range(len(METRICS))
    centroid = F.array(*[F.avg(F.col("point")[dim]) for dim in dims])
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("centre"))
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "puuid", "games", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(points: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    # MLlib needs at least two clusters and two distinct points.
    if num_clusters == 1 or not points.agg(F.min("point") < F.max("point")).first()[0]:
        return points.withColumn("cluster_id", F.lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
        ).fit(vectors)

    models = map_concurrently(points.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def run_playstyle_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, min_games: int = 5
) -> DataFrame:
    """Cluster players with at least ``min_games`` games by playstyle."""
    return playstyle_clusters(
        read_table(spark, data_dir, "participants"), clusters, min_games
    )
