"""Taste segmentation by k-means clustering of factor vectors."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import mean_vector, l2_norm, add_scaled
from tastemill.operators.skew import ensure_parallelism
from tastemill.sources.scratch import materialize


def taste_segments(
    vectors: DataFrame,
    rank: int,
    n_segments: int = 16,
    iterations: int = 20,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Return cluster assignments as ``id, segment, distance`` and centroids as ``segment, n_members, centre``.

    Each centroid is exactly the mean of its members. Identical vectors share a segment, and no segment is
    empty if there are enough distinct vectors.
    """
    assignments = materialize(
        _initial_segments(
            vectors.select("id", "features"), n_segments, iterations, seed
        )
    )
    while True:
        centroids = materialize(
            assignments.groupBy("segment").agg(
                F.count("*").alias("n_members"),
                mean_vector("features", rank).alias("centre"),
                (F.min(F.xxhash64("features")) != F.max(F.xxhash64("features"))).alias(
                    "varied"
                ),
            )
        )
        distances = (
            assignments.join(F.broadcast(centroids), "segment")
            .withColumn("offset", add_scaled("features", "centre", -1.0))
            .withColumn("distance", l2_norm("offset", rank))
        )
        empty_segments = set(range(n_segments)) - {
            row.segment for row in centroids.select("segment").collect()
        }
        outlier = (
            distances.filter("varied").orderBy(F.desc("distance"), "id").first()
            if empty_segments
            else None
        )
        if outlier is None:
            return distances.select("id", "segment", "distance"), centroids.drop(
                "varied"
            )
        # k-means can leave a segment empty; reseed it with the vector farthest from its centroid.
        is_outlier = F.col("features").cast("array<double>") == F.lit(outlier.features)
        assignments = assignments.withColumn(
            "segment",
            F.when(is_outlier, min(empty_segments)).otherwise(F.col("segment")),
        )


def fit_k_means(
    vectors: DataFrame, k: int, iterations: int, seed: int, start: str = "k-means||"
) -> KMeansModel:
    """Fit k-means on ``features``. The model's input column is ``point`` and its output column is ``segment``."""
    # The block solver fails when there are fewer distinct vectors than clusters.
    k_means = KMeans(k=k, initMode=start, maxIter=iterations, seed=seed, solver="row")
    return (
        k_means.setFeaturesCol("point")
        .setPredictionCol("segment")
        .fit(_with_ml_vector(vectors))
    )


def _with_ml_vector(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("point", array_to_vector("features"))


def _initial_segments(
    vectors: DataFrame, n_segments: int, iterations: int, seed: int
) -> DataFrame:
    if n_segments == 1 or vectors.isEmpty():
        return vectors.withColumn("segment", F.lit(0))
    vectors = ensure_parallelism(vectors)
    return (
        fit_k_means(vectors, n_segments, iterations, seed)
        .transform(_with_ml_vector(vectors))
        .drop("point")
    )
