"""Jobs that profile the data and detect quality issues and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import clones, graph, profiling, segments, spectrum
from tastemill.plans.inputs import STORED_RANK, InputTables
from tastemill.sources.folders import Folder
from tastemill.sources.runs import Run


def rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the cleaned ratings overall, per user, per item and per whole-star bucket."""
    return profiling.rating_stats(InputTables(spark, tables_dir).ratings())


def suspicious_raters(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_ratings: int = 20,
    min_deviation: float = 1.2,
) -> DataFrame:
    """Flag active accounts whose ratings deviate strongly from other users' and could distort a model."""
    return profiling.suspicious_raters(
        InputTables(spark, tables_dir).ratings(), min_ratings, min_deviation
    )


def cloned_raters(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_ratings: int = 20,
    min_jaccard: float = 0.8,
) -> DataFrame:
    """Find pairs of active accounts with near-identical sets of rated items, a sign of coordinated rating."""
    return clones.cloned_raters(
        InputTables(spark, tables_dir).ratings(), min_ratings, min_jaccard
    )


def rating_drift(
    spark: SparkSession, tables_dir: str, *, min_ratings: int = 10
) -> DataFrame:
    """Compare each item's new ratings with its snapshot ratings. Large drift indicates a need for retraining."""
    inputs = InputTables(spark, tables_dir)
    return profiling.rating_drift(inputs.ratings(), inputs.rate_events(), min_ratings)


def rating_core(
    spark: SparkSession, tables_dir: str, *, min_ratings: int = 5
) -> DataFrame:
    """Filter the ratings to the k-core in which every user and item has at least ``min_ratings`` ratings."""
    return graph.rating_core(InputTables(spark, tables_dir).ratings(), min_ratings)


def rating_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph. Predictions across components are not meaningful."""
    return graph.rating_components(InputTables(spark, tables_dir).rated_pairs())


def rating_spectrum(
    spark: SparkSession, tables_dir: str, *, components: int = 20
) -> DataFrame:
    """Estimate the leading singular values of the user-centered ratings, to help choose the model rank."""
    return spectrum.rating_spectrum(
        InputTables(spark, tables_dir).ratings(), components
    )


def model_audit(
    spark: SparkSession, tables_dir: str, *, rank: int = STORED_RANK
) -> DataFrame:
    """Check the stored model before serving for invalid, zero and duplicate vectors, and for missing rated IDs."""
    inputs = InputTables(spark, tables_dir)
    return profiling.audit_model(
        inputs.table("user_factors"),
        inputs.table("item_factors"),
        rank,
        inputs.rated_pairs(),
    )


def taste_segments(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    n_segments: int = 16,
) -> DataFrame:
    """Cluster users into segments by their factor vectors. Writes the ``members`` and ``centres`` tables."""
    run = Run(
        spark,
        out_dir,
        "taste_segments",
        tables_dir,
        model_dir=model_dir,
        n_segments=n_segments,
    )

    def write_segments(folder: Folder) -> None:
        members, centroids = segments.taste_segments(
            *InputTables(spark, tables_dir).vectors("user", model_dir), n_segments
        )
        members.withColumnRenamed("id", "user_id").write.parquet(
            (folder / "members").path
        )
        centroids.write.parquet((folder / "centres").path)

    return spark.read.parquet(
        ((run / "segments").once(write_segments) / "members").path
    )
