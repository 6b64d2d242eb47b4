"""Rating and model profiling to detect anomalies before they reach users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import MAX_RATING, MIN_RATING
from tastemill.functions.scores import round_score
from tastemill.functions.vectors import is_valid_vector, l2_norm
from tastemill.operators.frames import SIDES, explode_by_side, union_with_label
from tastemill.operators.ratings import rating_totals
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Return ``level, group_id, n, n_users, n_items, mean, min, max`` overall and per user, item and whole star.

    Ratings are pre-aggregated by id and star in a single pass. All levels roll up from that small table,
    where distinct counts reduce to row counts.
    """
    per_star = materialize(
        explode_by_side(ratings, "rating")
        .groupBy("side", "id", F.floor("rating").alias("stars"))
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.min("rating").alias("min"),
            F.max("rating").alias("max"),
        )
    )
    min_max_aggs = [F.min("min").alias("min"), F.max("max").alias("max")]
    per_id = per_star.groupBy("side", "id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), *min_max_aggs
    )

    is_user = F.col("side") == "user"
    rollup_aggs = [
        F.zeroifnull(F.sum(F.when(is_user, F.col("n")))).alias("n"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        *min_max_aggs,
    ]
    rollup_levels = {
        "all": per_id.agg(F.lit(0).cast("bigint").alias("group_id"), *rollup_aggs),
        "stars": per_star.groupBy(F.col("stars").alias("group_id")).agg(*rollup_aggs),
    }
    id_levels = per_id.select(
        F.col("side").alias("level"),
        F.col("id").alias("group_id"),
        "n",
        F.when(is_user, 1).otherwise(F.col("n")).alias("n_users"),
        F.when(is_user, F.col("n")).otherwise(1).alias("n_items"),
        (F.col("total") / F.col("n")).alias("mean"),
        "min",
        "max",
    )
    return union_with_label("level", rollup_levels).unionByName(id_levels)


def suspicious_raters(
    ratings: DataFrame, min_ratings: int = 20, min_deviation: float = 1.2
) -> DataFrame:
    """Compute each active user's mean absolute deviation from the leave-one-out item means and flag outliers."""
    ratings = materialize(ratings)
    leave_one_out_mean = F.try_divide(
        F.col("total") - F.col("rating"), F.col("n_ratings") - 1
    )
    return (
        lookup_join(ratings, materialize(rating_totals(ratings, "item_id")), "item_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg(F.col("rating").isin(MIN_RATING, MAX_RATING).cast("double")).alias(
                "extreme_share"
            ),
            round_score(F.avg(F.abs(F.col("rating") - leave_one_out_mean))).alias(
                "deviation"
            ),
        )
        .filter(F.col("n_ratings") >= min_ratings)
        .withColumn("flagged", (F.col("deviation") >= min_deviation).eqNullSafe(True))
    )


def rating_drift(
    before: DataFrame, after: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Compute Welch's t statistic per item between two sets of ratings; null if both have zero variance."""

    def summarize_period(ratings: DataFrame, period: str) -> DataFrame:
        # Comparing min and max is exact, while the floating-point variance of equal values may not be zero.
        variance = F.when(
            F.min("rating") < F.max("rating"), F.var_samp("rating")
        ).otherwise(0.0)
        summary = ratings.groupBy("item_id").agg(
            F.count("*").alias(f"n_{period}"),
            F.avg("rating").alias(f"mean_{period}"),
            (variance / F.count("*")).alias(f"noise_{period}"),
        )
        return summary.filter(F.col(f"n_{period}") >= min_ratings)

    t = F.try_divide(
        F.col("mean_after") - F.col("mean_before"),
        F.sqrt(F.col("noise_before") + F.col("noise_after")),
    )
    joined = summarize_period(before, "before").join(
        summarize_period(after, "after"), "item_id"
    )
    return joined.withColumn("t", round_score(t)).drop("noise_before", "noise_after")


def audit_model(
    user_factors: DataFrame, item_factors: DataFrame, rank: int, ratings: DataFrame
) -> DataFrame:
    """Count invalid, zero and duplicate vectors per side, plus unrated vectors and rated ids with no valid vector."""
    tables = {
        "user": user_factors.toDF("id", "features"),
        "item": item_factors.toDF("id", "features"),
    }
    factors = union_with_label("side", tables)
    is_valid = is_valid_vector("features", rank)
    stored = factors.withColumns(
        {"stored": F.lit(True), "norm": F.when(is_valid, l2_norm("features", rank))}
    )
    rated = explode_by_side(ratings).distinct().withColumn("rated", F.lit(True))
    dupes = (
        factors.filter(is_valid)
        .groupBy("side", "features")
        .agg(F.count("*").alias("n_twins"))
        .filter("n_twins > 1")
    )
    # A placeholder row keeps each side in the report even when it has neither vectors nor ratings.
    sides = ratings.sparkSession.range(1).select(
        F.explode(F.lit(list(SIDES))).alias("side")
    )

    def count_where(condition: str) -> Column:
        return F.count_if(F.expr(condition))

    return (
        stored.join(rated, ["side", "id"], "full")
        .unionByName(dupes, allowMissingColumns=True)
        .unionByName(sides, allowMissingColumns=True)
        .groupBy("side")
        .agg(
            count_where("stored").alias("n_rows"),
            count_where("stored AND norm IS NULL").alias("n_broken"),
            count_where("norm = 0").alias("n_zero"),
            F.zeroifnull(F.sum("n_twins")).alias("n_shared"),
            count_where("norm IS NOT NULL AND rated IS NULL").alias("n_unrated"),
            count_where("rated AND norm IS NULL").alias("n_uncovered"),
            F.avg("norm").alias("mean_norm"),
            F.max("norm").alias("max_norm"),
        )
    )
