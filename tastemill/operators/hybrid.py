"""Predictors with user and item biases that can score cold-start users and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import MAX_RATING, MIN_RATING
from tastemill.functions.scores import clamp
from tastemill.functions.vectors import (
    divide_vector,
    dot,
    hashed_vector,
    mean_vector,
    add_scaled,
)
from tastemill.model import FactorModel
from tastemill.operators.charts import explode_item_genres
from tastemill.operators.factorization import run_als_sweeps, to_single_precision
from tastemill.operators.frames import union_with_label
from tastemill.operators.ratings import rating_totals
from tastemill.operators.scoring import with_vectors
from tastemill.operators.skew import lookup_join
from tastemill.operators.sweeps import prepare_sweeps
from tastemill.operators.updates import BiasedLeastSquares, ModelUpdate
from tastemill.sources.scratch import materialize


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    user_damping: float = 15.0,
    item_damping: float = 10.0,
) -> DataFrame:
    """Return ``side, id, n_ratings, bias`` for every user and item, plus the global mean as side ``all``.

    Each iteration updates the item biases and then the user biases. Damping acts like that many extra ratings
    at the mean, which shrinks the biases of ids with few ratings toward zero.
    """
    ratings = materialize(ratings)
    global_stats = ratings.agg(
        F.lit(0).cast("bigint"), F.count("*"), F.avg("rating")
    ).toDF("id", "n_ratings", "bias")
    centred = ratings.withColumn(
        "rating", F.col("rating") - F.lit(global_stats.first().bias or 0.0)
    )
    user_rule = BiasedLeastSquares(1, damping=user_damping)
    item_rule = BiasedLeastSquares(1, damping=item_damping)
    updates = [ModelUpdate("rating", user_rule, item_rule)]
    sweeper = prepare_sweeps(centred, updates)
    # User biases start at zero, so the initial item biases can be computed without a sweep.
    items = rating_totals(centred, "item_id").select(
        F.lit(0).alias("model"),
        F.col("item_id").alias("id"),
        "n_ratings",
        F.array(F.col("total") / (F.col("n_ratings") + item_damping)).alias("features"),
    )
    for _ in range(iterations - 1):
        items = sweeper.sweep(items, updates)
    items = materialize(items)
    sides = {"user": sweeper.users(items, updates), "item": items}
    biases = {
        side: df.select("id", "n_ratings", F.get("features", 0).alias("bias"))
        for side, df in sides.items()
    }
    return union_with_label(
        "side", biases | {"all": global_stats.filter("n_ratings > 0")}
    )


def fit_hybrid(
    ratings: DataFrame,
    catalog: DataFrame,
    rank: int = 8,
    reg: float = 0.02,
    damping: float = 3.0,
    iterations: int = 8,
    seed: int = 42,
) -> FactorModel:
    """Fit a factor model on mean-centred ratings, with a bias as the first element of every vector.

    Damping shrinks items with few ratings toward zero. The fraction lost is replaced with a prior, the mean
    vector of the item's genres, so an unrated item is predicted from its genres alone. ``ratings`` is read
    more than once.
    """
    mean = ratings.agg(F.avg("rating")).first()[0] or (MIN_RATING + MAX_RATING) / 2
    dim = rank + 1
    rule = BiasedLeastSquares(dim, reg, damping)
    initial_vector = F.concat(F.array(F.lit(0.0)), hashed_vector("id", rank, seed))
    centred = ratings.withColumn("rating", F.col("rating") - mean)
    users, items = run_als_sweeps(
        centred, [ModelUpdate("rating", rule, rule)], [initial_vector], iterations
    )

    item_genres = explode_item_genres(catalog).withColumnRenamed("item_id", "id")
    shrinkage_factor = F.avg(F.col("n_ratings") / (F.col("n_ratings") + damping)).alias(
        "kept"
    )
    genre_stats = (
        item_genres.join(items, "id")
        .groupBy("genre")
        .agg(mean_vector("features", dim).alias("mean"), shrinkage_factor)
    )
    # The item vectors are already damped; dividing by the mean shrinkage factor undoes that for the genre mean.
    genre_vectors = materialize(
        genre_stats.select("genre", divide_vector("mean", "kept", dim).alias("typical"))
    )
    priors = (
        lookup_join(item_genres, genre_vectors, "genre")
        .groupBy("id")
        .agg(mean_vector("typical", dim).alias("prior"))
    )
    zeros = F.array_repeat(F.lit(0.0), dim)
    n_ratings = F.zeroifnull("n_ratings")
    blended = add_scaled(
        F.coalesce("features", zeros),
        F.coalesce("prior", zeros),
        damping / (n_ratings + damping),
    )
    items = items.join(priors, "id", "full").select(
        "id", n_ratings.alias("n_ratings"), blended.alias("features")
    )
    params = {
        "mean": mean,
        "reg": reg,
        "damping": damping,
        "iterations": iterations,
        "seed": seed,
    }
    return FactorModel(
        to_single_precision(users.drop("model")),
        to_single_precision(items),
        dim,
        params,
    )


def predict_hybrid(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add a ``prediction`` from a ``fit_hybrid`` model, clamped to the rating scale. Unknown ids contribute zero."""
    with_users = with_vectors(pairs, model.users, "user_id", "_user", "left")
    with_both = with_vectors(with_users, model.items, "item_id", "_item", "left")
    user_bias, item_bias = (
        F.get(side, 0).cast("double") for side in ("_user", "_item")
    )
    interaction = dot("_user", "_item", model.rank) - user_bias * item_bias
    raw_score = (
        model.params["mean"]
        + F.zeroifnull(user_bias)
        + F.zeroifnull(item_bias)
        + F.zeroifnull(interaction)
    )
    return with_both.select(
        *pairs.columns, clamp(raw_score, MIN_RATING, MAX_RATING).alias("prediction")
    )
