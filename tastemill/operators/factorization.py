"""Matrix factorization by alternating least squares (ALS)."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY, user_item_bucket
from tastemill.functions.vectors import hashed_vector, add_scaled
from tastemill.model import FactorModel
from tastemill.operators.frames import OTHER_SIDE, union_with_label
from tastemill.operators.metrics import rating_error
from tastemill.operators.scoring import predict_ratings
from tastemill.operators.skew import lookup_join
from tastemill.operators.solving import solve_side
from tastemill.operators.sweeps import prepare_sweeps
from tastemill.operators.updates import ImplicitLeastSquares, LeastSquares, ModelUpdate
from tastemill.sources.folders import Folder
from tastemill.sources.scratch import materialize


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for fitting a factor model.

    Attributes:
        rank: Number of latent factors.
        reg: L2 regularization. Each rating's loss is its squared error plus this times its two vectors' squared norms.
        iterations: Number of ALS sweeps over the ratings.
        seed: Seed for the initial vectors. Makes the model deterministic regardless of partitioning.
        confidence: If set, use implicit feedback: unrated pairs count as 0, and rated pairs weigh this much more.
    """

    rank: int = 10
    reg: float = 0.1
    iterations: int = 10
    seed: int = 42
    confidence: float | None = None

    def update(self, column: str = "rating") -> ModelUpdate:
        if self.confidence is None:
            rule = LeastSquares(self.rank, self.reg)
        else:
            rule = ImplicitLeastSquares(self.rank, self.reg, confidence=self.confidence)
        return ModelUpdate(column, rule, rule)

    def start(self) -> Column:
        """Return the initial item vector. Its constant first component absorbs the mean rating in the first sweep."""
        return F.concat(
            F.array(F.lit(1.0)), hashed_vector("id", self.rank - 1, self.seed)
        )


def run_als_sweeps(
    ratings: DataFrame,
    updates: Sequence[ModelUpdate],
    initial_vectors: Sequence[Column],
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS and return user and item vectors. ``initial_vectors`` has one expression over item ``id`` per model."""
    sweeper = prepare_sweeps(ratings, updates)
    items = sweeper.rated_items.withColumn(
        "features", F.get(F.array(*initial_vectors), "model")
    )
    for _ in range(iterations):
        items = sweeper.sweep(items, updates)
    items = materialize(items)
    return materialize(sweeper.users(items, updates)), items


def to_single_precision(vectors: DataFrame) -> DataFrame:
    """Cast ``features`` to float32, halving their size for storage and serving."""
    return vectors.withColumn("features", F.col("features").cast("array<float>"))


def fit_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a vector for every user and item in a materialized ratings table. Both sides also include ``n_ratings``."""
    factors = run_als_sweeps(
        ratings, [settings.update()], [settings.start()], settings.iterations
    )
    users, items = (to_single_precision(df.drop("model")) for df in factors)
    return FactorModel(users, items, settings.rank, asdict(settings))


def fit_als_models(
    ratings: DataFrame, model_specs: Sequence[tuple[str, AlsSettings]]
) -> FactorModel:
    """Fit several models in the same passes over the data, each on its own rating column.

    The models' vectors are unioned: ``model`` is the index into ``model_specs``, and shorter vectors are zero-padded.
    """
    if len({settings.iterations for _, settings in model_specs}) != 1:
        raise ValueError(
            "models that are fitted together need the same number of iterations"
        )
    updates = [settings.update(column) for column, settings in model_specs]
    factors = run_als_sweeps(
        ratings,
        updates,
        [settings.start() for _, settings in model_specs],
        model_specs[0][1].iterations,
    )
    rank = max(settings.rank for _, settings in model_specs)
    padded = F.concat("features", F.array_repeat(F.lit(0.0), rank - F.size("features")))
    users, items = (
        to_single_precision(df.withColumn("features", padded)) for df in factors
    )
    return FactorModel(users, items, rank)


def tune_als(
    ratings: DataFrame,
    ranks: Sequence[int],
    regs: Sequence[float],
    n_folds: int = 3,
    iterations: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Run a cross-validated grid search and return ``rank, reg, n_scored, rmse, best``.

    All folds and settings are fitted together, so the grid takes as many passes as a single fit.
    ``rmse`` is the mean across folds. The lowest is marked ``best``, with ties going to the simpler model.
    """
    grid = [
        AlsSettings(rank, float(reg), iterations, seed)
        for rank, reg in product(ranks, regs)
    ]
    trials = list(product(grid, range(n_folds)))
    with_folds = materialize(
        ratings.withColumn("fold", user_item_bucket(n_folds, seed))
    )
    train_cols = {
        f"without_{fold}": F.when(F.col("fold") != fold, F.col("rating"))
        for fold in range(n_folds)
    }
    models = fit_als_models(
        with_folds.withColumns(train_cols),
        [(f"without_{fold}", settings) for settings, fold in trials],
    )

    trial_rows = [
        (model, fold, settings.rank, settings.reg)
        for model, (settings, fold) in enumerate(trials)
    ]
    trial_table = ratings.sparkSession.createDataFrame(
        trial_rows, "model int, fold bigint, rank int, reg double"
    )
    held_out = with_folds.join(F.broadcast(trial_table.select("model", "fold")), "fold")
    errors = rating_error(predict_ratings(held_out, models, by=["model"]), by=["model"])
    results = materialize(
        trial_table.join(errors, "model", "left")
        .groupBy("rank", "reg")
        .agg(
            F.sum(F.zeroifnull("n_scored")).alias("n_scored"),
            F.avg("rmse").alias("rmse"),
        )
    )
    best = results.orderBy(F.asc_nulls_last("rmse"), "rank", "reg").first()
    return results.withColumn(
        "best", (F.col("rank") == best["rank"]) & (F.col("reg") == best["reg"])
    )


def warm_start_als(
    ratings: DataFrame,
    item_vectors: DataFrame,
    settings: AlsSettings,
    checkpoint_dir: Folder,
) -> FactorModel:
    """Warm-start ALS from ``item_vectors`` in double precision, using only the ratings of those items.

    Each iteration updates all users and then all items. Its item vectors are saved to ``checkpoint_dir``,
    so an interrupted run resumes after the last completed iteration.
    """
    updates = [settings.update()]
    known_items = item_vectors.select(F.col("id").alias("item_id"))
    sweeper = prepare_sweeps(
        lookup_join(ratings, known_items, "item_id", "semi"), updates
    )
    previous_items = items = sweeper.rated_items.join(item_vectors, "id")
    for iteration in range(1, settings.iterations + 1):
        previous_items = items
        items = (checkpoint_dir / iteration).stage(
            partial(sweeper.sweep, previous_items, updates)
        )
    users = sweeper.users(previous_items, updates).drop("model")
    return FactorModel(
        users,
        items.drop("model"),
        settings.rank,
        asdict(settings) | {"warm_start": True},
    )


def fold_in(ratings: DataFrame, model: FactorModel, reg: float = 0.1) -> DataFrame:
    """Return ``side, id, n_ratings, features`` for ids in ``ratings`` that the model lacks, leaving it unchanged."""
    rule = LeastSquares(model.rank, reg)
    vectors = model.sides()
    new_vectors = {}
    for side, known in vectors.items():
        cold_start_ratings = lookup_join(
            ratings, known.select(F.col("id").alias(f"{side}_id")), f"{side}_id", "anti"
        )
        new_vectors[side] = solve_side(
            cold_start_ratings, side, vectors[OTHER_SIDE[side]], rule
        )
    return union_with_label("side", new_vectors)


def extend_model(model: FactorModel, new_vectors: DataFrame) -> FactorModel:
    """Return the model extended with the vectors computed by ``fold_in``."""

    def extend_side(side: str) -> DataFrame:
        side_vectors = to_single_precision(new_vectors.filter(F.col("side") == side))
        return (
            model.sides()[side]
            .select("id", "features")
            .union(side_vectors.select("id", "features"))
        )

    return FactorModel(
        extend_side("user"), extend_side("item"), model.rank, model.params
    )


def refit_users(ratings: DataFrame, model: FactorModel, reg: float = 0.1) -> DataFrame:
    """Solve for double-precision ``id, features`` for each user who rated at least one of the model's items."""
    return solve_side(
        ratings, "user", model.items, LeastSquares(model.rank, reg)
    ).select("id", "features")


def replace_user_vectors(
    model: FactorModel, users: DataFrame, vectors: DataFrame
) -> FactorModel:
    """Replace the vectors of ``users`` with ``vectors``. Any of these users without a new vector is removed."""
    unchanged = lookup_join(
        model.users.select("id", "features"),
        users.select(F.col("user_id").alias("id")),
        "id",
        "anti",
    )
    return replace(model, users=unchanged.unionByName(vectors))


def update_vectors_online(
    predictions: DataFrame, model: FactorModel, side: str, damping: float
) -> DataFrame:
    """Return one side's updated ``id, features``, given new ratings with the model's ``prediction``.

    Each proximal step minimises the new ratings' squared error plus ``damping`` times the squared norm of
    the update. Unlike a gradient step it cannot overshoot, however many ratings an id gets at once.
    """
    vectors = model.sides()
    rule = LeastSquares(model.rank, damping=damping)
    residuals = predictions.select(
        *USER_ITEM_KEY, (F.col("rating") - F.col("prediction")).alias("missed")
    )
    steps = solve_side(residuals, side, vectors[OTHER_SIDE[side]], rule, "missed")
    joined = steps.select("id", F.col("features").alias("step")).join(
        vectors[side], "id"
    )
    return to_single_precision(
        joined.select("id", add_scaled("features", "step").alias("features"))
    )
