"""Item embeddings learned from co-occurrence within a context window of each user's ratings.

Skip-gram training implicitly factorises a matrix of pointwise mutual information (Levy and Goldberg,
2014). Factorising that matrix directly reads the events once, parallelises across any number of tasks
and is deterministic.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import EVENT_ORDER, USER_ITEM_KEY
from tastemill.operators.events import (
    SESSION_GAP,
    filter_rate_events,
    with_session_start,
)
from tastemill.operators.ordered import with_row_index
from tastemill.operators.skew import lookup_join
from tastemill.operators.spectrum import truncated_svd
from tastemill.sources.scratch import materialize

# Smoothing the context distribution reduces PMI's bias toward rare items.
CONTEXT_SMOOTHING = 0.75
# Pairs that span a session boundary still reflect the user's taste, but are a weaker signal.
CROSS_SESSION_WEIGHT = 0.25


def compute_context_weights(
    events: DataFrame, window: int = 5, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return symmetric ``item_id, context_id, weight`` rows, weighting a user's ratings d positions apart by 1/d."""
    rated = materialize(
        filter_rate_events(events).select(*USER_ITEM_KEY, *EVENT_ORDER).distinct()
    )
    indexed = with_row_index(
        with_session_start(rated, gap), ["user_id"], EVENT_ORDER, "place", rated
    )
    indexed = materialize(
        indexed.select("user_id", "place", "item_id", "session_start")
    )
    exploded = indexed.withColumn(
        "distance", F.explode(F.sequence(F.lit(1), F.lit(window)))
    )
    contexts = indexed.toDF("user_id", "place", "context_id", "context_session")
    pairs = exploded.withColumn("place", F.col("place") + F.col("distance")).join(
        contexts, ["user_id", "place"]
    )
    session_weight = F.when(
        F.col("session_start") == F.col("context_session"), 1.0
    ).otherwise(CROSS_SESSION_WEIGHT)
    symmetric_pairs = pairs.filter("item_id != context_id").select(
        F.expr(
            "stack(2, item_id, context_id, context_id, item_id) AS (item_id, context_id)"
        ),
        (session_weight / F.col("distance")).alias("weight"),
    )
    return symmetric_pairs.groupBy("item_id", "context_id").agg(
        F.sum("weight").alias("weight")
    )


def fit_session_embeddings(
    events: DataFrame, rank: int = 16, window: int = 5, seed: int = 42
) -> DataFrame:
    """Return ``id, features`` for every item that co-occurs with another item in a context window."""
    weights = materialize(compute_context_weights(events, window))
    totals = materialize(weights.groupBy("item_id").agg(F.sum("weight").alias("total")))
    smoothed = F.pow("total", CONTEXT_SMOOTHING)
    context_probs = totals.select(
        "item_id", smoothed / totals.agg(F.sum(smoothed)).scalar()
    ).toDF("context_id", "share")
    with_marginals = lookup_join(
        lookup_join(weights, totals, "item_id"), context_probs, "context_id"
    )
    # log(1 + x) stays positive, so no observed pair or item is dropped.
    association = F.log1p(F.col("weight") / (F.col("total") * F.col("share")))
    entries = with_marginals.select(
        F.col("context_id").alias("user_id"), "item_id", association.alias("value")
    )
    return truncated_svd(entries, rank, tolerance=0.02, seed=seed)[1]
