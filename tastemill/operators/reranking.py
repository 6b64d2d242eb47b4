"""Constrained reranking: diversity within a list and per-item exposure caps across lists."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import list_parent_indices, to_matrix, to_values
from tastemill.functions.records import USER_ITEM_KEY
from tastemill.functions.scores import (
    ranking_order,
    round_score,
    round_score_array,
    ceil_fraction,
)
from tastemill.functions.vectors import dot
from tastemill.limits import get_parallelism
from tastemill.operators.frames import union_tables
from tastemill.operators.lists import top_k_per_user
from tastemill.operators.matching import normalize_vectors
from tastemill.operators.ordered import top_k, with_row_index
from tastemill.operators.scoring import with_vectors
from tastemill.operators.skew import heavy_keys, lookup_join
from tastemill.sources.scratch import IterationScratch, materialize

SELECTION_SCHEMA = "user_id bigint, rank int, item_id bigint, gain double"


def diversify(
    candidates: DataFrame,
    item_vectors: DataFrame,
    rank: int,
    k: int = 10,
    penalty: float = 2.0,
) -> DataFrame:
    """Rerank each user's valid candidates by maximal marginal relevance (MMR) into ``user_id, rank, item_id, gain``.

    Each step selects the item that maximizes its score minus ``penalty`` times its highest cosine similarity
    to an already selected item. Items without a normalizable vector are dropped. Most users are processed in
    a single task; those with too many candidates get the same result from one distributed step per selection.
    """
    candidates = materialize(candidates)
    unit_vectors = materialize(normalize_vectors(item_vectors, rank))
    skew = heavy_keys(candidates, ["user_id"])
    unskewed = candidates if skew is None else candidates.filter(~skew.matches)
    by_user = unskewed.repartition(get_parallelism(candidates.sparkSession), "user_id")
    candidate_list = F.collect_list(F.struct("item_id", "score", "features")).alias(
        "options"
    )
    grouped = (
        with_vectors(by_user, unit_vectors, "item_id", "features")
        .groupBy("user_id")
        .agg(candidate_list)
    )
    selected = grouped.mapInArrow(
        partial(_select_mmr_in_task, k, penalty), SELECTION_SCHEMA
    )
    if skew is None:
        return selected
    skewed = with_vectors(
        candidates.filter(skew.matches), unit_vectors, "item_id", "features"
    )
    return union_tables([selected, *_select_mmr_distributed(skewed, rank, k, penalty)])


def _select_mmr_in_task(
    k: int, penalty: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run MMR selection, vectorizing each step across all users in a batch."""
    for batch in batches:
        candidates = batch["options"].flatten()
        user_idx = list_parent_indices(batch["options"])
        items = to_values(candidates.field("item_id"))
        scores = to_values(candidates.field("score")).copy()
        vectors = to_matrix(candidates.field("features"))
        offsets = np.searchsorted(user_idx, np.arange(batch.num_rows))
        max_similarity = np.zeros(len(items))
        for position in range(1, k + 1):
            gains = round_score_array(scores - penalty * max_similarity)
            best_gain = np.maximum.reduceat(gains, offsets)
            best_item = np.minimum.reduceat(
                np.where(gains == best_gain[user_idx], items, items.max()), offsets
            )
            selected_idx = np.flatnonzero(items == best_item[user_idx])
            ranks = np.full(batch.num_rows, position, dtype=np.int32)
            columns = {
                "user_id": batch["user_id"],
                "rank": ranks,
                "item_id": best_item,
                "gain": best_gain,
            }
            yield pa.record_batch(columns).filter(best_gain > -np.inf)
            scores[selected_idx] = -np.inf
            cosines = np.einsum("ij,ij->i", vectors, vectors[selected_idx[user_idx]])
            max_similarity = (
                cosines if position == 1 else np.maximum(max_similarity, cosines)
            )


def _select_mmr_distributed(
    candidates: DataFrame, rank: int, k: int, penalty: float
) -> Iterator[DataFrame]:
    remaining = materialize(candidates).withColumn(
        "closest", F.lit(None).cast("double")
    )
    for position in range(1, k + 1):
        gains = remaining.withColumn(
            "gain", round_score(F.col("score") - penalty * F.zeroifnull("closest"))
        )
        selected = materialize(
            top_k(gains, ["user_id"], ranking_order(score="gain"), 1)
        )
        yield selected.select(
            "user_id", F.lit(position).alias("rank"), "item_id", "gain"
        )
        lookup = selected.select(
            "user_id",
            F.col("item_id").alias("picked_id"),
            F.col("features").alias("picked"),
        )
        remaining = (
            lookup_join(remaining, lookup, "user_id")
            .filter("item_id != picked_id")
            .withColumn(
                "closest", F.greatest("closest", dot("features", "picked", rank))
            )
            .drop("picked_id", "picked")
        )


def cap_exposure(
    candidates: DataFrame, k: int = 10, max_share: float = 0.02
) -> DataFrame:
    """Select up to ``k`` valid candidates per user so that no item goes to more than ``max_share`` of the users.

    The result equals greedy assignment in descending score order, but is computed in parallel by deferred
    acceptance: all users propose their top ``k``, each over-capacity item sets a cutoff at the first proposal
    it rejects, and rejected users propose again until no item exceeds its cap. Only proposals for
    over-capacity items are sorted, and only the lists of rejected users are recomputed.
    """
    sort_key = F.struct((-F.col("score")).alias("order"), "user_id")
    is_eligible = F.col("closes_at").isNull() | (sort_key < F.col("closes_at"))
    pairs = materialize(candidates.select(*USER_ITEM_KEY, "score"))
    proposals = materialize(top_k_per_user(pairs, k))
    capacity = ceil_fraction(proposals.filter("rank = 1").count(), max_share)
    cutoffs = pairs.select("item_id", sort_key.alias("closes_at")).limit(0)
    scratch = IterationScratch(candidates.sparkSession)
    while True:
        with scratch.next():
            over_capacity = materialize(
                proposals.groupBy("item_id").count().filter(F.col("count") > capacity)
            )
            if over_capacity.isEmpty():
                return proposals
            contested = lookup_join(proposals, over_capacity, "item_id", "semi")
            ranked = with_row_index(
                contested,
                ["item_id"],
                ranking_order("user_id"),
                "ahead",
                sized_like=proposals,
            )
            rejected = materialize(
                ranked.filter(F.col("ahead") >= capacity).select(
                    *USER_ITEM_KEY, sort_key.alias("closes_at")
                )
            )
            cutoffs = cutoffs.union(rejected.drop("user_id")).groupBy("item_id")
            cutoffs = materialize(cutoffs.agg(F.min("closes_at").alias("closes_at")))
            rejected_users = materialize(rejected.select("user_id").distinct())
            retry_pairs = lookup_join(
                lookup_join(pairs, rejected_users, "user_id", "semi"),
                cutoffs,
                "item_id",
                "left",
                pairs,
            )
            unchanged = lookup_join(proposals, rejected_users, "user_id", "anti")
            proposals = materialize(
                unchanged.unionByName(
                    top_k_per_user(retry_pairs.filter(is_eligible), k)
                )
            )
