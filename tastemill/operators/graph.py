"""K-core and connected components of the bipartite user-item rating graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import union_components, to_values
from tastemill.functions.records import USER_ITEM_KEY
from tastemill.limits import get_limits
from tastemill.operators.frames import (
    SIDES,
    explode_by_side,
    select_side,
    union_tables,
    union_with_label,
    sum_by,
)
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import IterationScratch, materialize


def rating_core(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Return the k-core: the largest subset of ratings in which every user and item has at least ``min_ratings``.

    Each iteration removes the ratings of ids below the threshold and decrements their neighbors' degrees. It
    therefore processes only the remaining ratings, and shuffles only counts.
    """
    ratings = materialize(ratings)
    degrees = materialize(explode_by_side(ratings).groupBy("side", "id").count())
    meets_threshold = F.col("count") >= min_ratings
    scratch = IterationScratch(ratings.sparkSession)
    while not (below_threshold := degrees.filter(~meets_threshold)).isEmpty():
        with scratch.next():
            flagged = ratings
            for side in SIDES:
                flagged = lookup_join(
                    flagged,
                    select_side(below_threshold, side),
                    f"{side}_id",
                    "left",
                    sized_like=ratings,
                )
            should_remove = (
                F.coalesce("user_count", "item_count").isNotNull().alias("goes")
            )
            flagged = materialize(flagged.select(*ratings.columns, should_remove))
            decrements = explode_by_side(flagged.filter("goes")).withColumn(
                "count", F.lit(-1)
            )
            new_degrees = sum_by(["side", "id"], degrees.unionByName(decrements))
            degrees, ratings = materialize(
                new_degrees.filter("count > 0")
            ), flagged.filter("NOT goes").drop("goes")
    return ratings


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return ``side, id, component, n_users, n_items``, identifying each component by its smallest item id.

    Each user is first replaced by edges from their smallest item to their other items, so the iterations
    run on an item-only graph. Reads ``ratings`` twice; duplicate pairs do not affect the result.
    """
    pairs = ratings.select(*USER_ITEM_KEY)
    min_items = materialize(
        pairs.groupBy("user_id").agg(F.min("item_id").alias("node"))
    )
    edges = materialize(
        lookup_join(pairs, min_items, "user_id")
        .select("node", F.col("item_id").alias("other"))
        .distinct()
    )
    labels = label_components(
        edges.select(F.col("other").alias("node")).distinct(), edges
    )

    users = lookup_join(min_items, labels, "node").select(
        F.col("user_id").alias("id"), "label"
    )
    members = union_with_label(
        "side", {"user": users, "item": labels.withColumnRenamed("node", "id")}
    )
    is_item = F.col("side") == "item"
    components = members.groupBy("label").agg(
        F.min(F.when(is_item, F.col("id"))).alias("component"),
        F.count_if(~is_item).alias("n_users"),
        F.count_if(is_item).alias("n_items"),
    )
    return lookup_join(members, materialize(components), "label").drop("label")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, label`` with one label per connected component of the materialized ``node, other`` edges."""
    labelled = lookup_join(nodes, label_linked_nodes(edges), "node", "left")
    return labelled.select("node", F.coalesce("label", "node").alias("label"))


def label_linked_nodes(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Like ``label_components``, but only for nodes in ``edges``. Each label is the id of a node in its component.

    Nodes that select the same leader are contracted until the remaining edges fit in a single task.
    """
    if edges.count() <= get_limits(edges.sparkSession).broadcast_rows:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_components_in_task, "node long, label long"
            )
        )
    edges = union_tables([edges, edges.toDF("other", "node")])
    leaders = _select_leaders(edges, seed)
    with_leaders = lookup_join(
        lookup_join(edges, leaders, "node"),
        leaders.toDF("other", "other_leader"),
        "other",
    )
    contracted = with_leaders.select(
        F.col("leader").alias("node"), F.col("other_leader").alias("other")
    )
    labels = label_linked_nodes(
        materialize(contracted.filter("node < other").distinct()), seed + 1
    )
    labelled = lookup_join(leaders, labels.toDF("leader", "label"), "leader", "left")
    return materialize(
        labelled.select("node", F.coalesce("label", "leader").alias("label"))
    )


def _label_components_in_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([to_values(batch["node"]), to_values(batch["other"])])
        for batch in batches
    ]:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "label": nodes[union_components(np.arange(len(nodes)), *indices)],
            }
        )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash within two hops.

    Two hops let all neighbors of a hub converge in one round, and reseeding the hash each round shrinks even
    a long chain by a constant factor.
    """

    def select_min_hash(candidates: DataFrame) -> DataFrame:
        leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed)))
        return materialize(candidates.groupBy("node").agg(leader.alias("leader")))

    one_hop_leaders = select_min_hash(
        edges.select("node", F.explode(F.array("node", "other")).alias("leader"))
    )
    neighbor_leaders = lookup_join(
        edges, one_hop_leaders.toDF("other", "leader"), "other"
    ).select("node", "leader")
    return select_min_hash(neighbor_leaders.union(one_hop_leaders))
