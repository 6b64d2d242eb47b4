"""Block ALS sweeps for catalogs too large to broadcast, in which user and item blocks exchange factor vectors.

The ratings are partitioned into blocks once per side. To solve one side, each block of the other side sends each
destination block a single message with the vectors it needs, so no sweep creates, joins or sorts a row per rating.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.functions.arrays import (
    lookup_positions,
    from_binary,
    flatten_lists,
    to_binary,
    to_values,
)
from tastemill.functions.records import has_user_and_item
from tastemill.limits import get_parallelism
from tastemill.operators.frames import OTHER_SIDE, SIDES
from tastemill.operators.solving import (
    VECTOR_SCHEMA,
    compute_gram_matrices,
    make_model_batch,
    make_vector_batch,
)
from tastemill.operators.updates import (
    GroupedRatings,
    UpdateRule,
    ModelUpdate,
    solve_from_sums,
)
from tastemill.sources.scratch import materialize

# Each block has one row of ratings (null source), plus one routing row per source block with the ids it needs from it.
LAYOUT_SCHEMA = (
    "block int, source int, ids binary, counts binary, places binary, values binary"
)
MESSAGE_SCHEMA = "model int, block int, source int, vectors binary"
IDS_PER_STEP = 10_000


class BlockSweeper:
    """Runs ALS sweeps over ids hash-partitioned into blocks of at most about ``ratings_per_block`` ratings.

    No single id should have more ratings than that.
    """

    def __init__(
        self, ratings: DataFrame, rated_items: DataFrame, ratings_per_block: int
    ):
        self.rated_items = rated_items
        n_cores = ratings.sparkSession.sparkContext.defaultParallelism
        self._blocks = n_cores * max(
            1, math.ceil(ratings.count() / ratings_per_block / n_cores)
        )
        self._tasks = min(self._blocks, get_parallelism(ratings.sparkSession))
        self._columns = ratings.drop("user_id", "item_id").columns
        self._layouts = {
            side: self._lay_out(ratings.filter(has_user_and_item()), side)
            for side in SIDES
        }

    def users(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        return self._solve(
            "user",
            materialize(items),
            [update.user_rule for update in updates],
            updates,
        )

    def sweep(self, items: DataFrame, updates: Sequence[ModelUpdate]) -> DataFrame:
        users = self.users(items, updates)
        rules = [update.item_rule for update in updates]
        is_read_twice = any(rule.uses_gram for rule in rules)
        return self._solve(
            "item", materialize(users) if is_read_twice else users, rules, updates
        )

    def _lay_out(self, ratings: DataFrame, side: str) -> DataFrame:
        id_col = f"{side}_id"
        other_id_col = f"{OTHER_SIDE[side]}_id"
        blocked_ratings = ratings.withColumns(
            {"block": self._block_of(id_col), "source": self._block_of(other_id_col)}
        )
        rating_columns = self._columns

        def pack_block(rows: pa.Table) -> pa.Table:
            return _pack_rating_block(rows, id_col, other_id_col, rating_columns)

        return materialize(
            self._by(blocked_ratings, "block").applyInArrow(pack_block, LAYOUT_SCHEMA),
            self._blocks + 1,
        )

    def _solve(
        self,
        side: str,
        fixed_factors: DataFrame,
        rules: Sequence[UpdateRule],
        updates: Sequence[ModelUpdate],
    ) -> DataFrame:
        layout = self._layouts[side]
        column_indices = [self._columns.index(update.column) for update in updates]
        vectors = fixed_factors.select(
            "model", "id", "features", self._block_of("id").alias("source")
        )
        routes = layout.filter("source IS NOT NULL").select("block", "source", "ids")
        ranks = [rule.rank for rule in rules]
        grams = compute_gram_matrices(fixed_factors, rules)

        def build_messages(block_vectors: pa.Table, block_routes: pa.Table) -> pa.Table:
            return (
                _build_factor_messages(ranks, block_vectors, block_routes)
                if len(block_routes)
                else pa.table({})
            )

        def solve(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            batches = list(
                _solve_block(rules, column_indices, grams, block, block_messages)
            )
            return pa.Table.from_batches(batches) if batches else pa.table({})

        messages = (
            self._by(vectors, "source")
            .cogroup(self._by(routes, "source"))
            .applyInArrow(build_messages, MESSAGE_SCHEMA)
        )
        cogrouped = self._by(layout.filter("source IS NULL"), "block").cogroup(
            self._by(messages, "block")
        )
        return cogrouped.applyInArrow(solve, VECTOR_SCHEMA)

    def _block_of(self, column: str) -> Column:
        return F.pmod(
            F.xxhash64(F.col(column).cast("bigint")), F.lit(self._blocks)
        ).cast("int")

    def _by(self, df: DataFrame, block_col: str) -> GroupedData:
        """Group by block, assigning blocks to partitions round-robin: there are too few for hashing to balance them."""
        return (
            df.toDF(*df.columns)
            .repartitionById(self._tasks, block_col)
            .groupBy(block_col)
        )


def _pack_rating_block(
    rows: pa.Table, id_col: str, other_id_col: str, rating_columns: Sequence[str]
) -> pa.Table:
    """Pack a block's ratings sorted by ``id_col``, each with the position of its vector in the incoming messages."""
    other_ids, first_indices, inverse_indices = np.unique(
        to_values(rows[other_id_col]), return_index=True, return_inverse=True
    )
    source_by_id = to_values(rows["source"])[first_indices]
    message_order = np.argsort(source_by_id, kind="stable")
    rating_order = np.argsort(to_values(rows[id_col]))
    sources, ids_per_source = np.unique(source_by_id, return_counts=True)
    ids, counts = np.unique(to_values(rows[id_col]), return_counts=True)
    arrays = {
        "counts": counts,
        "places": np.argsort(message_order).astype(np.int32)[
            inverse_indices[rating_order]
        ],
        "values": np.array(
            [to_values(rows[column])[rating_order] for column in rating_columns]
        ),
    }
    routes = {
        "block": pa.repeat(rows["block"][0], len(sources) + 1),
        "source": pa.array([None, *sources.tolist()], pa.int32()),
        "ids": to_binary(
            np.concatenate([ids, other_ids[message_order]]), [len(ids), *ids_per_source]
        ),
    }
    zero_lengths = [0] * len(sources)
    return pa.table(
        routes
        | {
            name: to_binary(array, [len(array), *zero_lengths])
            for name, array in arrays.items()
        }
    )


def _build_factor_messages(
    ranks: Sequence[int], vectors: pa.Table, routes: pa.Table
) -> pa.Table:
    """Build one message per model and destination block. Missing vectors are zero-filled to keep positions aligned."""
    ids = from_binary(routes["ids"], np.int64)
    models = to_values(vectors["model"])
    messages = []
    lengths = to_values(pc.binary_length(routes["ids"])) // ids.itemsize
    routing_keys = {name: to_values(routes[name]) for name in ("block", "source")}
    for model, rank in enumerate(ranks):
        model_vectors = vectors.filter(models == model)
        positions, _ = lookup_positions(to_values(model_vectors["id"]), ids)
        matrix = np.vstack(
            [flatten_lists(model_vectors["features"]).reshape(-1, rank), np.zeros(rank)]
        )
        messages.append(
            make_model_batch(
                model,
                routing_keys
                | {"vectors": to_binary(matrix.take(positions, axis=0), lengths)},
            )
        )
    return pa.Table.from_batches(messages)


def _solve_block(
    rules: Sequence[UpdateRule],
    column_indices: Sequence[int],
    grams: Sequence,
    block: pa.Table,
    messages: pa.Table,
) -> Iterator[pa.RecordBatch]:
    ids = from_binary(block["ids"], np.int64)
    counts = from_binary(block["counts"], np.int64)
    id_indices = np.repeat(np.arange(len(ids)), counts)
    positions = from_binary(block["places"], np.int32)
    values = from_binary(block["values"]).reshape(-1, len(positions))
    split_points = np.searchsorted(
        id_indices, np.arange(IDS_PER_STEP, len(ids), IDS_PER_STEP)
    )
    models = to_values(messages["model"])
    message_order = np.argsort(to_values(messages["source"]))
    for model, rule in enumerate(rules):
        received_vectors = [
            np.frombuffer(messages["vectors"][i].as_buffer())
            for i in message_order[models[message_order] == model]
        ]
        inputs = rule.inputs(np.concatenate(received_vectors).reshape(-1, rule.rank))
        for chunk in zip(
            *(
                np.split(array, split_points)
                for array in (id_indices, positions, values[column_indices[model]])
            )
        ):
            grouped = GroupedRatings(*chunk)
            if len(grouped.owners):
                sums = grouped.sums(rule, inputs)
                yield make_vector_batch(
                    model,
                    ids[grouped.owners],
                    sums,
                    solve_from_sums(rule, sums, grams[model]),
                )
