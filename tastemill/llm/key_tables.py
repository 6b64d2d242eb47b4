"""Count keys extracted from texts, such as words or n-grams, and sum lookup table values over each text's keys.

The lookup table grows with the corpus, so only its most frequent keys are broadcast, up to a fixed size in bytes.
These cover nearly all occurrences and include every hot key. The long tail goes through a shuffle join, which is
not skewed because none of its keys is frequent. The texts themselves are never shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tastemill.functions.arrays import list_lengths, to_values
from tastemill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lookup_indices,
    iter_text_batches,
)
from tastemill.operators.frames import sum_by
from tastemill.sources.scratch import materialize

HOT_KEY_BYTES = 16 << 20
MAX_PENDING_BYTES = 16 << 20

# Extracts the keys of each text. Must return at least one key per text.
KeyFunction = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class KeyTable:
    """A materialized table of ``key, frequency`` and double columns, with a row for every key ``keys`` returns."""

    keys: KeyFunction
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("key", "frequency")]


def count_keys(texts: DataFrame, key_fn: KeyFunction, key_type: str) -> DataFrame:
    """Count key occurrences in a DataFrame of ``text, counted`` and return ``key, count, frequency``.

    ``count`` covers only the rows where ``counted`` is true; ``frequency`` covers all rows.
    """

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = groups.aggregate([("count", "sum"), ("frequency", "sum")])
        return pa.table(
            {
                "key": sums["key"],
                "count": sums["count_sum"],
                "frequency": sums["frequency_sum"],
            }
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in iter_text_batches(batches):
            pending.append(
                _count_batch_keys(key_fn(batch["text"]), to_values(batch["counted"]))
            )
            if sum(table.nbytes for table in pending) > MAX_PENDING_BYTES:
                yield from merge_counts(pending).to_batches()
                pending = []
        if pending:
            yield from merge_counts(pending).to_batches()

    partials = texts.select("text", "counted").mapInArrow(
        count_batches, f"key {key_type}, count long, frequency long"
    )
    return materialize(sum_by(["key"], partials))


def sum_over_keys(
    texts: DataFrame, tables: Mapping[str, KeyTable], hot_key_bytes: int = HOT_KEY_BYTES
) -> DataFrame:
    """Replace ``text`` with the value columns of each table, summed over the text's keys."""
    key_fns = {name: table.keys for name, table in tables.items()}
    sc = texts.sparkSession.sparkContext
    hot_keys = sc.broadcast(
        {
            name: _collect_hot_keys(table, hot_key_bytes)
            for name, table in tables.items()
        }
    )

    def sum_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            for name, key_fn in key_fns.items():
                columns[name], sums = _split_by_hot_keys(
                    key_fn(batch["text"]), hot_keys.value[name]
                )
                columns |= sums
            yield pa.record_batch(columns)

    schema = StructType(texts.drop("text").schema.fields)
    for name, table in tables.items():
        schema.add(name, ArrayType(table.rows.schema["key"].dataType))
        for column in table.values:
            schema.add(StructField(column, DoubleType()))
    partials = materialize(
        texts.mapInArrow(sum_hot_keys, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    hot_keys.destroy()

    result = partials.drop(*tables)
    for name, table in tables.items():
        tail = partials.select("row", F.explode(name).alias("key")).join(
            table.rows, "key"
        )
        sums = F.struct(*(F.sum(column).alias(column) for column in table.values))
        tail_sums = tail.groupBy("row").agg(sums.alias("tail"))
        totals = {
            column: F.col(column) + F.zeroifnull(F.col("tail")[column])
            for column in table.values
        }
        result = result.join(tail_sums, "row", "left").withColumns(totals).drop("tail")
    return result.drop("row")


def _count_batch_keys(keys: pa.ListArray, is_counted: np.ndarray) -> pa.Table:
    dict_encoded = keys.values.dictionary_encode()
    codes = to_values(dict_encoded.indices)
    n_distinct = len(dict_encoded.dictionary)
    count = np.bincount(
        codes[np.repeat(is_counted, list_lengths(keys))], minlength=n_distinct
    )
    return pa.table(
        {
            "key": dict_encoded.dictionary,
            "count": count,
            "frequency": np.bincount(codes),
        }
    )


def _collect_hot_keys(table: KeyTable, max_bytes: int) -> pa.Table:
    """Collect the most frequent keys and their values, taking whole frequency buckets up to ``max_bytes``."""
    key_bytes = (
        F.octet_length("key") + 4
        if table.rows.schema["key"].dataType == StringType()
        else F.lit(8)
    )
    bucket = F.floor(4 * F.log2("frequency"))
    buckets = sorted(
        table.rows.groupBy(bucket)
        .agg(F.sum(key_bytes + 8 * len(table.values)))
        .collect(),
        reverse=True,
    )
    within_budget = np.cumsum([n_bytes for _, n_bytes in buckets]) <= max_bytes
    hot_buckets = [
        bucket_id
        for (bucket_id, _), fits in zip(buckets, within_budget, strict=True)
        if fits
    ]
    return (
        table.rows.filter(bucket.isin(hot_buckets))
        .select("key", *table.values)
        .toArrow()
        .combine_chunks()
    )


def _split_by_hot_keys(
    keys: pa.ListArray, hot_keys: pa.Table
) -> tuple[pa.ListArray, dict[str, np.ndarray]]:
    """For each text, return its keys that are missing from ``hot_keys`` and the value sums over its hot keys."""
    dict_encoded = keys.values.dictionary_encode()
    codes = to_values(dict_encoded.indices)
    positions = lookup_indices(hot_keys["key"], dict_encoded.dictionary)
    offsets = lengths_to_offsets(list_lengths(keys))
    sums = {}
    for column in hot_keys.column_names[1:]:
        values_by_code = np.zeros(len(positions))
        values_by_code[positions >= 0] = to_values(hot_keys[column])[
            positions[positions >= 0]
        ]
        sums[column] = np.add.reduceat(values_by_code[codes], offsets[:-1])
    tail_indices = np.flatnonzero((positions < 0)[codes])
    return (
        to_list_array(
            np.searchsorted(tail_indices, offsets), keys.values.take(tail_indices)
        ),
        sums,
    )
