"""Exact deduplication with a two-pass Bloom filter to reduce the shuffle.

The first pass builds a blocked Bloom filter of the digests and records which bits are set more than once. The
second pass probes those bits for each row. A row with a bit that no other row sets is guaranteed to be unique and
skips the shuffle; only the remaining candidates are shuffled and compared by SHA-256. Everything runs in the JVM.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ordered import top_k
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

ROWS_PER_WORD = 2
# Number of lanes per 64-bit filter word. A row sets one bit in each lane of its word.
LANES = 3
LANE_BITS = 64 // LANES
# Sized for about 30 million duplicated texts. Beyond that, more unique rows are shuffled but the result is the same.
BROADCAST_WORDS = 1 << 22


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, keeping the largest id per text.

    Texts of any length are compared in full without normalization, and null equals the empty string. Null ids
    rank lowest. Duplicate rows are all reported and counted, and exactly one row per group is kept even if ids
    tie. Other columns are ignored, and empty input returns an empty result.

    Args:
        broadcast_words: Maximum size, in 64-bit words, of the filter that is broadcast to the executors.
    """
    digests = materialize(
        docs.select(F.col(id_column).alias("doc_id"), _text_digest(text_column))
    )
    unique, candidates = split_duplicate_candidates(digests, broadcast_words)
    candidates = materialize(
        candidates.withColumn(
            "claim", F.struct("doc_id", F.monotonically_increasing_id())
        )
    )
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.max("claim").alias("best"), F.count("*").alias("size")
        )
    )

    def build_report(
        df: DataFrame, keep_id: Column, group_size: Column, is_kept: Column
    ) -> DataFrame:
        result_columns = (
            keep_id.alias("keep_id"),
            group_size.cast("long").alias("group_size"),
            is_kept.alias("kept"),
        )
        return df.select(
            "doc_id", *result_columns, F.lower(F.hex("digest")).alias("text_sha256")
        )

    joined = lookup_join(candidates, groups, "digest")
    compared = build_report(
        joined,
        F.col("best.doc_id"),
        F.col("size"),
        F.col("claim").eqNullSafe(F.col("best")),
    )
    return build_report(unique, F.col("doc_id"), F.lit(1), F.lit(True)).unionByName(
        compared
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names.

    Each task shuffles only one row per distinct text, so very large duplicate groups do not cause skew.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        _text_digest(text_column),
    )
    unique, candidates = split_duplicate_candidates(rows, broadcast_words)
    return unique.select("row.*").union(
        top_k(candidates, ["digest"], [F.desc("id")], 1).select("row.*")
    )


def _text_digest(text_column: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256)).alias("digest")


def split_duplicate_candidates(
    df: DataFrame, broadcast_words: int = BROADCAST_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``digest`` is guaranteed to be unique and those that may be duplicates."""
    n_words = max(1, df.count() // ROWS_PER_WORD)
    mask = reduce(
        lambda acc, lane_mask: acc.bitwiseOR(lane_mask),
        map(_lane_bitmask, range(LANES)),
    )
    hashed = df.withColumns(
        {"word": F.pmod(F.xxhash64("digest"), n_words), "mask": mask}
    )
    slot = (F.col("word") % broadcast_words).alias("slot")
    bitmap = materialize(
        _build_collision_bitmap(hashed)
        .groupBy(slot)
        .agg(F.bit_or("twice").alias("twice"))
    )
    probed = hashed.select("*", slot).join(F.broadcast(bitmap), "slot", "left")
    is_candidate = (
        F.col("mask").bitwiseAND(F.zeroifnull("twice")).eqNullSafe(F.col("mask"))
    )
    return probed.filter(~is_candidate).select(*df.columns), probed.filter(
        is_candidate
    ).select(*df.columns)


def _lane_bitmask(lane: int) -> Column:
    bit_index = lane * LANE_BITS + F.pmod(F.hash("digest", F.lit(lane)), LANE_BITS)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _build_collision_bitmap(hashed: DataFrame) -> DataFrame:
    """Return ``word, twice``, where ``twice`` is a superset of the bits set by two or more rows.

    Words with too few such bits to contain a duplicate are omitted.

    Only three aggregates per word are needed, and all are combined map-side before the shuffle. Bits that are set
    but cancel out under XOR were set an even number of times. If counting those twice accounts for the total bit
    count, no bit was set more than twice; otherwise all set bits of the word are treated as collisions.
    """
    word_stats = hashed.groupBy("word").agg(
        F.bit_or("mask").alias("seen"),
        F.bit_xor("mask").alias("odd"),
        F.sum(F.bit_count("mask")).alias("n_set"),
    )
    even = F.col("seen").bitwiseXOR(F.col("odd"))
    collisions = F.when(
        F.bit_count("seen") + F.bit_count(even) == F.col("n_set"), even
    ).otherwise(F.col("seen"))
    return word_stats.select("word", collisions.alias("twice")).filter(
        F.bit_count("twice") >= LANES
    )
