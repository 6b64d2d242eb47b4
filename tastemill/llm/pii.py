"""Pseudonymize PII with surrogates that are consistent across the corpus.

An entity maps to the same surrogate regardless of where it appears or how it is formatted. Distinct entities never
share a surrogate, and a generated value never matches a real value elsewhere in the corpus. Intermediate shuffles
and tables identify entities only by keyed digest.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import to_struct_array, iter_text_batches
from tastemill.llm.columns import temp_column_name, sanitize_text
from tastemill.llm.entities import Mention, find_mentions
from tastemill.llm.surrogates import (
    SURROGATE_SUBSTITUTIONS,
    Entity,
    build_entity,
    keyed_digest,
    generate_surrogate,
    match_original_format,
)
from tastemill.operators.frames import union_tables
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

MAX_ATTEMPTS = 64
_MENTION_SCHEMA = "text_hash long, digest binary, kind string, prefix string, shape string, suffix string"
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    text_column: str = "text",
    spans_column: str | None = "replaced",
) -> DataFrame:
    """Replace PII in the text column and record each surrogate's ``start, end, kind`` in ``spans_column``.

    Surrogates preserve format, script and, for names, gender. Given names are permuted within the known name lists
    and house numbers within their street; all other values are generated. If two entities generate the same
    value, the one with the lower digest keeps it and the other retries.

    Null texts and texts without PII are unchanged. Long texts are scanned in full. Duplicate rows get identical
    replacements, and empty input gives empty output. An existing ``spans_column`` is overwritten; all other
    columns are preserved.

    Args:
        key: The secret key used to derive surrogates. Anyone who has it can verify guesses of the original values.
    """

    def detect_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            records = [
                {
                    "text_hash": batch["text_hash"][row].as_py(),
                    **build_entity(key, *entity)._asdict(),
                }
                for row, _, mentions in find_mentions(batch["text"])
                for entity in {
                    (mention.kind, mention.value)
                    for mention in mentions
                    if mention.kind not in SURROGATE_SUBSTITUTIONS
                }
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    @F.arrow_udf(
        "struct<text: string, spans: array<struct<start: long, end: long, kind: string>>>"
    )
    def pseudonymize(texts: pa.Array, retries: pa.Array) -> pa.Array:
        rewritten = [None] * len(texts)
        spans = [[]] * len(texts)
        for row, original, mentions in find_mentions(texts):
            attempts = {
                retry["digest"]: retry["attempt"]
                for retry in retries[row].as_py() or ()
            }
            rewritten[row], spans[row] = _replace_mentions(
                original, mentions, key, attempts
            )
        return to_struct_array(
            text=pa.array(rewritten, pa.string()), spans=pa.array(spans, _SPANS_TYPE)
        )

    text, (hash_column, retries_column, result_column) = sanitize_text(text_column), (
        temp_column_name() for _ in range(3)
    )
    texts = docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text"))
    mentions = materialize(texts.mapInArrow(detect_entities, _MENTION_SCHEMA))
    retried_mentions = lookup_join(
        mentions,
        _resolve_surrogate_collisions(
            materialize(mentions.drop("text_hash").distinct()), key
        ),
        "digest",
    )
    retries_by_text = (
        retried_mentions.groupBy("text_hash")
        .agg(F.collect_set(F.struct("digest", "attempt")))
        .toDF(hash_column, retries_column)
    )
    docs_with_retries = lookup_join(
        docs.withColumn(hash_column, F.xxhash64(text)),
        materialize(retries_by_text),
        hash_column,
        "left",
    )
    output_columns = {
        text_column: F.coalesce(F.col(result_column)["text"], text_column),
        spans_column: F.col(result_column)["spans"],
    }
    pseudonymized = docs_with_retries.withColumn(
        result_column, pseudonymize(text, retries_column)
    )
    return pseudonymized.withColumns(
        {name: value for name, value in output_columns.items() if name}
    ).drop(hash_column, retries_column, result_column)


def _resolve_surrogate_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``digest, attempt`` with the first collision-free attempt for each entity that needed a retry."""

    @F.arrow_udf("binary")
    def hash_surrogate(entity_structs: pa.Array, attempts: pa.Array) -> pa.Array:
        pairs = zip(
            (Entity(**fields) for fields in entity_structs.to_pylist()),
            attempts.to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                keyed_digest(key, entity.kind, generate_surrogate(entity, n))
                for entity, n in pairs
            ],
            pa.binary(),
        )

    pending = entities
    assigned = []
    original_digests = entities.select(F.col("digest").alias("claim"))
    for attempt in range(MAX_ATTEMPTS):
        with_attempt = pending.select(*Entity._fields, F.lit(attempt).alias("attempt"))
        candidates = materialize(
            with_attempt.withColumn(
                "claim", hash_surrogate(F.struct(*Entity._fields), "attempt")
            )
        )
        reserved_digests = union_tables(
            [original_digests, *(df.select("claim") for df in assigned)]
        )
        winners = (
            candidates.groupBy("claim")
            .agg(F.min("digest").alias("winner"))
            .join(reserved_digests, "claim", "anti")
        )
        outcomes = materialize(
            candidates.join(winners, "claim", "left").withColumn(
                "won", F.expr("digest <=> winner")
            )
        )
        assigned.append(outcomes.filter("won"))
        if (pending := outcomes.filter("NOT won")).isEmpty():
            return (
                union_tables(assigned).filter("attempt > 0").select("digest", "attempt")
            )
    raise RuntimeError(
        "the corpus has more entities of one kind than there are surrogates for them"
    )


def _replace_mentions(
    text: str, mentions: list[Mention], key: bytes, attempts: dict[bytes, int]
) -> tuple[str, list[tuple]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        if kind in SURROGATE_SUBSTITUTIONS:
            surrogate = SURROGATE_SUBSTITUTIONS[kind](key, value)
        else:
            entity = build_entity(key, kind, value)
            surrogate = generate_surrogate(entity, attempts.get(entity.digest, 0))
        replacement = match_original_format(text[start:end], kind, surrogate)
        parts += text[cursor:start], replacement
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
