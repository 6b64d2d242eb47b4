"""Serialization, parsing and diffing of recommendation lists in a key-value store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.records import USER_ITEM_KEY
from tastemill.functions.text import (
    ENTRY_SEPARATOR,
    entry_member,
    parse_entry_score,
    concat_entries,
    parse_list_key,
    format_list_entry,
    format_list_key,
)
from tastemill.operators.skew import lookup_join

# Key prefix shared by all user lists.
USER_KEY_PREFIX = "user:"


def to_kv_payload(
    ranked: DataFrame,
    key_col: str = "user_id",
    member_col: str = "item_id",
    prefix: str = "user",
) -> DataFrame:
    """Collapse top-k lists to ``key, value``, such as ``user:1`` and ``11:3.000000,13:2.000000``."""
    values = ranked.groupBy(key_col).agg(
        concat_entries("rank", format_list_entry(member_col, "score")).alias("value")
    )
    return values.select(format_list_key(prefix, key_col).alias("key"), "value")


def build_store_keys(
    ids: DataFrame, key_col: str = "user_id", prefix: str = "user"
) -> DataFrame:
    """Return the store ``key`` for each id in ``key_col``."""
    return ids.select(format_list_key(prefix, key_col).alias("key"))


def build_user_payload(users: DataFrame, lists: DataFrame) -> DataFrame:
    """Build the payload for exactly these users. Users without a list get a null, which deletes the stored list."""
    return build_store_keys(users).join(to_kv_payload(lists), "key", "left")


def filter_user_keys(content: DataFrame) -> DataFrame:
    """Keep the store rows that have a user key and add the parsed ``user_id``."""
    return content.withColumn("user_id", parse_list_key("user", "key")).filter(
        F.col("user_id").isNotNull()
    )


def parse_store_entries(content: DataFrame) -> DataFrame:
    """Explode user lists into ``key, user_id, position, entry, item_id``; ``item_id`` is null for invalid entries."""
    return (
        filter_user_keys(content)
        .filter("value != ''")
        .select(
            "key",
            "user_id",
            F.posexplode(F.split("value", ENTRY_SEPARATOR)).alias("position", "entry"),
        )
        .withColumns(
            {"position": F.col("position") + 1, "item_id": entry_member(F.col("entry"))}
        )
    )


def parse_stored_lists(content: DataFrame) -> DataFrame:
    """Return the valid entries as ``user_id, rank, item_id, score``. Invalid entries leave gaps in ``rank``."""
    return (
        parse_store_entries(content)
        .filter(F.col("item_id").isNotNull())
        .select(
            "user_id",
            F.col("position").alias("rank"),
            "item_id",
            parse_entry_score(F.col("entry")).alias("score"),
        )
    )


def invalid_store_entries(content: DataFrame) -> DataFrame:
    """Return ``key, position, entry`` for the entries that ``parse_stored_lists`` drops."""
    return (
        parse_store_entries(content)
        .filter(F.col("item_id").isNull())
        .select("key", "position", "entry")
    )


def diff_store(content: DataFrame, target: DataFrame) -> DataFrame:
    """Return the minimal changeset (``key, change, value``) that syncs the store's user keys with ``target``.

    ``change`` is ``insert``, ``update`` or ``delete``. Non-user keys are never modified.
    """
    stored = filter_user_keys(content).select("key", F.col("value").alias("stored"))
    change = (
        F.when(F.col("stored").isNull(), "insert")
        .when(F.col("value").isNull(), "delete")
        .otherwise("update")
    )
    changed = target.join(stored, "key", "full").filter(
        ~F.col("value").eqNullSafe(F.col("stored"))
    )
    return changed.select("key", change.alias("change"), "value")


def purged_payload(
    content: DataFrame, offered: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Rebuild the stored lists without invalid, duplicate, unavailable or already rated entries."""
    return (
        lookup_join(
            parse_store_entries(content), offered.select("item_id"), "item_id", "semi"
        )
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.min("position").alias("position"),
            F.min_by("entry", "position").alias("entry"),
        )
        .join(ratings, USER_ITEM_KEY, "anti")
        .groupBy("user_id")
        .agg(concat_entries("position", "entry").alias("value"))
        .select(format_list_key("user", "user_id").alias("key"), "value")
    )


def list_churn(lists: DataFrame, content: DataFrame) -> DataFrame:
    """Measure the overlap between the new and the stored list for each user who has both."""
    item_ids = F.array_compact(
        F.transform(F.split("value", ENTRY_SEPARATOR), entry_member)
    )
    old = filter_user_keys(content).select(
        "user_id", F.array_distinct(item_ids).alias("old")
    )
    new = lists.groupBy("user_id").agg(
        F.collect_list("item_id").alias("new"), F.min_by("item_id", "rank").alias("top")
    )
    joined = new.join(old, "user_id").filter(F.size("old") > 0)
    n_kept = F.size(F.array_intersect("old", "new"))
    return joined.select(
        "user_id",
        F.size("old").alias("n_old"),
        F.size("new").alias("n_new"),
        n_kept.alias("n_kept"),
        (n_kept / (F.size("old") + F.size("new") - n_kept)).alias("jaccard"),
        (F.get("old", 0) == F.col("top")).alias("same_top"),
    )


def audit_lists(content: DataFrame, users: DataFrame, offered: DataFrame) -> DataFrame:
    """Return ``user_id, status, n_items, n_available`` for every user in the store or in the distinct ``users``.

    ``n_items`` counts the distinct items in valid entries and ``n_available`` those also in ``offered``. The status
    is the first that applies: ``missing`` (no key), ``orphan`` (not in ``users``), ``empty``, ``broken`` (an invalid
    entry or a duplicate item), ``stale`` (an item not in ``offered``), otherwise ``ok``.
    """
    entries = F.split("value", ENTRY_SEPARATOR)
    lists = filter_user_keys(content).select(
        "user_id",
        F.when(F.col("value") == "", 0).otherwise(F.size(entries)).alias("n_entries"),
        F.array_distinct(F.array_compact(F.transform(entries, entry_member))).alias(
            "items"
        ),
    )
    exploded = lists.select(
        "user_id", "n_entries", F.explode_outer("items").alias("item_id")
    )
    flagged = lookup_join(
        exploded,
        offered.select("item_id", F.lit(True).alias("offered")),
        "item_id",
        "left",
    )
    counts = flagged.groupBy("user_id").agg(
        F.max("n_entries").alias("n_entries"),
        F.count("item_id").alias("n_items"),
        F.count("offered").alias("n_available"),
    )
    status = (
        F.when(F.isnull("n_entries"), "missing")
        .when(F.isnull("expected"), "orphan")
        .when(F.col("n_entries") == 0, "empty")
        .when(F.col("n_items") < F.col("n_entries"), "broken")
        .when(F.col("n_available") < F.col("n_items"), "stale")
        .otherwise("ok")
    )
    all_users = counts.join(
        users.select("user_id", F.lit(True).alias("expected")), "user_id", "full"
    )
    count_cols = (
        F.zeroifnull(name).cast("int").alias(name)
        for name in ("n_items", "n_available")
    )
    return all_users.select("user_id", status.alias("status"), *count_cols)
