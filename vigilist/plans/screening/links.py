"""Joins between screening hits and messages on sender reference or message id.

Either join key may be null or unmatched, the two may match different messages, and a placeholder reference
can be shared by a large fraction of all messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from vigilist.functions.text import normalize_text, is_one_of
from vigilist.operators.joins import (
    Join,
    join_on_any_key,
    anti_join_on_any_key,
    skew_join,
)

JOIN_KEY_PAIRS = (("ref_key", "txn_key"), ("message_id", "origin_id"))
HIT_DETAIL_COLUMNS = (
    "hit_result",
    "detected_name",
    "rule_id",
    "rule_name",
    "manual_action",
)
MESSAGE_HEADER_COLUMNS = ("message_id", "client_ref", "channel", "created_at")


def is_true_hit() -> Column:
    return is_one_of("hit_result", "True")


def is_false_hit() -> Column:
    return is_one_of("hit_result", "False")


def is_cleared() -> Column:
    """Return whether an analyst marked the hit as a non-match, regardless of ``hit_result``."""
    return is_one_of("manual_action", "Not Match")


def with_message_join_key(messages: DataFrame) -> DataFrame:
    return messages.withColumn("ref_key", normalize_text("client_ref"))


def with_hit_join_key(hits: DataFrame) -> DataFrame:
    return hits.withColumn("txn_key", normalize_text("txn_ref"))


def has_same_reference() -> Column:
    """Return whether a message and a hit have the same reference. The result is never null."""
    return coalesce(col("ref_key") == col("txn_key"), lit(False))


def message_hit_pairs(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join messages to hits and record which key matched. A message without hits appears once."""
    has_same_id = col("message_id") == col("origin_id")
    matched_by = (
        when(has_same_reference() & has_same_id, "both")
        .when(has_same_reference(), "reference")
        .when(has_same_id, "id")
    )
    headers = with_message_join_key(messages.select(*MESSAGE_HEADER_COLUMNS))
    pairs = join_on_any_key(
        headers,
        with_hit_join_key(hits),
        JOIN_KEY_PAIRS,
        keep_unmatched=True,
        unique_key="message_id",
    )
    return pairs.select(
        *MESSAGE_HEADER_COLUMNS,
        matched_by.alias("matched_by"),
        *HIT_DETAIL_COLUMNS,
        "screened_at"
    )


def messages_without_hits(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the rows with no matching hit. ``df`` must contain ``message_id`` and ``client_ref``."""
    return anti_join_on_any_key(
        with_message_join_key(df), with_hit_join_key(hits), JOIN_KEY_PAIRS
    ).select(*df.columns)


def aggregate_hits_per_message(
    messages: DataFrame, hits: DataFrame, by: Sequence[str] = (), join: Join = skew_join
) -> DataFrame:
    """Join each message to partial aggregates of its hits: the ``by`` columns, ``hits`` and ``last_screened_at``.

    A message's partial aggregates are disjoint, so grouping by message gives exact totals. Hits are aggregated
    *before* the join to avoid a row explosion when many messages and many hits share a reference.
    Messages without hits are dropped. If ``by`` can have high cardinality within one reference, pass
    ``fan_out_join`` as ``join``.
    """
    aggregations = (
        count("*").alias("hits"),
        F.max("screened_at").alias("last_screened_at"),
    )
    messages = with_message_join_key(messages)
    hits = with_hit_join_key(hits)
    per_reference = hits.groupBy(col("txn_key").alias("ref_key"), *by).agg(
        *aggregations
    )
    per_id = hits.groupBy(col("origin_id").alias("message_id"), "txn_key", *by).agg(
        *aggregations
    )

    by_reference = join(messages, per_reference, ["ref_key"])
    by_id_only = (
        skew_join(per_id, messages, ["message_id"])
        .filter(~has_same_reference())
        .drop("txn_key")
    )
    return by_reference.unionByName(by_id_only).drop("ref_key")


def find_unmatched_or_ambiguous_hits(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Find hits that do not match exactly one message, with the match result for each join key."""
    messages = with_message_join_key(messages)
    per_reference = messages.groupBy(col("ref_key").alias("txn_key")).agg(
        count("*").alias("ref_messages")
    )
    per_id = messages.select(
        col("message_id").alias("origin_id"), "ref_key", lit(True).alias("id_found")
    )
    joined = skew_join(
        skew_join(with_hit_join_key(hits), per_reference, ["txn_key"], "left"),
        per_id,
        ["origin_id"],
        "left",
    )

    ref_messages = col("ref_messages")
    id_found = col("id_found")
    fault = (
        when(isnull("txn_ref") & isnull("origin_id"), "no_keys")
        .when(~id_found & (ref_messages == 0), "no_message")
        .when(id_found & (ref_messages > 0) & ~has_same_reference(), "keys_disagree")
        .when(~id_found & (ref_messages > 1), "ambiguous")
    )
    return (
        joined.fillna({"ref_messages": 0, "id_found": False})
        .select(*hits.columns, "ref_messages", "id_found", fault.alias("fault"))
        .filter(isnotnull("fault"))
    )
