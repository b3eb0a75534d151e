"""Search queries used to start an investigation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lower

from vigilist.functions.dates import timestamp_ntz_literal
from vigilist.functions.text import contains_any, is_one_of
from vigilist.operators.joins import join_on_any_key, skew_join
from vigilist.plans.screening.links import (
    HIT_DETAIL_COLUMNS,
    JOIN_KEY_PAIRS,
    with_hit_join_key,
    with_message_join_key,
)

CREDIT_TRANSFER = "pacs.008"

# Notes that reviewers add to a payload when they clear an alert.
CLEARING_NOTES = ("false hit", "not match")

# Keywords in the names of tables that may contain screening results.
SCREENING_TABLE_KEYWORDS = ("aml", "screen", "hit", "patriot")


def is_since(start: datetime) -> Column:
    return col("created_at") >= timestamp_ntz_literal(start)


def recent_messages(
    messages: DataFrame, since: datetime, reference_text: str
) -> DataFrame:
    """Return messages created at or after ``since`` whose reference contains ``reference_text``."""
    return messages.filter(
        is_since(since) & contains_any("client_ref", [reference_text])
    )


def get_latest_messages_with_hits(
    messages: DataFrame, hits: DataFrame, row_count: int
) -> DataFrame:
    """Left join messages to their hits and return the latest ``row_count`` rows, newest first.

    Every message produces at least one row, so only the latest ``row_count`` messages can contribute.
    The cutoff is computed from the timestamp and id alone and then pushed down to the scan as a filter,
    which avoids reading the payloads of older messages.
    """
    newest_first = [desc("created_at"), "message_id"]
    sorted_keys = (
        messages.filter(isnotnull("created_at"))
        .select("created_at", "message_id")
        .orderBy(*newest_first)
    )
    cutoff_row = (
        sorted_keys.limit(row_count).orderBy("created_at", desc("message_id")).first()
    )
    cutoff_ts, cutoff_id = cutoff_row or (datetime.max, 0)
    in_top_n = is_since(cutoff_ts) & (
        (col("created_at") > timestamp_ntz_literal(cutoff_ts))
        | (col("message_id") <= cutoff_id)
    )
    # The limit drops no rows; it gives Spark a size estimate for this side of the joins.
    latest_messages = (
        with_message_join_key(messages.filter(in_top_n))
        .orderBy(*newest_first)
        .limit(row_count)
    )

    row_order = [*newest_first, *HIT_DETAIL_COLUMNS]
    message_keys = latest_messages.select("message_id", "ref_key", "created_at")
    matches = join_on_any_key(
        message_keys, with_hit_join_key(hits), JOIN_KEY_PAIRS, join=skew_join
    )
    top_matches = (
        matches.orderBy(*row_order)
        .limit(row_count)
        .select("message_id", *HIT_DETAIL_COLUMNS)
    )
    joined = latest_messages.join(top_matches, "message_id", "left").select(
        *messages.columns, *HIT_DETAIL_COLUMNS
    )
    return joined.orderBy(*row_order).limit(row_count)


def search_payloads(
    messages: DataFrame, since: datetime, keywords: Sequence[str]
) -> DataFrame:
    """Return messages created at or after ``since`` whose payload contains any keyword, newest first."""
    matches = messages.filter(is_since(since) & contains_any("payload", keywords))
    # A global sort samples its input first. Shuffling before the sort avoids scanning all payloads twice.
    return (
        matches.select("client_ref", "created_at", "payload")
        .hint("rebalance")
        .orderBy(desc("created_at"))
    )


def search_inventory(settings: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the table names in the inventory that contain any keyword, sorted by name."""
    matches = settings.filter(
        is_one_of("module", "table_inventory") & contains_any("setting_key", keywords)
    )
    return matches.select(col("setting_key").alias("table_name")).orderBy(
        lower("table_name")
    )
