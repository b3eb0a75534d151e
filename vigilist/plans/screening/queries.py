"""Screening investigation and reporting queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vigilist.plans.screening import (
    estimates,
    gaps,
    links,
    outcomes,
    resends,
    rules,
    search,
)
from vigilist.plans.sync.queries import main_changes
from vigilist.plans.sync.timeline import find_listing_gaps
from vigilist.plans.sync.trial import RUN_TIME
from vigilist.sources.tables import read_table, read_tables

HITS_SINCE = datetime(2026, 6, 15)
NOTES_SINCE = datetime(2026, 6, 20)


def recent_screening_hits(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HITS_SINCE,
    reference_text: str = search.CREDIT_TRANSFER,
    row_count: int = 100,
) -> DataFrame:
    """Return the latest credit transfers with their screening hits, matched by reference or message id."""
    messages, hits = read_tables(spark, data_dir, "messages", "screening_hits")
    return search.get_latest_messages_with_hits(
        search.recent_messages(messages, since, reference_text), hits, row_count
    )


def search_message_payloads(
    spark: SparkSession,
    data_dir: str,
    since: datetime = NOTES_SINCE,
    keywords: tuple[str, ...] = search.CLEARING_NOTES,
) -> DataFrame:
    """Search recent payloads for keywords (false hit and non-match notes by default), newest first."""
    return search.search_payloads(
        read_table(spark, data_dir, "messages"), since, keywords
    )


def search_table_inventory(
    spark: SparkSession,
    data_dir: str,
    keywords: tuple[str, ...] = search.SCREENING_TABLE_KEYWORDS,
) -> DataFrame:
    """Find tables whose names suggest that they contain screening results."""
    return search.search_inventory(
        read_table(spark, data_dir, "sync_settings"), keywords
    )


def message_hit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the full message history to hits on either join key, keeping messages without hits."""
    return links.message_hit_pairs(
        *read_tables(spark, data_dir, "messages", "screening_hits")
    )


def hit_link_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits that match no message, multiple messages, or a different message on each join key."""
    return links.find_unmatched_or_ambiguous_hits(
        *read_tables(spark, data_dir, "messages", "screening_hits")
    )


def false_hit_payments(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HITS_SINCE,
    reference_text: str = search.CREDIT_TRANSFER,
) -> DataFrame:
    """Return all recent credit transfers with a false positive, and the names that triggered it."""
    messages, hits = read_tables(spark, data_dir, "messages", "screening_hits")
    return outcomes.false_hit_payments(
        search.recent_messages(messages, since, reference_text), hits
    )


def hit_triggering_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify what triggered each hit by finding the payment's transfer and party closest to the detected name."""
    return outcomes.triggering_parties(
        *read_tables(spark, data_dir, "messages", "screening_hits")
    )


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one screening outcome per message, flagging clearing notes that the screening log does not support."""
    return outcomes.message_outcomes(
        *read_tables(spark, data_dir, "messages", "screening_hits"),
        search.CLEARING_NOTES
    )


def daily_channel_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of payments flagged by screening per day and channel, and the rolling seven-day rate."""
    return outcomes.daily_channel_hit_rate(
        *read_tables(spark, data_dir, "messages", "screening_hits")
    )


def whitelist_candidates(
    spark: SparkSession, data_dir: str, min_cleared: int = 2
) -> DataFrame:
    """Find (debtor, list name) pairs to exempt from alerts because they were repeatedly cleared and never confirmed."""
    return outcomes.whitelist_candidates(
        *read_tables(spark, data_dir, "messages", "screening_hits"), min_cleared
    )


def false_hit_rate_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of false positives among each screening rule's hits."""
    return rules.false_hit_rate_by_rule(read_table(spark, data_dir, "screening_hits"))


def top_false_hit_names(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the list names that cause the most false positives for each rule."""
    return rules.top_false_hit_names(
        read_table(spark, data_dir, "screening_hits"), top_n
    )


def review_backlog_age(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Summarize hits pending manual review by rule and age, with a grand total."""
    return rules.review_backlog(read_table(spark, data_dir, "screening_hits"), now)


def rule_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits per rule, flagging spikes relative to the preceding two weeks."""
    return rules.volume_spikes(read_table(spark, data_dir, "screening_hits"))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that duplicate an earlier message under a new id."""
    return resends.resent_messages(read_table(spark, data_dir, "messages"))


def listing_gap_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap between a main list entry's removal and restoration, with payments naming it in that gap."""
    log, messages, hits = read_tables(
        spark, data_dir, "main_log_archive", "messages", "screening_hits"
    )
    return gaps.payments_in_gaps(find_listing_gaps(log), messages, hits)


def approx_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parties screened each day and over the trailing 30 days."""
    return estimates.distinct_parties(read_table(spark, data_dir, "messages"))


def approx_screening_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail message-to-hit latency per channel."""
    return estimates.screening_delay(
        *read_tables(spark, data_dir, "messages", "screening_hits")
    )


def approx_frequent_hit_names(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find list names that account for a large share of all hits, with approximate counts."""
    return estimates.frequent_names(
        read_table(spark, data_dir, "screening_hits"), share
    )
