"""Streaming jobs for payment messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    lower,
    when,
)

from vigilist.functions.dates import truncate_to_day
from vigilist.functions.flags import is_active
from vigilist.functions.text import contains_any, normalize_text, occurrences
from vigilist.plans.screening.transfers import message_parties
from vigilist.sources.scratch import pin
from vigilist.streaming.jobs import AppendJob

STORED = "stored"


def build_message_intake_job(messages: DataFrame, folder: str) -> AppendJob:
    """Build a job that ingests every message in full and adds a validation ``status``.

    Valid messages go to ``table/shelf=stored``, partitioned by creation date however late they arrive.
    Invalid messages go to ``table/shelf=quarantine``. A single sink commits both atomically.
    """
    status = (
        when(isnull("created_at"), "no_time")
        .when(isnull("payload") | (col("payload") == ""), "no_payload")
        .when(~col("payload").contains("</Document>"), "cut_off")
        .otherwise(STORED)
    )
    is_valid = col("status") == STORED
    routed_messages = messages.withColumn("status", status).withColumns(
        {
            "shelf": when(is_valid, STORED).otherwise("quarantine"),
            "day": when(is_valid, truncate_to_day("created_at")),
        }
    )
    return AppendJob(routed_messages, folder, partition_by=("shelf", "day"))


def count_ingested_messages(ingested_messages: DataFrame) -> DataFrame:
    """Count ingested messages and payload characters by creation date and status."""
    return ingested_messages.groupBy(
        truncate_to_day("created_at").alias("day"), "status"
    ).agg(
        count("*").alias("message_count"),
        F.sum(coalesce(length("payload"), lit(0))).alias("payload_chars"),
    )


def keyword_alerts(
    messages: DataFrame, keywords: Sequence[str], folder: str
) -> AppendJob:
    """Build a job that emits one alert per message and payload keyword (case-insensitive), with an occurrence count."""
    occurrence_count = occurrences(lower("payload"), lower("keyword"))
    alerts = (
        messages.filter(contains_any("payload", keywords))
        .withColumn("keyword", explode(lit(list(keywords))))
        .select(
            "message_id",
            "keyword",
            occurrence_count.alias("occurrences"),
            "client_ref",
            "created_at",
        )
        .filter(col("occurrences") > 0)
    )
    return AppendJob(alerts, folder)


def listed_parties(messages: DataFrame, entries: DataFrame, folder: str) -> AppendJob:
    """Build a job that emits one match per message, party and watchlist on which that party is active.

    The watchlists are snapshotted when the job is built, so rebuild and restart it after a sync.
    """
    active_names = (
        entries.filter(is_active())
        .groupBy(normalize_text("name").alias("name_key"), "list_name")
        .agg(count("*").alias("entries"), F.min("entry_id").alias("first_entry_id"))
    )
    matches = message_parties(messages, "created_at").join(
        pin(active_names), "name_key"
    )
    return AppendJob(
        matches.select("message_id", *active_names.columns, "created_at"), folder
    )
