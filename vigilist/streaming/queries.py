"""Queries that replay stored tables through the streaming jobs and return each job's final output."""

from pyspark.sql import DataFrame, SparkSession

from vigilist.functions.text import normalize_text
from vigilist.plans.screening.search import CLEARING_NOTES
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import read_table
from vigilist.sources.watchlists import MAIN
from vigilist.streaming import hits, messages, names, pairs
from vigilist.streaming.replay import Replay


def stream_message_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages partitioned by day, quarantine invalid ones, and count the rows written."""
    replay = Replay(spark, data_dir)
    ingested_df = replay.run(
        messages.build_message_intake_job(
            replay.stream("messages"), replay.folder("intake")
        )
    )
    return messages.count_ingested_messages(ingested_df)


def stream_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming payload that mentions a false hit or a non-match."""
    replay = Replay(spark, data_dir)
    return replay.run(
        messages.keyword_alerts(
            replay.stream("messages"), CLEARING_NOTES, replay.folder("alerts")
        )
    )


def stream_listed_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parties of incoming payments that are active on either watchlist."""
    replay = Replay(spark, data_dir)
    entries_df = read_table(spark, data_dir, "list_entries")
    return replay.run(
        messages.listed_parties(
            replay.stream("messages"), entries_df, replay.folder("matches")
        )
    )


def stream_message_hit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming messages with the hits that follow within an hour, on either reference or message id."""
    replay = Replay(spark, data_dir)
    messages_df = replay.stream("messages", without=["payload"])
    hits_df = replay.stream("screening_hits")
    return replay.run(
        pairs.message_hit_pairs(messages_df, hits_df, replay.folder("pairs"))
    )


def stream_distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate screening hits, which the log can deliver more than once."""
    replay = Replay(spark, data_dir)
    return replay.run(
        hits.distinct_hits(replay.stream("screening_hits"), replay.folder("distinct"))
    )


def stream_hourly_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hourly counts of true and false hits for each screening rule."""
    replay = Replay(spark, data_dir)
    return replay.run(
        hits.build_hourly_rule_hits_job(
            replay.stream("screening_hits"), replay.folder("counts")
        )
    )


def stream_hit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the hits on each watchlist name into bursts, so that an alert storm is reviewed only once."""
    replay = Replay(spark, data_dir)
    return replay.run(
        hits.build_hit_bursts_job(
            replay.stream("screening_hits"), replay.folder("bursts")
        )
    )


def stream_main_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming names into the main list's feed group, without deleting any, and return its entries."""
    strength_mask = read_settings(
        read_table(spark, data_dir, "sync_settings")
    ).strength_mask
    entries_df = MAIN.entries_in(read_table(spark, data_dir, "list_entries"))
    replay = Replay(spark, data_dir)
    feed_names_df = replay.stream("feed_names")
    upserted_df = replay.run(
        names.build_main_list_upsert_job(
            feed_names_df, entries_df, strength_mask, replay.folder("list")
        ),
        names.build_name_quarantine_job(feed_names_df, replay.folder("quarantine")),
    )
    return upserted_df.select(
        "entry_id",
        "entity_ref",
        normalize_text("name").alias("name_key"),
        "version",
        "del_flag",
    )
