"""Join the message and hit streams on either reference or message id, using a single equi-join."""

import json
import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from vigilist.functions.dates import utc_to_instant, time_bucket
from vigilist.operators.joins import LANE_SIZE, fan_out_join, union_all
from vigilist.plans.screening.links import (
    with_hit_join_key,
    with_message_join_key,
    has_same_reference,
)
from vigilist.session import get_shuffle_partitions
from vigilist.sources.files import Folder
from vigilist.streaming.jobs import AppendJob, HistoryJob, StreamJob

_HIT_COLUMNS = ("screened_at", "rule_id", "detected_name", "hit_result")
_PAIR_COLUMNS = ("message_id", "created_at", *_HIT_COLUMNS)
_JOIN_KEY = ("by_reference", "link", "lane", "slot")
# Expected worst-case fraction of rows that share a single join key.
_HOT_KEY_FRACTION = 1 / 3
# Placeholder references are common, and hit volume is low enough to replicate this many times even on a small cluster.
_MIN_REFERENCE_SALT_BUCKETS = 8


def estimate_salt_buckets(num_tasks: int) -> int:
    """Return the number of salt buckets that minimizes the load on the busiest task.

    That task processes one bucket of a hot key, which shrinks with more buckets, plus an even share of the
    replicated rows, which grows with more buckets. The total is smallest when the two are equal.
    """
    return math.ceil(math.sqrt(num_tasks * _HOT_KEY_FRACTION))


def _load_or_init_salt_buckets(
    job_folder: Folder, bucket_counts: Sequence[int]
) -> list[int]:
    """Load the salt bucket counts, persisting them on the job's first run.

    The join state is keyed by salt, so changing the counts later would lose pairs.
    """
    if not job_folder.has("lanes.json"):
        job_folder.publish_text("lanes.json", json.dumps(list(bucket_counts)))
    return json.loads(job_folder.read_text("lanes.json"))


def _explode_join_keys(
    df: DataFrame, reference_col: str, message_id_col: str
) -> DataFrame:
    """Explode each row into one row per non-null join key (reference and message id), stored in ``link``."""

    def build_key_struct(by_reference: bool, value: Column) -> Column:
        return struct(lit(by_reference).alias("by_reference"), value.alias("link"))

    join_keys = array(
        build_key_struct(True, col(reference_col)),
        build_key_struct(False, col(message_id_col).cast("string")),
    )
    return df.select("*", inline(join_keys)).filter(isnotnull("link"))


def _salt_join_keys(
    keyed_df: DataFrame, num_buckets: Column, is_crowd: Column
) -> DataFrame:
    """Hash rows on the potentially skewed side (``is_crowd``) to one salt bucket; replicate the rest to all buckets."""
    hashed_salt = array(pmod(F.hash(*keyed_df.columns), num_buckets))
    all_salts = sequence(lit(0), num_buckets - 1)
    return keyed_df.withColumn(
        "lane", explode(when(is_crowd, hashed_salt).otherwise(all_salts))
    )


def _prepare_messages_for_join(messages_df: DataFrame) -> DataFrame:
    event_time_df = messages_df.select(
        "message_id",
        "ref_key",
        "created_at",
        utc_to_instant("created_at").alias("sent"),
        "slot",
    )
    return _explode_join_keys(event_time_df, "ref_key", "message_id")


def _prepare_hits_for_join(hits_df: DataFrame) -> DataFrame:
    """Explode each hit by join key and by the two time buckets that can contain its messages."""
    time_buckets = explode(array(col("slot") - 1, "slot")).alias("slot")
    event_time_df = hits_df.select(
        "origin_id",
        "txn_key",
        *_HIT_COLUMNS,
        utc_to_instant("screened_at").alias("raised"),
        time_buckets
    )
    return _explode_join_keys(event_time_df, "txn_key", "origin_id")


def _join_batch_with_history(
    batch: DataFrame, earlier: DataFrame, within: timedelta
) -> DataFrame:
    """Return the message-hit pairs that have at least one side in the current micro-batch."""
    batch_row_count, min_time_bucket, max_time_bucket = batch.agg(
        F.count("*"), F.min("slot") - 1, F.max("slot") + 1
    ).first()
    history_df = earlier.filter(col("slot").between(min_time_bucket, max_time_bucket))
    # Join new messages with all hits, and historical messages with new hits.
    message_dfs, hit_dfs = [], []
    for join_index, (messages, hits) in enumerate(
        [(batch, batch.union(history_df)), (history_df, batch)]
    ):
        message_dfs.append(
            _prepare_messages_for_join(
                messages.filter(isnotnull("created_at"))
            ).withColumn("meeting", lit(join_index))
        )
        hit_dfs.append(
            _prepare_hits_for_join(hits.filter(isnotnull("screened_at"))).withColumn(
                "meeting", lit(join_index)
            )
        )

    # A key is hot once it produces more pairs than the batch has rows per task.
    salt_bucket_size = min(
        batch_row_count // get_shuffle_partitions(batch.sparkSession) + 1, LANE_SIZE
    )
    joined_df = fan_out_join(
        union_all(message_dfs),
        union_all(hit_dfs),
        ["link", "by_reference", "slot", "meeting"],
        salt_bucket_size,
    )
    in_time_range = col("screened_at").between(
        col("created_at"), col("created_at") + lit(within)
    )
    return joined_df.filter(
        in_time_range & (col("by_reference") | ~has_same_reference())
    ).select(*_PAIR_COLUMNS)


def _join_streams_with_watermark(
    messages_df: DataFrame,
    hits_df: DataFrame,
    within: timedelta,
    max_lateness: str | None,
    reference_lanes: int,
    id_lanes: int,
) -> DataFrame:
    """Pair messages and hits in a stream-stream join. If ``max_lateness`` is set, a watermark evicts old state."""
    num_buckets = when(col("by_reference"), reference_lanes).otherwise(id_lanes)
    messages_df = _salt_join_keys(
        _prepare_messages_for_join(messages_df),
        num_buckets,
        is_crowd=col("by_reference"),
    )
    hits_df = _salt_join_keys(
        _prepare_hits_for_join(hits_df), num_buckets, is_crowd=~col("by_reference")
    )
    if max_lateness:
        messages_df, hits_df = messages_df.withWatermark(
            "sent", max_lateness
        ), hits_df.withWatermark("raised", max_lateness)

    key_conditions = [messages_df[column] == hits_df[column] for column in _JOIN_KEY]
    in_time_range = col("raised").between(col("sent"), col("sent") + lit(within))
    is_not_duplicate = messages_df["by_reference"] | ~has_same_reference()
    return messages_df.join(
        hits_df, [*key_conditions, in_time_range, is_not_duplicate]
    ).select(*_PAIR_COLUMNS)


def message_hit_pairs(
    messages: DataFrame,
    hits: DataFrame,
    folder: str,
    within: timedelta = timedelta(hours=1),
    max_lateness: str | None = None,
    reference_lanes: int | None = None,
    id_lanes: int | None = None,
) -> StreamJob:
    """Build a job that pairs each message with the hits that follow it ``within`` a given time.

    The join key includes a time bucket, so a hit is compared with two buckets instead of its key's full history.

    By default every row is stored once in a Parquet history, so no pair is ever lost. Each micro-batch is joined
    with the history for its time range, and only the keys that are hot in that join are salted.

    Setting ``max_lateness`` (e.g. '4 days') adds a watermark that bounds the streaming state and drops later
    rows. It must be set from the first run. The state layout is fixed before any hot keys are known, so the
    messages of every reference and time bucket are salted across ``reference_lanes`` buckets, at the cost of
    replicating each hit to all of them. ``id_lanes`` does the same for the distinct hits of one message. Both
    affect performance only, and by default scale with the square root of the session's shuffle partition count.
    A job with existing streaming state keeps using the stream-stream join.
    """
    estimated_buckets = estimate_salt_buckets(
        get_shuffle_partitions(messages.sparkSession)
    )
    bucket_settings = (
        reference_lanes,
        max(estimated_buckets, _MIN_REFERENCE_SALT_BUCKETS),
    ), (id_lanes, estimated_buckets)
    bucket_counts = [
        default if count is None else count for count, default in bucket_settings
    ]
    if min(bucket_counts) < 1:
        raise ValueError("each key needs at least one lane")
    messages_df = with_message_join_key(
        messages.filter(isnotnull("created_at"))
    ).select(
        "message_id",
        "ref_key",
        "created_at",
        time_bucket("created_at", within).alias("slot"),
    )
    hits_df = with_hit_join_key(hits.filter(isnotnull("screened_at"))).select(
        "origin_id",
        "txn_key",
        *_HIT_COLUMNS,
        time_bucket("screened_at", within).alias("slot")
    )

    job_folder = Folder(messages.sparkSession, folder)
    if max_lateness and job_folder.has("history"):
        raise ValueError(
            "a job that was started without max_lateness needs a new folder to get one"
        )
    if max_lateness or job_folder.has("lanes.json"):
        return AppendJob(
            _join_streams_with_watermark(
                messages_df,
                hits_df,
                within,
                max_lateness,
                *_load_or_init_salt_buckets(job_folder, bucket_counts)
            ),
            folder,
        )
    events_df = union_all([messages_df, hits_df])
    return HistoryJob(
        events_df,
        folder,
        events_df.select(*_PAIR_COLUMNS).schema,
        partial(_join_batch_with_history, within=within),
    )
