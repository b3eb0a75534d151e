"""Streaming jobs for screening hits. No watermark is set, so late-arriving hits are never dropped."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull

from vigilist.functions.dates import (
    truncate_to_hour,
    to_micros,
    micros_between,
    time_bucket,
)
from vigilist.functions.text import normalize_text
from vigilist.operators.joins import having_partner
from vigilist.plans.screening.links import is_false_hit
from vigilist.plans.screening.rules import result_counts
from vigilist.sources.upsert_table import UpsertTable
from vigilist.streaming.jobs import AppendJob, UpsertJob

HOURLY_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "rule_id": "bigint",
    "hits": "bigint",
    "true_hits": "bigint",
    "false_hits": "bigint",
}
BURST_SCHEMA = {
    "name_key": "string",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "hits": "bigint",
    "false_hits": "bigint",
}


def distinct_hits(hits: DataFrame, folder: str) -> AppendJob:
    """Build a job that deduplicates hits. State retains every distinct hit, so use the RocksDB state store.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hit would be shuffled
    to one task. To limit this skew, each task first deduplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return AppendJob(
        hits.mapInArrow(deduplicate_batches, hits.schema).dropDuplicates(), folder
    )


def build_hourly_rule_hits_job(hits: DataFrame, folder: str) -> UpsertJob:
    """Build a job that counts hits per hour and rule, one state row each. Late hits update their event-time hour."""
    valid_hits = hits.filter(isnotnull("screened_at"))
    counts = valid_hits.groupBy(
        truncate_to_hour("screened_at").alias("hour_start"), "rule_id"
    ).agg(*result_counts())
    return UpsertJob(counts, folder, HOURLY_SCHEMA, keys=("hour_start", "rule_id"))


def extend_bursts(hits: DataFrame, bursts: UpsertTable, gap: timedelta) -> DataFrame:
    """Merge new hits into the stored bursts and return all bursts of the affected names.

    Hits in the same time bucket of width ``gap`` always share a burst, so they are pre-aggregated per bucket.
    Even for a hot key, the window partition then holds only about two rows per time bucket.
    """
    bucket_counts = (
        hits.filter(isnotnull("detected_name") & isnotnull("screened_at"))
        .groupBy(
            normalize_text("detected_name").alias("name_key"),
            time_bucket("screened_at", gap),
        )
        .agg(
            F.min("screened_at").alias("first_at"),
            F.max("screened_at").alias("last_at"),
            count("*").alias("hits"),
            count_if(is_false_hit()).alias("false_hits"),
        )
        .select(*BURST_SCHEMA)
    )
    name_window = Window.partitionBy("name_key").orderBy("first_at")
    previous_end = F.max("last_at").over(
        name_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucket_counts.unionByName(
            having_partner(bursts.read(), bucket_counts, ["name_key"])
        )
        .withColumn(
            "after_pause", micros_between(previous_end, "first_at") > to_micros(gap)
        )
        .withColumn("burst", count_if("after_pause").over(name_window))
        .groupBy("name_key", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("hits").alias("hits"),
            F.sum("false_hits").alias("false_hits"),
        )
        .drop("burst")
    )


def build_hit_bursts_job(
    hits: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
) -> UpsertJob:
    """Build a job that sessionizes each detected name's hits into bursts, split by inactivity longer than ``gap``.

    A late hit may merge two bursts. The stored bursts are the job's only state. Spark's session windows
    would either drop late hits or re-emit every burst with each batch.
    """
    return UpsertJob(
        hits,
        folder,
        BURST_SCHEMA,
        keys=("name_key",),
        changed_rows=partial(extend_bursts, gap=gap),
    )
