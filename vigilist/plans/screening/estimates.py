"""Approximate metrics using mergeable sketches, which need one pass and shuffle a fixed amount of data per task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from vigilist.functions.dates import truncate_to_day, micros_between
from vigilist.functions.text import normalize_text
from vigilist.plans.screening.transfers import message_transfers, transfer_parties

# 2**14 registers give HyperLogLog a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a reported quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

# Per-task sketches are first merged into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def distinct_parties(messages: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct party counts for each day with at least one party."""
    parties = transfer_parties(
        message_transfers(messages.filter(isnotnull("created_at")), "created_at")
    )
    daily_sketches = parties.groupBy(
        truncate_to_day("created_at").alias("seen_on")
    ).agg(hll_sketch_agg("name_key", _REGISTER_BITS).alias("sketch"))
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("seen_on", "age").alias("day"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
                "parties"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("parties_30d"),
        )
        .filter(isnotnull("parties"))
    )


def screening_delay(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Estimate per-channel quantiles of message-to-hit latency in microseconds, joining on message id."""
    dated_messages = messages.filter(isnotnull("created_at")).withColumnRenamed(
        "message_id", "origin_id"
    )
    delay = micros_between("created_at", "screened_at")
    return (
        hits.filter(isnotnull("screened_at"))
        .join(dated_messages, "origin_id")
        .groupBy(normalize_text("channel").alias("channel_key"))
        .agg(
            count("*").alias("hits"),
            F.max(delay).alias("max_us"),
            percentile_approx(
                delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def frequent_names(hits: DataFrame, share: float = 0.002) -> DataFrame:
    """Find list names that account for more than ``share`` of all hits, excluding any below half that share.

    A frequent-items sketch of size M has a count error of at most 3.5 / M of the rows. The sketch is sized to
    keep that error below ``share / 4``, and the reporting threshold is ``0.75 * share``.
    """
    max_items_tracked = lit(math.ceil(16 / share))
    top_k = lit(math.ceil(2 / share))
    sketches = (
        hits.filter(isnotnull("detected_name"))
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            call_function(
                "approx_top_k_accumulate",
                normalize_text("detected_name"),
                max_items_tracked,
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_hits"),
    )
    return (
        merged.select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_hits",
        )
        .filter(col("count") >= col("total_hits") * (0.75 * share))
        .select(col("item").alias("name_key"), col("count").alias("hits"), "total_hits")
    )
