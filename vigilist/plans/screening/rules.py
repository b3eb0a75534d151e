"""Screening rule performance metrics. Window functions here only run over pre-aggregated rows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from vigilist.functions.dates import truncate_to_day, timestamp_ntz_literal
from vigilist.functions.text import normalize_text, is_blank
from vigilist.operators.grouping import top_per_key
from vigilist.plans.screening.links import is_cleared, is_false_hit, is_true_hit


def result_counts() -> list[Column]:
    """Return the aggregate expressions for ``hits``, ``true_hits`` and ``false_hits``."""
    return [
        count("*").alias("hits"),
        count_if(is_true_hit()).alias("true_hits"),
        count_if(is_false_hit()).alias("false_hits"),
    ]


def false_hit_rate_by_rule(hits: DataFrame) -> DataFrame:
    """Compute hit counts by result and the false hit rate per rule, labeled with its most frequent name."""
    count_columns = ("hits", "true_hits", "false_hits", "cleared")
    most_frequent_first = when(
        isnotnull("rule_name"), struct(-col("hits"), "rule_name")
    )
    resolved_hits = col("true_hits") + col("false_hits")
    return (
        hits.groupBy("rule_id", "rule_name")
        .agg(*result_counts(), count_if(is_cleared()).alias("cleared"))
        .groupBy("rule_id")
        .agg(
            min_by("rule_name", most_frequent_first).alias("rule_name"),
            *[F.sum(name).alias(name) for name in count_columns]
        )
        .select(
            "rule_id",
            "rule_name",
            "hits",
            "true_hits",
            "false_hits",
            (col("hits") - resolved_hits).alias("open_hits"),
            "cleared",
            try_divide("false_hits", resolved_hits).alias("false_rate"),
        )
    )


def top_false_hit_names(hits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the watchlist names with the most false hits per rule, and their share of the rule's false hits."""
    false_hits = hits.filter(
        is_false_hit() & isnotnull("rule_id") & isnotnull("detected_name")
    )
    name_counts = false_hits.groupBy(
        "rule_id", normalize_text("detected_name").alias("name_key")
    ).count()
    rule_totals = name_counts.groupBy("rule_id").agg(F.sum("count").alias("of_rule"))
    top_names = top_per_key(
        name_counts, ["rule_id"], [desc("count"), "name_key"], top_n
    )
    return top_names.join(rule_totals, "rule_id").select(
        "rule_id",
        "place",
        "name_key",
        col("count").alias("false_hits"),
        (col("count") / col("of_rule")).alias("share"),
    )


def review_backlog(hits: DataFrame, now: datetime) -> DataFrame:
    """Count unreviewed hits by age bucket: one row per rule, plus a grand total row that is always present."""
    screened_at = col("screened_at")
    day_ago = timestamp_ntz_literal(now - timedelta(days=1))
    week_ago = timestamp_ntz_literal(now - timedelta(days=7))
    age_buckets = {
        "waiting": lit(True),
        "under_1d": screened_at > day_ago,
        "under_7d": (screened_at <= day_ago) & (screened_at > week_ago),
        "older": screened_at <= week_ago,
        "undated": screened_at.isNull(),
    }
    per_rule = (
        hits.filter(is_blank("manual_action"))
        .groupBy("rule_id")
        .agg(
            *[count_if(cond).alias(bucket) for bucket, cond in age_buckets.items()],
            F.min(screened_at).alias("oldest_at")
        )
    )
    total = per_rule.agg(
        *[coalesce(F.sum(bucket), lit(0)).alias(bucket) for bucket in age_buckets],
        F.min("oldest_at").alias("oldest_at")
    )
    return per_rule.select(lit("rule").alias("scope"), "*").unionByName(
        total.withColumn("scope", lit("all")), allowMissingColumns=True
    )


def volume_spikes(
    hits: DataFrame, baseline_days: int = 14, factor: int = 3, min_hits: int = 5
) -> DataFrame:
    """Compare each rule's daily hit count with its trailing average, skipping days without a full baseline window."""
    daily_counts = (
        hits.filter(isnotnull("rule_id") & isnotnull("screened_at"))
        .groupBy("rule_id", truncate_to_day("screened_at").alias("day"))
        .agg(count("*").alias("hits"))
    )
    first_evaluated_day = daily_counts.agg(
        date_add(F.min("day"), baseline_days)
    ).scalar()
    baseline_window = (
        Window.partitionBy("rule_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_hits = col("hits")
    trailing_hits = col("earlier")
    return (
        daily_counts.withColumn(
            "earlier", coalesce(F.sum("hits").over(baseline_window), lit(0))
        )
        .filter(col("day") >= first_evaluated_day)
        .withColumn("baseline", trailing_hits / baseline_days)
        .withColumn("ratio", try_divide("hits", "baseline"))
        .withColumn(
            "spike",
            (daily_hits >= min_hits)
            & (daily_hits * baseline_days > trailing_hits * factor),
        )
        .drop("earlier")
    )
