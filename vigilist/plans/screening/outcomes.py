"""Screening outcomes for payment messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from vigilist.functions.dates import truncate_to_day
from vigilist.functions.text import contains_any, normalize_text
from vigilist.operators.grouping import first_row_per_key
from vigilist.operators.joins import (
    fan_out_join,
    add_match_flag,
    having_partner,
    skew_join,
    union_all,
)
from vigilist.plans.screening.links import (
    MESSAGE_HEADER_COLUMNS,
    aggregate_hits_per_message,
    is_cleared,
    is_false_hit,
    is_true_hit,
    with_hit_join_key,
    with_message_join_key,
    has_same_reference,
)
from vigilist.plans.screening.transfers import message_transfers, transfer_parties
from vigilist.sources.scratch import pin

OUTCOMES_BY_SEVERITY = ("clear", "false", "open", "true")


def false_hit_payments(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Return messages with a false positive or cleared hit, and the list names that triggered those hits.

    Hits are aggregated to one row per reference before the join to messages. A per-message name array is
    only needed when a message also has false positives that match by id alone.
    """
    is_false_positive = coalesce(is_false_hit() | is_cleared(), lit(False))
    names = sort_array(
        collect_set(when(is_false_positive, normalize_text("detected_name")))
    )
    hit_summary = struct(
        count("*").alias("hits"),
        count_if(is_false_positive).alias("false_hits"),
        names.alias("names"),
    )
    messages = with_message_join_key(messages.select(*MESSAGE_HEADER_COLUMNS))
    hits = with_hit_join_key(hits)
    per_reference = hits.groupBy(col("txn_key").alias("ref_key")).agg(
        hit_summary.alias("by_reference")
    )
    per_id = (
        skew_join(
            hits.withColumnRenamed("origin_id", "message_id"), messages, ["message_id"]
        )
        .filter(~has_same_reference())
        .groupBy("message_id")
        .agg(hit_summary.alias("by_id"))
    )

    def get_summary_values(field: str, default: Column) -> list[Column]:
        return [
            coalesce(f"{summary_col}.{field}", default)
            for summary_col in ("by_reference", "by_id")
        ]

    names_by_reference, names_by_id = get_summary_values("names", array())
    merged_names = sort_array(array_union(names_by_reference, names_by_id))
    all_names = when(size(names_by_id) > 0, merged_names).otherwise(names_by_reference)
    return (
        skew_join(
            messages.join(per_id, "message_id", "left"),
            per_reference,
            ["ref_key"],
            "left",
        )
        .select(
            *MESSAGE_HEADER_COLUMNS,
            *[
                sum(get_summary_values(metric, lit(0))).alias(metric)
                for metric in ("hits", "false_hits")
            ],
            when(
                size(names_by_reference) + size(names_by_id) > 0,
                array_join(all_names, ";"),
            ).alias("false_names"),
        )
        .filter(col("false_hits") > 0)
    )


def triggering_parties(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Find the closest party by Levenshtein distance for each message and detected name, with no distance limit.

    Ties are broken by earliest transfer, then debtor first. Messages without parties are kept, with nulls.
    """
    named_hits = hits.filter(isnotnull("detected_name")).withColumns(
        {
            "name_key": normalize_text("detected_name"),
            "is_false": is_false_hit().eqNullSafe(True),
        }
    )
    alerts = pin(
        aggregate_hits_per_message(
            messages.select("message_id", "client_ref"),
            named_hits,
            by=["name_key", "is_false"],
            join=fan_out_join,
        )
        .groupBy("message_id", "name_key")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(col("hits") * col("is_false").cast("int")).alias("false_hits"),
        )
    )
    parties = transfer_parties(message_transfers(messages)).withColumnRenamed(
        "name_key", "party_key"
    )
    pairs = fan_out_join(
        alerts, pin(having_partner(parties, alerts, ["message_id"])), ["message_id"]
    )
    scored_pairs = pairs.withColumn(
        "distance", levenshtein("name_key", "party_key")
    ).drop("party_key")
    sort_order = [
        isnull("distance"),
        "distance",
        "transfer_no",
        col("role") != "debtor",
    ]
    best_matches = first_row_per_key(
        union_all([scored_pairs, alerts]), ["message_id", "name_key"], sort_order
    )
    return best_matches.select(
        *alerts.columns,
        "transfer_no",
        "role",
        "party",
        "distance",
        "currency",
        "amount",
    )


def message_outcomes(
    messages: DataFrame, hits: DataFrame, notes: Sequence[str]
) -> DataFrame:
    """Return the most severe outcome per message, and whether a clearing note in its payload contradicts it."""
    has_note = coalesce(contains_any("payload", notes), lit(False))
    get_rank = OUTCOMES_BY_SEVERITY.index
    severity = (
        when(is_true_hit(), get_rank("true"))
        .when(is_false_hit(), get_rank("false"))
        .otherwise(get_rank("open"))
    )
    default_outcomes = messages.select(
        "message_id",
        has_note.alias("has_note"),
        lit(0).alias("hits"),
        lit(get_rank("clear")).alias("severity"),
    )
    message_keys = messages.select("message_id", "client_ref")
    return (
        union_all(
            [
                default_outcomes,
                aggregate_hits_per_message(
                    message_keys, hits.withColumn("severity", severity), by=["severity"]
                ),
            ]
        )
        .groupBy("message_id")
        .agg(
            F.sum("hits").alias("hits"),
            get(lit(list(OUTCOMES_BY_SEVERITY)), F.max("severity")).alias("outcome"),
            F.max("last_screened_at").alias("last_screened_at"),
            bool_or("has_note").alias("has_note"),
        )
        .withColumn("note_conflict", col("has_note") & (col("outcome") != "false"))
    )


def daily_channel_hit_rate(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute the fraction of messages with a hit per day and channel, and the rolling seven-day rate."""
    dated_messages = with_message_join_key(
        messages.filter(isnotnull("created_at"))
    ).select(
        "message_id",
        "ref_key",
        truncate_to_day("created_at").alias("day"),
        normalize_text("channel").alias("channel_key"),
    )
    dated_messages = add_match_flag(
        dated_messages,
        hits.select(normalize_text("txn_ref").alias("ref_key")),
        ["ref_key"],
        "by_reference",
    )
    dated_messages = add_match_flag(
        dated_messages,
        hits.select(col("origin_id").alias("message_id")),
        ["message_id"],
        "by_id",
    )
    window_7d = (
        Window.partitionBy("channel_key").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return (
        dated_messages.groupBy("day", "channel_key")
        .agg(
            count("*").alias("message_count"),
            count_if(col("by_reference") | col("by_id")).alias("flagged"),
        )
        .withColumn("hit_rate", col("flagged") / col("message_count"))
        .withColumn(
            "hit_rate_7d",
            F.sum("flagged").over(window_7d) / F.sum("message_count").over(window_7d),
        )
    )


def whitelist_candidates(
    messages: DataFrame, hits: DataFrame, min_cleared: int = 2
) -> DataFrame:
    """Find (debtor, list name) pairs that analysts cleared in at least ``min_cleared`` messages and never confirmed.

    Debtors with too few messages overall cannot qualify and are filtered out first. Messages are aggregated by
    sender reference and debtor before the join to hits. To avoid double counting, matches by id add
    only the messages that were not already cleared by reference.
    """
    transfers = message_transfers(
        with_message_join_key(messages), "ref_key", "created_at"
    )
    debtors = transfers.select(
        "message_id",
        "ref_key",
        "created_at",
        normalize_text("debtor").alias("debtor_key"),
    )
    debtors = pin(debtors.distinct()).filter(isnotnull("debtor_key"))
    eligible_debtors = (
        debtors.groupBy("debtor_key").count().filter(col("count") >= min_cleared)
    )
    debtors = pin(skew_join(debtors, eligible_debtors, ["debtor_key"], "left_semi"))
    resolved_hits = hits.filter(
        isnotnull("detected_name") & (is_cleared() | is_true_hit())
    ).select(
        normalize_text("txn_ref").alias("ref_key"),
        col("origin_id").alias("message_id"),
        normalize_text("detected_name").alias("name_key"),
        is_cleared().eqNullSafe(True).alias("cleared"),
        is_true_hit().eqNullSafe(True).alias("confirmed"),
    )

    def aggregate_decisions(key: str) -> DataFrame:
        return resolved_hits.groupBy(key, "name_key").agg(
            *[bool_or(flag).alias(flag) for flag in ("cleared", "confirmed")]
        )

    debtors_per_reference = debtors.groupBy("ref_key", "debtor_key").agg(
        count("*").alias("messages"), F.max("created_at").alias("created_at")
    )
    by_reference = fan_out_join(
        debtors_per_reference, aggregate_decisions("ref_key"), ["ref_key"]
    )
    by_id = skew_join(debtors, aggregate_decisions("message_id"), ["message_id"])
    by_id = add_match_flag(
        by_id, resolved_hits.filter("cleared"), ["ref_key", "name_key"], "counted"
    )
    by_id = by_id.withColumn("messages", (~col("counted")).cast("bigint")).select(
        *by_reference.columns
    )
    return (
        by_reference.unionByName(by_id)
        .groupBy("debtor_key", "name_key")
        .agg(
            F.sum(when(col("cleared"), col("messages"))).alias("cleared_messages"),
            F.max(when(col("cleared"), col("created_at"))).alias("last_cleared_at"),
            bool_or("confirmed").alias("confirmed"),
        )
        .filter((col("cleared_messages") >= min_cleared) & ~col("confirmed"))
        .drop("confirmed")
    )
