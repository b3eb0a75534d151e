"""Payments made between an entry's removal from the main list and its restoration by a later sync."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from vigilist.functions.text import normalize_text
from vigilist.operators.joins import (
    fan_out_join,
    add_match_flag,
    having_partner,
    lacking_partner,
    union_all,
)
from vigilist.plans.screening.links import (
    JOIN_KEY_PAIRS,
    with_hit_join_key,
    with_message_join_key,
)
from vigilist.plans.screening.transfers import message_transfers
from vigilist.sources.scratch import pin

_GAP_KEYS = ["entry_id", "removed_at"]


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(to_date(timestamp_col))


def _find_name_mentions(
    messages: DataFrame, hits: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the ``transfers`` count per message and matching name, and whether a hit ``flagged`` that name."""
    parties = explode(
        array_distinct(array(normalize_text("debtor"), normalize_text("creditor")))
    )
    transfers = message_transfers(
        with_message_join_key(messages.filter(isnotnull("created_at"))),
        "created_at",
        "ref_key",
    )
    matched_transfers = having_partner(
        transfers.withColumn("name_key", parties), names, ["name_key"]
    )
    mentions = matched_transfers.groupBy(
        "message_id", "created_at", "ref_key", "name_key"
    ).agg(count("*").alias("transfers"))
    for message_key, hit_key in JOIN_KEY_PAIRS:
        hit_names = with_hit_join_key(hits).select(
            normalize_text("detected_name").alias("name_key"),
            col(hit_key).alias(message_key),
        )
        mentions = add_match_flag(
            mentions, hit_names, ["name_key", message_key], f"by_{message_key}"
        )
    flag_cols = [f"by_{message_key}" for message_key, _ in JOIN_KEY_PAIRS]
    return mentions.withColumn("flagged", greatest(*flag_cols)).drop(
        "ref_key", *flag_cols
    )


def payments_in_gaps(
    gaps: DataFrame, messages: DataFrame, hits: DataFrame
) -> DataFrame:
    """Join each listing gap to the messages that name its entry within ``[removed_at, restored_at)``.

    A gap with no matching message appears once, with nulls. Joining on name and day avoids a cross product of
    gaps and payments for a common name that is frequently removed and restored.
    """
    keyed_gaps = pin(gaps.withColumn("name_key", normalize_text("name")))
    mentions = pin(
        _find_name_mentions(messages, hits, keyed_gaps).withColumn(
            "day", _epoch_day("created_at")
        )
    )
    min_day, max_day = (
        lit(day or 0) for day in mentions.agg(F.min("day"), F.max("day")).first()
    )
    start = greatest(_epoch_day("removed_at"), min_day)
    end = least(_epoch_day("restored_at"), max_day)
    gap_days = keyed_gaps.withColumn(
        "day", explode(when(start <= end, sequence(start, end)))
    )

    is_within_gap = (col("removed_at") <= col("created_at")) & (
        col("created_at") < col("restored_at")
    )
    gap_payments = pin(
        fan_out_join(gap_days, mentions, ["name_key", "day"]).filter(is_within_gap)
    )
    result = union_all(
        [gap_payments, lacking_partner(keyed_gaps, gap_payments, _GAP_KEYS)]
    )
    return result.select(
        *gaps.columns, "message_id", "created_at", "transfers", "flagged"
    )
