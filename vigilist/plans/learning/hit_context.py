"""Categorical features that are available at the time a hit is raised.

No feature uses the hit's result, analyst actions or notes in the payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    arrays_overlap,
    col,
    exists,
    levenshtein,
    lit,
    regexp_count,
    size,
    split,
    transform,
    when,
)

from vigilist.functions import payloads
from vigilist.functions.text import normalize_text, has_non_latin_letter
from vigilist.operators.joins import add_match_flag, skew_join
from vigilist.plans.screening.links import with_hit_join_key

FACETS = ("rule", "name_match", "name_shape", "channel", "amount_band")
UNKNOWN = "unknown"


def _payment_context(messages: DataFrame) -> DataFrame:
    max_amount = array_max(transform("transfers", payloads.amount))
    return (
        messages.withColumn("transfers", payloads.transfers("payload"))
        .withColumn("amount", max_amount)
        .select(
            "message_id",
            normalize_text("channel").alias("channel"),
            payloads.party_keys("transfers").alias("parties"),
            when(col("amount") < 1_000, "under 1,000")
            .when(col("amount") < 10_000, "1,000 to 10,000")
            .when(col("amount") >= 10_000, "10,000 or more")
            .alias("amount_band"),
        )
    )


def _name_match(name: Column, parties: Column) -> Column:
    """Classify the closest match between the watchlist name and any payment party."""
    party_words = split(array_join(parties, " "), " +")
    return (
        when(array_contains(parties, name), "same name")
        .when(
            exists(parties, lambda party: levenshtein(party, name, 2) >= 0),
            "close spelling",
        )
        .when(arrays_overlap(party_words, split(name, " +")), "shared word")
        .when(name.isNotNull() & (size(parties) > 0), "no resemblance")
    )


def _name_shape(name: Column) -> Column:
    word_count = regexp_count(name, lit(r"\S+"))
    return (
        when(has_non_latin_letter(name), "other script")
        .when(word_count <= 1, "one word")
        .when(word_count == 2, "two words")
        .when(word_count >= 3, "many words")
    )


def with_context(hits: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the normalised ``name_key`` and the ``FACETS`` columns, all non-null, keeping one row per hit.

    Each hit is joined to its message by id, falling back to the lowest-id message with the same reference.
    """
    message_ids = messages.select(col("message_id").alias("origin_id"))
    first_ids = messages.groupBy(normalize_text("client_ref").alias("txn_key")).agg(
        F.min("message_id").alias("first_id")
    )
    joined = skew_join(
        add_match_flag(with_hit_join_key(hits), message_ids, ["origin_id"], "found"),
        first_ids,
        ["txn_key"],
        "left",
    )
    joined = joined.withColumn(
        "message_id", when(col("found"), col("origin_id")).otherwise(col("first_id"))
    )

    name_key = normalize_text("detected_name")
    features = {
        "name_key": name_key,
        "rule": col("rule_id").cast("string"),
        "name_match": _name_match(name_key, col("parties")),
        "name_shape": _name_shape(name_key),
    }
    return (
        skew_join(joined, _payment_context(messages), ["message_id"], "left")
        .withColumns(features)
        .fillna(UNKNOWN, subset=["name_key", *FACETS])
        .select(*hits.columns, "name_key", *FACETS)
    )
