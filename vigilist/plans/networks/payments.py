"""Links between flagged messages, and between payment counterparties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    when,
)

from vigilist.functions.text import normalize_text
from vigilist.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
)
from vigilist.operators.joins import skew_join
from vigilist.plans.screening.coverage import active_names
from vigilist.plans.screening.links import is_true_hit, with_message_join_key
from vigilist.plans.screening.transfers import message_transfers
from vigilist.sources.scratch import pin


def _flagged_messages(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each message that has a hit, with its graph ``node`` and whether any hit is ``confirmed``.

    Messages that share a hit's reference already belong to the same case, so they are collapsed into
    one node, their lowest message id, instead of being added to the graph individually.
    """
    any_confirmed = bool_or("confirmed")
    hit_references = (
        messages.groupBy("ref_key")
        .agg(F.min("message_id").alias("reference_node"))
        .join(
            hits.groupBy("ref_key").agg(any_confirmed.alias("confirmed_by_reference")),
            "ref_key",
        )
    )
    return (
        skew_join(messages, hit_references, ["ref_key"], "left")
        .join(
            hits.groupBy("message_id").agg(any_confirmed.alias("confirmed_by_id")),
            "message_id",
            "left",
        )
        .select(
            "message_id",
            when(col("reference_node") == col("message_id"), col("ref_key")).alias(
                "stands_for_reference"
            ),
            coalesce("reference_node", "message_id").alias("node"),
            greatest("confirmed_by_reference", "confirmed_by_id").alias("confirmed"),
        )
        .filter(isnotnull("confirmed"))
    )


def screening_cases(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Group messages into one case when a shared hit links them, directly or transitively."""
    hit_keys = hits.select(
        normalize_text("txn_ref").alias("ref_key"),
        col("origin_id").alias("message_id"),
        is_true_hit().eqNullSafe(True).alias("confirmed"),
    )
    flagged = pin(
        _flagged_messages(
            with_message_join_key(messages).select("message_id", "ref_key"), hit_keys
        )
    )

    reference_nodes = flagged.select(
        col("stands_for_reference").alias("ref_key"), col("node").alias("a")
    )
    message_nodes = flagged.select("message_id", col("node").alias("b"))
    edges = skew_join(
        skew_join(hit_keys, reference_nodes, ["ref_key"]), message_nodes, ["message_id"]
    )
    labelled = skew_join(flagged, connected_components(edges), ["node"], "left")
    members = pin(
        labelled.select(
            "message_id", "confirmed", coalesce("component", "node").alias("component")
        )
    )

    cases = members.groupBy("component").agg(
        F.min("message_id").alias("case_id"),
        count("*").alias("case_size"),
        bool_or("confirmed").alias("confirmed"),
    )
    return skew_join(members.drop("confirmed"), cases, ["component"]).drop("component")


def exposure_hops(messages: DataFrame, entries: DataFrame, max_hops: int) -> DataFrame:
    """Return parties within ``max_hops`` payments of a listed party, with the hop count and nearest listed party."""
    transfers = message_transfers(messages).select(
        normalize_text("debtor").alias("a"), normalize_text("creditor").alias("b")
    )
    edges = pin(transfers.distinct())
    listed_parties = (
        symmetrize_edges(edges)
        .select("node")
        .distinct()
        .join(active_names(entries).toDF("node"), "node")
    )
    return nearest_sources(edges, listed_parties, max_hops).toDF(
        "party_key", "hops", "nearest_listed"
    )
