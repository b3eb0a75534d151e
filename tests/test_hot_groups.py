"""Data skew tests on materialized inputs where one key holds most rows on both sides of a join.

Broadcast joins are disabled, as they would be at scale. All names and payloads are synthetic.
"""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, format_string, greatest, lit, make_dt_interval

from tests.support import assert_same_rows, get_executed_plan, largest_partition_share
from vigilist.functions.dates import timestamp_ntz_literal
from vigilist.operators.grouping import string_rollup
from vigilist.plans.networks import entities, payments
from vigilist.plans.screening import links, outcomes, resends, search
from vigilist.plans.sync.details import aggregate_reference_titles
from vigilist.plans.sync.timeline import build_entry_timelines
from vigilist.sources.schemas import SCHEMAS
from vigilist.sources.scratch import pin

ROWS = 20_000
NAME_COUNT = 500


@pytest.fixture(autouse=True)
def without_broadcasts(configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def many(spark):
    """Return a factory that materializes a table from literals or expressions on row ``id``; other columns are null."""

    def make_table(table_name, row_count=ROWS, **values):
        columns = [
            lit(values.get(column)).cast(dtype).alias(column)
            for column, dtype in SCHEMAS[table_name].items()
        ]
        return pin(spark.range(row_count).select(*columns))

    return make_table


def timestamp_from_id():
    return timestamp_ntz_literal(datetime(2026, 6, 1)) + make_dt_interval(
        secs=col("id").cast("decimal(18,6)")
    )


@pytest.fixture(scope="module")
def messages(many):
    """Return messages that all share one reference and one payee. Only the first payer appears twice."""
    template = "<CdtTrfTxInf><Dbtr><Nm>Payer %d</Nm></Dbtr><Cdtr><Nm>Acme</Nm></Cdtr></CdtTrfTxInf>"
    payload = format_string(template, greatest("id", lit(1)))
    return many(
        "messages",
        message_id=col("id"),
        client_ref="shared",
        created_at=timestamp_from_id(),
        payload=payload,
    )


@pytest.fixture(scope="module")
def hits(many):
    """Return one hit per message ID, all with the shared reference, spread across ``NAME_COUNT`` names."""
    name = format_string("Name %03d", col("id") % NAME_COUNT)
    false_hit_values = {
        "hit_result": "False",
        "manual_action": "Not Match",
        "detected_name": name,
    }
    return many(
        "screening_hits",
        txn_ref="SHARED",
        origin_id=col("id"),
        screened_at=timestamp_from_id(),
        **false_hit_values,
    )


def max_join_output_rows(df) -> int:
    """Execute the plan, assert that it uses only equi-joins, and return the largest output row count of any join."""
    assert not re.search("CartesianProduct|NestedLoopJoin", get_executed_plan(df))

    def max_in_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return max_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return max_in_subtree(node.plan())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        output_rows = (
            node.metrics().apply("numOutputRows").value() if "Join" in node_type else 0
        )
        return max([output_rows, *map(max_in_subtree, children)])

    return max_in_subtree(df._jdf.queryExecution().executedPlan())


def test_message_outcomes_avoid_join_explosion_on_shared_reference(messages, hits):
    counts_df = (
        outcomes.message_outcomes(messages, hits, search.CLEARING_NOTES)
        .groupBy("hits", "outcome")
        .count()
    )
    assert max_join_output_rows(counts_df) <= ROWS
    assert_same_rows(counts_df, [(ROWS, "false", ROWS)])


def test_false_hit_payments_avoid_join_explosion_on_names(messages, hits):
    counts_df = (
        outcomes.false_hit_payments(messages, hits)
        .groupBy("false_hits", "false_names")
        .count()
    )
    assert max_join_output_rows(counts_df) <= ROWS
    assert_same_rows(
        counts_df,
        [(ROWS, ";".join(f"name {number:03}" for number in range(NAME_COUNT)), ROWS)],
    )


def test_whitelist_candidates_avoid_join_explosion_on_names(messages, hits):
    counts_df = (
        outcomes.whitelist_candidates(messages, hits)
        .groupBy("debtor_key", "cleared_messages")
        .count()
    )
    assert max_join_output_rows(counts_df) <= ROWS
    assert_same_rows(counts_df, [("payer 1", 2, NAME_COUNT)])


def test_message_hit_pairs_spread_shared_reference_across_partitions(messages, hits):
    pairs_df = links.message_hit_pairs(
        messages, hits.filter(col("origin_id") < NAME_COUNT)
    ).select("message_id")
    assert largest_partition_share(pairs_df) <= 0.25
    assert pairs_df.count() == ROWS * NAME_COUNT


def test_triggering_parties_use_salted_join_for_large_message(many, hits):
    transfers = "".join(
        f"<CdtTrfTxInf><Cdtr><Nm>Name {number:03}</Nm></Cdtr></CdtTrfTxInf>"
        for number in range(NAME_COUNT)
    )
    message_df = many(
        "messages", 1, message_id=1, client_ref="shared", payload=transfers
    )
    parties_df = outcomes.triggering_parties(message_df, hits)
    assert re.search(r"Join \[message_id#\w+, _lane", get_executed_plan(parties_df))
    expected = [(f"name {number:03}", number + 1, 0) for number in range(NAME_COUNT)]
    assert_same_rows(parties_df.select("name_key", "transfer_no", "distance"), expected)


def test_hit_links_and_screening_cases_handle_shared_reference(messages, hits):
    invalid_hits_df = links.find_unmatched_or_ambiguous_hits(messages, hits)
    assert max_join_output_rows(invalid_hits_df) <= ROWS and invalid_hits_df.isEmpty()
    assert_same_rows(
        search.get_latest_messages_with_hits(messages, hits, 3).select("message_id"),
        [(ROWS - 1,)] * 3,
    )
    cases_df = payments.screening_cases(messages, hits)
    assert_same_rows(
        cases_df.groupBy("case_id", "case_size").count(), [(0, ROWS, ROWS)]
    )


def test_resent_messages_handle_many_duplicates_of_one_message(many):
    messages_df = many(
        "messages",
        message_id=col("id"),
        client_ref="shared",
        created_at=timestamp_from_id(),
        payload="same",
    )
    resends_df = resends.resent_messages(messages_df)
    assert (
        resends_df.filter(
            "copy_no = message_id AND delay_us = message_id * 1000000"
        ).count()
        == ROWS - 1
    )


def test_linked_clusters_handle_hot_address_and_long_identifier_chain(many):
    entity_id = col("id")
    addresses_df = many(
        "feed_addresses",
        entity_id=entity_id,
        address="1 Main St",
        city="Oslo",
        deleted=0,
    )
    identifier_dfs = [
        many(
            "feed_identifiers",
            entity_id=entity_id + ROWS - offset,
            id_number=entity_id,
            deleted=0,
        )
        for offset in (0, 1)
    ]
    clusters_df = entities.linked_clusters(
        identifier_dfs[0].union(identifier_dfs[1]), addresses_df
    )
    assert_same_rows(
        clusters_df.groupBy("cluster_id", "cluster_size").count(),
        [(0, 2 * ROWS, 2 * ROWS)],
    )


def test_title_aggregation_handles_entity_with_many_references(many):
    references_df = many("feed_references", entity_id=1, list_ref="title")
    assert_same_rows(
        aggregate_reference_titles(references_df, notice="many"),
        [(1, ROWS, 6 * ROWS - 1, "many")],
    )
    chunks_df = string_rollup(references_df, "entity_id", "list_ref", width=6)
    assert_same_rows(
        chunks_df.groupBy("piece").count(), [("title;", ROWS - 1), ("title", 1)]
    )


def test_timeline_handles_entry_updated_in_every_run(many):
    log_df = many(
        "main_log_archive",
        entry_id=1,
        action_code="02",
        action_at=timestamp_from_id(),
        version=col("id") + 1,
    )
    timeline_df = build_entry_timelines(
        log_df, many("list_entries", 1, entry_id=1, version=ROWS + 1)
    )
    assert (
        timeline_df.filter(
            "state_no = version AND (valid_from IS NULL) = (state_no = 1)"
        ).count()
        == ROWS + 1
    )
